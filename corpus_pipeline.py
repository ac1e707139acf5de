"""Training-data pipeline: from raw documents to a tokenised mix.

Each stage takes the documents that the stage before it kept, is written as
Parquet on the shared checkpoint storage, and is read again by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import bpe, jobs, mixing, near_duplicates, quality_classifier, quality_rules
from cohortscope.llm.statistics import features
from cohortscope.llm.tables import corpus_table, keep


def pass_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs, jobs.rule_model(spark, docs, sf_dir))


def pass_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its cut-off.

    It learns from all documents of ``sf_dir``: among those that passed the rules, bad examples are missing.
    """
    model = jobs.quality_model(spark, corpus_table(spark, sf_dir, "documents"), sf_dir)
    return quality_rules.filtered(docs, lambda chunk: model.predict(features(chunk)) >= quality_classifier.CUTOFF)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies.

    Rows that share a doc_id count as one document and stay or go together.  Rows without a doc_id all stay.
    """
    found = near_duplicates.near_duplicates(docs.where("doc_id is not null"))
    kept = docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents not taken go, those taken twice appear twice.

    Of rows that share a doc_id, each appears as often as the one taken most.  Rows without a doc_id cannot be
    chosen one by one; they all stay, once, and take no part in the mix.
    """
    mixed = mixing.mix(docs.where("doc_id is not null"), jobs.SOURCE_WEIGHTS)
    copies = mixed.where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # A name that no column of the documents has.
    number = "_".join(["copy", *docs.columns])
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number)
    taken = docs.join(copies.select("doc_id", repeated), "doc_id").select(*docs.columns)
    return taken.unionByName(docs.where("doc_id is null"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return bpe.encode_documents(docs, jobs.tokenizer_spec(spark))


STAGES = [
    ("quality rules", pass_rules),
    ("quality classifier", pass_classifier),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the encoded mix."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
