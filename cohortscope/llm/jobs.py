"""Corpus jobs over whole tables: ``job(spark, tables_dir, **params) -> DataFrame``.

Each job reads its table from ``tables_dir``, runs one operator of this package
over all rows and returns one row per document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm import (
    bpe,
    centroids,
    language,
    main_text,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    resampling,
    shards,
    token_counts,
    top_k,
    warc,
)
from cohortscope.llm.tables import corpus_table
from cohortscope.session import fresh_dir

TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)


def in_fold(folds: int, fold: int) -> Column:
    """Whether the checksum of doc_id, as text, falls into a fold."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_pages(corpus_table(spark, tables_dir, "pages"))


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality_classifier.BoostedTrees:
    """Trees learned from the quality labels outside the held-out fold."""
    labels = corpus_table(spark, tables_dir, "labels").where(~in_fold(4, 2))
    return quality_classifier.fit_classifier(docs, labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, and whether it reaches the cut-off."""
    docs = corpus_table(spark, tables_dir, "documents")
    scored = quality_classifier.score(docs, quality_model(spark, docs, tables_dir))
    return scored.select("doc_id", in_fold(4, 2).alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.CUTOFF).cast("int").alias("predicted"))


def document_shards(spark: SparkSession, tables_dir: str, count: int = 24) -> DataFrame:
    """A shard and slot for every document; the shards have nearly equal bytes."""
    found = shards.assign(corpus_table(spark, tables_dir, "documents"), count)
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def rule_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality_rules.RuleModel:
    """Shape statistics of ``docs`` against those labelled as good."""
    return quality_rules.fit_rules(docs, corpus_table(spark, tables_dir, "labels").where("quality = 1"))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = corpus_table(spark, tables_dir, "documents")
    return quality_rules.judge(docs, rule_model(spark, docs, tables_dir))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives on the shared storage, read them back, and describe each capture."""
    return warc.round_trip(corpus_table(spark, tables_dir, "pages"), fresh_dir(spark, "archives"))


def tokenizer_spec(spark: SparkSession, folder: str | None = None, name: str = TOKENIZER) -> str:
    """The content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens, and digests of the ids and of the decoded text, for every document."""
    docs = corpus_table(spark, tables_dir, "documents")
    return bpe.encode_documents(docs, tokenizer_spec(spark, tokenizer_dir), with_ids=False)


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` best matches among all vectors, for each vector whose id is a multiple of ``every``."""
    vectors = corpus_table(spark, tables_dir, "embeddings")
    return top_k.top_k(vectors, vectors.where(F.col("vec_id") % every == 0), k)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to; its smallest id is kept."""
    docs = corpus_table(spark, tables_dir, "documents")
    found = near_duplicates.near_duplicates(docs, size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    mixed = mixing.mix(corpus_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned outside the held-out fold."""
    docs = corpus_table(spark, tables_dir, "documents")
    model = language.fit_language(docs.where(~in_fold(3, 1)))
    return language.identify(docs, model).select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight, score and rank of every document in a draw towards the benchmark texts."""
    return resampling.resample(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector, its distance, and what describes the cluster."""
    return centroids.cluster(corpus_table(spark, tables_dir, "embeddings"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the token limit."""
    spec = tokenizer_spec(spark, tokenizer_dir, COUNTING_TOKENIZER)
    counted = token_counts.count_tokens(corpus_table(spark, tables_dir, "documents"), spec)
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
