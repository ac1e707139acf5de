"""Reading the corpus tables and keeping intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.session import fresh_dir
from cohortscope.sources.tables import table_path


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder, with the columns its files have."""
    return spark.read.parquet(table_path(tables_dir, name))


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared checkpoint storage and read it back.

    What follows starts from the files: nothing is computed twice, and a lost
    executor costs a reread only.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
