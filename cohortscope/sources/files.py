"""File sources: text lines, JSON lines and Parquet, with declared or inferred schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line, column ``value``; empty lines and spaces are kept as stored."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON lines; with no schema Spark infers one in a distributed pass."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def stream_glob(path: str) -> str:
    """A glob that matches exactly the file or folder ``path``.

    The streaming file source lists folders or globs only; a path turned into
    a one-character class (``x.parquet`` -> ``x.parque[t]``) watches that file.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
