"""People jobs over raw JSON lines (``people_raw``)."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import people as P
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import export
from cohortscope.sources.tables import read_table

log = logging.getLogger(__name__)


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "people_raw")


def people_json_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON people records as flat rows: id, name, city, state."""
    return P.flatten(_raw(spark, tables_dir))


def people_json_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field paths of the JSON records with merged type, presence and null counts."""
    return P.field_report(_raw(spark, tables_dir))


def people_json_quarantine(spark: SparkSession, tables_dir: str, clean_target: str | None = None,
                           quarantine_target: str | None = None) -> DataFrame:
    """Validate raw lines: passing records (flattened) go to a clean table, failing lines
    with their reason to a quarantine table.  Returns the failing lines."""
    good, bad = P.validate(_raw(spark, tables_dir))
    good.write.mode("overwrite").parquet(clean_target or fresh_dir(spark, "people_clean"))
    quarantine = quarantine_target or fresh_dir(spark, "people_quarantine")
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine)


def people_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people ids per (state, city) from the raw JSON records."""
    return P.people_by_city(_raw(spark, tables_dir))


def json_name_search(spark: SparkSession, tables_dir: str, prefix: str = "王", label: str = "Name: ",
                     export_path: str | None = None,
                     on_schema: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Label the names starting with ``prefix`` and export every record's name as JSON lines to a new folder.

    The schema of the records, one row per field path, goes to ``on_schema``; without it, its text is logged.
    """
    raw = _raw(spark, tables_dir)
    if on_schema:
        on_schema(P.field_report(raw))
    else:
        log.info("people record schema: %s", P.record_type(raw))
    names = P.parse(raw).where("is_record").select(
        F.when(F.col("name_is_text"), F.col("name")).alias("name"))
    export(names, "json", export_path or fresh_dir(spark, "people_names"))
    return P.names_with_prefix(raw, prefix, label)
