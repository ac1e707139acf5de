"""Membership snapshot jobs: clean daily loads, group sizes, changes, history, quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators import membership as M
from cohortscope.operators.cohorts import DEFAULT_DAY
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import write_partitions
from cohortscope.sources.tables import SCHEMAS, read_table

CLEAN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("group_key", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("dt", T.StringType()),
])


def load_membership(raw: DataFrame, target: str, quarantine: str) -> None:
    """Write good rows, one per (dt, user, group, key) with the earliest load time, into
    ``target`` partitioned by dt, and bad rows with a reason into ``quarantine``.

    In both tables the days present in ``raw``, and no others, are replaced, so reloading
    a day is idempotent and a stopped load is repaired by running it again.
    """
    days = [row.dt for row in raw.select("dt").distinct().collect()]
    good, bad = M.split_good_bad(raw)
    write_partitions(M.collapse_deliveries(good), target, ["dt"], days)
    write_partitions(bad, quarantine, ["dt"], days)


def read_clean_membership(spark: SparkSession, target: str) -> DataFrame:
    """The clean membership table written by ``load_membership``."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(target) \
        .select("dt", "user_id", "group_id", "group_key", "loaded_at")


def daily_membership_load(spark: SparkSession, tables_dir: str, target: str | None = None,
                          quarantine: str | None = None) -> DataFrame:
    """Load the raw membership snapshots into a clean day-partitioned table; returns it."""
    target = target or fresh_dir(spark, "membership_clean")
    quarantine = quarantine or fresh_dir(spark, "membership_quarantine")
    load_membership(read_table(spark, tables_dir, "membership"), target, quarantine)
    return read_clean_membership(spark, target)


def read_snapshot_day(spark: SparkSession, table_path: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Rows of one day from a membership table partitioned by ``dt``.

    The filter is on the partition column, so only that day's folder is listed
    and read (visible as ``PartitionFilters`` in the scan).
    """
    schema = T.StructType([f for f in SCHEMAS["membership"].fields if f.name != "dt"]
                          + [T.StructField("dt", T.StringType())])
    return spark.read.schema(schema).parquet(table_path).where(F.col("dt") == F.lit(str(day))) \
        .select("user_id", "group_id", "group_key", "dt", "loaded_at")


def group_daily_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members and rows of every group on every snapshot day."""
    return M.daily_sizes(read_table(spark, tables_dir, "membership"))


def group_daily_size_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct members of every group on every day (sketches, within 5%)."""
    return M.daily_sizes_approx(read_table(spark, tables_dir, "membership"))


def membership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members, joiners and leavers of each group against the previous calendar day."""
    return M.changes(read_table(spark, tables_dir, "membership"))


def group_member_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users moved from which group to which on each day."""
    return M.flows(read_table(spark, tables_dir, "membership"))


def membership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership periods: one row per user, group and run of consecutive days."""
    return M.history(read_table(spark, tables_dir, "membership"))


def membership_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw day value: repeats, re-deliveries, NULL and odd keys, late loads, users without profile."""
    return M.quality_report(read_table(spark, tables_dir, "membership"),
                            read_table(spark, tables_dir, "user_profile"))
