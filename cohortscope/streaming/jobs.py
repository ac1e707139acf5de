"""Streaming jobs: raw tables read as file streams, results kept in incremental tables.

Every ``start_*`` function takes a source path (a folder or glob of Parquet
files that keeps receiving new files), a root folder for the result, delta
and quarantine tables, and a checkpoint folder.  With ``trigger_once`` it
processes what is available and returns; otherwise it returns the running
query.  The ``*(spark, tables_dir)`` jobs run a raw table through the stream
once and return the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.columns import space_tokens
from cohortscope.operators.campaigns import LOG_COLUMNS, STATE_ORDER
from cohortscope.operators.membership import collapse_deliveries, split_good_bad
from cohortscope.operators.profiles import latest_by
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import write_partitions
from cohortscope.sources.files import stream_glob
from cohortscope.sources.tables import SCHEMAS, table_path
from cohortscope.streaming.incremental import CountTable, IncrementalTable, run_available, stored_setting

_TS = T.TimestampNTZType()
BUCKETS = 64


def file_stream(spark: SparkSession, source: str, table: str, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files at ``source`` read with the table's declared schema.

    A micro-batch takes all new files unless ``max_files`` sets a limit.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


def _hour(col: str):
    """Start of the hour, without a detour through the session's time zone."""
    return F.expr(f"cast(to_date({col}) AS timestamp_ntz) + make_dt_interval(0, hour({col}))")


def _month(col: str):
    """Partition value of an hourly result row: its month.  Hour-keyed tables are small,
    so a month is partition enough, and late rows still land in their own month."""
    return F.date_format(F.col(col), "yyyy-MM")


# -- membership ingest ---------------------------------------------------------------------------

INGEST_SCHEMA = _schema(("user_id", T.LongType()), ("group_id", T.LongType()), ("group_key", T.StringType()),
                        ("loaded_at", _TS), ("dt", T.StringType()))


def membership_table(spark: SparkSession, root: str) -> IncrementalTable:
    """The incremental clean membership table under ``root``."""
    return IncrementalTable(spark, root, INGEST_SCHEMA, INGEST_SCHEMA, "dt", collapse_deliveries)


def start_membership_ingest(spark: SparkSession, source: str, root: str, checkpoint: str,
                            trigger_once: bool = True, max_files: int | None = None):
    """Good rows -> one row per (dt, user, group, key) with the earliest load time, in a
    table partitioned by dt; bad rows with a reason -> ``<root>/quarantine``."""
    table = membership_table(spark, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_good_bad(batch)
        write_partitions(bad.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/quarantine",
                         ["batch"])
        table.apply(good, batch_id)

    return table, run_available(file_stream(spark, source, "membership", max_files), handle, checkpoint,
                                trigger_once)


# -- distinct members per (dt, group_key) ----------------------------------------------------------

GROUP_SIZE_DELTA = _schema(("group_key", T.StringType()), ("user_id", T.LongType()), ("dt", T.StringType()))
GROUP_SIZE_TABLE = _schema(("group_key", T.StringType()), ("members", T.LongType()), ("dt", T.StringType()))


def start_group_size(spark: SparkSession, source: str, root: str, checkpoint: str,
                     trigger_once: bool = True, max_files: int | None = None):
    """Distinct members per (dt, group_key as stored); repeats and late rows counted once."""
    table = IncrementalTable(
        spark, root, GROUP_SIZE_DELTA, GROUP_SIZE_TABLE, "dt", DataFrame.distinct,
        lambda d: d.groupBy("dt", "group_key").agg(F.count_distinct("user_id").alias("members")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.apply(batch.select("dt", "group_key", "user_id"), batch_id)

    return table, run_available(file_stream(spark, source, "membership", max_files), handle, checkpoint,
                                trigger_once)


# -- hourly phone events per action ------------------------------------------------------------------

PHONE_COUNTS = _schema(("window_start", _TS), ("action", T.StringType()), ("events", T.LongType()))


def _start_counts(table: CountTable, counts: DataFrame, checkpoint: str, trigger_once: bool):
    return table, run_available(counts, table.apply, checkpoint, trigger_once, mode="update")


def start_phone_counts(spark: SparkSession, source: str, root: str, checkpoint: str,
                       trigger_once: bool = True, max_files: int | None = None):
    """Events per (hour of log_time, action), whatever the arrival order."""
    log = file_stream(spark, source, "phone_log", max_files)
    counts = log.groupBy(_hour("log_time").alias("window_start"), "action").agg(F.count(F.lit(1)).alias("events"))
    return _start_counts(CountTable(spark, root, PHONE_COUNTS, "events"), counts, checkpoint, trigger_once)


# -- current campaign state ----------------------------------------------------------------------------

STATE_SCHEMA = T.StructType(SCHEMAS["campaign_log"].fields + [T.StructField("bucket", T.IntegerType())])


def _best_rows(d: DataFrame) -> DataFrame:
    return latest_by(d, ["bucket", "activity_id"], STATE_ORDER, LOG_COLUMNS + ["bucket"])


def start_campaign_status(spark: SparkSession, source: str, root: str, checkpoint: str,
                          trigger_once: bool = True, max_files: int | None = None, buckets: int = BUCKETS):
    """Per activity the winning status row; an older row never replaces a newer one.

    ``buckets`` is the number of partitions of a new table; an existing one keeps its own.
    """
    buckets = stored_setting(spark, root, "buckets", buckets)
    table = IncrementalTable(spark, root, STATE_SCHEMA, STATE_SCHEMA, "bucket", _best_rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.withColumn("bucket", F.pmod(F.xxhash64("activity_id"), F.lit(buckets)).cast("int"))
        table.apply(keyed, batch_id)

    return table, run_available(file_stream(spark, source, "campaign_log", max_files), handle, checkpoint,
                                trigger_once)


# -- distinct campaigns per (hour of start, business type) ------------------------------------------

HOURLY_DELTA = _schema(("window_start", _TS), ("business_type", T.IntegerType()),
                       ("activity_id", T.LongType()), ("month", T.StringType()))
HOURLY_TABLE = _schema(("window_start", _TS), ("business_type", T.IntegerType()),
                       ("campaigns", T.LongType()), ("month", T.StringType()))


def start_campaign_hourly(spark: SparkSession, source: str, root: str, checkpoint: str,
                          trigger_once: bool = True, max_files: int | None = None):
    """Distinct activities per (hour of execute_start_time, business_type)."""
    table = IncrementalTable(
        spark, root, HOURLY_DELTA, HOURLY_TABLE, "month", DataFrame.distinct,
        lambda d: d.groupBy("month", "window_start", "business_type")
                   .agg(F.count_distinct("activity_id").alias("campaigns")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("execute_start_time").isNotNull()) \
            .select(_hour("execute_start_time").alias("window_start"), "business_type", "activity_id")
        table.apply(rows.withColumn("month", _month("window_start")), batch_id)

    return table, run_available(file_stream(spark, source, "campaign_log", max_files), handle, checkpoint,
                                trigger_once)


# -- space-separated token counts ----------------------------------------------------------------------

WORD_COUNTS = _schema(("word", T.StringType()), ("cnt", T.LongType()))


def start_word_count(spark: SparkSession, source: str, root: str, checkpoint: str,
                     trigger_once: bool = True, max_files: int | None = None):
    """Token counts of the lines received so far (same tokens as ``word_count``)."""
    lines = file_stream(spark, source, "text_lines", max_files)
    counts = lines.select(F.explode(space_tokens("value")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return _start_counts(CountTable(spark, root, WORD_COUNTS, "cnt"), counts, checkpoint, trigger_once)


# -- one pass over a raw table --------------------------------------------------------------------------

def _run_once(spark, tables_dir, table_name, starter, purpose):
    root = fresh_dir(spark, purpose)
    table, _ = starter(spark, stream_glob(table_path(tables_dir, table_name)), root, f"{root}/_checkpoint")
    return table.read()


def membership_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership ingested as a stream into a clean day-partitioned table."""
    return _run_once(spark, tables_dir, "membership", start_membership_ingest, "membership_stream") \
        .select("dt", "user_id", "group_id", "group_key", "loaded_at")


def group_size_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members per (day, group key), maintained from membership as a stream."""
    return _run_once(spark, tables_dir, "membership", start_group_size, "group_size_stream") \
        .select("dt", "group_key", "members")


def phone_log_stream_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per (hour, action), maintained from the phone log as a stream."""
    return _run_once(spark, tables_dir, "phone_log", start_phone_counts, "phone_stream") \
        .select("window_start", "action", "events")


def campaign_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every campaign, maintained from the campaign log as a stream."""
    return _run_once(spark, tables_dir, "campaign_log", start_campaign_status, "campaign_status_stream") \
        .select(*LOG_COLUMNS)


def campaign_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct campaigns per (start hour, business type), maintained from the campaign log as a stream."""
    return _run_once(spark, tables_dir, "campaign_log", start_campaign_hourly, "campaign_hourly_stream") \
        .select("window_start", "business_type", "campaigns")


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-separated token counts, maintained from the text lines as a stream."""
    return _run_once(spark, tables_dir, "text_lines", start_word_count, "word_count_stream") \
        .select("word", "cnt")
