"""Opened pushes matched to the campaigns that reached the phone, while both logs still arrive.

The two logs meet in a stream-stream join.  Each opened push first finds the groups that the
phone's owners were in on the days from which it can come; what the join keeps is then one
row per opened push and group, and one small row per campaign run.  Groups differ in size, so the
rows of a group are dealt over several join keys.

The join's state, the files read so far and the matches written are all covered by the query's
checkpoint: after a stop or a failure it goes on without losing or doubling a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.functions.columns import yyyymmdd
from cohortscope.operators.phones import user_phones, with_phone
from cohortscope.session import fresh_dir
from cohortscope.sources.files import stream_glob
from cohortscope.sources.tables import parts_for, read_table, table_path
from cohortscope.streaming.incremental import read_or_empty
from cohortscope.streaming.jobs import file_stream

MATCHES = "activity_id bigint, group_id bigint, execute_start_time timestamp_ntz, phone string, log_time timestamp_ntz"
SHARES = 16


def _instant(column: str):
    """A timestamp without zone as the instant at which UTC clocks show it; watermarks need that type."""
    return F.expr(f"timestamp_seconds(unix_date(to_date({column})) * 86400L + hour({column}) * 3600 + minute({column}) * 60 "
                  f"+ extract(SECOND FROM {column}))")


def _once(stream: DataFrame, time: str, keys: list[str], lateness: str | None) -> DataFrame:
    stream = stream.withColumn(time, _instant(keys[-1]))
    return (stream.withWatermark(time, lateness) if lateness else stream).dropDuplicates([*keys, time])


def audience(membership: DataFrame, profile: DataFrame) -> DataFrame:
    """Distinct (dt, group_id, norm_phone) of all members with a valid phone."""
    parts = parts_for(membership)
    members = membership.where("group_id is not null").select("dt", "group_id", "user_id").repartition(parts, "user_id")
    return (members.join(user_phones(profile), "user_id").select("dt", "group_id", "norm_phone")
            .repartition(parts, "norm_phone").distinct())


def matches(campaigns: DataFrame, log: DataFrame, reached: DataFrame, window_hours: int = 72, lateness: str | None = None) -> DataFrame:
    """Each (campaign run, phone reached, time of an opened push) once.

    ``campaigns`` and ``log`` are streams of the campaign and phone logs, ``reached`` is a table as
    ``audience`` returns it.  Without ``lateness`` rows count however late they come, and state is kept for good.  With a
    duration such as ``'10 days'``, state older than that is dropped, and so are rows that come later.
    """
    hours = f"INTERVAL {int(window_hours)} HOURS"
    runs = campaigns.where("status = 'finished' and activity_id is not null and group_id is not null and execute_start_time is not null")
    runs = _once(runs.select("activity_id", "group_id", "execute_start_time"), "_start", ["activity_id", "group_id", "execute_start_time"], lateness)
    runs = runs.select("*", yyyymmdd(F.to_date("execute_start_time")).alias("_day"), F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))

    opens = with_phone(log).where("action = 'push_open' and norm_phone is not null and log_time is not null").select("norm_phone", "log_time")
    opens = _once(opens, "_opened", ["norm_phone", "log_time"], lateness)
    days = F.sequence(F.to_date(F.col("log_time") - F.expr(hours)), F.to_date("log_time"))
    opens = (opens.withColumn("dt", F.explode(F.transform(days, yyyymmdd))).join(reached, ["dt", "norm_phone"])
             .select(F.col("group_id").alias("_group"), "dt", "norm_phone", "log_time", "_opened",
                     F.pmod(F.xxhash64("norm_phone"), F.lit(SHARES)).cast("int").alias("_of")))
    met = opens.join(runs, F.expr(f"_group = group_id and dt = _day and _of = _share and _opened >= _start and _opened < _start + {hours}"))
    return met.select("activity_id", "group_id", "execute_start_time", F.col("norm_phone").alias("phone"), "log_time")


def start_push_matches(spark: SparkSession, campaign_source: str, phone_source: str, reached: DataFrame, root: str, checkpoint: str,
                       trigger_once: bool = True, max_files: int | None = None, window_hours: int = 72, lateness: str | None = None):
    """Append matches to the Parquet table at ``root`` as they are found; returns the query.

    With ``trigger_once`` it ends when all files there now are read, else it goes on every minute.
    """
    found = matches(file_stream(spark, campaign_source, "campaign_log", max_files), file_stream(spark, phone_source, "phone_log", max_files),
                    reached, window_hours, lateness)
    writer = found.writeStream.format("parquet").option("path", root).option("checkpointLocation", checkpoint).outputMode("append")
    query = (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")).start()
    if trigger_once:
        query.awaitTermination()
    return query


def read_matches(spark: SparkSession, root: str) -> DataFrame:
    """The matches written so far."""
    return read_or_empty(spark, MATCHES, root)


def push_open_live_match(spark: SparkSession, tables_dir: str, window_hours: int = 72, max_files: int | None = None) -> DataFrame:
    """Opened pushes and the campaign runs that reached the phone before, from both logs read as streams."""
    root = fresh_dir(spark, "push_matches")
    # The audience is written once, not derived again for every micro-batch.
    audience(read_table(spark, tables_dir, "membership"), read_table(spark, tables_dir, "user_profile")).write.parquet(f"{root}/audience")
    start_push_matches(spark, stream_glob(table_path(tables_dir, "campaign_log")), stream_glob(table_path(tables_dir, "phone_log")),
                       spark.read.parquet(f"{root}/audience"), f"{root}/matches", f"{root}/checkpoint", max_files=max_files, window_hours=window_hours)
    return read_matches(spark, f"{root}/matches")
