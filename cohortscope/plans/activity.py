"""Phone-log and push-campaign jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import campaigns as CA
from cohortscope.operators import phones as PH
from cohortscope.operators.campaigns import LOG_COLUMNS, latest_state_with_count, merge_states
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import VersionedTable
from cohortscope.sources.tables import read_table


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def phone_log_user_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone-log activity per user matched on a normalised phone owned by exactly one user."""
    log, profile = _t(spark, tables_dir, "phone_log", "user_profile")
    return PH.match_users(log, profile)


def phone_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, distinct valid phones and unreadable-phone rows per (day, action)."""
    (log,) = _t(spark, tables_dir, "phone_log")
    return PH.activity_daily(log)


def phone_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct valid phones per day (HyperLogLog++, within 5%)."""
    (log,) = _t(spark, tables_dir, "phone_log")
    return PH.distinct_phones_approx(log)


def phone_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per normalised phone, split by more than ``gap_minutes`` of silence."""
    (log,) = _t(spark, tables_dir, "phone_log")
    return PH.sessions(log, gap_minutes)


def heavy_phones_topk(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most active valid phones of each day, ties kept."""
    (log,) = _t(spark, tables_dir, "phone_log")
    return PH.heavy_phones(log, k)


def group_daily_active_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and day: distinct members and those whose phone was active that day."""
    membership, profile, log = _t(spark, tables_dir, "membership", "user_profile", "phone_log")
    return PH.active_members(membership, profile, log)


def upsert_campaign_log(spark: SparkSession, log: DataFrame, target: str, batch: str = "all") -> DataFrame:
    """Merge a batch of status rows into the activity-keyed table at ``target``; returns the table.

    ``batch`` names the rows: the same batch may come again without being counted
    twice, and any split of a log into batches, in any order, gives the table of the whole log.
    """
    states = latest_state_with_count(log)
    states = states.select(*LOG_COLUMNS, F.create_map(F.lit(batch), "n_updates").alias("updates"))
    table = VersionedTable(spark, target, states.schema)
    table.merge(states, merge_states)
    count = F.aggregate(F.map_values("updates"), F.lit(0).cast("long"), lambda total, n: total + n)
    return table.current().select(*LOG_COLUMNS, count.alias("n_updates"))


def campaign_latest_status(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Current state of every campaign with its number of status rows, upserted into a table."""
    (log,) = _t(spark, tables_dir, "campaign_log")
    return upsert_campaign_log(spark, log, target or fresh_dir(spark, "campaign_state"))


def campaign_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct members of each finished campaign's target group on its start day."""
    log, membership = _t(spark, tables_dir, "campaign_log", "membership")
    return CA.reach(log, membership)


def campaign_daily_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaigns started and planned audience per (day, operator's department, business type)."""
    log, staff = _t(spark, tables_dir, "campaign_log", "staff")
    return CA.daily_by_department(log, staff)


def campaign_push_response(spark: SparkSession, tables_dir: str, window_hours: int = 72) -> DataFrame:
    """Members of each finished campaign's target group who opened a push within the window."""
    log, membership, profile, phone_log = _t(spark, tables_dir, "campaign_log", "membership",
                                             "user_profile", "phone_log")
    return CA.push_response(log, membership, profile, phone_log, window_hours)
