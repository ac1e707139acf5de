"""Staff activity jobs: creator reports, rankings, roll-ups and data-quality checks.

Jobs take ``(spark, tables_dir, **params)``.  The two creator reports read
their inputs as catalog tables and append to a result table, keeping an
append-only history of report runs.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.operators import staff as S
from cohortscope.operators.cohorts import DEFAULT_DAY, select_cohort
from cohortscope.session import ensure_database, fresh_dir, fresh_name
from cohortscope.sinks.tables import append_table, create_table_like, export, replace_table, \
    write_partitions
from cohortscope.sources.jdbc import read_jdbc
from cohortscope.sources.tables import read_table, register_catalog_tables

log = logging.getLogger(__name__)


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def raw_database(tables_dir: str) -> str:
    """Catalog database that exposes one tables folder (stable per folder)."""
    return "raw_" + hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:10]


def catalog_inputs(spark: SparkSession, tables_dir: str, names: list[str]) -> list[DataFrame]:
    """Register the named raw tables in the catalog and read them back as catalog tables."""
    qualified = register_catalog_tables(spark, tables_dir, names, raw_database(tables_dir))
    return [spark.table(qualified[n]) for n in names]


def _ensure_result_table(spark, table, schema, purpose):
    if table is None:
        ensure_database(spark, "results")
        table = f"results.{fresh_name(purpose)}"
        create_table_like(spark, table, schema, fresh_dir(spark, purpose))
    return table


def _append_report(spark: SparkSession, report: DataFrame, result_table: str | None, purpose: str) -> DataFrame:
    """Append the report to its result table and return the appended rows; the report is computed once."""
    path = fresh_dir(spark, f"{purpose}_rows")
    report.write.parquet(path)
    rows = spark.read.schema(report.schema).parquet(path)
    append_table(rows, _ensure_result_table(spark, result_table, report.schema, purpose))
    return rows


def group_creator_report(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE,
                         types=(1, 2), result_table: str | None = None) -> DataFrame:
    """Groups of the given types created since ``since`` per operator of the active
    staff, with department and job title; appended to ``result_table``.

    ``result_table`` must exist; by default a new one is created for the run.
    Columns are appended by position: name, id, cnt, dep_id, dep_name, jobs_id, sta_name.
    """
    group_log, staff, department, job_title = catalog_inputs(
        spark, tables_dir, ["group_log", "staff", "department", "job_title"])
    report = S.group_creator_counts(group_log, staff, department, job_title, since, types)
    return _append_report(spark, report, result_table, "group_creator_report")


def campaign_creator_report(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE,
                            business_type: int = 1, result_table: str | None = None) -> DataFrame:
    """Distinct campaigns of one business type started since ``since`` per operator of
    the active staff, with department; appended to ``result_table`` (id before name)."""
    campaign_log, staff, department = catalog_inputs(
        spark, tables_dir, ["campaign_log", "staff", "department"])
    report = S.campaign_creator_counts(campaign_log, staff, department, since, business_type)
    return _append_report(spark, report, result_table, "campaign_creator_report")


def days_between(first_day: str, last_day: str) -> list[str]:
    """All days of a range, both ends included, as yyyy-MM-dd."""
    first, last = date.fromisoformat(first_day), date.fromisoformat(last_day)
    return [str(first + timedelta(n)) for n in range((last - first).days + 1)]


SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("operate_user_name", T.StringType()),
    T.StructField("operate_user_id", T.LongType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("dep_id", T.LongType()),
    T.StructField("dep_name", T.StringType()),
    T.StructField("jobs_id", T.LongType()),
    T.StructField("sta_name", T.StringType()),
    T.StructField("day", T.DateType()),
])


def group_creator_daily_snapshot(spark: SparkSession, tables_dir: str, first_day: str = "2026-03-01",
                                 last_day: str = "2026-03-30", types=(1, 2), window_days: int = 30,
                                 target: str | None = None) -> DataFrame:
    """The group creator report as of each day of a range, one partition per day.

    Written with partition-only overwrite: rerunning any sub-range replaces
    exactly those days, and a stopped run is repaired by running it again.
    Returns the table's rows for the range.
    """
    group_log, staff, department, job_title = _t(spark, tables_dir, "group_log", "staff", "department",
                                                 "job_title")
    snap = S.daily_creator_snapshot(group_log, staff, department, job_title, first_day, last_day,
                                    types, window_days)
    target = target or fresh_dir(spark, "group_creator_daily_snapshot")
    write_partitions(snap, target, ["day"], days_between(first_day, last_day))
    back = spark.read.schema(SNAPSHOT_SCHEMA).parquet(target)
    return back.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))) \
        .select("day", "operate_user_name", "operate_user_id", "cnt", "dep_id", "dep_name", "jobs_id",
                "sta_name")


def operator_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups per operator per day with a rolling seven-day total."""
    (group_log,) = _t(spark, tables_dir, "group_log")
    return S.operator_daily(group_log)


def operator_rank_by_department(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE,
                                types=(1, 2), k: int = 3) -> DataFrame:
    """Top-k operators of each department by groups created since ``since``, ties kept."""
    group_log, staff, department = _t(spark, tables_dir, "group_log", "staff", "department")
    return S.operator_rank(group_log, staff, department, since, types, k)


def department_activity_rollup(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE,
                               types=(1, 2)) -> DataFrame:
    """Groups and distinct operators of active staff per (department, job title), per department and overall."""
    group_log, staff = _t(spark, tables_dir, "group_log", "staff")
    return S.department_rollup(group_log, staff, since, types)


def staff_role_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role assignments counted by (badge, gender), by badge and by gender."""
    staff_role, staff = _t(spark, tables_dir, "staff_role", "staff")
    return S.role_counts(staff_role, staff)


def role_holders_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staff and active staff holding each role in each department."""
    staff_role, staff, department = _t(spark, tables_dir, "staff_role", "staff", "department")
    return S.role_holders(staff_role, staff, department)


def operator_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Operator ids logged under two or more distinct names, with the names and row count."""
    group_log, campaign_log = _t(spark, tables_dir, "group_log", "campaign_log")
    return S.name_variants(group_log, campaign_log)


def inactive_operators(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE) -> DataFrame:
    """Active staff who created no group and started no campaign since ``since``."""
    staff, group_log, campaign_log = _t(spark, tables_dir, "staff", "group_log", "campaign_log")
    return S.inactive(staff, group_log, campaign_log, since)


def orphan_operator_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows whose operator id is not a staff id, per log and operator, with first and last time."""
    group_log, campaign_log, staff = _t(spark, tables_dir, "group_log", "campaign_log", "staff")
    return S.orphan_activity(group_log, campaign_log, staff)


def staff_activity_combined(spark: SparkSession, tables_dir: str, since: str = S.DEFAULT_SINCE) -> DataFrame:
    """Groups created and distinct campaigns started since ``since`` per staff or operator id."""
    staff, group_log, campaign_log = _t(spark, tables_dir, "staff", "group_log", "campaign_log")
    return S.activity_combined(staff, group_log, campaign_log, since)


def group_size_with_creator(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Each group's distinct members on the day next to its definition, creator and the creator's department."""
    membership, group_log, staff, department = _t(spark, tables_dir, "membership", "group_log", "staff",
                                                  "department")
    return S.group_size_with_creator(select_cohort(membership, day, None), group_log, staff, department)


def active_staff_summary(spark: SparkSession, jdbc_options: dict, table: str = "staff",
                         n: int = 200, on_count: Callable[[int], None] | None = None) -> DataFrame:
    """Active staff among the first ``n`` rows by id of a database table read over JDBC,
    each with a text label and a name/type map; their number goes to ``on_count``, or else to the log."""
    summary = S.active_summary(read_jdbc(spark, table, jdbc_options), n)
    kept = summary.count()
    if on_count:
        on_count(kept)
    else:
        log.info("active staff among the first %d rows: %d", n, kept)
    return summary


def staff_name_sample(spark: SparkSession, jdbc_options: dict, table: str = "staff", n: int = 10) -> DataFrame:
    """Id and name of the ``n`` staff rows with the smallest id, read over JDBC."""
    return S.first_rows_by_id(read_jdbc(spark, table, jdbc_options), n).select("id", "user_name")


def contact_export(spark: SparkSession, tables_dir: str, prefix: str = "小", table: str | None = None,
                   export_path: str | None = None) -> DataFrame:
    """Copy staff contacts to a catalog table, then export the names starting with
    ``prefix`` (exact, case-sensitive) as JSON lines to a new folder."""
    (staff,) = _t(spark, tables_dir, "staff")
    if table is None:
        ensure_database(spark, "results")
        table = f"results.{fresh_name('contacts')}"
    replace_table(staff.select("user_name", "email", "mobile"), table,
                  fresh_dir(spark, "contacts_table"))
    matches = spark.table(table).where(F.col("user_name").startswith(prefix))
    export(matches, "json", export_path or fresh_dir(spark, "contact_export"))
    return matches


def parquet_name_export(spark: SparkSession, tables_dir: str, min_id: int = 1,
                        export_path: str | None = None) -> DataFrame:
    """People (staff id and name) read from Parquet: names with id > ``min_id``; every
    name is exported as Parquet to a new folder."""
    people = read_table(spark, tables_dir, "staff").select("id", "user_name")
    export(people.select("user_name"), "parquet", export_path or fresh_dir(spark, "name_export"))
    return people.where(F.col("id") > min_id).select(F.col("user_name").alias("name"))


CAMPAIGN_SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("operate_user_id", T.LongType()),
    T.StructField("operate_user_name", T.StringType()),
    T.StructField("cnt", T.LongType()),
    T.StructField("dep_id", T.LongType()),
    T.StructField("dep_name", T.StringType()),
    T.StructField("day", T.DateType()),
])


def campaign_creator_daily_snapshot(spark: SparkSession, tables_dir: str, first_day: str = "2026-03-01",
                                    last_day: str = "2026-03-30", business_type: int = 1,
                                    window_days: int = 30, target: str | None = None) -> DataFrame:
    """The campaign creator report as of each day of a range, one replaceable partition per day."""
    campaign_log, staff, department = _t(spark, tables_dir, "campaign_log", "staff", "department")
    snap = S.daily_campaign_snapshot(campaign_log, staff, department, first_day, last_day,
                                     business_type, window_days)
    target = target or fresh_dir(spark, "campaign_creator_daily_snapshot")
    write_partitions(snap, target, ["day"], days_between(first_day, last_day))
    back = spark.read.schema(CAMPAIGN_SNAPSHOT_SCHEMA).parquet(target)
    return back.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))) \
        .select("day", "operate_user_id", "operate_user_name", "cnt", "dep_id", "dep_name")


def operator_group_reach(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Per operator: their groups with members on the day and the distinct users they reach."""
    membership, group_log = _t(spark, tables_dir, "membership", "group_log")
    return S.operator_reach(select_cohort(membership, day, None), group_log)
