"""Jobs on campaign targets and on staff over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortscope.operators import assignments as AS
from cohortscope.operators import membership as M
from cohortscope.operators import targeting as TG
from cohortscope.operators.cohorts import DEFAULT_DAY, DEFAULT_KEYS
from cohortscope.session import fresh_dir
from cohortscope.sinks.tables import export
from cohortscope.sources.tables import read_table


def _t(spark, tables_dir, *names):
    return [read_table(spark, tables_dir, n) for n in names]


def campaign_target_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users shared by the target groups of campaigns that start on the same day."""
    return TG.target_overlap(*_t(spark, tables_dir, "campaign_log", "membership"))


def campaign_audience_export(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, keys=DEFAULT_KEYS,
                             excluded=("churn_risk",), export_path: str | None = None) -> DataFrame:
    """A push send list: each phone of the chosen groups once, without those of excluded groups; also exported as JSON lines."""
    phones = TG.send_list(*_t(spark, tables_dir, "membership", "user_profile"), day, keys, excluded)
    path = export_path or fresh_dir(spark, "send_list")
    export(phones, "json", path)
    return spark.read.schema(phones.schema).json(path)


def campaign_pay_attribution(spark: SparkSession, tables_dir: str, window_hours: int = 72) -> DataFrame:
    """Payments and payers per campaign, each payment credited to the last campaign before it."""
    return TG.pay_attribution(*_t(spark, tables_dir, "campaign_log", "membership", "user_profile", "phone_log"), window_hours)


def user_campaign_load(spark: SparkSession, tables_dir: str, window_days: int = 7) -> DataFrame:
    """Per user: campaigns that reached them in all and in their busiest stretch of days."""
    return TG.campaign_load(*_t(spark, tables_dir, "campaign_log", "membership"), window_days)


def campaign_stage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median time that campaigns stay in a status, by the status that follows."""
    return TG.stage_times(*_t(spark, tables_dir, "campaign_log"))


def group_member_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of newly joined members who are in the group one, two and more days later."""
    return M.retention(*_t(spark, tables_dir, "membership"))


def staff_assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods without change of each employee's status, department and job title."""
    return AS.assignment_history(*_t(spark, tables_dir, "staff_daily"))


def department_groups_at_creation(spark: SparkSession, tables_dir: str, types=(1, 2)) -> DataFrame:
    """Groups created per month and the department their operator belonged to at that time."""
    return AS.groups_at_creation(*_t(spark, tables_dir, "group_log", "staff_daily"), types)
