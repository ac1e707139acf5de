"""Staff over time, from the daily directory snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.columns import day_of_yyyymmdd

STATE = ["user_status", "dep_id", "jobs_id"]


def daily_states(staff_daily: DataFrame) -> DataFrame:
    """One row per employee and snapshot day: the state delivered last."""
    rows = staff_daily.withColumn("day", day_of_yyyymmdd("dt")).where("day is not null")
    last = rows.groupBy("id", "day").agg(F.max(F.struct("loaded_at", *STATE)).alias("_last"))
    return last.select("id", "day", *[F.col(f"_last.{c}") for c in STATE])


def assignment_history(staff_daily: DataFrame) -> DataFrame:
    """One row per employee and longest run of successive snapshot days in one state."""
    states = daily_states(staff_daily)
    # One row per calendar day, so numbering the days in one task is cheap.
    days = states.select("day").distinct().withColumn("_n", F.row_number().over(Window.orderBy("day")))
    in_state = Window.partitionBy("id", *STATE).orderBy("_n")
    runs = states.join(days, "day").withColumn("_run", F.col("_n") - F.row_number().over(in_state))
    return runs.groupBy("id", *STATE, "_run").agg(F.min("day").alias("valid_from"), F.max("day").alias("valid_to")).drop("_run")


def groups_at_creation(group_log: DataFrame, staff_daily: DataFrame, types=(1, 2)) -> DataFrame:
    """Groups created per month and department that the operator belonged to on the latest snapshot day up to the creation."""
    created = (group_log.where(F.col("group_type").isin(list(types)) & F.col("created").isNotNull())
               .groupBy(F.to_date("created").alias("date"), F.col("operate_user_id").alias("id")).agg(F.count(F.lit(1)).alias("_n")))
    states = daily_states(staff_daily)
    days = states.select(F.col("day").alias("date"), "day").distinct()
    calendar = created.select("date").distinct().withColumn("day", F.lit(None).cast("date")).unionByName(days).groupBy("date").agg(F.max("day").alias("day"))
    latest = calendar.select("date", F.max("day").over(Window.orderBy("date")).alias("day"))
    known = created.join(latest, "date").join(states.where("user_status = 1"), ["id", "day"])
    return known.groupBy(F.trunc("date", "month").alias("month"), "dep_id").agg(
        F.sum("_n").alias("groups"), F.count_distinct("id").alias("operators"))
