"""Push campaign operators: current state, reach, daily totals and push response.

``campaign_log`` is an append-only status log with one to four rows per
campaign; a campaign's state is its latest row.  State is derived with one
``max(struct)`` aggregation per activity, reduced map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.columns import microseconds, yyyymmdd
from cohortscope.operators.openers import opener_steps, openers_then
from cohortscope.operators.phones import user_phones
from cohortscope.operators.profiles import latest_by
from cohortscope.sources.tables import parts_for

LOG_COLUMNS = ["activity_id", "group_id", "operate_user_id", "operate_user_name", "execute_start_time",
               "business_type", "status", "target_count", "updated_at"]
# Which row of a campaign wins: latest update, then status text, start time and target group;
# the remaining columns only break ties between otherwise identical rows.
STATE_ORDER = ["updated_at", "status", "execute_start_time", "group_id",
               "operate_user_id", "operate_user_name", "business_type", "target_count"]


def latest_state(log: DataFrame) -> DataFrame:
    """One row per activity: its winning status row, columns as stored."""
    return latest_by(log, "activity_id", STATE_ORDER, LOG_COLUMNS).select(*LOG_COLUMNS)


def latest_state_with_count(log: DataFrame) -> DataFrame:
    """``latest_state`` plus ``n_updates``, the number of rows of the activity."""
    packed = F.struct(*[F.col(c) for c in STATE_ORDER + ["activity_id"]])
    agg = log.groupBy("activity_id").agg(F.max(packed).alias("_best"), F.count(F.lit(1)).alias("n_updates"))
    return agg.select("activity_id", *[F.col(f"_best.{c}").alias(c) for c in LOG_COLUMNS[1:]], "n_updates")


def merge_states(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert rule: per activity the greater row of both sides, and the row counts of all batches.

    ``updates`` maps a batch id to the number of rows that the batch had of the activity.  A batch that
    comes again replaces its own count, so neither repeats nor the order of batches matter.
    """
    state = F.struct(*STATE_ORDER)
    old = stored.select("activity_id", state.alias("_old"), F.col("updates").alias("_before"))
    new = incoming.select("activity_id", state.alias("_new"), F.col("updates").alias("_now"))
    none = F.create_map().cast(stored.schema["updates"].dataType)
    before, now = F.coalesce("_before", none), F.coalesce("_now", none)
    kept = F.map_filter(before, lambda batch, _: ~F.array_contains(F.map_keys(now), batch))
    return (old.join(new, "activity_id", "full").withColumn("_best", F.greatest("_old", "_new"))
            .select("activity_id", *[F.col(f"_best.{c}").alias(c) for c in LOG_COLUMNS[1:]], F.map_concat(kept, now).alias("updates"))
            .select(*stored.columns))


def finished(log: DataFrame) -> DataFrame:
    s = latest_state(log)
    return s.where((F.col("status") == "finished") & F.col("group_id").isNotNull()
                   & F.col("execute_start_time").isNotNull()) \
        .withColumn("dt", yyyymmdd(F.to_date("execute_start_time")))


def reach(log: DataFrame, membership: DataFrame) -> DataFrame:
    """Distinct members of each finished campaign's target group on its start day.

    NULL when membership has no snapshot for that day, 0 when the day exists
    but the group has no rows.  Membership is reduced to the (day, group)
    pairs that some campaign needs, and dealt by user, before members are told apart.
    """
    camps = finished(log)
    wanted = camps.select("dt", "group_id").distinct()
    sizes = (membership.join(wanted, ["dt", "group_id"], "left_semi").select("dt", "group_id", "user_id")
             .repartition(parts_for(membership), "user_id")
             .groupBy("dt", "group_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
             .groupBy("dt", "group_id").agg(F.count(F.lit(1)).alias("_reach")))
    days = membership.select("dt").distinct().withColumn("_day", F.lit(True))
    out = camps.join(sizes, ["dt", "group_id"], "left").join(days, "dt", "left")
    value = F.when(F.col("_day").isNull(), F.lit(None).cast("bigint")) \
        .otherwise(F.coalesce(F.col("_reach"), F.lit(0).cast("bigint")))
    return out.select("activity_id", "group_id", "dt", "target_count", value.alias("reach"))


def daily_by_department(log: DataFrame, staff: DataFrame) -> DataFrame:
    """Campaigns and planned audience per (start day, operator's department, business type)."""
    s = latest_state(log).where(F.col("execute_start_time").isNotNull())
    people = staff.select(F.col("id").alias("operate_user_id"), "dep_id")
    per_operator = s.groupBy(F.to_date("execute_start_time").alias("day"), "operate_user_id", "business_type").agg(
        F.count(F.lit(1)).alias("campaigns"), F.sum(F.col("target_count").cast("bigint")).alias("audience"))
    return per_operator.join(people, "operate_user_id").groupBy("day", "dep_id", "business_type").agg(
        F.sum("campaigns").alias("campaigns"), F.sum("audience").alias("audience"))


def push_response(log: DataFrame, membership: DataFrame, profile: DataFrame, phone_log: DataFrame,
                  window_hours: int = 72) -> DataFrame:
    """Members of each finished campaign's target group who opened a push within
    ``window_hours`` of its start.

    Openers are counted once per targeted group and day; campaigns that share a target only read the count.
    """
    camps = finished(log).select("activity_id", "group_id", "dt", microseconds("execute_start_time").alias("at"))
    target = ["dt", "group_id"]
    members = membership.join(camps.select(*target).distinct(), target, "left_semi").select(*target, "user_id").distinct()
    totals = members.groupBy(*target).agg(F.count(F.lit(1)).alias("members"))
    steps = opener_steps(phone_log, members.join(user_phones(profile), "user_id"), target, int(window_hours) * 3_600_000_000)
    out = openers_then(camps, steps, target).withColumnRenamed("openers", "responders").join(totals, target, "left")
    m = F.coalesce(F.col("members"), F.lit(0).cast("bigint"))
    return out.select("activity_id", "group_id", "dt", m.alias("members"), "responders",
                      F.when(m > 0, F.col("responders") / m).alias("rate"))
