"""Who push campaigns reach: shared targets, send lists, credited payments, load per user.

Campaigns are reduced to the (day, group) pairs that they target before membership
is read, and members are joined once per pair, not once per campaign, wherever
the result allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.columns import yyyymmdd
from cohortscope.operators.baskets import co_counts
from cohortscope.operators.campaigns import finished, latest_state
from cohortscope.operators.phones import user_phones, with_phone

SHARES = 16


def target_members(campaigns: DataFrame, membership: DataFrame) -> DataFrame:
    """Distinct (dt, group_id, user_id) of the groups that ``campaigns`` (dt, group_id) target."""
    wanted = campaigns.select("dt", "group_id").distinct()
    return membership.join(wanted, ["dt", "group_id"], "left_semi").select("dt", "group_id", "user_id").distinct()


def target_overlap(log: DataFrame, membership: DataFrame) -> DataFrame:
    """Users shared by every pair of campaigns that start on one day and have any in common.

    Users are counted per pair of groups; campaigns take over the counts of their groups.
    """
    campaigns = (latest_state(log).where("group_id is not null and execute_start_time is not null")
                 .select("activity_id", "group_id", yyyymmdd(F.to_date("execute_start_time")).alias("dt")))
    members = target_members(campaigns, membership)
    same = members.groupBy("dt", "group_id").agg(F.count(F.lit(1)).alias("shared"))
    pairs = co_counts(members.select(F.struct("dt", "user_id").alias("user_id"), F.struct("dt", "group_id").alias("group_id")))
    shared = pairs.select("group_a.dt", F.col("group_a.group_id").alias("group_a"), F.col("group_b.group_id").alias("group_b"), "shared") \
        .unionByName(same.select("dt", F.col("group_id").alias("group_a"), F.col("group_id").alias("group_b"), "shared"))
    a, b = (campaigns.select("dt", F.col("group_id").alias(f"group_{x}"), F.col("activity_id").alias(f"_{x}")) for x in "ab")
    both = shared.join(a, ["dt", "group_a"]).join(b, ["dt", "group_b"]).where("group_a <> group_b or _a < _b")
    return both.select("dt", F.least("_a", "_b").alias("activity_a"), F.greatest("_a", "_b").alias("activity_b"), "shared")


def send_list(membership: DataFrame, profile: DataFrame, day: str, keys, excluded) -> DataFrame:
    """Each valid phone of a chosen user that no excluded user has."""
    keys, excluded = [str(k) for k in keys], [str(k) for k in excluded]
    users = (membership.where((F.col("dt") == day) & F.col("group_key").isin(keys + excluded)).groupBy("user_id")
             .agg(F.bool_or(F.col("group_key").isin(keys)).alias("chosen"), F.bool_or(F.col("group_key").isin(excluded)).alias("barred")))
    return (users.join(user_phones(profile), "user_id").groupBy(F.col("norm_phone").alias("phone"))
            .agg(F.min(F.when(F.col("chosen"), F.col("user_id"))).alias("user_id"), F.count_if("chosen").alias("users"), F.bool_or("barred").alias("barred"))
            .where("users > 0 and not barred").drop("barred"))


def pay_attribution(log: DataFrame, membership: DataFrame, profile: DataFrame, phone_log: DataFrame, window_hours: int = 72) -> DataFrame:
    """Payments credited to the last campaign that targeted the payer's phone within ``window_hours`` before.

    A payment looks for the last campaign of each group that an owner of its phone was in, never for all campaigns.
    Payments of one phone at one moment are one row.  Groups differ in size, so the payments of a group are dealt over
    several windows, which all hold its campaigns.
    """
    window = F.expr(f"INTERVAL {int(window_hours)} HOURS")
    campaigns = finished(log).select("activity_id", "group_id", "dt", "execute_start_time")
    days = F.sequence(F.to_date(F.col("log_time") - window), F.to_date("log_time"))
    pays = (with_phone(phone_log).where("action = 'pay' and norm_phone is not null and log_time is not null")
            .groupBy("norm_phone", "log_time").agg(F.count(F.lit(1)).alias("_n"))
            .join(user_phones(profile), "norm_phone").withColumn("dt", F.explode(F.transform(days, yyyymmdd))))
    targeted = membership.join(campaigns.select("dt", "group_id").distinct(), ["dt", "group_id"], "left_semi").select("dt", "group_id", "user_id")
    asked = pays.join(targeted, ["dt", "user_id"]).select(
        "dt", "group_id", "norm_phone", "log_time", "_n", F.pmod(F.xxhash64("norm_phone"), F.lit(SHARES)).cast("int").alias("_share"))
    starts = campaigns.select("dt", "group_id", F.col("execute_start_time").alias("log_time"), F.struct("execute_start_time", "activity_id").alias("_last"),
                              F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    until_then = Window.partitionBy("dt", "group_id", "_share").orderBy("log_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (asked.unionByName(starts, allowMissingColumns=True).withColumn("_last", F.max("_last").over(until_then))
                .where(F.col("_n").isNotNull() & (F.col("log_time") < F.col("_last.execute_start_time") + window))
                .groupBy("norm_phone", "log_time", "_n").agg(F.max("_last").alias("_last")))
    return credited.groupBy(F.col("_last.activity_id").alias("activity_id")).agg(
        F.sum("_n").alias("pays"), F.count_distinct("norm_phone").alias("payers"))


def campaign_load(log: DataFrame, membership: DataFrame, window_days: int = 7) -> DataFrame:
    """Campaigns that reached each user: in all, and at most within ``window_days`` consecutive days."""
    campaigns = finished(log)
    per_group = campaigns.groupBy("dt", "group_id", F.to_date("execute_start_time").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    per_day = (per_group.join(target_members(campaigns, membership), ["dt", "group_id"]).groupBy("user_id", "day").agg(F.sum("_n").alias("_n")))
    recent = Window.partitionBy("user_id").orderBy(F.unix_date("day")).rangeBetween(1 - window_days, 0)
    return per_day.withColumn("_recent", F.sum("_n").over(recent)).groupBy("user_id").agg(
        F.sum("_n").alias("campaigns"), F.max("_recent").alias("busiest"), F.max("day").alias("last_day"))


def stage_times(log: DataFrame) -> DataFrame:
    """How many campaigns went from one status to the next, and the median hours they took."""
    by_campaign = Window.partitionBy("activity_id").orderBy("updated_at", "status")
    rows = log.select("activity_id", "updated_at", "status").distinct().withColumn("_before", F.lag("status").over(by_campaign))
    begun = rows.where("_before is null or _before <> status")
    begun = begun.withColumn("_end", F.lead("updated_at").over(by_campaign)).withColumn("next_status", F.lead("status").over(by_campaign))
    # Seconds from calendar fields: no time zone takes part.
    seconds = lambda c: F.unix_date(F.to_date(c)) * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.expr(f"extract(SECOND FROM {c})").cast("double")
    return begun.groupBy("status", "next_status").agg(
        F.count(F.lit(1)).alias("stages"), F.median((seconds("_end") - seconds("updated_at")) / 3600).alias("median_hours"))
