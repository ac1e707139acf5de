"""Members over time: how long they stay, who they were on a past day, and odd group sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.operators.membership import history, valid_rows


def survival(membership: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long members stay in each group, counting those who are still there.

    A stay counts if its first day was seen, that is, if the day before has a snapshot; it has ended if the
    day after has one.  After the stays are counted, a group has no more rows than the calendar has days.
    """
    days = valid_rows(membership).select("day").distinct()
    begun = history(membership).join(days.select(F.date_add("day", 1).alias("valid_from")), "valid_from", "left_semi")
    follows = days.select(F.date_sub("day", 1).alias("valid_to"), F.lit(1).alias("_ended"))
    lengths = begun.join(follows, "valid_to", "left").groupBy("group_id", "days").agg(
        F.count(F.lit(1)).alias("_stays"), F.count("_ended").alias("ended"))
    by_length = Window.partitionBy("group_id").orderBy("days")
    at_risk = lengths.withColumn("at_risk", F.sum("_stays").over(by_length.rowsBetween(0, Window.unboundedFollowing))).where("ended > 0")
    left = F.product(1 - F.col("ended") / F.col("at_risk")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("group_id", "days", "at_risk", "ended", left.alias("survival"))


def profile_as_of(membership: DataFrame, profile: DataFrame) -> DataFrame:
    """Every (dt, group_id, user_id) once, with the profile version that was the newest at the end of that day.

    Of each user's versions only the last one of a calendar day can count, and it counts until the day of
    the next one.  So a member meets at most one version, and members without any keep their row.
    """
    order = ["updated_at", "sex", "age", "education", "phone"]
    versions = (profile.where("updated_at is not null").groupBy(F.col("user_id").alias("_user"), F.to_date("updated_at").alias("_from"))
                .agg(F.max(F.struct(*order)).alias("_version")))
    until = F.lead("_from").over(Window.partitionBy("_user").orderBy("_from"))
    versions = versions.withColumn("_until", F.coalesce(until, F.lit("9999-12-31").cast("date")))
    members = valid_rows(membership).select("dt", "day", "group_id", "user_id").distinct()
    return members.join(versions, F.expr("user_id = _user and day >= _from and day < _until"), "left").select(
        "dt", "group_id", "user_id", *[F.col(f"_version.{c}").alias(c) for c in ("sex", "age", "education", "updated_at")])


def size_anomalies(membership: DataFrame, factor: float = 5) -> DataFrame:
    """Days on which a group's size is further from its median for the weekday than ``factor`` times its usual distance.

    Snapshot days without rows of a group count as size 0 from its first day on.
    """
    valid = valid_rows(membership)
    sizes = valid.groupBy("day", "group_id", "user_id").agg(F.lit(1)).groupBy("day", "group_id").agg(F.count(F.lit(1)).alias("_members"))
    days = valid.select("day").distinct()
    last = days.agg(F.max("day")).first()[0]
    first = sizes.groupBy("group_id").agg(F.min("day").alias("_first"))
    filled = (first.select("group_id", F.explode(F.sequence("_first", F.lit(last))).alias("day")).join(days, "day", "left_semi")
              .join(sizes, ["group_id", "day"], "left").select("group_id", "day", F.coalesce("_members", F.lit(0).cast("bigint")).alias("members"))
              .withColumn("_weekday", F.weekday("day")))
    distance = F.abs(F.col("members") - F.col("expected"))
    seen = filled.join(filled.groupBy("group_id", "_weekday").agg(F.median("members").alias("expected")), ["group_id", "_weekday"])
    spread = seen.groupBy("group_id").agg(F.median(distance).alias("spread"))
    return seen.join(spread, "group_id").where(distance > factor * F.col("spread")).select(
        F.date_format("day", "yyyyMMdd").alias("dt"), "group_id", "members", "expected", "spread")
