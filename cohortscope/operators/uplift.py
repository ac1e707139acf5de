"""What a push campaign brought: openers in its audience against openers among similar users.

Neither users nor opened pushes are paired with campaigns.  Openers are counted as steps for each day, each
targeted group (and all users together) and each kind of user, and every campaign reads them at its own start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.columns import microseconds, normalize_phone
from cohortscope.operators.campaigns import finished
from cohortscope.operators.openers import opener_steps, openers_then
from cohortscope.operators.profiles import current_profile
from cohortscope.sources.tables import parts_for

EVERYONE = "all"


def comparable_users(profile: DataFrame) -> DataFrame:
    """user_id, norm_phone and kind of every user with a valid phone; users of one kind are alike."""
    kind = F.to_json(F.struct("sex", "education", F.floor(F.col("age") / 10).alias("decade")), {"ignoreNullFields": "false"})
    return (current_profile(profile).select("user_id", normalize_phone("phone").alias("norm_phone"), kind.alias("kind"))
            .where("norm_phone is not null"))


def uplift(log: DataFrame, membership: DataFrame, profile: DataFrame, phone_log: DataFrame, window_hours: int = 72) -> DataFrame:
    """Per campaign: audience users with similar users outside it, openers among them, and openers to expect from the similar users' share."""
    span = int(window_hours) * 3_600_000_000
    campaigns = finished(log).select("activity_id", "dt", F.col("group_id").cast("string").alias("part"), microseconds("execute_start_time").alias("at"))
    present = membership.join(campaigns.select("dt").distinct(), "dt", "left_semi").select("dt", "user_id", F.col("group_id").cast("string").alias("part"))
    members = (present.join(campaigns.select("dt", "part").distinct(), ["dt", "part"], "left_semi").select("dt", "user_id", "part")
               .unionByName(present.withColumn("part", F.lit(EVERYONE)))
               .repartition(parts_for(membership), "user_id").distinct().join(comparable_users(profile), "user_id"))
    cell = ["dt", "part", "kind"]
    sizes = members.groupBy(*cell).agg(F.count(F.lit(1)).alias("users"))

    steps = opener_steps(phone_log, members, cell, span)
    aimed = campaigns.join(sizes, ["dt", "part"])
    asked = aimed.unionByName(aimed.withColumn("part", F.lit(EVERYONE)).withColumn("users", F.lit(None).cast("bigint")))
    read = openers_then(asked, steps, cell)
    whole = F.col("part") == EVERYONE
    by_kind = read.groupBy("activity_id", "dt", "kind").agg(
        F.max("users").alias("audience"), F.max(F.when(~whole, F.col("openers"))).alias("opened"), F.max(F.when(whole, F.col("openers"))).alias("_all"))
    everyone = sizes.where(whole).select("dt", "kind", F.col("users").alias("_users"))
    others = F.col("_users") - F.col("audience")
    return by_kind.join(everyone, ["dt", "kind"]).where(others > 0).groupBy("activity_id").agg(
        F.sum("audience").alias("matched"), F.sum("opened").alias("opened"),
        F.sum(F.col("audience") * (F.col("_all") - F.col("opened")) / others).alias("expected"))
