"""Work on the users of chosen groups: fair test and control parts, and removal of their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.columns import normalize_phone
from cohortscope.operators.profiles import current_profile


def split_audience(members: DataFrame, profile: DataFrame, percent: int = 10, seed: int = 1) -> DataFrame:
    """Every user of ``members`` once, put at random into a control part of ``percent`` per cent or the test part.

    Users are numbered kind by kind (sex, education, age band), in random order within a kind, and every
    (100 / percent)-th number is a control.  So each kind, and the audience as a whole, is less than one control off
    its exact share.  The numbers come from counts per kind and slice of the random order; no task holds a whole kind.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    kind = F.struct("sex", "education", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"))
    draw = F.xxhash64(F.lit(seed), "user_id")
    people = (members.select("user_id").distinct().join(current_profile(profile), "user_id", "left")
              .select("user_id", kind.alias("_kind"), draw.alias("_draw"), F.shiftrightunsigned(draw, 54).alias("_slice")))
    slices = people.groupBy("_kind", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_kind").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("_kind", "_slice", "_n", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_in_kind"))
    before = Window.orderBy(F.xxhash64(F.lit(seed), "_kind"), "_kind").rowsBetween(Window.unboundedPreceding, -1)
    kinds = slices.groupBy("_kind").agg(F.sum("_n").alias("_n")).select("_kind", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    first = slices.join(kinds, "_kind").select("_kind", "_slice", (F.col("_before") + F.col("_in_kind")).alias("_first"))
    place = F.row_number().over(Window.partitionBy("_kind", "_slice").orderBy("_draw", "user_id"))
    number = (F.col("_first") + F.col("_place")) * percent + F.pmod(F.xxhash64(F.lit(seed)), F.lit(100))
    return (people.withColumn("_place", place).join(first, ["_kind", "_slice"])
            .select("user_id", "_kind.*", F.when(F.pmod(number, F.lit(100)) < percent, "control").otherwise("test").alias("arm")))


def without_users(users: DataFrame, membership: DataFrame, profile: DataFrame, log: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables without what they hold about ``users`` (distinct user_id).

    Log rows go if their phone stands in profiles of these users only; a phone shared with anyone else stays.
    """
    known = profile.select("user_id", normalize_phone("phone").alias("_phone")).where("_phone is not null")
    theirs = (known.join(users.withColumn("_gone", F.lit(True)), "user_id", "left").groupBy("_phone")
              .agg(F.every(F.coalesce("_gone", F.lit(False))).alias("_only")).where("_only").select("_phone"))
    return (membership.join(users, "user_id", "left_anti").select(*membership.columns),
            profile.join(users, "user_id", "left_anti").select(*profile.columns),
            log.withColumn("_phone", normalize_phone("phone")).join(theirs, "_phone", "left_anti").select(*log.columns))
