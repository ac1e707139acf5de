"""Cohort operators: who is in the chosen user groups on a day, and what they look like.

Sizes to keep in mind: ``membership`` is the largest table (tens of rows per
user per day) and one group key can hold a large share of a day's rows;
``user_profile`` grows with the number of users.  So:

* joins between the two are shuffle joins on ``user_id`` (never a forced
  broadcast; adaptive execution may still broadcast a side it has measured);
* counts are aggregated on the full attribute tuple first, so a hot group key
  collapses map-side to one row per distinct attribute tuple before any
  shuffle, and only then unpivoted into (attribute, value) rows;
* per-user arrays (a user's group set) are bounded by the groups of one user,
  never by the members of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.columns import sex_class
from cohortscope.operators.profiles import current_profile

DEFAULT_DAY = "20260317"
DEFAULT_KEYS = ("4102", "4200", "4217")
PROFILE_ATTRIBUTES = ("sex", "age", "education")


def select_cohort(membership: DataFrame, day: str, keys=None) -> DataFrame:
    """Membership rows of one day whose ``group_key`` equals one of ``keys`` as text.

    Keys are always compared as strings, so ``'04102'`` or ``' 4102'`` never
    match ``'4102'`` and a non-numeric key cannot raise a cast error.  With
    ``keys=None`` every row of the day is kept.
    """
    cond = F.col("dt") == F.lit(str(day))
    if keys is not None:
        cond = cond & F.col("group_key").isin([str(k) for k in keys])
    return membership.where(cond)


def _attribute_counts(pairs: DataFrame, by, attributes) -> DataFrame:
    """Pairs of (member row, profile row) -> counts per (by..., attribute, value)."""
    by = [by] if isinstance(by, str) else list(by)
    wide = pairs.groupBy(*by, *attributes).agg(F.count(F.lit(1)).alias("_n"))
    stacked = wide.select(
        *by,
        F.stack(F.lit(len(attributes)),
                *[x for a in attributes for x in (F.lit(a), F.col(a).cast("string"))]
                ).alias("attribute", "value"),
        "_n",
    )
    return stacked.groupBy(*by, "attribute", "value").agg(F.sum("_n").alias("cnt"))


def attribute_profile(members: DataFrame, profile: DataFrame, by="group_key",
                      attributes=PROFILE_ATTRIBUTES) -> DataFrame:
    """Count (member row, profile row) pairs per ``by`` and attribute value.

    Every membership row is paired with every profile row of its user:
    repeated rows multiply and members without a profile drop out.  NULL
    attribute values are a value of their own; age is exact, not banded.
    Output: ``by..., attribute, value (string), cnt (bigint)``.
    """
    by = [by] if isinstance(by, str) else list(by)
    pairs = members.select(*by, "user_id").join(
        profile.select("user_id", *attributes), "user_id", "inner")
    return _attribute_counts(pairs, by, list(attributes))


def cohort_members(members: DataFrame, profile: DataFrame) -> DataFrame:
    """Profile rows of users present in ``members``, once per profile row."""
    return profile.join(members.select("user_id"), "user_id", "left_semi")


def group_sets(members: DataFrame) -> DataFrame:
    """Per user: ascending distinct non-NULL group ids (``[]`` if all NULL) and their number."""
    return members.groupBy("user_id").agg(
        F.array_sort(F.collect_set("group_id")).alias("group_ids")
    ).withColumn("n_groups", F.size("group_ids").cast("int"))


def age_band(age_col: str = "age", width: int = 10, upper: int = 120):
    a = F.col(age_col)
    return F.when((a >= 0) & (a < upper), (F.floor(a / width) * width).cast("int").cast("string"))


def profile_share(members: DataFrame, profile: DataFrame) -> DataFrame:
    """Share of distinct profiled members per key in each sex, education and age band.

    Uses each user's current profile.  ``share = cnt / members of the key``.
    """
    cur = current_profile(profile).select("user_id", "sex", "education",
                                          age_band().alias("age_band"))
    distinct_members = members.select("group_key", "user_id").distinct()
    pairs = distinct_members.join(cur, "user_id", "inner")
    counts = _attribute_counts(pairs, "group_key", ["sex", "education", "age_band"])
    totals = pairs.groupBy("group_key").agg(F.count(F.lit(1)).alias("_members"))
    return (counts.join(totals, "group_key")
                  .withColumn("share", F.col("cnt") / F.col("_members"))
                  .drop("_members"))


def sex_pivot(day_rows: DataFrame, profile: DataFrame) -> DataFrame:
    """Per group id: distinct members split into male / female / unknown columns."""
    cur = current_profile(profile).select("user_id", sex_class("sex").alias("_sex"))
    distinct_members = day_rows.where(F.col("group_id").isNotNull()) \
        .select("group_id", "user_id").distinct()
    tagged = distinct_members.join(cur, "user_id", "left")
    return tagged.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.count(F.when(F.col("_sex") == "M", 1)).alias("male"),
        F.count(F.when(F.col("_sex") == "F", 1)).alias("female"),
        F.count(F.when(F.col("_sex").isNull(), 1)).alias("unknown"),
    )


def age_quartiles(members: DataFrame, profile: DataFrame, keys, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles of the distinct current-profile members of each key.

    ``percentile_approx`` with ``accuracy`` 10000 keeps the rank error below
    n/10000, well inside 1% of n.  Keys with no valid ages report n = 0 and
    NULL quartiles.
    """
    spark = members.sparkSession
    cur = current_profile(profile).where((F.col("age") >= 0) & (F.col("age") < 120)) \
        .select("user_id", "age")
    ages = members.select("group_key", "user_id").distinct().join(cur, "user_id", "inner")
    q = ages.groupBy("group_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    wanted = spark.createDataFrame([(str(k),) for k in keys], "group_key string")
    return (wanted.join(q, "group_key", "left")
                  .select("group_key",
                          F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                          F.col("_q")[0].cast("int").alias("p25"),
                          F.col("_q")[1].cast("int").alias("p50"),
                          F.col("_q")[2].cast("int").alias("p75")))


def profile_share_change(before: DataFrame, after: DataFrame, profile: DataFrame) -> DataFrame:
    """How each key's mix of sex, education and age band moved between two member sets.

    Both sides use ``profile_share``; a value missing on one side has share 0
    there.  ``change = share_after - share_before``.
    """
    b = profile_share(before, profile).select("group_key", "attribute", "value",
                                              F.col("share").alias("share_before"))
    a = profile_share(after, profile).select("group_key", "attribute", "value",
                                             F.col("share").alias("share_after"))
    keys = ["group_key", "attribute", "value"]
    b, a = b.alias("b"), a.alias("a")
    joined = b.join(a, [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in keys], "full") \
        .select(*[F.coalesce(F.col(f"b.{k}"), F.col(f"a.{k}")).alias(k) for k in keys],
                F.coalesce(F.col("b.share_before"), F.lit(0.0)).alias("share_before"),
                F.coalesce(F.col("a.share_after"), F.lit(0.0)).alias("share_after"))
    return joined.withColumn("change", F.col("share_after") - F.col("share_before"))
