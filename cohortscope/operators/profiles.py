"""Operators on the user profile table: current version, cleaning, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.functions.columns import (
    canonical_education,
    folded,
    normalize_phone,
    sex_class,
    MALE_SPELLINGS,
    FEMALE_SPELLINGS,
)

PROFILE_COLUMNS = ["user_id", "phone", "sex", "age", "education", "updated_at"]


def latest_by(df: DataFrame, key: str | list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULLs lowest), then by the rest.

    Implemented as ``max(struct(order..., rest...))`` per key: a single
    aggregation with map-side partial aggregation, so a key with many versions
    never has to be sorted or gathered whole.  Struct comparison puts NULL
    fields lowest, which is the tie rule the jobs need.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_best")
    return (df.groupBy(*keys).agg(F.max(packed).alias("_best"))
              .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in columns if c not in keys]))


def current_profile(profile: DataFrame) -> DataFrame:
    """Each user's newest profile row: greatest ``updated_at``, ties to the
    greatest ``(sex, age, education, phone)`` with NULLs lowest."""
    return latest_by(profile, "user_id", ["updated_at", "sex", "age", "education", "phone"],
                     PROFILE_COLUMNS).select(*PROFILE_COLUMNS)


def clean_profile(profile: DataFrame) -> DataFrame:
    """Current profile in canonical form: sex M/F, education lower-case English,
    plausible age (1..120), 11-digit phone; anything unreadable becomes NULL."""
    cur = current_profile(profile)
    return cur.select(
        "user_id",
        sex_class("sex").alias("sex"),
        F.when((F.col("age") >= 1) & (F.col("age") <= 120), F.col("age")).alias("age"),
        canonical_education("education").alias("education"),
        normalize_phone("phone").alias("phone"),
        "updated_at",
    )


def profile_problems(profile: DataFrame) -> DataFrame:
    """Every profile row with the ascending array ``reasons`` of the rules it breaks."""
    s = folded("sex")
    checks = [
        ("age_null", F.col("age").isNull()),
        ("age_range", (F.col("age") < 1) | (F.col("age") > 120)),
        ("education_null", F.col("education").isNull()),
        ("phone_invalid", F.col("phone").isNotNull() & normalize_phone("phone").isNull()),
        ("phone_null", F.col("phone").isNull()),
        ("sex_null", F.col("sex").isNull()),
        ("sex_unknown", F.col("sex").isNotNull() & ~s.isin(MALE_SPELLINGS + FEMALE_SPELLINGS)),
    ]
    reasons = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
    return profile.withColumn("reasons", F.array_sort(reasons))
