"""Audience-planning jobs: user segments, lookalike audiences, missing sex prediction, push open scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.operators import audience as A
from cohortscope.operators import push_scores
from cohortscope.operators.cohorts import DEFAULT_DAY, select_cohort
from cohortscope.sources.tables import read_table


def _inputs(spark, tables_dir):
    return read_table(spark, tables_dir, "membership"), read_table(spark, tables_dir, "user_profile")


def user_segments_kmeans(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, k: int = 8) -> DataFrame:
    """K-means segment of every profiled user by age, sex, education and groups of the day."""
    membership, profile = _inputs(spark, tables_dir)
    return A.segments(A.user_features(membership, profile, day), k)


def lookalike_users(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                    seed_keys=("4102",)) -> DataFrame:
    """Users outside the seed groups (chosen by key) scored by resemblance to their members.

    The seed groups themselves are left out of the features, so membership in
    them cannot leak into the score.
    """
    membership, profile = _inputs(spark, tables_dir)
    seed = select_cohort(membership, day, seed_keys).select("user_id")
    feats = A.user_features(membership, profile, day, exclude_keys=seed_keys)
    return A.lookalike(feats, seed).orderBy(F.desc("score"), "user_id")


def missing_sex_fill(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Predicted sex for every user whose current profile has no readable sex."""
    membership, profile = _inputs(spark, tables_dir)
    predictions, _ = A.fill_sex(A.user_features(membership, profile, day))
    return predictions


def push_open_scores(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Chance that each profiled user opens a push sent on ``day``, from what happened before; likeliest first."""
    examples = push_scores.contact_examples(read_table(spark, tables_dir, "campaign_log"), *_inputs(spark, tables_dir),
                                            read_table(spark, tables_dir, "phone_log"), day)
    return push_scores.open_scores(examples, day).orderBy(F.desc("score"), "user_id")
