"""Audience models: coverage on the real tables, held-out accuracy on made-up users."""

import pytest
from pyspark.sql import functions as F

from cohortscope.operators import audience as A
from cohortscope.operators.profiles import clean_profile
from cohortscope.plans import audience
from cohortscope.sources.tables import read_table
from sessions import tables_dir

PROFILE = "user_id long, phone string, sex string, age int, education string, updated_at timestamp_ntz"
MEMBERS = "user_id long, group_id long, group_key string, dt string, loaded_at timestamp_ntz"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segments_cover_every_profiled_user_once(spark, scale):
    d = tables_dir(scale)
    seg = audience.user_segments_kmeans(spark, d, k=5)
    users = clean_profile(read_table(spark, d, "user_profile")).count()
    assert seg.count() == users == seg.select("user_id").distinct().count()
    assert seg.where((F.col("segment") < 0) | (F.col("segment") >= 5)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_missing_sex_fill_covers_exactly_unreadable_rows(spark, scale):
    d = tables_dir(scale)
    pred = audience.missing_sex_fill(spark, d)
    missing = clean_profile(read_table(spark, d, "user_profile")).where(F.col("sex").isNull()).select("user_id")
    assert pred.select("user_id").exceptAll(missing).count() == 0
    assert missing.exceptAll(pred.select("user_id")).count() == 0
    assert pred.where(~F.col("sex").isin("M", "F")).count() == 0


def _made_up_users(spark, n=400):
    # Made-up users: women study 'master' and sit in group 2, men 'primary' and group 1.
    profiles, members = [], []
    for u in range(n):
        female = u % 2 == 0
        sex = ("F" if female else "M") if u % 10 != 9 else None
        profiles.append((u, "13800000000", sex, 20 + u % 40, "master" if female else "primary", None))
        members.append((u, 2 if female else 1, "k2" if female else "k1", "20260317", None))
    return spark.createDataFrame(profiles, PROFILE), spark.createDataFrame(members, MEMBERS)


def test_sex_prediction_held_out_accuracy(spark):
    profile, membership = _made_up_users(spark)
    feats = A.user_features(membership, profile, "20260317")
    train, test = feats.where(F.col("user_id") % 4 != 0), feats.where(F.col("user_id") % 4 == 0)
    _, model = A.fill_sex(train)
    scored = model.transform(test.where(F.col("sex").isNotNull()))
    acc = scored.where((F.col("prediction") == 1.0) == (F.col("sex") == "F")).count() / scored.count()
    assert acc >= 0.95


def test_lookalike_ranks_resembling_users_first(spark):
    profile, membership = _made_up_users(spark)
    # Seed: half of the women (made up); the other women should outrank the men.
    seed = membership.where((F.col("group_id") == 2) & (F.col("user_id") % 4 == 0)).select("user_id")
    feats = A.user_features(membership, profile, "20260317")
    scores = {r["user_id"]: r["score"] for r in A.lookalike(feats, seed).collect()}
    assert not set(scores) & {r["user_id"] for r in seed.collect()}
    women = [s for u, s in scores.items() if u % 2 == 0]
    men = [s for u, s in scores.items() if u % 2 == 1]
    assert min(women) > max(men)
