"""Audience models on user features: k-means segments, lookalike scores, sex prediction.

Features per user come from the current, cleaned profile (age, sex,
education) and the user's groups on a day.  Group ids are hashed into a
sparse count vector whose width is a parameter.  Training and scoring are Spark ML pipelines: both are
distributed over the users and no user data reaches the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.cohorts import select_cohort
from cohortscope.operators.profiles import clean_profile
from cohortscope.sinks.tables import cached

# Slots that group ids are hashed into.  The classifiers take sparse vectors, so theirs are many and
# groups hardly ever share one; cluster centres are dense, so the segments get fewer.
CLASSIFIER_SLOTS = 1 << 16
SEGMENT_SLOTS = 1 << 10


def user_features(membership: DataFrame, profile: DataFrame, day: str, exclude_keys=()) -> DataFrame:
    """One row per profiled user: user_id, age, sex, education (canonical, 'unknown' for NULL)
    and ``groups``, the user's distinct group ids of the day as strings (without the groups
    that have a key in ``exclude_keys``, under whatever key a row names them)."""
    cur = clean_profile(profile).select(
        "user_id", F.col("age").cast("double").alias("age"), "sex",
        F.coalesce("sex", F.lit("unknown")).alias("sex_f"),
        F.coalesce("education", F.lit("unknown")).alias("education_f"))
    rows = select_cohort(membership, day, None).where(F.col("group_id").isNotNull())
    if exclude_keys:
        named = rows.where(F.col("group_key").isin(list(exclude_keys))).select("group_id").distinct()
        rows = rows.join(named, "group_id", "left_anti")
    sets = rows.groupBy("user_id").agg(F.collect_set(F.col("group_id").cast("string")).alias("groups"))
    return cur.join(sets, "user_id", "left") \
        .withColumn("groups", F.coalesce("groups", F.array().cast("array<string>")))


def _feature_stages(slots: int, with_sex: bool = True):
    cats = (["sex_f"] if with_sex else []) + ["education_f"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                                handleInvalid="keep"))
    stages.append(Imputer(inputCols=["age"], outputCols=["age_i"], strategy="median"))
    stages.append(HashingTF(inputCol="groups", outputCol="groups_v", numFeatures=slots))
    stages.append(VectorAssembler(inputCols=["age_i"] + [f"{c}_v" for c in cats] + ["groups_v"],
                                  outputCol="raw_features"))
    stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True))
    return stages


def segments(features: DataFrame, k: int = 8, seed: int = 7, slots: int = SEGMENT_SLOTS) -> DataFrame:
    """K-means segment of every user and the distance to its segment centre."""
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    with cached(features) as kept:
        model = Pipeline(stages=[*_feature_stages(slots), kmeans]).fit(kept)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(features)
    spark = features.sparkSession
    centre_rows = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                        "segment int, centre array<double>")
    dist = F.sqrt(F.aggregate(F.zip_with(vector_to_array("features"), "centre", lambda a, b: (a - b) * (a - b)),
                              F.lit(0.0), lambda acc, x: acc + x))
    return out.join(F.broadcast(centre_rows), "segment") \
        .select("user_id", F.col("segment").cast("int").alias("segment"), dist.alias("distance"))


def lookalike(features: DataFrame, seed_users: DataFrame, slots: int = CLASSIFIER_SLOTS) -> DataFrame:
    """Score users outside the seed set by how much they resemble its members.

    A logistic regression separates seed members from everyone else; the
    score of a non-member is its predicted probability of membership.
    """
    labelled = features.join(seed_users.select("user_id").distinct().withColumn("label", F.lit(1.0)),
                             "user_id", "left").fillna({"label": 0.0})
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    with cached(labelled) as kept:
        model = Pipeline(stages=[*_feature_stages(slots), lr]).fit(kept)
    scored = model.transform(labelled.where(F.col("label") == 0.0))
    return scored.select("user_id", vector_to_array("probability")[1].alias("score"))


def fill_sex(features: DataFrame, slots: int = CLASSIFIER_SLOTS) -> tuple[DataFrame, object]:
    """Predict 'M' or 'F' for users whose sex is missing or unreadable.

    Trained on users with a readable sex, from age, education and groups.
    Returns (predictions, fitted pipeline).
    """
    known = features.where(F.col("sex").isNotNull()).withColumn("label", F.when(F.col("sex") == "F", 1.0)
                                                                 .otherwise(0.0))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    with cached(known) as kept:
        model = Pipeline(stages=[*_feature_stages(slots, with_sex=False), lr]).fit(kept)
    unknown = model.transform(features.where(F.col("sex").isNull()))
    p_f = vector_to_array("probability")[1]
    return unknown.select("user_id", F.when(F.col("prediction") == 1.0, "F").otherwise("M").alias("sex"),
                          F.greatest(p_f, 1 - p_f).alias("confidence")), model
