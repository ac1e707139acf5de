"""Chance of opening the next push, learned from past campaigns.

Contacts, push opens and other phone activity are reduced to one row per user and
day.  An example is a day on which a campaign reached a user; its features look only at
the days before it, its label at the days from it on.  Users are scored the same
way, as if reached on the chosen day.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.columns import day_of_yyyymmdd
from cohortscope.operators.campaigns import finished
from cohortscope.operators.phones import user_phones, with_phone
from cohortscope.operators.profiles import clean_profile
from cohortscope.operators.targeting import target_members
from cohortscope.sinks.tables import cached

HISTORY = ["opens", "actions", "contacts"]


def contact_examples(log: DataFrame, membership: DataFrame, profile: DataFrame, phone_log: DataFrame, day: str,
                     history_days: int = 28, open_days: int = 3) -> DataFrame:
    """One row per user and day of contact before ``day``, and one per profiled user on ``day``.

    ``past_opens``, ``past_actions`` and ``past_contacts`` sum up the ``history_days`` days before the row's
    day.  ``opened`` tells whether a push was opened within ``open_days`` days from it on; it is NULL where
    those days are not over before ``day``.  Nothing that happened on ``day`` or later is read.
    """
    today = day_of_yyyymmdd(F.lit(day))
    nothing = {name: F.lit(0).cast("long") for name in HISTORY}
    activity = (with_phone(phone_log).where(F.col("norm_phone").isNotNull()).withColumn("date", F.to_date("log_time"))
                .where(F.col("date") < today).groupBy("norm_phone", "date")
                .agg(F.count_if(F.col("action") == "push_open").alias("opens"), F.count(F.lit(1)).alias("actions"))
                .join(user_phones(profile), "norm_phone").select("user_id", "date", "opens", "actions", nothing["contacts"].alias("contacts")))
    campaigns = finished(log).where(F.to_date("execute_start_time") < today)
    per_group = campaigns.groupBy("dt", "group_id").agg(F.count(F.lit(1)).alias("contacts"))
    reached = (target_members(campaigns, membership).join(per_group, ["dt", "group_id"])
               .select("user_id", day_of_yyyymmdd("dt").alias("date"), nothing["opens"].alias("opens"),
                       nothing["actions"].alias("actions"), "contacts"))
    people = clean_profile(profile).select("user_id", "age", "sex", "education")
    asked = people.select("user_id", today.alias("date"), *(zero.alias(name) for name, zero in nothing.items()))
    days = (activity.unionByName(reached).unionByName(asked).groupBy("user_id", "date")
            .agg(*(F.sum(name).alias(name) for name in HISTORY)).withColumn("number", F.unix_date("date")))
    by_day = Window.partitionBy("user_id").orderBy("number")
    before, ahead = by_day.rangeBetween(-history_days, -1), by_day.rangeBetween(0, open_days - 1)
    known = F.date_add("date", open_days) <= today
    rows = days.select("user_id", "date", "contacts", *(F.coalesce(F.sum(n).over(before), F.lit(0)).alias(f"past_{n}") for n in HISTORY),
                       F.when(known, F.sum("opens").over(ahead) > 0).alias("opened"))
    return rows.where((F.col("contacts") > 0) | (F.col("date") == today)).drop("contacts").join(people, "user_id")


def open_scores(examples: DataFrame, day: str) -> DataFrame:
    """user_id and score, the chance from 0 to 1 that the user opens a push sent on ``day``.

    A logistic regression learns from the examples with a known outcome.  If they are all alike, or there are
    none, every user gets the share of opened ones (0 without any).
    """
    rows = examples.select("user_id", "date", F.col("opened").cast("double").alias("label"), F.col("age").cast("double").alias("age"),
                           *(F.coalesce(c, F.lit("unknown")).alias(c) for c in ("sex", "education")),
                           *(F.log1p(f"past_{n}").alias(n) for n in HISTORY))
    wanted = F.col("date") == day_of_yyyymmdd(F.lit(day))
    with cached(rows.where("label is not null")) as known:
        share, kinds = known.agg(F.avg("label"), F.count_distinct("label")).first()
        if kinds < 2:
            return rows.where(wanted).select("user_id", F.lit(share or 0.0).alias("score"))
        texts = ["sex", "education"]
        model = Pipeline(stages=[
            StringIndexer(inputCols=texts, outputCols=[f"{c}_i" for c in texts], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in texts], outputCols=[f"{c}_v" for c in texts], handleInvalid="keep"),
            Imputer(inputCols=["age"], outputCols=["age_i"], strategy="median"),
            VectorAssembler(inputCols=["age_i", *HISTORY, *(f"{c}_v" for c in texts)], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(maxIter=50, regParam=0.001),
        ]).fit(known)
    return model.transform(rows.where(wanted)).select("user_id", vector_to_array("probability")[1].alias("score"))
