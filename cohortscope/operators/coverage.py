"""Choosing few groups that together reach many users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.operators.baskets import baskets
from cohortscope.session import fresh_dir

REACH = "step int, group_id bigint, members bigint, added bigint, reached bigint"


def max_reach(membership: DataFrame, day: str, k: int = 10) -> DataFrame:
    """Up to ``k`` groups, each time the one with most members not reached before; ties go to the smallest id.

    Users in exactly the same groups count as one row with a number, which is far less
    than a row per user.  These rows are written once.  A choice is then one pass over the rows that no chosen group covers, and
    only the chosen group reaches the driver.
    """
    spark = membership.sparkSession
    per_user = baskets(membership, day).groupBy("user_id").agg(F.sort_array(F.collect_set("group_id")).alias("groups"))
    path = fresh_dir(spark, "group_sets")
    per_user.groupBy("groups").agg(F.count(F.lit(1)).alias("users")).write.parquet(path)
    sets = spark.read.schema("groups array<bigint>, users bigint").parquet(path)

    chosen, reached = [], 0
    uncovered = sets
    for step in range(1, k + 1):
        best = (uncovered.select(F.explode("groups").alias("group_id"), "users").groupBy("group_id").agg(F.sum("users").alias("added"))
                .orderBy(F.desc("added"), "group_id").first())
        if best is None:
            break
        reached += best.added
        members = sets.where(F.array_contains("groups", best.group_id)).agg(F.sum("users")).first()[0]
        chosen.append((step, best.group_id, members, best.added, reached))
        uncovered = sets.where(~F.arrays_overlap("groups", F.lit([c[1] for c in chosen])))
    return spark.createDataFrame(chosen, REACH)
