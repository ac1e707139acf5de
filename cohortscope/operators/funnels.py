"""Ordered actions of phones: who gets how far in a funnel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.columns import microseconds
from cohortscope.operators.phones import with_phone


def funnel(log: DataFrame, actions: Sequence[str], limit_days: float = 7) -> DataFrame:
    """Phones that do the ``actions`` in order, each later than the one before by ``limit_days`` at most.

    A row reaches a step if it has the step's action and the latest earlier row that reached the step before is
    close enough; no other choice of rows can do better.  Time is cut into stretches as long as a whole
    funnel may take, and every row also stands in the stretch after its own.  So every funnel lies within
    one stretch, and the log of a very busy phone is spread over as many tasks as it has stretches.
    """
    limit = int(limit_days * 86_400_000_000)
    rows = (with_phone(log).where(F.col("norm_phone").isNotNull() & F.col("log_time").isNotNull() & F.col("action").isin(list(actions)))
            .select("norm_phone", "action", microseconds("log_time").alias("_at")))
    stretch = F.floor(F.col("_at") / max(limit * (len(actions) - 1), 1))
    rows = rows.withColumn("_stretch", F.explode(F.array(stretch, stretch + 1)))
    earlier = Window.partitionBy("norm_phone", "_stretch").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_reached1", F.col("action") == actions[0])
    for step, action in enumerate(actions[1:], 2):
        last = F.max(F.when(F.col(f"_reached{step - 1}"), F.col("_at"))).over(earlier)
        rows = rows.withColumn(f"_reached{step}", F.coalesce((F.col("action") == action) & (F.col("_at") - last <= limit), F.lit(False)))
    steps = range(1, len(actions) + 1)
    farthest = F.array_max(F.array(*[F.when(F.col(f"_reached{s}"), s).otherwise(0) for s in steps]))
    far = rows.groupBy("norm_phone").agg(F.max(farthest).alias("_far"))
    counts = far.agg(F.array(*[F.struct(F.lit(s).alias("step"), F.lit(a).alias("action"), F.count_if(F.col("_far") >= s).alias("phones"))
                               for s, a in zip(steps, actions, strict=True)]).alias("_steps"))
    before = F.try_element_at("_steps", F.col("step") - 1)["phones"]
    return (counts.select("_steps", F.inline("_steps"))
            .select("step", "action", "phones", F.when((F.col("step") > 1) & (before > 0), F.col("phones") / before).alias("rate")))
