"""How many users open a push in the hours after a moment, as a step function of that moment.

The steps are built once from the log for each set of users.  Every campaign reads them at its own start, so
neither users nor opened pushes are paired with campaigns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.functions.columns import microseconds
from cohortscope.operators.phones import with_phone

DAY = 86_400_000_000


def opened_after(log: DataFrame, span: int) -> DataFrame:
    """Stretches of moments after which a phone opens a push within ``span`` microseconds: norm_phone, after (exclusive) and until.

    Stretches of one phone do not overlap.  The log of a phone is put in order day by day; what a day needs from
    earlier ones is only their last opened push.
    """
    opens = (with_phone(log).where("action = 'push_open' and norm_phone is not null and log_time is not null")
             .select("norm_phone", microseconds("log_time").alias("until")).distinct().withColumn("_day", F.floor(F.col("until") / DAY)))
    days = opens.groupBy("norm_phone", "_day").agg(F.max("until").alias("_last"))
    days = days.withColumn("_last", F.lag("_last").over(Window.partitionBy("norm_phone").orderBy("_day")))
    before = F.coalesce(F.lag("until").over(Window.partitionBy("norm_phone", "_day").orderBy("until")), F.col("_last"))
    return opens.join(days, ["norm_phone", "_day"]).select("norm_phone", F.greatest(F.col("until") - span, before).alias("after"), "until")


def opener_steps(log: DataFrame, members: DataFrame, cell: list[str], span: int) -> DataFrame:
    """Changes in the number of openers among ``members`` (dt, norm_phone and the columns of ``cell``), which hold a user once per cell.

    Only moments of the day ``dt`` have steps; what happened before that day is one step at its beginning.
    """
    dates = F.sequence(F.floor((F.col("after") + 1) / DAY), F.floor(F.col("until") / DAY))
    stretches = opened_after(log, span).withColumn("_date", F.explode(dates)).withColumn(
        "dt", F.date_format(F.date_from_unix_date(F.col("_date").cast("int")), "yyyyMMdd"))
    begin = F.col("_date") * DAY
    ends = F.array(F.struct(F.greatest("after", begin - 1).alias("at"), F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))
    return (stretches.join(members, ["dt", "norm_phone"]).select(*cell, "_date", F.inline(ends)).where(F.col("at") < begin + DAY)
            .groupBy(*cell, "at").agg(F.sum("change").alias("change")))


def openers_then(campaigns: DataFrame, steps: DataFrame, cell: list[str]) -> DataFrame:
    """``campaigns`` (activity_id, at and the columns of ``cell``) with the number of ``openers`` after their start."""
    until_then = Window.partitionBy(*cell).orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    rows = campaigns.withColumn("change", F.lit(0).cast("bigint")).withColumn("_asked", F.lit(True))
    return (rows.unionByName(steps, allowMissingColumns=True)
            .withColumn("openers", F.coalesce(F.sum("change").over(until_then), F.lit(0))).where("_asked").drop("_asked", "change"))
