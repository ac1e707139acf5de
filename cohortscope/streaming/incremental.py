"""Exactly-once result tables maintained from Structured Streaming micro-batches.

``IncrementalTable`` is the sink behind ``foreachBatch``:

1. The micro-batch is merged with the state of the partitions it touches, which is one folded
   table per partition, not the list of all earlier batches.  Its rows are read again where they are
   needed twice, so no batch has to fit in the executors' memory or is folded more than once.
2. The new state goes to the slot of the partition that does not hold the state it was made
   from, marked with the batch id.  When Spark replays a batch after a failure, the replay starts
   from the state before that batch and replaces its own earlier output, so nothing is
   counted twice.  The source offsets live in the query checkpoint, so a
   restart resumes after the last committed batch and nothing is lost.
3. The result partitions are derived from the new state and replaced in ``<root>/table``.

Late rows need no special handling: whatever their event time, they land in
the state of their partition and its result is renewed.

``CountTable`` is the sink for plain counts, which need no state besides Spark's.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.sinks.tables import write_partitions


def stored_setting(spark: SparkSession, root: str, name: str, value: int) -> int:
    """A number fixed when the table at ``root`` was first written; ``value`` if that is now."""
    path = f"{root.rstrip('/')}/settings/{name}"
    spark.createDataFrame([(value,)], "value int").write.mode("ignore").parquet(path)
    return spark.read.schema("value int").parquet(path).first()[0]


class IncrementalTable:
    def __init__(self, spark: SparkSession, root: str, state_schema: T.StructType,
                 table_schema: T.StructType, part: str, merge_fn: Callable[[DataFrame], DataFrame],
                 result_fn: Callable[[DataFrame], DataFrame] = lambda state: state):
        """``state_schema`` and ``table_schema`` both include the partition column ``part``.

        ``merge_fn`` folds state rows of any number of batches into the rows of one state;
        ``result_fn`` turns a state into its result rows.
        """
        self.spark = spark
        self.root = root.rstrip("/")
        self.state_schema = state_schema
        self.table_schema = table_schema
        self.part = part
        self.merge_fn = merge_fn
        self.result_fn = result_fn

    @property
    def state_path(self) -> str:
        return f"{self.root}/state"

    @property
    def table_path(self) -> str:
        return f"{self.root}/table"

    def _state(self) -> DataFrame:
        added = [T.StructField("batch", T.LongType()), T.StructField("slot", T.IntegerType())]
        return read_or_empty(self.spark, T.StructType(self.state_schema.fields + added), self.state_path)

    def apply(self, rows: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch's rows and refresh the partitions they touch."""
        names = [f.name for f in self.state_schema.fields]
        key = F.col(self.part)
        touched = [r[0] for r in rows.select(self.part).distinct().collect()]
        if not touched:
            return
        wanted = key.isin([v for v in touched if v is not None]) | (key.isNull() if None in touched else F.lit(False))
        earlier = self._state().where(wanted & (F.col("batch") < batch_id))
        last = F.broadcast(earlier.groupBy(key.alias("_part")).agg(F.max(F.struct("batch", "slot")).alias("_last")))
        base = earlier.join(last, key.eqNullSafe(F.col("_part")) & (F.col("slot") == F.col("_last.slot")), "left_semi")
        merged = self.merge_fn(base.select(*names).unionByName(rows.select(*names)))
        slots = merged.join(last, key.eqNullSafe(F.col("_part")), "left").select(
            *names, F.lit(batch_id).cast("long").alias("batch"), F.coalesce(1 - F.col("_last.slot"), F.lit(0)).alias("slot"))
        write_partitions(slots, self.state_path, [self.part, "slot"])
        state = self._state().where(wanted & (F.col("batch") == batch_id)).select(*names)
        write_partitions(self.result_fn(state).select(*[f.name for f in self.table_schema.fields]),
                         self.table_path, [self.part])

    def read(self) -> DataFrame:
        """The current result table (empty before the first non-empty batch)."""
        return read_or_empty(self.spark, self.table_schema, self.table_path)


class CountTable:
    """Running counts that Spark's own streaming state keeps, as a table of changed rows.

    A batch in update mode brings the new count of every key it touched, and only those rows are written.
    Counts never fall, so the greatest one of a key is the current one, and a replayed batch changes nothing.  Every
    ``period`` batches the counts so far are written again together with the batch, and readers start from there.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, value: str, period: int = 100):
        """``schema`` holds the keys and the count, whose column is ``value``."""
        self.spark = spark
        self.path = f"{root.rstrip('/')}/counts"
        self.schema = schema
        self.value = value
        self.period = period

    def _since_last_summary(self, rows: DataFrame) -> tuple[DataFrame, int | None]:
        """Current counts among ``rows``, and the period they start from."""
        last = rows.agg(F.max("period")).first()[0]
        keys = [f.name for f in self.schema.fields if f.name != self.value]
        counts = rows.where(F.col("period") == last).groupBy(*keys).agg(F.max(self.value).alias(self.value))
        return counts.select(*self.schema.names), last

    def _rows(self) -> DataFrame:
        added = [T.StructField("period", T.LongType()), T.StructField("batch", T.LongType())]
        return read_or_empty(self.spark, T.StructType(self.schema.fields + added), self.path)

    def apply(self, changed: DataFrame, batch_id: int) -> None:
        """Write the changed counts of one micro-batch."""
        period = batch_id // self.period
        before, last = self._since_last_summary(self._rows().where(F.col("batch") < batch_id))
        rows = changed.select(*self.schema.names)
        if last is not None and last < period:
            rows = rows.unionByName(before)
        placed = rows.withColumn("period", F.lit(period).cast("long")).withColumn("batch", F.lit(batch_id).cast("long"))
        write_partitions(placed, self.path, ["period", "batch"])

    def read(self) -> DataFrame:
        """The current counts (empty before the first non-empty batch)."""
        return self._since_last_summary(self._rows())[0]


def read_or_empty(spark: SparkSession, schema: T.StructType | str, path: str) -> DataFrame:
    """A Parquet table, or no rows if it is not there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit(None), schema).alias("_row")).select("_row.*")


def run_available(stream: DataFrame, handler, checkpoint: str, trigger_once: bool = True,
                  processing_time: str | None = None, mode: str = "append"):
    """Start ``stream`` into ``handler`` (a foreachBatch function).

    With ``trigger_once`` the query processes everything available, in as many
    micro-batches as the source limits allow, and the call returns when it has
    caught up; otherwise the running query is returned.
    """
    writer = stream.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "1 minute").start()
