"""Sharding by sampled splitters: shards of nearly equal bytes, equal texts side by side.

Records are ordered by a hash of their text.  A size-weighted sample of those
keys gives quantile boundaries for many small ranges; an often repeated text
is a range of its own, subdivided by document.  The exact sizes of the
pieces, a few thousand numbers, then decide which shard takes which piece.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.llm.tables import keep

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 8
RECORD_BYTES = 8


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, size (UTF-8 bytes plus a fixed cost per record), text_crc32 and the ordering key; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key"))


def splitters(sized: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Quantile boundaries of a sample that draws a record with a chance in proportion to its size.

    About ``ranges * SAMPLES_PER_RANGE`` keys reach the driver.  The draw
    depends on doc_id alone, so a rerun finds the same boundaries.
    """
    wanted = ranges * SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = sized.where(draw * F.lit(float(max(total, 1))) < F.col("size") * F.lit(wanted)).select("key").toPandas()["key"]
    keys = np.sort(drawn.to_numpy(np.int64))
    return np.unique(keys[np.linspace(0, len(keys), ranges, endpoint=False).astype(int)[1:]]) if len(keys) else keys


def place(weights: dict[tuple[int, int], int], shards: int, whole: float) -> dict[tuple[int, int], int]:
    """The shard of each piece (range, part): heaviest first, each on the lightest shard.

    The parts of a range stay together if they weigh ``whole`` at most.
    """
    ranges = Counter()
    for (at, _), weight in weights.items():
        ranges[at] += weight
    units: dict[tuple, list] = {}
    for piece in weights:
        units.setdefault(piece[:1] if ranges[piece[0]] <= whole else piece, []).append(piece)
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for weight, unit in sorted(((sum(weights[p] for p in pieces), unit) for unit, pieces in units.items()), key=lambda u: (-u[0], u[1])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + weight, shard))
        placed |= dict.fromkeys(units[unit], shard)
    return placed


def spread(weights: dict[tuple[int, int], int], placed: dict[tuple[int, int], int], shards: int) -> int:
    """Difference between the heaviest and the lightest shard."""
    loads = [0] * shards
    for piece, shard in placed.items():
        loads[shard] += weights[piece]
    return max(loads) - min(loads)


def assign(docs: DataFrame, shards: int, ranges_per_shard: int = RANGES_PER_SHARD) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard (from 0) and slot (gapless from 0 within a shard).

    Equal texts share a shard.  Only where that would make the shards uneven, by more than one range, are the
    copies of the heaviest texts dealt out: first of those that weigh more than a shard, then of lighter ones,
    down to a sixteenth of a shard.
    """
    spark = docs.sparkSession
    sized = keep(measured(docs), "shard-sizes")
    total = sized.agg(F.sum("size")).first()[0] or 0
    bounds = splitters(sized, total, shards * ranges_per_shard)

    @F.pandas_udf("int")
    def range_of(key: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, key.to_numpy(), "right").astype(np.int32))

    # A text whose copies weigh more than a sixteenth of a shard is a range of its own, numbered below 0, and is numbered in
    # parts, so that no task holds it whole.  There are fewer than 16 such texts per shard.
    most = max(total / shards / 16, 1)
    heavy = sized.groupBy("key").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > most).orderBy("key").collect()
    heavy = spark.createDataFrame([(row.key, -1 - i, math.ceil(row.bytes / most)) for i, row in enumerate(heavy)], "key long, own int, parts int")
    part = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("part")), F.col("parts")), F.lit(0)).cast("int")
    pieces = (sized.join(F.broadcast(heavy), "key", "left")
              .select("doc_id", "size", "text_crc32", "key", F.coalesce("own", range_of("key")).alias("range"), part.alias("part")))
    found = pieces.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).orderBy("range", "part").collect()
    weights = {(row.range, row.part): row.bytes for row in found}
    for whole in (16 * most, 8 * most, 4 * most, 2 * most, 0):
        placed = place(weights, shards, whole)
        if spread(weights, placed, shards) <= total / shards / ranges_per_shard:
            break
    rows, places = [0] * shards, []
    for row in found:
        shard = placed[row.range, row.part]
        places.append((row.range, row.part, shard, rows[shard]))
        rows[shard] += row.rows
    places = spark.createDataFrame(places, "range int, part int, shard int, first long")
    order = F.row_number().over(Window.partitionBy("range", "part").orderBy("key", "doc_id"))
    return (pieces.withColumn("order", order).join(F.broadcast(places), ["range", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("order") - 1).alias("slot")))
