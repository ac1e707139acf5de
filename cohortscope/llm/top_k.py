"""Exact top-k search by inner product, in tiles.

Queries come in blocks of bounded size.  For each block every task multiplies
the block with tiles of its own vectors, selects the best of each tile and merges them
into one short list per query; a last merge joins the tasks' lists.  The more queries
a block has, the fewer vectors make a tile, so the scores of a tile have a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.llm.tables import keep

QUERY_BLOCK = 8192
TILE_SCORES = 1 << 22
SMALL = float(1 << 20)


def grid(ids: pa.Array, vectors: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids, in ascending order, and ``floor(scale * x)`` of the usable vectors, one matrix per vector length.

    Rows that repeat both count once.  A vector that is null, or holds a null or a non-finite component, is left out.
    """
    if isinstance(vectors, pa.ChunkedArray):
        vectors, ids = vectors.combine_chunks(), ids.combine_chunks()
    sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    id_values = ids.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes >= 0]):
        rows = np.flatnonzero(sizes == size)
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
        values = np.floor(scale * flat.to_numpy(zero_copy_only=False)).reshape(len(rows), size)
        usable = np.isfinite(values).all(1)
        rows, values = rows[usable], values[usable]
        order = np.lexsort((*values.T[::-1], id_values[rows])) if len(np.unique(id_values[rows])) < len(rows) else np.argsort(id_values[rows])
        found, values = id_values[rows][order], values[order]
        new = np.ones(len(rows), bool)
        new[1:] = (found[1:] != found[:-1]) | (values[1:] != values[:-1]).any(1)
        yield found[new], values[new]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows.

    Floats are exact below 2^53, which small components guarantee for any usual
    length; rows with larger ones are multiplied as Python integers.
    """
    out = (a @ b.T).astype(np.int64) if a.shape[1] else np.zeros((len(a), len(b)), np.int64)
    big_a, big_b = (np.flatnonzero((np.abs(x) >= SMALL).any(1)) for x in (a, b))
    exact = lambda x: np.array([[int(v) for v in row] for row in x], object).reshape(len(x), a.shape[1])
    limits = np.iinfo(np.int64)
    if len(big_a):
        out[big_a] = np.clip(exact(a[big_a]) @ exact(b).T, limits.min, limits.max).astype(np.int64)
    if len(big_b):
        out[:, big_b] = np.clip(exact(a) @ exact(b[big_b]).T, limits.min, limits.max).astype(np.int64)
    return out


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` highest allowed scores of each row; ties go to the earlier column."""
    lowest = np.iinfo(np.int64).min
    scores = np.where(allowed, scores, lowest)
    if scores.shape[1] > k:
        bound = np.partition(scores, -k, axis=1)[:, -k, None]
        above = scores > bound
        equal = scores == bound
        equal &= np.cumsum(equal, axis=1) <= k - above.sum(1, keepdims=True)
        allowed = allowed & (above | equal)
    return np.nonzero(allowed)


def search_block(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int, scale: float) -> DataFrame:
    """Each task's best ``k`` vectors for every query of one block."""
    order = np.argsort(query_ids)
    query_ids, queries = query_ids[order], queries[order]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3  # query row, vector id, score
        tile_rows = max(TILE_SCORES // max(len(queries), 1), 1)
        for batch in stream:
            for ids, values in grid(batch.column(0), batch.column(1), scale):
                if values.shape[1] != queries.shape[1]:
                    continue
                for start in range(0, len(ids), tile_rows):
                    tile = ids[start:start + tile_rows]
                    allowed = query_ids[:, None] != tile[None, :]
                    scores = products(queries, values[start:start + tile_rows])
                    row, column = best(scores, allowed, k)
                    row, found, score = (np.concatenate(p) for p in zip(held, (row, tile[column], scores[row, column]), strict=True))
                    order = np.lexsort((found, -score, row))
                    merged = np.stack([row, found, score])[:, order]
                    new = np.ones(len(row), bool)
                    new[1:] = (merged[:, 1:] != merged[:, :-1]).any(0)
                    merged = merged[:, new]
                    held = list(merged[:, np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) < k])
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"])

    return vectors.mapInArrow(run, "query_id long, vec_id long, score long")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: float = 1024.0, block: int = QUERY_BLOCK) -> DataFrame:
    """For each query its ``k`` best vectors other than itself: query_id, rank (from 1), vec_id, score.

    Both inputs have vec_id and embedding, which is turned into whole numbers
    ``floor(scale * x)``.  Ties go to the smaller vec_id.  Only vectors as long
    as the query are compared.  Blocks hold about ``block`` queries, so what is sent
    to the tasks at a time is bounded; each block's lists are written before the next one starts.
    Rows delivered twice count once.  Of different queries with one vec_id, the smallest vector counts; different
    vectors with one vec_id are matches of their own.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
    queries = queries.select(F.col("vec_id").cast("long"), "embedding").where("vec_id is not null")
    queries = keep(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    blocks = -(-queries.count() // block)
    lists = []
    for number in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow()
        for ids, values in grid(part.column(0), part.column(1), scale):
            lists.append(keep(search_block(vectors, ids, values, k, scale), "top-k"))
    if not lists:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, lists).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
