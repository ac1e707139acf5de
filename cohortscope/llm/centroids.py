"""Centroid clustering of whole-number vectors with a Walsh-Hadamard search.

Vectors and centroids go through an exact Walsh-Hadamard transform, which keeps
squared distances up to a constant factor and puts the coarse differences first.  The nearest
centroid is found by adding up squared coefficient differences from coarse to
fine: a centroid whose sum already exceeds the full distance of a likely one is strictly
worse and drops out; those left are finished over all coefficients.

Every round is one pass over the vectors.  Tasks return one sum per cluster and component, so
what reaches the driver does not grow with the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.tables import keep

ROWS = 4096
# Whole numbers below this bound leave all sums of this module within 64 bits.
SMALL = 1 << 24
LIMB = 40
LARGEST = (1 << 63) - 1


def walsh(values: np.ndarray) -> np.ndarray:
    """Exact transform of each row, whose length is a power of two; coefficients from coarse to fine.

    Coarse means few sign changes in the pattern of +1 and -1 that makes the coefficient.
    """
    size = values.shape[1]
    out, half = values, size // 2
    while half:
        parts = out.reshape(len(values), -1, 2, half)
        out = np.concatenate([parts[:, :, 0] + parts[:, :, 1], parts[:, :, 0] - parts[:, :, 1]], axis=2).reshape(len(values), size)
        half //= 2
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    return out[:, np.argsort((np.diff(signs) != 0).sum(1), kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and ``size`` times its squared distance, from transformed rows; ties go to the smaller number."""
    size = vectors.shape[1]
    sums = (vectors[:, None, 0] - centroids[None, :, 0]) ** 2
    bound = ((vectors - centroids[sums.argmin(1)]) ** 2).sum(1)
    row, number = np.nonzero(sums <= bound[:, None])
    total, start = sums[row, number], 1
    while start < size:
        end = min(4 * start, size)
        total = total + ((vectors[row, start:end] - centroids[number, start:end]) ** 2).sum(1)
        left = total <= bound[row]
        row, number, total, start = row[left], number[left], total[left], end
    finished = np.full(sums.shape, bound.max() + 1, sums.dtype)
    finished[row, number] = total
    number = finished.argmin(1)
    return number, finished[np.arange(len(number)), number]


def grid(vectors: pa.Array, scale: float, size: int) -> Iterator[np.ndarray]:
    """``floor(scale * x)`` of all vectors in order, as 64-bit numbers, or as Python's own where some are large."""
    flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = np.floor(scale * flat).reshape(-1, size)
    for start in range(0, len(values), ROWS):
        part = values[start:start + ROWS]
        yield part.astype(np.int64) if np.abs(part).max() < SMALL else np.array([[int(x) for x in row] for row in part], object)


def search(values: np.ndarray, centroids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Cluster and exact squared distance of each row."""
    small = values.dtype != object and max(abs(x) for c in centroids for x in c) < SMALL
    kind = np.int64 if small else object
    number, total = nearest(walsh(values.astype(kind)), walsh(np.array(centroids, kind)))
    return number, total // values.shape[1]


def assigned(vectors: DataFrame, centroids: list[list[int]], scale: float) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""
    size = len(centroids[0])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            start = 0
            for values in grid(batch.column(1), scale, size):
                number, distance = search(values, centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(values)), pa.array(number, pa.int32()),
                     pa.array(np.minimum(distance, LARGEST).astype(np.int64))], ["vec_id", "cluster", "distance"])
                start += len(values)

    return vectors.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: list[list[int]], scale: float) -> list[list[int]]:
    """The next centroids: the rounded-down mean of each cluster's vectors; a centroid without vectors stays.

    Sums travel in limbs of 40 bits, so they are exact whatever the size of the numbers.
    """
    size = len(centroids[0])

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [[0] * (size + 1) for _ in centroids]  # the last one counts vectors
        for batch in stream:
            for values in grid(batch.column(1), scale, size):
                number, _ = search(values, centroids)
                for c in np.unique(number):
                    members = values[number == c]
                    sums[c] = [a + int(b) for a, b in zip(sums[c], [*members.sum(0), len(members)], strict=True)]
        rows = []
        for c, row in enumerate(sums):
            for place, value in enumerate(row):
                sign, value, limb = (-1 if value < 0 else 1), abs(value), 0
                while value:
                    rows.append((c, place, limb, sign * (value & (1 << LIMB) - 1)))
                    value, limb = value >> LIMB, limb + 1
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
                                         ["cluster", "place", "limb", "value"])

    total = [[0] * (size + 1) for _ in centroids]
    parts = vectors.mapInArrow(run, "cluster int, place int, limb int, value long")
    for cluster, place, limb, value in parts.groupBy("cluster", "place", "limb").agg(F.sum("value")).toArrow().to_pandas().itertuples(index=False):
        total[cluster][place] += int(value) << LIMB * int(limb)
    return [[x // count for x in sums] if count else old for old, (*sums, count) in zip(centroids, total, strict=True)]


def cluster(vectors: DataFrame, count: int = 8, rounds: int = 10, size: int = 64, scale: float = 1024.0, seed: int = 3) -> DataFrame:
    """Cluster the vectors of ``vectors`` (vec_id, embedding), turned into whole numbers ``floor(scale * x)``.

    The first centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``.  Each round assigns every vector to
    the nearest centroid and moves the centroids; then the vectors are assigned once more.
    ``size``, the length of a vector, is a power of two.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distance summed over the cluster and over
    all) and centroid_sha256 (of the final centroid's numbers joined by commas).  Vectors of another length, null, or with a null or
    non-finite component, scaled or not, are left out.  Repeated vectors count as often as they occur; a vector without id never
    starts a cluster.  Sums beyond 64 bits are given as the largest 64-bit number.
    """
    usable = lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf"))
    vectors = (vectors.select(F.col("vec_id").cast("long"), "embedding")
               .where((F.size("embedding") == size) & F.forall("embedding", usable)))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(drawn, "embedding").limit(count).select("embedding").toArrow().column(0)
    centroids = [[int(x) for x in row] for chunk in first.chunks if len(chunk) for part in grid(chunk, scale, size) for row in part]
    if not centroids:
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = moved(vectors, centroids, scale)
    found = keep(assigned(vectors, centroids, scale), "clusters")
    inertia = {c: int(s) for c, s in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    described = [(c, min(s, LARGEST), min(sum(inertia.values()), LARGEST), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                 for c, s in inertia.items()]
    described = vectors.sparkSession.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.join(F.broadcast(described), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
