"""Quality classifier: histogram gradient-boosted trees over document statistics.

Training runs on a bounded sample of labelled documents, with every feature cut
into a few dozen bins so that a split is found from histograms of gradients.
Trees are complete and flattened into arrays: node ``i`` has children ``2i + 1``
and ``2i + 2``, and all rows walk down one level per numpy step.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm import flat
from cohortscope.llm.statistics import features

SAMPLE_ROWS = 20_000
CUTOFF = 0.7


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


@dataclass
class BoostedTrees:
    """``feature`` and ``cut`` have one row per tree and one entry per inner node, ``leaf`` one per leaf."""

    base: float
    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for every row."""
        margin, rows = np.full(len(x), self.base), np.arange(len(x))
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while inner and len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            margin += leaf[node - inner]
        return _chance(margin)


def train(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 48,
          ridge: float = 2.0, least: float = 3.0) -> BoostedTrees:
    """Fit on rows ``x`` with labels ``y`` (0 or 1).  With one class only, or no rows, the prior is the whole model."""
    inner, width = (1 << depth) - 1, x.shape[1]
    prior = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    base = float(np.log(prior / (1 - prior)))
    if len(np.unique(y)) < 2:
        return BoostedTrees(base, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0).astype(np.float32)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], "left") for f in range(width)], axis=1)
    place = binned + np.arange(width) * bins
    margin = np.full(len(x), base)
    grown = []
    for _ in range(trees):
        p = _chance(margin)
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, n = (1 << level) - 1, 1 << level
            at = ((node - first)[:, None] * (width * bins) + place).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), minlength=n * width * bins).reshape(n, width, bins) for v in (slope, bend))
            left_g, left_h = g.cumsum(2)[:, :, :-1], h.cumsum(2)[:, :, :-1]
            all_g, all_h = g.sum(2)[:, :1, None], h.sum(2)[:, :1, None]
            gain = left_g ** 2 / (left_h + ridge) + (all_g - left_g) ** 2 / (all_h - left_h + ridge) - all_g ** 2 / (all_h + ridge)
            gain[(left_h < least) | (all_h - left_h < least)] = 0
            best = gain.reshape(n, -1).argmax(1)
            split = np.take_along_axis(gain.reshape(n, -1), best[:, None], 1)[:, 0] > 1e-6
            feature[first:first + n] = best // (bins - 1)
            cut[first:first + n] = np.where(split, edges[best % (bins - 1), best // (bins - 1)], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
        g, h = (np.bincount(node - inner, v, minlength=inner + 1) for v in (slope, bend))
        leaf = -rate * g / (h + ridge)
        margin += leaf[node - inner]
        grown.append((feature, cut, leaf))
    return BoostedTrees(base, *(np.array(part) for part in zip(*grown, strict=True)))


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, **options) -> BoostedTrees:
    """Learn from ``labels`` (doc_id, label 0 or 1) and the texts of ``docs`` (doc_id, text).

    Above ``sample_rows`` labelled documents, the ones with the smallest id
    hashes are taken; null labels are left out.
    """
    chosen = (labels.select("doc_id", F.col("label").cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_rows))

    def measure(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(0)):
                x = features(chunk)
                values = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([values, batch.column(1).slice(row, chunk.rows)], ["x", "label"])
                row += chunk.rows

    found = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
             .mapInArrow(measure, "x array<float>, label int").toPandas())
    if not len(found):
        return train(np.zeros((0, 1), np.float32), np.zeros(0))
    x, y = np.stack(found["x"].to_list()), found["label"].to_numpy()
    order = np.lexsort([*x.T, y])  # the same model however the rows arrive
    return train(x[order], y[order].astype(float), **options)


def score(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """doc_id and the chance that a text is good; null and empty texts are scored as empty ones."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(1)):
                found = pa.array(model.predict(features(chunk)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, chunk.rows), found], ["doc_id", "score"])
                row += chunk.rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
