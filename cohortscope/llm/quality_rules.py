"""Quality rules: hashed n-gram log-likelihood ratio against trusted documents.

Two multinomials over hashed n-grams are counted: one over all documents, one
over all trusted ones.  A document's score is the mean log ratio
(trusted over raw) of its n-grams, so it does not depend on length, and one
fixed threshold decides every document.

The n-grams are made of token shapes, not of the tokens: a word counts by its
length, case, digits and whether it repeats the word before it; a run of marks
counts as itself.  So the score judges form and favours no language, topic or
often copied text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm import flat
from cohortscope.llm.statistics import RULE_COUNTS, capitals, counts

BUCKETS = 1 << 16
THRESHOLD = -1.0
SMOOTHING = 1e-6

_KIND = np.full(256, 2, np.uint8)
_KIND[flat.SPACE] = 0
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _KIND[_first:_last + 1] = 1


def shape_ngrams(chunk: flat.Chunk, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all single token shapes and pairs of neighbours, and the text of each."""
    data = chunk.data
    kinds = _KIND[data]
    starts, ends = flat.spans(kinds, chunk.offsets)
    owners = flat.owner(chunk, starts)
    shape = flat.hashes(data, starts, ends)
    word = np.flatnonzero(kinds[starts] == 1)
    again = np.zeros(len(word), np.uint64)
    again[1:] = (shape[word[1:]] == shape[word[:-1]]) & (owners[word[1:]] == owners[word[:-1]])
    length = ends[word] - starts[word]
    high = flat.between(capitals(data), starts[word], ends[word])
    digit = flat.between((data >= 0x30) & (data <= 0x39), starts[word], ends[word]) > 0
    case = np.minimum(high, 2) + (high >= np.maximum(2, length // 2))
    code = (np.minimum(length, 24) // 3 * 8 + case * 2 + digit).astype(np.uint64)
    shape[word] = flat.mix(code * np.uint64(2) + again + np.uint64(1))
    pair, pairs = flat.windows(shape, owners, 2)
    wanted = np.uint64(buckets - 1)
    return np.concatenate([shape & wanted, pairs & wanted]).astype(np.int64), np.concatenate([owners, owners[pair]])


@dataclass
class RuleModel:
    """Log ratio of each bucket; ``weights`` has ``buckets`` values, whatever the corpus size."""

    weights: np.ndarray
    threshold: float = THRESHOLD

    def scores(self, chunk: flat.Chunk) -> np.ndarray:
        found, owners = shape_ngrams(chunk, len(self.weights))
        total = np.bincount(owners, self.weights[found], minlength=chunk.rows)
        return total / np.maximum(np.bincount(owners, minlength=chunk.rows), 1)

    def verdicts(self, chunk: flat.Chunk) -> dict[str, np.ndarray]:
        c = counts(chunk)
        out = {name: c[name] for name in RULE_COUNTS}
        out["base_failed"] = (c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])
        out["score"] = self.scores(chunk)
        out["kept"] = ~out["base_failed"] & (out["score"] >= self.threshold)
        return out


def ngram_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the texts of ``docs``."""
    schema = pa.schema([("bucket", pa.int32()), ("found", pa.int64())])

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in stream:
            for chunk in flat.chunks(batch.column(0)):
                total += np.bincount(shape_ngrams(chunk, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], schema=schema)

    found = docs.select("text").mapInArrow(count, "bucket int, found long").groupBy("bucket").agg(F.sum("found").alias("found")).toPandas()
    total = np.zeros(buckets)
    total[found["bucket"]] = found["found"]
    return total


def fit_rules(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, threshold: float = THRESHOLD) -> RuleModel:
    """Count both multinomials over ``docs`` (doc_id, text).

    ``trusted`` lists ids of good documents in its column doc_id; all of them
    count.  Texts and ids meet in a shuffle by doc_id whatever their number, so
    the work grows in proportion to the texts and no task holds all ids.
    ``buckets`` is a power of two.  Without trusted documents every ratio is 0
    and only the base rules decide.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").hint("shuffle_hash")
    good = ngram_counts(docs.select("doc_id", "text").where("doc_id is not null").join(ids, "doc_id", "left_semi"), buckets)
    if not good.sum():
        return RuleModel(np.zeros(buckets), threshold)
    raw = ngram_counts(docs, buckets)
    return RuleModel(np.log(good / good.sum() + SMOOTHING) - np.log(raw / raw.sum() + SMOOTHING), threshold)


def judge(docs: DataFrame, model: RuleModel) -> DataFrame:
    """One row per document: its counts, score and verdict.  A null text counts as empty and fails the base rules."""
    names = [*RULE_COUNTS, "base_failed", "kept", "score"]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(1)):
                out = model.verdicts(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, chunk.rows), *(pa.array(out[n]) for n in names)], ["doc_id", *names])
                row += chunk.rows

    kinds = ", ".join(f"{n} long" for n in RULE_COUNTS)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, {kinds}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, model: RuleModel) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns."""
    return filtered(docs, lambda chunk: model.verdicts(chunk)["kept"])


def filtered(docs: DataFrame, keeps) -> DataFrame:
    """The rows whose text passes ``keeps(chunk) -> booleans``; no row is moved between tasks."""
    at = docs.columns.index("text")

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            marks = [keeps(chunk) for chunk in flat.chunks(batch.column(at))]
            if marks:
                yield batch.filter(pa.array(np.concatenate(marks)))

    return docs.mapInArrow(run, docs.schema)
