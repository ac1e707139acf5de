"""Importance resampling of documents towards a target text.

Every feature (a run of one to three words) falls into a hash bucket.  A bucket's gain is
the log ratio of its share in the target and in the corpus; a document weighs the sum of
its gains.  Random noise from the document's id turns the highest scores into a
weighted draw without replacement.

The draw is a parallel sort by regular sampling: every task sorts its scores and gives keys at
regular places of its run, these keys split all scores into ranges, the segments of
a range meet in one task, and the sizes of the ranges before it make its ranks exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.llm import flat
from cohortscope.llm.tables import keep

BUCKETS = 10_000
LONG_WORD = 64
KEYS_PER_RANGE = 64

_LETTER = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _LETTER[_first:_last + 1] = True


def _byte_table() -> np.ndarray:
    """State change of the reflected CRC-32 polynomial for every byte."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (table >> np.uint32(1))
    return table


_STEP = _byte_table()


def _shift_tables(longest: int) -> np.ndarray:
    """For each length, four tables that move a checksum past that many bytes, one for each of its own bytes."""
    tables = np.empty((longest + 1, 4, 256), np.uint32)
    for place in range(4):
        tables[0, place] = np.arange(256, dtype=np.uint32) << np.uint32(8 * place)
    for length in range(1, longest + 1):
        before = tables[length - 1]
        tables[length] = _STEP[before & np.uint32(0xFF)] ^ (before >> np.uint32(8))
    return tables


_SHIFT = _shift_tables(LONG_WORD + 1)


def shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums moved past ``lengths`` bytes: what a following part is combined with."""
    out = np.zeros(len(checksums), np.uint32)
    for place in range(4):
        out ^= _SHIFT[lengths, place, (checksums >> np.uint32(8 * place)) & np.uint32(0xFF)]
    return out


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of every word, all words a byte at a time; long words on their own."""
    out = np.zeros(len(starts), np.uint32)
    lengths = ends - starts
    for i in np.flatnonzero(lengths > LONG_WORD):
        out[i] = zlib.crc32(data[starts[i]:ends[i]])
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] <= LONG_WORD]
    # Longest words first, so the words that still have a byte are the first ones.
    having = np.searchsorted(-lengths[order], -np.arange(1, LONG_WORD + 1), "right")
    state, at = np.full(len(order), 0xFFFFFFFF, np.uint32), starts[order]
    for byte, n in enumerate(having):
        state[:n] = _STEP[(state[:n] ^ data[at[:n] + byte]) & np.uint32(0xFF)] ^ (state[:n] >> np.uint32(8))
    out[order] = ~state
    return out


def features(chunk: flat.Chunk, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of one to three words, the text of each, and the number of words of every text.

    Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased.  A
    run's bucket is the CRC-32 of its words joined by one space, modulo ``buckets``.
    """
    data = chunk.data + np.uint8(32) * ((chunk.data >= 0x41) & (chunk.data <= 0x5A))
    starts, ends = flat.spans(_LETTER[data], chunk.offsets)
    owners = flat.owner(chunk, starts)
    single, lengths = word_checksums(data, starts, ends), ends - starts
    # The checksum of a joined text is that of its first part, moved past the second, combined with that of the second.
    short = np.minimum(lengths, LONG_WORD)
    spaced = shifted(np.full(len(single), zlib.crc32(b" "), np.uint32), short) ^ single
    found, texts, joined = [single], [owners], single
    for size in (2, 3):
        last = np.arange(size - 1, len(single))
        joined = shifted(joined[:-1], short[last] + 1) ^ spaced[last]
        for i in np.flatnonzero(lengths[last] > LONG_WORD):
            words = [data[starts[j]:ends[j]].tobytes() for j in range(i, i + size)]
            joined[i] = zlib.crc32(b" ".join(words))
        inside = owners[last] == owners[last - size + 1]
        found.append(joined[inside])
        texts.append(owners[last][inside])
    return (np.concatenate(found) % np.uint32(buckets)).astype(np.int64), np.concatenate(texts), np.bincount(owners, minlength=chunk.rows)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in the column ``text``."""
    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in stream:
            for chunk in flat.chunks(batch.column(0)):
                total += np.bincount(features(chunk, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["bucket", "found"])

    total = np.zeros(buckets, np.int64)
    for bucket, found in texts.select("text").mapInArrow(run, "bucket int, found long").groupBy("bucket").agg(F.sum("found")).collect():
        total[bucket] = found
    return total


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of target and corpus share of each bucket, one added to every count, rounded down."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight of every document."""
    names = ["doc_id", "n_words", "n_features", "weight"]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(1)):
                found, owners, words = features(chunk, len(gain))
                count = np.bincount(owners, minlength=chunk.rows)
                # Whole numbers far below 2^53 are added exactly.
                weight = np.bincount(owners, gain[found], minlength=chunk.rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, chunk.rows), *map(pa.array, (words, count, weight))], names)
                row += chunk.rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def range_of(scores: np.ndarray, ids: np.ndarray, split_scores: np.ndarray, split_ids: np.ndarray) -> np.ndarray:
    """How many splitters stand before each key, in descending order of score and ascending order of id."""
    order = np.lexsort((np.repeat([1, 0], [len(scores), len(split_scores)]), np.concatenate([ids, split_ids]), -np.concatenate([scores, split_scores])))
    before = np.cumsum(order >= len(scores))
    out = np.empty(len(order), np.int64)
    out[order] = before
    return out[:len(scores)]


def ranked(scored: DataFrame, wanted: int, total: int, ranges: int) -> DataFrame:
    """``scored`` (doc_id, score, ...) with the column rank: 1, 2, 3 ... for the ``wanted`` highest scores, else null.

    Ties go to the smaller doc_id.  Rows with a null score are not ranked.  ``total`` is the number of rows with a score.
    """
    step = max(total // (ranges * KEYS_PER_RANGE), 1)
    order = [F.desc("score"), F.asc("doc_id")]

    def regular(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = -(step // 2)
        for batch in stream:
            yield batch.take(pa.array(np.arange(-row % step, batch.num_rows, step)))
            row += batch.num_rows

    runs = scored.where("score is not null").select("score", "doc_id").sortWithinPartitions(*order)
    keys = runs.mapInArrow(regular, "score long, doc_id long").toPandas().to_numpy(np.int64)
    keys = keys[np.lexsort((keys[:, 1], -keys[:, 0]))]
    split = keys[[len(keys) * i // ranges for i in range(1, ranges)]] if len(keys) else keys
    split_scores, split_ids = split[:, 0].copy(), split[:, 1].copy()
    names = [*scored.columns, "range"]

    def place(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            known = batch.column("score").is_valid().to_numpy(zero_copy_only=False)
            score, doc_id = (batch.column(c).fill_null(0).to_numpy() for c in ("score", "doc_id"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(range_of(score, doc_id, split_scores, split_ids), pa.int32(), mask=~known)], names)

    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scored.schema) + ", range int"
    placed = scored.mapInArrow(place, ddl)
    sizes = np.zeros(ranges, np.int64)
    for number, size in placed.where("range is not null").groupBy("range").count().collect():
        sizes[number] = size
    before = (np.cumsum(sizes) - sizes).tolist()
    # Only ranges that hold a wanted rank are exchanged.
    last = sum(b < wanted for b in before)
    if not last:
        return placed.withColumn("rank", F.lit(None).cast("long")).drop("range")
    in_range = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    offset = F.element_at(F.array(*map(F.lit, before[:last])), F.col("range") + 1)
    upper = placed.where(F.col("range") < last).withColumn("rank", in_range + offset)
    upper = upper.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return upper.unionByName(placed.where(f"range is null or range >= {last}").withColumn("rank", F.lit(None).cast("long"))).drop("range")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` per cent of the documents with at least ``least_words`` words, likelier the more they resemble ``target``.

    ``docs`` has doc_id and text, ``target`` has text.  Returns one row per row of ``docs``: doc_id, n_features, weight,
    score and rank (null if not drawn).  A null text has no words and weighs 0.  A row with a null
    doc_id counts in the statistics, but has no score and is never drawn.  Repeated rows are drawn one by one.
    """
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.ln(-F.ln((draw + 0.5) / 4294967296)))
    scored = keep(weigh(docs, gain).withColumn("score", (F.col("weight") + noise).cast("long")), "weights")
    able = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    total = scored.where(able).count()
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    found = ranked(scored.select("doc_id", "n_features", "weight", F.when(able, F.col("score")).alias("score"), F.col("score").alias("shown")),
                   percent * total // 100, total, ranges)
    return found.select("doc_id", "n_features", "weight", F.col("shown").alias("score"), "rank")
