"""Token counts of whole texts without their token ids.

1. Every text is split into pre-tokens.  The pieces of each distinct pre-token are
   counted once, however often and wherever it occurs.
2. A text's count is the sum over its pre-tokens of frequency times pieces.  The most
   frequent pre-tokens, a fixed number, travel to the texts.  All others are
   joined by a shuffle; none of them can be hot, as it is rarer than each of the frequent ones.

For byte-level BPE in the JSON format of the tokenizers library, whose pre-tokens
are encoded independently of each other.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortscope.llm.tables import keep

FREQUENT = 200_000
HELD = 500_000
ROWS = 256

# How byte-level tokenizers split a text, written with the white space of Unicode.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
           .replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class Splitter:
    """Splits texts into pre-tokens as the tokenizers library does.

    The regex module is several times faster, but may know letters of another
    Unicode version.  Each character is tried in both when it first occurs; texts with one that differs
    go to the library.
    """

    def __init__(self, spec: str):
        self.library = Tokenizer.from_str(spec).pre_tokenizer
        special = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.pattern = regex.compile(PATTERN)
        self.same = set(map(chr, range(128)))
        self.different: set[str] = set()

    def by_library(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self.library.pre_tokenize_str(text)]

    def agreed(self, text: str) -> bool:
        """Whether the regex module sees every character of the text as the library does."""
        for new in set(text).difference(self.same, self.different):
            probes = [kind + new for kind in "a1!"]
            equal = all(self.pattern.findall(p) == self.by_library(p) for p in probes)
            (self.same if equal else self.different).add(new)
        return self.different.isdisjoint(text)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text in order; the strings of special tokens stay whole."""
        if self.marks and self.marks.search(text):
            return [w for i, part in enumerate(self.marks.split(text)) for w in ([part] if i % 2 else self.split(part))]
        return self.pattern.findall(text) if text.isascii() or self.agreed(text) else self.by_library(text)


def texts_of(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, a few hundred at a time, with the row of the first one; null counts as empty."""
    for start in range(0, batch.num_rows, ROWS):
        yield start, [text or "" for text in batch.column(column).slice(start, ROWS).to_pylist()]


def pre_tokens(docs: DataFrame, spec: str) -> DataFrame:
    """All distinct pre-tokens of the texts: pre_token, found (how often) and pieces (its number of tokens)."""
    names = ["pre_token", "found"]

    def split(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, found = Splitter(spec), Counter()
        for batch in stream:
            for _, texts in texts_of(batch, 0):
                for text in texts:
                    found.update(splitter.split(text))
                if len(found) > HELD:
                    yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names)
                    found.clear()
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names)

    def count(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = Tokenizer.from_str(spec)
        library.no_truncation()
        library.no_padding()
        for batch in stream:
            pieces = [len(library.encode(p, add_special_tokens=False).ids) for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())], [*names, "pieces"])

    found = docs.select("text").mapInArrow(split, "pre_token string, found long").groupBy("pre_token").agg(F.sum("found").alias("found"))
    return found.mapInArrow(count, "pre_token string, found long, pieces long")


def count_tokens(docs: DataFrame, spec: str, frequent: int = FREQUENT) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (of the text in UTF-8) and n_tokens.

    ``spec`` is the content of the tokenizer file.  Strings of special tokens inside a text
    count as one token each; none are added.  A null text counts as empty: 0 bytes, 0 tokens.  Repeated and
    null ids keep their rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    known = keep(pre_tokens(docs, spec), "pre-tokens")
    top = known.orderBy(F.desc("found"), "pre_token").limit(frequent).select("pre_token", "pieces").toArrow()
    pieces = dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist(), strict=True))
    rest_type = pa.list_(pa.struct([("pre_token", pa.string()), ("times", pa.int64())]))

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(spec)
        for batch in stream:
            for start, texts in texts_of(batch, 2):
                sums, rests = [], []
                for text in texts:
                    times = Counter(splitter.split(text))
                    sums.append(sum([pieces.get(p, 0) * n for p, n in times.items()]))
                    rests.append([item for item in times.items() if item[0] not in pieces])
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(start, ROWS) for c in batch.columns[:2]), pa.array(sums, pa.int64()), pa.array(rests, rest_type)],
                    ["doc_id", "n_bytes", "counted", "rest"])

    # The row number is written down, so both uses of the table below see the same one.
    counted = keep(docs.mapInArrow(run, "doc_id long, n_bytes long, counted long, rest array<struct<pre_token string, times long>>")
                   .withColumn("row", F.monotonically_increasing_id()), "token-counts")
    rest = (counted.select("row", F.inline("rest")).join(known.select("pre_token", "pieces"), "pre_token")
            .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others")))
    return counted.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("counted") + F.coalesce("others", F.lit(0))).alias("n_tokens"))
