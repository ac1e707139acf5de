"""Text operators: token and word counts, matching lines, line statistics, heavy hitters.

Word use is very skewed, so every count is a ``groupBy`` whose partial
aggregation collapses a common word map-side; nothing gathers the lines of a
word or a file in one place.  Python runs only where the JVM has no
built-in: Unicode NFC normalisation (an Arrow-batched pandas UDF) and the
per-partition heavy-hitter summary of ``frequent_words_approx``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortscope.functions.columns import WORD_PATTERN, space_tokens
from cohortscope.session import checkpoint_root


@F.pandas_udf(T.StringType())
def nfc(values: pd.Series) -> pd.Series:
    """Unicode NFC form of each value (NULL stays NULL)."""
    return values.str.normalize("NFC")


def nfc_text(col):
    """NFC form of a text column.  ASCII text is already in NFC form, so only lines with
    other characters are sent to Python; the others pass as NULL and are kept as they are."""
    needs_python = col.rlike(r"[^\x00-\x7F]")
    return F.coalesce(nfc(F.when(needs_python, col)), col)


def normalized_words(value_col: str = "value"):
    """Words of a line: NFC form, lower-cased, maximal runs of letters, marks and digits."""
    return F.regexp_extract_all(F.lower(nfc_text(F.col(value_col))), F.lit(WORD_PATTERN), 0)


def token_count(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Occurrences of each space-separated token (case, punctuation and form kept)."""
    tokens = lines.select(F.explode(space_tokens(value_col)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def matching_lines(lines: DataFrame, needles, value_col: str = "value") -> DataFrame:
    """For each needle, the number of lines containing it (case-sensitive substring).

    All needles are counted in one aggregation over one scan.
    """
    needles = list(needles)
    agg = lines.agg(*[F.count_if(F.col(value_col).contains(F.lit(n))).alias(f"_n{i}")
                      for i, n in enumerate(needles)])
    return agg.select(F.stack(F.lit(len(needles)),
                              *[x for i, n in enumerate(needles) for x in (F.lit(n), F.col(f"_n{i}"))]
                              ).alias("needle", "lines"))


def word_frequency(lines: DataFrame) -> DataFrame:
    """Occurrences of each normalised word and the number of lines holding it.

    Each line gives one entry per occurrence and one per distinct word, so the only
    shuffle is on the word, after a map-side sum.
    """
    words = lines.select(normalized_words().alias("words"))
    entry = lambda n, line: lambda w: F.struct(w.alias("word"), F.lit(n).alias("n"), F.lit(line).alias("line"))
    entries = F.concat(F.transform("words", entry(1, 0)), F.transform(F.array_distinct("words"), entry(0, 1)))
    return words.select(F.inline(entries)).groupBy("word").agg(F.sum("n").alias("cnt"), F.sum("line").alias("lines"))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised words, ties at the boundary kept."""
    from cohortscope.operators.phones import top_k_with_ties
    counts = lines.select(F.explode(normalized_words()).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k_with_ties(counts, [], "cnt", k).select("word", "cnt", "rank")


def _misra_gries(capacity: int):
    """Per-partition heavy-hitter summary over batches of words (Misra-Gries).

    Keeps at most ``capacity`` counters; each kept count underestimates the
    true partition count by at most n_partition / (capacity + 1).  The
    partition's total number of words is emitted as a row with a NULL word.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            words = batch["word"]
            total += len(words)
            summary = summary.add(words.value_counts(), fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        yield pd.concat([out, pd.DataFrame({"word": [None], "cnt": [total]})], ignore_index=True)
    return summarise


def frequent_words_approx(lines: DataFrame, support: float = 0.001, error: float = 0.0005,
                          capacity: int = 4000) -> DataFrame:
    """Words whose count may reach ``support * N`` in one pass, with estimated counts.

    Each partition keeps a Misra-Gries summary of ``capacity`` counters; the
    summaries are summed per word.  A summed estimate is below the true count
    by at most N / (capacity + 1), never above it.  Listing words with an
    estimate of at least (support - N/(capacity+1)) * N therefore lists every
    word of true count >= support * N, none below (support - 1/(capacity+1)) * N,
    with every estimate within N / (capacity + 1) of the truth.
    ``capacity`` must satisfy 1 / (capacity + 1) <= min(error, support - error).
    """
    eps = 1.0 / (capacity + 1)
    if eps > error or eps > support - error:
        raise ValueError("capacity too small for the requested error bound")
    words = lines.select(F.explode(normalized_words()).alias("word"))
    summaries = words.mapInPandas(_misra_gries(capacity), "word string, cnt long")
    # The merged summary is small next to the text; keeping it in the shared checkpoint folder
    # lets the total be read without a second pass over the text.
    checkpoint_root(lines.sparkSession)
    merged = summaries.groupBy("word").agg(F.sum("cnt").alias("cnt_est")).checkpoint(eager=True)
    total = merged.where(F.col("word").isNull()).agg(F.sum("cnt_est")).first()[0] or 0
    return merged.where(F.col("word").isNotNull() & (F.col("cnt_est") >= (support - eps) * total)) \
        .select("word", "cnt_est")


def line_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, whitespace-separated words, longest line, last line number."""
    pieces = F.filter(F.split(F.col("value"), "[ \t]+"), lambda x: x != "")
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("value").rlike(r"^[ \t]*$"), 1)).alias("blank_lines"),
        F.sum(F.size(pieces)).cast("bigint").alias("words"),
        F.max(F.char_length("value")).cast("int").alias("max_chars"),
        F.max("line_no").cast("int").alias("last_line_no"),
    )


def scale_filter_sum(df: DataFrame, column: str, factor: int = 3, threshold: int = 10) -> DataFrame:
    """Multiply non-NULL values by ``factor`` as 64-bit integers; sum all products, and
    count and sum those strictly above ``threshold``."""
    p = F.col(column).cast("bigint") * F.lit(factor).cast("bigint")
    rows = df.where(F.col(column).isNotNull()).select(p.alias("_p"))
    return rows.agg(
        F.sum("_p").alias("total"),
        F.count_if(F.col("_p") > threshold).alias("kept"),
        F.sum(F.when(F.col("_p") > threshold, F.col("_p"))).alias("kept_sum"),
    )
