"""Ranked search in text lines (BM25)."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortscope.operators.text import normalized_words


def search_lines(lines: DataFrame, searches: Iterable[str], k: int = 10, saturation: float = 1.2, length_share: float = 0.75) -> DataFrame:
    """The ``k`` best lines for each search, ties kept: rare words count more, repeats less and less, long lines less.

    All searches share two passes over the lines: one counts lines, words and lines with each search word, the other
    scores.  No table of all words is built, as few words are looked for.  Every task keeps the best lines of its own
    before they are compared, so a search for a common word moves few lines.
    """
    spark = lines.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = {r.search: r.words for r in asked.select("search", F.array_distinct(normalized_words("search")).alias("words")).collect() if r.words}
    if not asked:
        return spark.createDataFrame([], "search string, path string, line_no int, value string, score double, rank int")
    words = sorted({w for found in asked.values() for w in found})

    has = lambda word: F.aggregate("_words", F.lit(0), lambda n, w: n + (w == word).cast("int"))
    counted = lines.select("path", "line_no", "value", normalized_words().alias("_words")).select(
        "path", "line_no", "value", F.coalesce(F.greatest(F.size("_words"), F.lit(0)), F.lit(0)).alias("_length"),
        F.array(*[F.coalesce(has(w), F.lit(0)) for w in words]).alias("_found"))
    total = counted.agg(F.count(F.lit(1)).alias("lines"), F.sum("_length").alias("words"),
                        *[F.count_if(F.col("_found")[i] > 0).alias(f"_{i}") for i in range(len(words))]).first()

    mean = max(total.words or 0, 1) / max(total.lines, 1)
    relative = saturation * (1 - length_share + length_share * F.col("_length") / mean)

    def part(i: int):
        rarity = math.log(1 + (total.lines - total[f"_{i}"] + 0.5) / (total[f"_{i}"] + 0.5))
        times = F.col("_found")[i]
        return F.when(times > 0, rarity * (saturation + 1) * times / (times + relative)).otherwise(0.0)

    def result(search: str, places: list[int]):
        score = F.round(sum(map(part, places), F.lit(0.0)), 6)
        return F.when(F.greatest(F.lit(0), *[F.col("_found")[i] for i in places]) > 0, F.struct(F.lit(search).alias("search"), score.alias("score")))

    results = [result(search, [words.index(w) for w in found]) for search, found in asked.items()]
    hits = (counted.where(F.exists("_found", lambda n: n > 0))
            .select("path", "line_no", "value", F.inline(F.array_compact(F.array(*results)))))
    place = F.rank().over(Window.partitionBy("search").orderBy(F.desc("score")))
    return hits.withColumn("rank", place).where(F.col("rank") <= k).select("search", "path", "line_no", "value", "score", "rank")
