"""Mixing sources to target weights by min-cost flow.

A document may count for several sources.  Documents are summed up by the set of
sources they belong to; a flow routes words from these sets to the sources'
quotas.  Taking a set's words a second or third time costs more each time, so
repetition starts only where fresh words run out.  The flow fixes how many words
each set gives, and a seeded order of its documents decides which ones those are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.llm.tables import keep

WORD = r"[^\x20\x09-\x0D]+"
SLICES = 4096
BROADCAST_SETS = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict[object, float]:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and the rest is shared again."""
    out, open_ = {}, set(sizes)
    while open_:
        left = total - sum(out.values())
        scale = sum(weights[s] for s in open_)
        above = {s for s in open_ if left * weights[s] / scale > most * sizes[s]}
        if not above:
            return out | {s: left * weights[s] / scale for s in open_}
        out |= {s: float(most * sizes[s]) for s in above}
        open_ -= above
    return out


class Flow:
    """Largest flow from node 0 to node 1, raised along all shortest open paths at a time."""

    def __init__(self, nodes: int) -> None:
        self.out: list[list[int]] = [[] for _ in range(nodes)]
        self.head: list[int] = []
        self.room: list[float] = []  # arc i ^ 1 runs back, and its room is the flow of arc i

    def add(self, a: int, b: int, room: float) -> int:
        for start, end, free in ((a, b, room), (b, a, 0.0)):
            self.out[start].append(len(self.head))
            self.head.append(end)
            self.room.append(free)
        return len(self.head) - 2

    def depths(self) -> list[int]:
        depth = [-1] * len(self.out)
        depth[0], queue = 0, [0]
        for node in queue:
            for i in self.out[node]:
                if self.room[i] > 1e-6 and depth[self.head[i]] < 0:
                    depth[self.head[i]] = depth[node] + 1
                    queue.append(self.head[i])
        return depth

    def fill(self) -> None:
        while (depth := self.depths())[1] > 0:
            tried, path, node = [0] * len(self.out), [], 0
            while tried[0] < len(self.out[0]):
                if node == 1:
                    amount = min(self.room[i] for i in path)
                    for i in path:
                        self.room[i] -= amount
                        self.room[i ^ 1] += amount
                    path, node = [], 0
                elif tried[node] == len(self.out[node]):
                    node = self.head[path.pop() ^ 1]
                    tried[node] += 1
                else:
                    i = self.out[node][tried[node]]
                    if self.room[i] > 1e-6 and depth[self.head[i]] == depth[node] + 1:
                        path.append(i)
                        node = self.head[i]
                    else:
                        tried[node] += 1


def route(supply: dict[str, int], members: dict[str, Sequence], quota: dict[object, float], repeats: int) -> dict[str, float]:
    """Words that each set of sources gives in the cheapest of the largest flows.

    Every set offers its words ``repeats`` times, and each time costs more than the one before.  Nothing else has a
    cost, so the cheapest paths are those of the first offers until none is open, then those of the second, and so on.
    """
    sets = sorted(p for p, n in supply.items() if n)
    source = {s: i for i, s in enumerate(quota, 2 + len(sets))}
    flow = Flow(2 + len(sets) + len(quota))
    for i, p in enumerate(sets, 2):
        for s in members[p]:
            flow.add(i, source[s], float("inf"))
    for s, n in quota.items():
        flow.add(source[s], 1, n)
    offers = []
    for _ in range(repeats):
        offers.append([flow.add(0, i, float(supply[p])) for i, p in enumerate(sets, 2)])
        flow.fill()
    return {p: sum(flow.room[i ^ 1] for i in ids) for p, *ids in zip(sets, *offers, strict=True)}


def mix(docs: DataFrame, weights: Sequence[float] | dict, share: float = 1.5, most: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and ``source``, a text or an array of texts; null is a
    source of its own.  ``weights`` maps sources to weights, or is a list dealt out in
    turn to the sources by code point, null last.  The mix holds ``share`` times all
    words, and no document more than ``most`` times.

    Returns doc_id, size (words), source, source_size, target (of its source; of the
    first by code point if it has several), copies and taken (words, repeats counted).  The
    words taken from a set of sources miss its quota by less than one document.
    """
    spark = docs.sparkSession
    several = dict(docs.dtypes)["source"].startswith("array")
    sources = F.array_sort(F.array_distinct("source")) if several else F.array("source")
    sources = F.when(F.coalesce(F.size(sources), F.lit(0)) > 0, sources).otherwise(F.array(F.lit(None).cast("string")))
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = keep(docs.select("doc_id", word_count(F.col("text")).alias("size"), sources.alias("sources"))
                 .withColumn("set", F.to_json("sources", {"ignoreNullFields": "false"}))
                 .withColumn("slice", F.pmod(order, F.lit(SLICES)).cast("int")), "mix-sizes")
    slices = keep(sized.groupBy("set", "slice").agg(F.sum("size").alias("words"), F.first("sources").alias("sources")), "mix-slices")
    sets = slices.groupBy("set").agg(F.sum("words").alias("words"), F.first("sources").alias("sources")).collect()

    size: dict = {}
    for row in sets:
        for s in row.sources:
            size[s] = size.get(s, 0) + row.words
    names = sorted(size, key=lambda s: (s is None, s or ""))
    if not isinstance(weights, dict):
        weights = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    goal = targets(size, weights, share * sum(row.words for row in sets), most)
    flow = route({r.set: r.words for r in sets}, {r.set: r.sources for r in sets}, goal, most)
    plan = []
    for r in sets:
        whole, rest = divmod(min(flow.get(r.set, 0.0), most * r.words), r.words) if r.words else (0, 0.0)
        plan.append((r.set, r.sources[0], size[r.sources[0]], goal[r.sources[0]], int(whole), float(rest)))
    # Both small tables have a row per set at most; beyond a limit they are joined like any other.
    small = F.broadcast if len(plan) <= BROADCAST_SETS else lambda df: df
    plan = small(spark.createDataFrame(plan, "set string, source string, source_size long, target double, whole int, rest double"))

    # The slice of each set in which the extra copies end, and the words still wanted there.
    running = F.sum("words").over(Window.partitionBy("set").orderBy("slice"))
    ends = (slices.join(plan.select("set", "rest"), "set").withColumn("running", running)
            .where("running > rest and running - words <= rest")
            .select("set", F.col("slice").alias("last"), (F.col("rest") - F.col("running") + F.col("words")).alias("wanted")))
    dealt = sized.drop("sources").join(plan, "set").join(small(ends), "set", "left")
    inside = Window.partitionBy("set").orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    edge = dealt.where("slice = last").withColumn("extra", F.sum("size").over(inside) - F.col("size") / 2 <= F.col("wanted"))
    rest = dealt.where("last is null or slice <> last").withColumn("extra", F.coalesce(F.col("slice") < F.col("last"), F.lit(False)))
    copies = F.col("whole") + F.col("extra").cast("int")
    return (edge.unionByName(rest).withColumn("copies", copies)
            .select("doc_id", "size", "source", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))
