"""Near-duplicate documents by SuperMinHash, banding, verification and union-find grouping.

1. Every text becomes a set of word shingles.  Equal sets are one class, which the
   smallest doc_id represents from here on.
2. A class gets a SuperMinHash signature: each shingle ranks the slots by a
   permutation of its own, one rank per round, and rounds stop once all slots are filled.
3. Bands of the signature are hashed; classes that share a band belong to one cluster.
4. Inside a small cluster, all sets are compared exactly.  A large one is cut into blocks that share a
   few anchor documents, which joins most copies.  Then it falls apart into parts: similar sets agree in one
   of their rarest shingles, so pages that share a template only end up apart.  In each part, only classes outside the
   main group are compared with the other blocks.  So neither a large group nor a template costs much more than its size.
5. Linked classes are grouped; the smallest doc_id names the group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cohortscope.llm import flat
from cohortscope.llm.components import components
from cohortscope.llm.tables import keep

BANDS = 36
BAND_ROWS = 7
BLOCK_ROWS = 512
BLOCK_SHINGLES = 1 << 20
ANCHORS = 64
USUAL = 4
COLUMNS = 8192
ELEMENTS = 1 << 18


def shingles(chunk: flat.Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, and the text of each, in order of (text, hash).

    A-Z are lower-cased.  A text with fewer words than ``size`` has one shingle, all its words; one without words has none.
    """
    data = chunk.data + np.uint8(32) * ((chunk.data >= 0x41) & (chunk.data <= 0x5A))
    starts, ends, owners = flat.words(flat.Chunk(data, chunk.offsets))
    hashed = flat.hashes(data, starts, ends)
    first, found = flat.windows(hashed, owners, size)
    all_found, all_owners = [found], [owners[first]]
    count = np.bincount(owners, minlength=chunk.rows)
    begin = np.cumsum(count) - count
    for short in range(1, size):
        texts = np.flatnonzero(count == short)
        all_found.append(flat.combine(*(hashed[begin[texts] + i] for i in range(short))))
        all_owners.append(texts)
    found, owners = np.concatenate(all_found), np.concatenate(all_owners)
    order = np.lexsort((found, owners))
    found, owners = found[order], owners[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owners[1:] != owners[:-1])
    return found[new], owners[new]


def signatures(elements: np.ndarray, owners: np.ndarray, rows: int, slots: int) -> np.ndarray:
    """SuperMinHash signatures (rows, slots) of the sets given by (element, owner).

    In round ``i`` every element puts ``i`` plus a random fraction into the slot that its own
    permutation ranks i-th; a slot keeps its minimum.  A set is finished when
    all its slots are filled, since later rounds only bring larger values.  Very long texts go
    in parts: the signature of a union holds the smaller value of each slot.
    """
    if len(elements) > ELEMENTS:
        parts = [slice(i, i + ELEMENTS) for i in range(0, len(elements), ELEMENTS)]
        return np.minimum.reduce([signatures(elements[p], owners[p], rows, slots) for p in parts])
    nothing = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(rows * slots, nothing)
    alive = np.arange(len(elements))
    order = np.empty((len(elements), slots), np.uint8 if slots <= 256 else np.uint16)
    order[:] = np.arange(slots)
    low = np.uint64(0xFFFFFFFF)
    for i in range(slots):
        random = flat.mix(elements[alive] + np.uint64(i + 1) * np.uint64(0x9E3779B97F4A7C15 >> 8))
        place = i + ((random & low) * np.uint64(slots - i) >> np.uint64(32)).astype(np.int64)
        slot = order[alive, place]
        order[alive, place] = order[alive, i]
        np.minimum.at(out, owners[alive] * slots + slot, np.uint64(i << 32) | (random >> np.uint64(32)))
        open_ = (out.reshape(rows, slots) == nothing).any(1)
        alive = alive[open_[owners[alive]]]
        if not len(alive):
            break
    return out.reshape(rows, slots)


def fingerprints(docs: DataFrame, size: int, bands: int, band_rows: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the shingle set, and one hash per band."""

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            row = 0
            for chunk in flat.chunks(batch.column(1), flat.CHUNK_BYTES // 2):
                found, owners = shingles(chunk, size)
                count = np.bincount(owners, minlength=chunk.rows)
                ends = np.cumsum(count)
                names = []
                for salt in (1, 2):
                    total = np.zeros(len(found) + 1, np.uint64)
                    np.cumsum(flat.mix(found + np.uint64(salt)), out=total[1:])
                    names.append((total[ends] - total[ends - count]).view(np.int64))
                signed = signatures(found, owners, chunk.rows, bands * band_rows).reshape(chunk.rows, bands, band_rows)
                keys = flat.combine(np.broadcast_to(np.arange(bands, dtype=np.uint64), (chunk.rows, bands)).ravel(),
                                    *(signed[:, :, i].ravel() for i in range(band_rows)))
                keys = pa.ListArray.from_arrays(pa.array(np.arange(chunk.rows + 1, dtype=np.int32) * bands), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, chunk.rows), pa.array(count), *map(pa.array, names), keys],
                                                 ["doc_id", "n_shingles", "name", "name2", "bands"])
                row += chunk.rows

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, name long, name2 long, bands array<long>")


def runs(stream: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that agree in the first ``keys`` columns, which are never null, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in stream:
        if not batch.num_rows:
            continue
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns[:keys]]
        cuts = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0)) + 1
        if held and last != [c[0] for c in columns]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if start:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = [c[-1] for c in columns]
    if held:
        yield pa.Table.from_batches(held)


def links(found: np.ndarray, owners: np.ndarray, rows: int, percent: int) -> np.ndarray:
    """Matrix of the sets that are similar enough: ``100 * intersection >= percent * union``."""
    sizes = np.bincount(owners, minlength=rows)
    common = np.zeros((rows, rows), np.float32)
    _, column, count = np.unique(found, return_inverse=True, return_counts=True)
    shared = count > 1
    column, owners = (np.cumsum(shared) - 1)[column[shared[column]]], owners[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    total = int(shared.sum())
    for start in range(0, total, COLUMNS):
        width = min(COLUMNS, total - start)
        a, b = np.searchsorted(column, (start, start + width))
        marks = np.zeros((rows, width), np.float32)
        marks[owners[a:b], column[a:b] - start] = 1
        common += marks @ marks.T
    common = common.astype(np.float64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def groups(linked: np.ndarray) -> np.ndarray:
    """Union-find over a small link matrix: the first row of each row's group."""
    parent = list(range(len(linked)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    open_ = np.ones(len(linked), bool)
    for i in range(len(linked)):
        if not open_[i]:
            continue
        front = np.array([i])
        open_[i] = False
        while len(front):
            near = np.flatnonzero(linked[front].any(0) & open_)
            open_[near] = False
            for j in near:
                parent[root(int(j))] = root(i)
            front = near
    return np.array([root(i) for i in range(len(parent))])


def compare(blocks: DataFrame, size: int, percent: int) -> DataFrame:
    """Links found inside each block of ``blocks`` (cluster, block, doc_id, role, text): edges a, b to the first member of each group.

    ``role`` is 0, 1 for an anchor or 2 for an anchor of another block.  A block with anchors also lists its unusual
    shingles, those in fewer than ``USUAL`` anchors: ``shingle``, null for links, with the document a and its cluster b.
    """
    names = ["a", "b", "shingle"]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in runs(stream, 2):
            ids = block.column("doc_id").to_numpy()
            if len(ids) < 2:
                continue
            parts, row = [], 0
            for chunk in flat.chunks(block.column("text")):
                found, owners = shingles(chunk, size)
                parts.append((found, owners + row))
                row += chunk.rows
            found, owners = (np.concatenate(p) for p in zip(*parts, strict=True))
            first = groups(links(found, owners, len(ids), percent))
            other = first != np.arange(len(ids))
            yield pa.RecordBatch.from_arrays([pa.array(ids[other]), pa.array(ids[first[other]]), pa.nulls(int(other.sum()), pa.int64())], names)
            role = block.column("role").to_numpy()
            if role.any():
                anchored, count = np.unique(found[role[owners] > 0], return_counts=True)
                rare = (role[owners] < 2) & ~np.isin(found, anchored[count >= USUAL])
                cluster = np.full(int(rare.sum()), block.column("cluster")[0].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(ids[owners[rare]]), pa.array(cluster), pa.array(found[rare].view(np.int64))], names)

    # A block goes to one task, where sorting brings its rows together.
    return (blocks.select("cluster", "block", "doc_id", "role", "text").repartition("cluster", "block")
            .sortWithinPartitions("cluster", "block", "doc_id").mapInArrow(run, "a long, b long, shingle long"))


def parts(members: DataFrame, unusual: DataFrame, percent: int) -> DataFrame:
    """Cut clusters into parts that no link crosses: ``members`` (cluster, doc_id, n_shingles) with a new ``cluster``.

    Two sets that are similar enough share over ``percent`` per cent of either.  So with all shingles in one order,
    they agree in one of the first ``n - percent * n / 100 + 1``.  The order is the rarest first,
    those not in ``unusual`` (doc_id, cluster, shingle) last.  Who shares none of these first shingles is linked with nobody and left out;
    whose first shingles include usual ones, goes to one common part of the cluster.
    """
    counts = keep(unusual.groupBy("cluster", "shingle").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")), "shingles")
    own = counts.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    left = (members.join(own, "doc_id", "left").select("cluster", "doc_id", (first - F.coalesce("own", F.lit(0))).alias("room"))
            .where("room > 0"))
    rarest = Window.partitionBy("doc_id").orderBy("n", "shingle")
    shared = (unusual.join(counts.where("n > 1").drop("doc_id"), ["cluster", "shingle"]).join(left.drop("cluster"), "doc_id")
              .withColumn("place", F.row_number().over(rarest)).where("place <= room"))
    shared = keep(shared.select("cluster", "shingle", "doc_id"), "rarest")
    heads = shared.groupBy("cluster", "shingle").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    edges = shared.join(heads, ["cluster", "shingle"]).select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    found = shared.groupBy("doc_id").agg(F.count("*").alias("found"))
    usual = left.join(found, "doc_id", "left").where("coalesce(found, 0) < room")
    joined = components(edges.unionByName(usual.select(F.col("doc_id").alias("a"), F.col("cluster").alias("b"))))
    return members.join(joined, F.col("node") == F.col("doc_id")).select("doc_id", "n_shingles", F.col("root").alias("cluster"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest doc_id linked to it directly or not.

    Documents are linked if their sets of ``size``-word shingles agree to ``percent`` per cent or more (intersection over union).
    The default bands miss a pair at 85 per cent once in a million times, one at 80 per cent once in 5,000 times; links to other
    copies usually close such a gap.  Documents without words, or null, are linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = keep(fingerprints(docs, size, bands, band_rows), "fingerprints")
    name = ["n_shingles", "name", "name2"]
    classes = keep(known.where("n_shingles > 0").groupBy(*name).agg(F.min("doc_id").alias("class")), "classes")
    banded = (known.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
              .select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("head"), F.count("*").alias("n")).where("n > 1")
    clusters = components(banded.join(heads, "band").select(F.col("doc_id").alias("a"), F.col("head").alias("b")))
    members = clusters.join(known.select("doc_id", "n_shingles"), clusters["node"] == known["doc_id"]).select(
        "doc_id", "n_shingles", F.col("root").alias("cluster"))
    fitting = F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    extent = members.groupBy("cluster").agg(fitting.alias("blocks"))
    texts = keep(members.join(extent, "cluster").join(docs, "doc_id")
                 .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "clusters")

    # Anchors stand in every block of their cluster, so that the blocks' groups meet.
    order = Window.partitionBy("cluster").orderBy(F.xxhash64("doc_id"))
    anchors = (texts.where("blocks > 1").select("cluster", "doc_id").withColumn("place", F.row_number().over(order))
               .where(F.col("place") <= ANCHORS).select("doc_id", F.lit(1).alias("role")))
    placed = texts.join(anchors, "doc_id", "left").fillna(0, ["role"])
    others = texts.join(anchors, "doc_id").withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("to <> block")
    others = others.withColumn("block", F.col("to")).withColumn("role", F.lit(2)).drop("to")
    compared = keep(compare(placed.unionByName(others), size, percent), "links")
    edges = compared.where("shingle is null").select("a", "b")
    unusual = compared.where("shingle is not null").select(F.col("a").alias("doc_id"), F.col("b").alias("cluster"), "shingle")

    # What is outside the main group of a part meets every block of it.  It comes in as few sides as
    # its own size needs, since each side brings the whole part along.
    large = texts.where("blocks > 1").select("cluster", "doc_id", "n_shingles")
    grouped = keep(parts(large, unusual, percent).join(components(edges), F.col("node") == F.col("doc_id"), "left").select(
        "cluster", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")), "parts")
    main = (grouped.groupBy("cluster", "root").count().groupBy("cluster")
            .agg(F.max_by("root", F.struct("count", "root")).alias("main")))
    rest = grouped.join(main, "cluster").where("root <> main")
    extent = grouped.groupBy("cluster").agg(fitting.alias("blocks")).join(rest.groupBy("cluster").agg(fitting.alias("sides")), "cluster")
    sided = (grouped.join(main, "cluster").join(extent, "cluster").join(docs, "doc_id")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")).withColumn("role", F.lit(0)))
    left = (sided.where("root <> main")
            .withColumn("side", F.pmod(F.xxhash64("doc_id", F.lit("rest")), F.col("sides")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    right = sided.withColumn("side", F.explode(F.sequence(F.lit(0), F.col("sides") - 1))).withColumn("with", F.col("block"))
    crossed = left.unionByName(right).withColumn("block", F.col("side") * F.col("blocks") + F.col("with"))
    crossed = crossed.dropDuplicates(["cluster", "block", "doc_id"])
    edges = edges.unionByName(compare(crossed, size, percent).select("a", "b"))

    found = components(edges).select(F.col("node").alias("class"), "root")
    named = classes.join(found, "class", "left").select(*name, F.coalesce("root", "class").alias("component"))
    return (known.drop("bands").join(named, name, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
