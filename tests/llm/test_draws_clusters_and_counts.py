"""Importance resampling, centroid clustering and token counts, against plain versions on the tables and on made-up rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cohortscope.llm import centroids, flat, jobs, resampling, token_counts
from sessions import tables_dir

# Made-up texts: empty, white space only, short, long words, marks, several scripts, special strings, repeats.
ODD = [
    None, "", " \n\t ", "one", "one two", "ONE two", "a b c a b c", "x" * 64, f"{'y' * 65} z", f"a {'z' * 300} b {'q' * 70} c", "-- !! ##",
    "café CAFÉ naïve 中文 \U0001f600 ᲉꟋ ࡰ", "it's  we'll\n\n\n don't \x85\xa0 a\x1cb   ", "<|endoftext|>a<|endoftext|><|endoftext", "w " * 19, "w " * 20, "same words here " * 500,
    "same words here " * 500,
]
COLUMNS = "doc_id long, text string, weight string, rank int, row int, score array<int>"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, t, "w", 1, 2, [3]) for i, t in enumerate(ODD)], COLUMNS)


def table(spark, name, kind):
    return spark.read.parquet(os.path.join(tables_dir(name), f"{kind}.parquet"))


def plain_features(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(rows, target, percent=5):
    """Result rows of a draw over (doc_id, text)."""
    split = [(i, *plain_features(t)) for i, t in rows]
    corpus, wanted = Counter(b for _, _, f in split for b in f), Counter(b for t in target for b in plain_features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000)))) for b in range(10_000)]
    out = []
    for i, n, found in split:
        weight = sum(gain[b] for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, n])
    able = sorted((r for r in out if r[5] >= 20), key=lambda r: (-r[3], r[0]))
    for rank, r in enumerate(able[:percent * len(able) // 100], 1):
        r[4] = rank
    return sorted(tuple(r[:5]) for r in out)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_draw_matches_a_plain_version(spark, name):
    docs = [(r.doc_id, r.text) for r in table(spark, name, "documents").select("doc_id", "text").collect()]
    target = [r.text for r in table(spark, name, "benchmark").select("text").collect()]
    found = jobs.target_sample(spark, tables_dir(name))
    assert rows_of(found) == sorted(plain_draw(docs, target), key=repr)


def test_draw_on_odd_rows(spark, odd):
    found = resampling.resample(odd, odd.limit(4), percent=50)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert rows_of(found) == sorted(plain_draw(list(enumerate(ODD)), ODD[:4], 50), key=repr)
    assert resampling.resample(odd.limit(0), odd).count() == 0
    nameless = spark.createDataFrame([(None, "w " * 30), (1, "w " * 30), (1, "w " * 30)], "doc_id long, text string")
    assert rows_of(resampling.resample(nameless, nameless.limit(0), percent=100).select("doc_id", "rank")) == [(1, 1), (1, 2), (None, None)]


def test_ranks_with_ties_across_many_ranges(spark):
    # Made-up scores: a third of all rows share one.
    rows = [(i, 7 if i % 3 == 0 else i % 50 if i % 7 else None) for i in np.random.default_rng(0).permutation(4000).tolist()]
    scored = spark.createDataFrame(rows, "doc_id long, score long").repartition(9)
    total = sum(s is not None for _, s in rows)
    for wanted in (0, 1, 1700, total):
        expected = {i: n for n, (_, i) in enumerate(sorted((-s, i) for i, s in rows if s is not None)[:wanted], 1)}
        found = resampling.ranked(scored, wanted, total, 13).collect()
        assert len(found) == len(rows) and {r.doc_id: r["rank"] for r in found if r["rank"]} == expected


def plain_clusters(rows, count=8, rounds=10):
    """Result rows of the clustering of (vec_id, vector)."""
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    middle = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))[:count]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(middle))

    for _ in range(rounds):
        members = [[] for _ in middle]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        middle = [[sum(x) // len(m) for x in zip(*m)] if m else old for old, m in zip(middle, members)]
    found = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = Counter()
    for _, n, d in found:
        inertia[n] += d
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle]
    largest = (1 << 63) - 1
    return sorted(((i, n, min(d, largest), min(inertia[n], largest), min(sum(inertia.values()), largest), names[n]) for i, n, d in found), key=repr)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_clusters_match_a_plain_version(spark, name):
    rows = [(r.vec_id, r.embedding) for r in table(spark, name, "embeddings").collect()]
    assert rows_of(jobs.vector_clusters(spark, tables_dir(name))) == plain_clusters(rows)


def test_clusters_of_odd_vectors(spark):
    # Made-up vectors: repeats, ties, large numbers, and ones that take no part.
    rng = np.random.default_rng(4)
    rows = [(i, (rng.integers(-3, 4, 64) / 1024).tolist()) for i in range(60)]
    rows += [(60, rows[0][1]), (0, rows[0][1]), (61, None), (62, [1.0] * 63), (63, [1.0] * 63 + [None]), (64, [math.nan] * 64), (65, [math.inf] * 64), (66, [])]
    schema = "vec_id long, embedding array<double>, cluster string, distance string"
    for extra in ([], [(70, [3e5] * 64), (71, [-2e20] * 64), (72, [1e17] * 64)]):
        df = spark.createDataFrame([(*r, "c", "d") for r in rows + extra], schema).repartition(3)
        assert rows_of(centroids.cluster(df)) == plain_clusters(rows + extra)
    assert rows_of(centroids.cluster(spark.createDataFrame([(*r, "c", "d") for r in rows[:3]], schema))) == plain_clusters(rows[:3])
    assert centroids.cluster(df.limit(0)).count() == 0


def test_transform_keeps_distances():
    a, b = np.random.default_rng(5).integers(-1000, 1000, (2, 30, 64))
    assert (((centroids.walsh(a) - centroids.walsh(b)) ** 2).sum(1) == 64 * ((a - b) ** 2).sum(1)).all()
    assert (centroids.walsh(a)[:, 0] == a.sum(1)).all() and (centroids.walsh(a)[:, 1] == a[:, :32].sum(1) - a[:, 32:].sum(1)).all()


def check_counts(rows, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.COUNTING_TOKENIZER)
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    assert [tuple(r)[:3] for r in rows] == sorted(expected, key=repr)


def test_token_counts_agree_with_the_tokenizers_library(spark, odd):
    for name in ("sf0.01", "odd"):
        found = jobs.document_token_counts(spark, tables_dir(name)).collect()
        check_counts(sorted(found, key=lambda r: repr(tuple(r))), [(r.doc_id, r.text) for r in table(spark, name, "documents").select("doc_id", "text").collect()])
        assert all(r.over_limit == (r.n_tokens > 1024) for r in found)
    spec = jobs.tokenizer_spec(spark, None, jobs.COUNTING_TOKENIZER)
    for frequent in (0, 5, 1000):
        check_counts(rows_of(token_counts.count_tokens(odd, spec, frequent)), list(enumerate(ODD)))
    repeated = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    check_counts(rows_of(token_counts.count_tokens(repeated, spec, 1)), [(1, "a b"), (1, "a b"), (None, "c")])
    assert token_counts.count_tokens(odd.limit(0), spec).count() == 0


def test_texts_are_split_as_by_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.COUNTING_TOKENIZER), encoding="utf-8") as file:
        splitter = token_counts.Splitter(file.read())
    everything = [c for c in map(chr, range(0x33480)) if not "\ud800" <= c <= "\udfff"]
    for start in range(0, len(everything), 997):
        text = "".join(f"a{c}1{c} {c}{c}!{c}" for c in everything[start:start + 997])
        assert splitter.split(text) == splitter.by_library(text)


def test_features_of_a_flat_chunk():
    for chunk in flat.chunks(pa.array(ODD), 50):
        found, owners, _ = resampling.features(chunk, 10_000)
        for row in range(chunk.rows):
            text = chunk.data[chunk.offsets[row]:chunk.offsets[row + 1]].tobytes().decode()
            assert sorted(found[owners == row]) == sorted(plain_features(text)[1])
