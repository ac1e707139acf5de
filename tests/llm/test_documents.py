"""Operators that give one row per document, against brute force on the tables and on made-up rows."""

import hashlib
import itertools
import os
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cohortscope.llm import bpe, jobs, language, mixing, near_duplicates, quality_classifier, quality_rules, shards
from cohortscope.llm.components import components as graph_components
from sessions import tables_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, key string, kept int"
PLAIN = "The quick brown fox looks over the lazy dog and walks home along the river. "

# Made-up texts: empty, white space only, short, repeated, marked up, long.
ODD = [
    None, "", " \n\t ", "one", "one two", "one two", "One TWO", "a b c", "a b c d e a b c", "x y\n\nx y\nx y\n", "1234 5678 !!",
    "café CAFÉ naïve ΣΑΣ 中文 \U0001f600", "áb c\x85d\x1ce", "<|endoftext|> it's <b> don't #tag* 100%",
    PLAIN * 3, PLAIN * 3, PLAIN * 4000, "### $$$ " * 60, "same " * 200,
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en" if i % 3 else None, [None, "a", "b"][i % 3], None, "s", "k", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, SCHEMA)


def texts(spark, name):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(tables_dir(name), "documents.parquet")).select("doc_id", "text").collect()}


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    assert len(rows) == df.count()
    return rows


def rule_counts(text):
    words = WORD.findall(text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            again += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), again, len(covered)


def check_rules(found, expected):
    assert found.keys() == expected.keys()
    for i, text in expected.items():
        r, counts = found[i], rule_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts, text[:80]
        assert r.base_failed == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (r.base_failed and r.kept)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_rule_counts_and_verdicts(spark, name):
    found = by_id(jobs.document_rules(spark, tables_dir(name)))
    check_rules(found, texts(spark, name))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(tables_dir(name), "labels.parquet")).collect()}
    judged = [(labels[i], r.kept) for i, r in found.items() if labels.get(i) is not None and not r.base_failed]
    assert np.mean([kept for quality, kept in judged if quality == 1]) > 0.98
    assert np.mean([kept for quality, kept in judged if quality == 0]) < 0.15


def test_rules_on_odd_rows(spark, odd):
    model = quality_rules.fit_rules(odd, odd.where("doc_id = 16"))
    check_rules(by_id(quality_rules.judge(odd, model)), {i: t or "" for i, t in enumerate(ODD)})
    good = quality_rules.keep_good(odd, model)
    assert good.schema == odd.schema
    assert {r.doc_id for r in good.collect()} == {i for i, r in by_id(quality_rules.judge(odd, model)).items() if r.kept}
    nobody = quality_rules.fit_rules(odd.limit(0), odd.limit(0))
    assert quality_rules.judge(odd.limit(0), nobody).count() == 0


def test_rules_count_every_trusted_document(spark):
    # Made-up texts of many shapes.  If all are trusted, both multinomials are the same.
    docs = spark.range(120_000).selectExpr("id as doc_id", "concat(repeat('a', int(id % 23) + 1), ' ', id * id, ' B', id % 7) as text")
    assert not quality_rules.fit_rules(docs, docs).weights.any()


def test_classifier_on_held_out_documents(spark):
    found = by_id(jobs.document_quality(spark, tables_dir("sf0.1")))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(tables_dir("sf0.1"), "labels.parquet")).collect()}
    held = [(labels[i], r.score) for i, r in found.items() if r.held_out and labels.get(i) is not None]
    good, bad = (np.array([s for q, s in held if q == k]) for k in (1, 0))
    assert (good[:, None] > bad[None, :]).mean() > 0.9
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for i, r in found.items())


def test_classifier_on_odd_rows(spark, odd):
    labels = spark.createDataFrame([(i, int(i < 17)) for i in range(19)] + [(3, None)], "doc_id long, label int")
    for chosen in (labels, labels.limit(0), labels.where("label = 1")):
        scores = by_id(quality_classifier.score(odd, quality_classifier.fit_classifier(odd, chosen)))
        assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores.values())


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).random((4000, 3)).astype(np.float32)
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = quality_classifier.train(x[:3000], y[:3000])
    assert ((model.predict(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def check_shards(found, expected, count):
    rows = found.values()
    assert found.keys() == expected.keys()
    size, slots = Counter(), {}
    for i, r in found.items():
        raw = (expected[i] or "").encode()
        assert (r["size"], r.text_crc32) == (len(raw) + 8, zlib.crc32(raw))
        size[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(count))
    # A piece is one document, or about a sixteenth of a shard.
    assert max(size.values()) - min(size[s] for s in range(count)) <= max(*(r["size"] for r in rows), sum(size.values()) / count / 10)
    return size


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_shards_are_even(spark, name):
    found, expected = by_id(jobs.document_shards(spark, tables_dir(name))), texts(spark, name)
    size = check_shards(found, expected, 24)
    if name == "sf0.1":
        assert max(size.values()) < 1.02 * min(size.values())
        assert len({(text, found[i].shard) for i, text in expected.items()}) == len(set(expected.values()))


def test_shards_keep_heavy_texts_whole_where_they_fit(spark):
    # Made-up texts: one fills most of a shard, another two shards, the rest is small.
    rows = [(i, "most of one " * 20 if i < 270 else "two shards " * 20 if i < 940 else f"text {i} " * 20) for i in range(1500)]
    found = by_id(shards.assign(spark.createDataFrame(rows, "doc_id long, text string"), 4))
    size = check_shards(found, dict(rows), 4)
    assert max(size.values()) < 1.1 * min(size.values())
    assert len({found[i].shard for i in range(270)}) == 1 and len({found[i].shard for i in range(270, 940)}) > 1


def test_shards_split_a_hot_text_and_keep_others_together(spark, odd):
    rows = [(i, "hot text " * 20 if i % 3 == 0 else f"text {i // 6}") for i in range(3000)]
    found = by_id(shards.assign(spark.createDataFrame(rows, "doc_id long, text string"), 4))
    size = check_shards(found, dict(rows), 4)
    assert max(size.values()) < 1.05 * min(size.values())
    together = {}
    for i, text in rows:
        together.setdefault(text, set()).add(found[i].shard)
    assert sum(len(s) > 1 for s in together.values()) == 1
    check_shards(by_id(shards.assign(odd, 3)), dict(enumerate(ODD)), 3)
    assert shards.assign(odd.limit(0), 3).count() == 0


def components(sets, percent):
    """Brute force: all pairs that share a shingle."""
    ids, parent, held = list(sets), {i: i for i in sets}, {}
    for i in ids:
        for s in sets[i]:
            held.setdefault(s, []).append(i)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in ids:
        for j, both in Counter(j for s in sets[i] for j in held[s] if j < i).items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in ids}


def shingle_set(text, size=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = WORD.findall(lower)
    return {tuple(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


@pytest.mark.parametrize("name", ["sf0.01", "odd", "sf0.1"])
def test_near_duplicates_match_all_pairs(spark, name):
    sets = {i: shingle_set(t) for i, t in texts(spark, name).items()}
    found = by_id(jobs.document_copies(spark, tables_dir(name)))
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == components(sets, 85)
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_near_duplicates_in_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 40)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 5)
    rng = np.random.default_rng(1)
    copies = [[f"w{i}" for i in range(150)]]
    for _ in range(400):
        words = list(copies[rng.integers(len(copies))])
        for at in rng.integers(0, 150, rng.integers(1, 7)):
            words[at] = f"n{rng.integers(1000)}"
        copies.append(words)
    rows = [(int(i), " ".join(w)) for i, w in zip(rng.permutation(401), copies, strict=True)]
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert {i: r.component_id for i, r in found.items()} == components({i: shingle_set(t) for i, t in sorted(rows)}, 85)


def test_near_duplicates_among_pages_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 40)
    monkeypatch.setattr(near_duplicates, "ANCHORS", 8)
    monkeypatch.setattr(near_duplicates, "USUAL", 3)
    crossed, compare = [], near_duplicates.compare
    monkeypatch.setattr(near_duplicates, "compare", lambda blocks, *rest: crossed.append(blocks) or compare(blocks, *rest))
    # Made-up pages: the same 200 words, then up to 90 of their own; every fourth page has a near copy, some have many.
    rng, template, rows = np.random.default_rng(4), [f"t{i}" for i in range(200)], []
    for page in range(300):
        own = [f"w{n}" for n in rng.integers(0, 3000, rng.integers(60, 90) if page % 10 else 5)]
        for copy in range(30 if page in (50, 51) else 1 + (page % 4 == 0)):
            rows.append((len(rows), " ".join(template + own + [f"c{copy}"] * (copy > 0))))
    found = by_id(near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85))
    assert {i: r.component_id for i, r in found.items()} == components({i: shingle_set(t) for i, t in rows}, 85)
    # After the first blocks, most pages without a copy are compared with nothing.
    assert crossed[1].select("doc_id").distinct().count() < len(rows) - 150


def test_components_of_stars_and_chains(spark):
    # Made-up edges: one node with 3,000 neighbours, a chain of 40, a loop and a repeated edge.
    edges = [(7, i) for i in range(1000, 4000)] + [(i, i + 1) for i in range(100, 140)] + [(5, 5), (8, 9), (9, 8), (8, 9)]
    found = {r.node: r.root for r in graph_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {7: 7, 8: 8, 9: 8} | dict.fromkeys(range(1000, 4000), 7) | dict.fromkeys(range(100, 141), 100)


def test_near_duplicates_on_odd_rows(spark, odd):
    found = by_id(near_duplicates.near_duplicates(odd, 3, 85))
    assert {i: r.component_id for i, r in found.items()} == components({i: shingle_set(t or "") for i, t in enumerate(ODD)}, 85)
    assert near_duplicates.near_duplicates(odd.limit(0)).count() == 0


def test_signatures_estimate_similarity(monkeypatch):
    elements = np.random.default_rng(2).integers(0, 1 << 63, 1500).astype(np.uint64)
    a, b = elements[:1000], elements[500:]
    signed = near_duplicates.signatures(np.concatenate([a, b]), np.repeat([0, 1], 1000), 2, 252)
    assert abs((signed[0] == signed[1]).mean() - 1 / 3) < 0.1
    monkeypatch.setattr(near_duplicates, "ELEMENTS", 300)
    assert (near_duplicates.signatures(np.concatenate([a, b]), np.repeat([0, 1], 1000), 2, 252) == signed).all()


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_mix_meets_its_targets(spark, name):
    docs = spark.read.parquet(os.path.join(tables_dir(name), "documents.parquet"))
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    words = {i: len(WORD.findall(t)) for i, t in texts(spark, name).items()}
    job = jobs.document_mix(spark, tables_dir(name))
    found = by_id(job)
    total = Counter()
    for i, n in words.items():
        total[source[i]] += n
    names = sorted(total, key=lambda s: (s is None, s or ""))
    target, open_, left = {}, dict(zip(names, [5, 2, 1] * 99)), 1.5 * sum(total.values())
    while above := [s for s in open_ if left * open_[s] / sum(open_.values()) > 2 * total[s]]:
        target |= {s: 2 * total[s] for s in above}
        left -= sum(2 * total[s] for s in above)
        open_ = {s: w for s, w in open_.items() if s not in above}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    taken, most = Counter(), max(words.values())
    for i, r in found.items():
        assert (r["size"], r.source_size) == (words[i], total[source[i]]) and r.target == pytest.approx(target[source[i]])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source[i]] += r.taken
    assert found.keys() == words.keys() and all(abs(taken[s] - target[s]) <= most for s in total)
    assert by_id(jobs.document_mix(spark, tables_dir(name))) == found


def test_mix_routes_overlapping_sources(spark, odd):
    rows = [(i, "w " * 10, ["a", "b"] if i < 300 else ["a"] if i < 400 else ["b"]) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source array<string>")
    found = mixing.mix(docs, {"a": 1, "b": 3}, share=1.0).collect()
    # All words fit in once, so nothing is repeated.
    assert sum(r.taken for r in found) == 5000 and all(r.copies == 1 for r in found)
    assert mixing.mix(odd, [1]).count() == len(ODD) and mixing.mix(odd.limit(0), [1]).count() == 0


def test_routes_are_the_cheapest_of_the_largest():
    rng = np.random.default_rng(8)
    sources = ["a", "b", "c"]
    for _ in range(60):
        # Made-up supplies: three sets of sources, up to three words each, offered twice.
        members = {str(i): [s for s in sources if rng.random() < 0.6] or ["a"] for i in range(3)}
        supply = {p: int(rng.integers(0, 4)) for p in members}
        quota = {s: float(rng.integers(0, 6)) for s in sources}
        best = None
        for given in itertools.product(*(range(2 * n + 1) for n in supply.values())):
            # Amounts fit if no group of sets gives more than all its sources take.
            chosen = [[p for p, bit in zip(members, bits, strict=True) if bit] for bits in itertools.product((0, 1), repeat=3)]
            amount = dict(zip(members, given, strict=True))
            if all(sum(amount[p] for p in some) <= sum(quota[s] for s in {s for p in some for s in members[p]}) for some in chosen):
                repeated = sum(max(amount[p] - supply[p], 0) for p in members)
                best = max(best or (-1, 0), (sum(given), -repeated))
        found = mixing.route(supply, members, quota, 2)
        assert (sum(found.values()), -sum(max(n - supply[p], 0) for p, n in found.items())) == best


def test_routes_of_many_sources():
    # Made-up sites: 10,000 sources, each with documents of its own and some shared with the next two.
    members = {f"{i:05d}-{n}": [(i + k) % 10_000 for k in range(n)] for i in range(10_000) for n in (1, 3)}
    supply = {p: 100 + int(p[:5]) % 70 for p in members}
    quota = {s: 150.0 + s % 200 for s in range(10_000)}
    started = time.process_time()
    found = mixing.route(supply, members, quota, 2)
    assert time.process_time() - started < 60
    assert sum(found.values()) == pytest.approx(sum(quota.values()))


def test_bpe_agrees_with_the_tokenizers_library(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = file.read()
    for df, expected in ((jobs.document_tokens(spark, tables_dir("sf0.01")), texts(spark, "sf0.01")),
                         (bpe.encode_documents(odd, spec), dict(enumerate(ODD)))):
        found = by_id(df)
        assert found.keys() == expected.keys()
        for i, text in expected.items():
            ids = library.encode(text or "", add_special_tokens=False).ids
            digests = [hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
            assert [found[i].n_tokens, found[i].ids_sha256, found[i].decoded_sha256] == [len(ids), *digests]
    assert bpe.encode_documents(odd.limit(0), spec).count() == 0


def test_bpe_of_every_character_and_of_long_words():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(file.read())
    everything = [c for c in map(chr, range(0x33480)) if not "\ud800" <= c <= "\udfff"]
    texts = [f"a{c}b {c}1{c}" for c in everything]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert own.encode(text) == found.ids, ascii(text)
    # Made-up words without a space: random letters, two letters only, one letter only, and an unspaced script.
    rng = np.random.default_rng(6)
    letters = ["abcdefghijklmnopqrstuvwxyz", "ab", "a", "acgt", "一二三四五六七八九十百千"]
    for text in ["".join(rng.choice(list(some), n)) for some in letters for n in (257, 1000, 5001)]:
        assert own.encode(text) == library.encode(text, add_special_tokens=False).ids
    started = time.process_time()
    own.encode("".join(rng.choice(list(letters[0]), 40_000)))
    assert time.process_time() - started < 5


def test_language_of_held_out_documents(spark):
    found = by_id(jobs.document_languages(spark, tables_dir("sf0.1")))
    langs = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(tables_dir("sf0.1"), "documents.parquet")).select("doc_id", "lang").collect()}
    held = [langs[i] == r.lang_pred for i, r in found.items() if r.held_out]
    assert len(found) == len(langs) and np.mean(held) > 0.98
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) and 0 <= r.score <= 1 for i, r in found.items())


def test_language_of_odd_rows(spark, odd):
    model = language.fit_language(odd, steps=3)
    found = by_id(language.identify(odd, model))
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 10, 17}
    assert language.fit_language(odd.limit(0)) is None
    assert {r.lang_pred for r in language.identify(odd, None).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    # Made-up documents: one language has a single text among thousands.
    docs = spark.range(5000).selectExpr("id as doc_id", "concat('some plain words ', id) as text", "if(id = 7, 'rare', 'common') as lang")
    assert language.fit_language(docs, sample_documents=50, steps=1).languages == ["common", "rare"]


def test_language_gradients_match_differences():
    rng = np.random.default_rng(1)
    layer = language.Direction(rng.normal(size=(3, 256, 3)), rng.normal(size=(3, 3, 3)))
    data, weight, trace = rng.integers(0, 4, (5, 2)), rng.normal(size=(5, 2, 3)), []
    layer.states(data, trace)
    for values, gradient in zip((layer.tables, layer.recurrent), layer.gradients(data, trace, weight), strict=True):
        for at in ((0, 1, 2), (1, 2, 0), (2, 0, 1)):
            start, ends = values[at], []
            for step in (0.01, -0.01):
                values[at] = start + step
                ends.append((layer.states(data) * weight).sum())
            values[at] = start
            assert gradient[at] == pytest.approx((ends[0] - ends[1]) / 0.02, abs=2e-3)


def test_source_mix_does_not_multiply_repeated_rows(spark):
    # Made-up documents of one source; the first one is delivered three times.
    rows = [(i, f"some words of text {i}", "web") for i in (1, 1, 1, 2, 3, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    assert 3 <= mixed.where("doc_id = 1").count() <= 6


def test_pipeline_stages_on_odd_rows(spark):
    docs = spark.read.parquet(os.path.join(tables_dir("odd"), "documents.parquet"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = corpus_pipeline.keep(stage(spark, docs, tables_dir("odd")), name.replace(" ", "-"))
        after = {r.doc_id for r in docs.select("doc_id").collect()}
        assert after and after <= before
        assert name == "tokens" or docs.columns == columns
    assert "ids" in docs.columns and docs.where("n_tokens <> size(ids)").count() == 0


def test_pipeline_classifier_rejects_poor_documents_among_good_ones(spark):
    folder = tables_dir("sf0.1")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).select("doc_id", "quality")
    # Of the bad documents, only ones whose labels are not learned from are left.
    left = docs.join(labels.where(jobs.in_fold(4, 2) | (F.col("quality") == 1)), "doc_id", "left_semi").select(*docs.columns)
    kept = corpus_pipeline.pass_classifier(spark, left, folder).select("doc_id")
    share = {r.quality: r.share for r in left.join(labels, "doc_id").join(kept.withColumn("kept", F.lit(1)), "doc_id", "left")
             .groupBy("quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("share")).collect()}
    assert share[1] > 0.95 and share[0] < 0.05


def test_pipeline_stages_on_empty_tables_clashing_names_and_rows_without_id(spark):
    folder = tables_dir("sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    nameless = docs.where("n_chars > 600").limit(1).withColumn("doc_id", F.lit(None).cast("long"))
    for name in ("copy", "copies", "Score", "ids", "component_id", "root", "size"):
        docs, nameless = docs.withColumn(name, F.lit("x")), nameless.withColumn(name, F.lit("x"))
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.mix_sources):
        found = stage(spark, docs.unionByName(nameless), folder)
        assert found.columns == docs.columns and found.where("doc_id is null").count() == 1 and found.count() > 50
