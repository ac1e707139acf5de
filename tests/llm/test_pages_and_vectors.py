"""Page extraction, archives and vector search, against made-up rows and brute force."""

import gzip
import hashlib
import html
import io
import math
import os
import re
from collections import Counter

import pytest

import corpus_pipeline
from cohortscope.llm import jobs, main_text, top_k, warc
from cohortscope.llm.tables import keep
from sessions import tables_dir

LONG = "A sentence of the article that says something about its subject. " * 4


# Made-up pages.
@pytest.mark.parametrize(("page", "text"), [
    (None, ""), ("", ""), ("plain < text", "plain < text"),
    ("<p>a<b>c</b> d&amp;e&nbsp;f</p><div>x &lt;\n y</div>", "ac d&e f\nx < y"),
    ("<nav><a>Home</a></nav><article><h1>T</h1><p>One.<p>Two<br>lines.</article><footer>c</footer>", "T\nOne.\nTwo lines."),
    ("<main><header><h1>T</h1></header><p>A</p><aside>no</aside><p>B</p><section class='user-comments'><p>bad</p></section></main>", "T\nA\nB"),
    (f"<ul><li><a>Home</a><li><a>News</a><li><a>Shop</a></ul><div>{LONG}</div><p>Short.</p><ul><li><a>x</a><li><a>y</a><li><a>z</a></ul><p>Tiny</p>",
     LONG.strip() + "\nShort."),
    ("<script>if (a < b) document.write('<p>no</p>')</script><p title='a > b'>yes</p><!-- <p>no</p> --><form><p>no</p></form>", "yes"),
    ("<p>cut off <b", "cut off"),
    ("<article class='post has-sidebar'><p>A</p><div class='ad-box'>no</div></article><p>no</p>", "A"),
    ("<article></article><div class='text'><p>A</p></div>", "A"),
    ("<article><header class='entry-header'><h1>T</h1></header><div class='post-header'>By X</div><p>A</p></article>", "T\nBy X\nA"),
    ("<article><section id='search-methods'><p>A</p></section><p class='share-of-market'>B</p><div class='share-buttons'>no</div></article>", "A\nB"),
    ("<p>A</p><svg width='3'/><p>B</p><svg><path/><text>no</text></svg><math display='block' /><p>C</p>", "A\nB\nC"),
    (f"<div>{LONG}</div><ul><li><a>x</a><li><a>y</a><li><a>z</a></ul><p>So it ends.</p>", LONG.strip() + "\nSo it ends."),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_page_texts_are_the_articles(spark, name):
    pages = {r.page_id: r for r in spark.read.parquet(os.path.join(tables_dir(name), "pages.parquet")).collect()}
    found = jobs.page_texts(spark, tables_dir(name)).collect()
    assert len(found) == len(pages)
    for r in found:
        article = re.search("<article>(.*)</article>", pages[r.page_id].html or "", re.S)
        blocks = re.split("</?(?:p|h1)>", article[1]) if article else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", "", b)).split()) for b in blocks]
        assert r.text == "\n".join(filter(None, blocks)) and r.n_chars == len(r.text) and r.url == pages[r.page_id].url


@pytest.fixture(scope="module")
def pages(spark):
    # Made-up payloads: null, short and long copies, and one that looks like a record.
    same, trap = "<p>same</p>" * 200, "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    rows = [(1, "http://a/1", same), (2, None, same), (3, "http://a/ b\r\nc", same), (4, "u", "x"), (5, "u", "x"), (6, "u", None), (7, "u", trap),
            (8, "u", trap), (9, "ü", "é" * 499 + "ab"), (10, "u", "é" * 499 + "ab"), (11, "u", "é" * 499 + "a"), (12, "u", "é" * 499 + "a")]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")


def check_captures(found, payloads):
    last = {}
    for i, p in payloads.items():
        last[p] = max(i, last.get(p, i))
    assert len(found) == len(payloads)
    for r in found:
        payload = payloads[r.page_id]
        again = len(payload) >= 1000 and last[payload] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", last[payload]) if again else ("response", None))


def test_archives_give_back_every_page(spark, pages, tmp_path):
    check_captures(warc.round_trip(pages, str(tmp_path / "a")).collect(), {r.page_id: (r.html or "").encode() for r in pages.collect()})
    captures = warc.assemble(warc.read_records(spark, str(tmp_path / "a"))).collect()
    assert all(len(c.requests) == len(c.metadata) == 1 for c in captures)
    assert sorted(bytes(c.response.payload).decode() for c in captures) == sorted(r.html or "" for r in pages.collect())
    assert warc.round_trip(pages.limit(0), str(tmp_path / "b")).count() == 0
    for name in ("sf0.01", "odd"):
        rows = spark.read.parquet(os.path.join(tables_dir(name), "pages.parquet")).select("page_id", "html").collect()
        check_captures(jobs.page_archives(spark, tables_dir(name)).collect(), {r.page_id: (r.html or "").encode() for r in rows})


def test_archives_of_repeated_and_unnamed_pages(spark, tmp_path):
    # Made-up pages: one delivered twice, one without an id whose text another page has too, one without anything.
    long = "<p>text</p>" * 200
    rows = [(1, "u", long), (1, "u", long), (2, "u", long), (None, "u", long), (None, None, None), (3, None, "x")]
    found = warc.round_trip(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found) == Counter(
        [(1, len(long), "revisit", 2), (2, len(long), "response", None), (None, len(long), "response", None),
         (None, 0, "response", None), (3, 1, "response", None)])


def test_records_of_other_writers_are_read(spark, tmp_path):
    # A made-up archive: one gzip member per record, a capture without request.
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%s>\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    block = b"HTTP/1.1 200 OK\r\n\r\nbody"
    records = [record % (b"warcinfo", b"i", b"text/plain", 2, b"hi"), record % (b"response", b"r", b"application/http", len(block), block)]
    (tmp_path / "x.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "y.warc").write_bytes(records[1].replace(b"<r>", b"<s>"))
    found = warc.assemble(warc.read_records(spark, str(tmp_path))).collect()
    assert sorted((c.response.record_id, bytes(c.response.payload), c.requests) for c in found) == [("<r>", b"body", []), ("<s>", b"body", [])]
    with pytest.raises(ValueError, match="breaks off"):
        list(warc.parse(io.BytesIO(records[1][:-8])))


def best(vectors, queries, k):
    scaled = {i: [math.floor(1024 * float(x)) for x in v] for i, v in vectors.items()
              if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries:
        if q in scaled:
            ranked = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q and len(v) == len(scaled[q]))
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(ranked[:k], 1)}
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_search_matches_all_pairs(spark, name):
    rows = spark.read.parquet(os.path.join(tables_dir(name), "embeddings.parquet")).collect()
    vectors = {r.vec_id: r.embedding for r in rows}
    found = {tuple(r) for r in jobs.nearest_vectors(spark, tables_dir(name)).collect()}
    assert found == best(vectors, [i for i in vectors if i % 100 == 0], 10)


def test_search_with_ties_blocks_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(top_k, "TILE_SCORES", 40)
    vectors = {i: [float(i % 3), 1.0] for i in range(60)}
    vectors |= {60: None, 61: [1.0, None], 62: [math.nan, 1.0], 63: [math.inf, 1.0], 64: [3e7, -2e7], 65: [1.0], 66: [2.0], 67: []}
    df = spark.createDataFrame([(i, v, "x") for i, v in vectors.items()], "vec_id long, embedding array<double>, score string").repartition(3)
    found = {tuple(r) for r in top_k.top_k(df, df.where("vec_id % 4 = 0 or vec_id > 58"), 5, block=6).collect()}
    assert found == best(vectors, [i for i in vectors if i % 4 == 0 or i > 58], 5)
    twice = df.unionByName(df)
    assert {tuple(r) for r in top_k.top_k(twice, twice.where("vec_id % 4 = 0 or vec_id > 58"), 5, block=6).collect()} == found
    assert top_k.top_k(df.limit(0), df, 5).count() == top_k.top_k(df, df.limit(0), 5).count() == 0


def test_pipeline_stages_keep_clean_documents_once(spark):
    docs = first = spark.read.parquet(os.path.join(tables_dir("odd"), "documents.parquet"))
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        docs = keep(stage(spark, docs, tables_dir("odd")), "stage")
        counts.append(docs.count())
        if stage is not corpus_pipeline.encode:
            assert docs.columns == first.columns
        if stage is corpus_pipeline.drop_copies:
            assert docs.select("doc_id").distinct().count() == counts[-1]
    assert first.count() > counts[0] >= counts[1] > counts[2] > 0 and counts[3] == counts[4] > 0
