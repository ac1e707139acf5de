"""WARC archives of page captures: writing them, reading them, and assembling transactions.

A capture is three records: a response (or a revisit, if its payload is a copy), the
request and a metadata record; the latter two name the first in their
``WARC-Concurrent-To`` header.  Reading joins them again into one nested row per capture.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscope.llm.tables import keep

REVISIT_FROM_BYTES = 1000
RECORDS_PER_FILE = 3000
CRLF = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(kind: str, page: Column) -> Column:
    digest = F.md5(F.concat(F.lit(f"{kind} "), page.cast("string")).cast("binary"))
    parts = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, fields: dict[str, Column | str], block: Column) -> Column:
    """A whole record as text; a header whose value is null is left out."""
    fields = {"WARC-Type": kind, **fields, "Content-Length": F.octet_length(block).cast("string")}
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value) for name, value in fields.items()]
    return F.concat(F.concat_ws(CRLF, F.lit("WARC/1.1"), *lines), F.lit(CRLF * 2), block)


def write_archives(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page (page_id, url, html) to gzipped WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``REVISIT_FROM_BYTES`` bytes, the one with the
    largest page_id is stored; the others become revisits of it.  Null html is an empty payload.
    A page without page_id is always stored, under the name of its payload.
    Control characters and spaces in an address are percent-encoded.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    stored = (pages.where(F.octet_length("html") >= REVISIT_FROM_BYTES)
              .groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    pages = pages.join(stored, "digest", "left")
    name = F.coalesce(F.col("page_id").cast("string"), F.concat(F.lit("unnamed "), "digest"))
    again = F.coalesce(F.col("page_id") != F.col("original"), F.lit(False))
    target = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    common = {"WARC-Date": captured, "WARC-Target-URI": target}
    own = _record_id("response", name)
    http = F.concat(F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length("html").cast("string"), F.lit(CRLF * 2), F.when(again, "").otherwise(F.col("html")))
    response = _record(F.when(again, "revisit").otherwise("response"), {
        "WARC-Record-ID": own, **common, "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"), "WARC-Profile": F.when(again, PROFILE),
        "WARC-Refers-To": F.when(again, _record_id("response", F.col("original"))),
    }, http)
    request = _record("request", {
        "WARC-Record-ID": _record_id("request", name), "WARC-Concurrent-To": own, **common,
        "Content-Type": "application/http; msgtype=request",
    }, F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}")))
    metadata = _record("metadata", {
        "WARC-Record-ID": _record_id("metadata", name), "WARC-Concurrent-To": own, **common,
        "Content-Type": "application/warc-fields",
    }, F.concat(F.lit("page-id: "), name, F.lit(CRLF)))
    # The two line breaks that end a record come from the writer's line separator.
    (pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record; a file that breaks off inside a record is an error."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {headers.get('warc-record-id')} breaks off")
        yield headers, block


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the WARC files below ``path``, gzipped or not.

    The payload is what follows the HTTP headers, or the whole block of other
    records.  ``payloads=False`` leaves out those of responses, not their length and digest.
    """
    names = ["record_id", "type", "concurrent_to", "refers_to", "url", "date", "payload_bytes", "payload_digest", "payload"]
    schema = pa.schema([(n, {"payload_bytes": pa.int64(), "payload": pa.binary()}.get(n, pa.string())) for n in names])
    headers = ["warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri", "warc-date"]

    def run(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            for content in batch.column(0):
                data = pa.BufferReader(content.as_buffer())
                rows, size = [], 0
                for found, block in parse(gzip.open(data) if data.read(2) == b"\x1f\x8b" and data.seek(0) == 0 else _rewound(data)):
                    http = found.get("content-type", "").startswith("application/http")
                    payload = block.partition(b"\r\n\r\n")[2] if http else block
                    carried = payload if payloads or not http else None
                    rows.append([*map(found.get, headers), len(payload), hashlib.sha1(payload).hexdigest(), carried])
                    size += len(carried or b"") + 500
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    ddl = ", ".join(f"{n} { {'payload_bytes': 'long', 'payload': 'binary'}.get(n, 'string')}" for n in names)
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, ddl)


def _rewound(data: pa.BufferReader) -> io.BufferedReader:
    data.seek(0)
    return io.BufferedReader(data)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, and arrays of the ``requests`` and ``metadata`` concurrent to it.

    A revisit takes length and digest of its payload, and the payload if carried, from the
    response that it refers to.  A capture without request or metadata has empty arrays.
    """
    fields = [c for c in records.columns if c not in ("concurrent_to", "type")]
    main = records.where("type in ('response', 'revisit')").drop("concurrent_to")
    side = (records.where("type in ('request', 'metadata') and concurrent_to is not null")
            .groupBy(F.col("concurrent_to").alias("record_id"))
            .agg(*(F.collect_list(F.when(F.col("type") == kind, F.struct(*fields))).alias(name)
                   for kind, name in (("request", "requests"), ("metadata", "metadata")))))
    payload = [c for c in fields if c.startswith("payload")]
    origin = main.where("type = 'response'").select(F.col("record_id").alias("refers_to"), *(F.col(c).alias(f"origin_{c}") for c in payload))
    main = main.join(origin, "refers_to", "left")
    revisit = F.col("type") == "revisit"
    resolved = [F.when(revisit, F.col(f"origin_{c}")).otherwise(F.col(c)).alias(c) if c in payload else F.col(c) for c in main.columns
                if not c.startswith("origin_")]
    whole = main.select("record_id", F.struct(*resolved).alias("response")).join(side, "record_id", "left")
    none = {name: F.coalesce(name, F.array().cast(whole.schema[name].dataType)) for name in ("requests", "metadata")}
    return whole.withColumns(none).select("response", "requests", "metadata")


def round_trip(pages: DataFrame, path: str) -> DataFrame:
    """Write ``pages`` to archives, read them back, and return the digest, type and origin of every capture.

    Rows delivered twice under one page_id, or without one but with equal html, are one capture.
    """
    write_archives(pages, path)
    records = keep(read_records(pages.sparkSession, path, payloads=False), "warc-records")
    page = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: (-?\d+)", 1).try_cast("long")
    found = assemble(records.dropDuplicates(["record_id"])).select(page.alias("page_id"), "response.*")
    origins = found.where("type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("origin"))
    return found.join(origins, "refers_to", "left").select(
        "page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), F.col("origin").alias("refers_to"))
