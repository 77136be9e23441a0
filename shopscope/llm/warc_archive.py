"""Write web pages to WARC archives and read them back, however large a page is.

A page becomes rows of one chunk each: its id, the chunk's number, and the bytes.  A chunk is one
WARC record; further chunks of a page are ``continuation`` records, as the format provides.  So
nothing ever holds a whole page but the table it comes from: digests are carried along from chunk
to chunk, in writing and in reading.

Of pages with equal payloads only the first, by page_id, is stored (``response``); the others
refer to it (``revisit``).

The archives are gzip files, so one task reads a file from start to end.  Spark writes and reads
them as text that is split where WARC has its empty lines; joining the pieces again gives the
exact bytes.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope import runtime
from shopscope.llm.common import read_documents, ship_package, stored

CHUNK_BYTES = 1 << 20
_BATCH_SETTING, _BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 16 << 20
_END = "\r\n\r\n"
_PAGE = "urn:page:"
_FOUND = "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()


def chunk_table(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """One row per chunk of each page's ``html``, in order: chunk (from 1), chunks (their number)
    and data.  Null has one empty chunk.  Other columns are kept."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    starts = F.sequence(F.lit(1), F.greatest(F.octet_length(payload), F.lit(1)), F.lit(chunk_bytes))
    chunks = F.transform(starts, lambda start: F.substring(payload, start, F.lit(chunk_bytes)))
    others = [c for c in pages.columns if c != "html"]
    return pages.select(*others, F.size(starts).alias("chunks"), F.posexplode(chunks).alias("chunk", "data")).withColumn(
        "chunk", F.col("chunk") + 1)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and SHA-1 of each page from its chunks, which follow one another."""
    digest, size = hashlib.sha1(), 0
    for batch in batches:
        last, found = [], []
        for i, (chunk, chunks, data) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("chunk", "chunks", "data")))):
            if chunk == 1:
                digest, size = hashlib.sha1(), 0
            digest.update(data)
            size += len(data)
            if chunk == chunks:
                last.append(i)
                found.append((size, _base32(digest)))
        sizes, digests = zip(*found) if found else ([], [])
        kept = batch.select(["page_id", "payload_hash"]).take(pa.array(last, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
                                         ["page_id", "payload_hash", "payload_bytes", "payload_digest"])


def _planned(pages: DataFrame, chunk_bytes: int) -> DataFrame:
    """Each page's digest, and the page it refers to if its payload is stored there."""
    page_type = pages.schema["page_id"].dataType.simpleString()
    digests = stored(chunk_table(pages.select("page_id", "payload_hash", "html"), chunk_bytes).mapInArrow(
        _digests, f"page_id {page_type}, payload_hash long, payload_bytes long, payload_digest string"), "payload-digests")
    firsts = digests.groupBy("payload_digest").agg(F.min("page_id").alias("first"))
    return digests.distinct().join(firsts, "payload_digest").withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first")))


def _warc_record(date: str) -> Column:
    """One chunk as a WARC record.  The first one of a page carries its HTTP header."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))

    def page(column: str) -> Column:
        return F.concat(F.lit(f"<{_PAGE}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    def lines_if(condition: Column, *lines: Column) -> Column:
        return F.when(condition, F.concat(*lines)).otherwise("")

    first, revisit, split = F.col("chunk") == 1, F.col("refers_to").isNotNull(), F.col("chunks") > 1
    http = lines_if(first, F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    data = F.col("data").cast("string")
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.when(first, page("page_id")).otherwise(F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.lit(date)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", "")), F.lit("")),
        lines_if(first, line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
                 F.lit("Content-Type: application/http;msgtype=response\r\n")),
        lines_if(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
                 line("WARC-Refers-To", page("refers_to"))),
        lines_if(split, line("WARC-Segment-Number", F.col("chunk"))),
        lines_if(~first, line("WARC-Segment-Origin-ID", page("page_id"))),
        lines_if(split & (F.col("chunk") == F.col("chunks")), line("WARC-Segment-Total-Length", F.col("payload_bytes"))),
        line("Content-Length", F.octet_length(http) + F.octet_length(data)), F.lit("\r\n"), http, data)


def write_archives(pages: DataFrame, path: str, date: str | None = None, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write pages (page_id, url, html) to a new folder of WARC files; other columns are left out.

    ``date`` is the time of capture, as in 2024-03-01T00:00:00Z, by default now.  Null and empty
    pages are records without payload.  Repeated rows give a record each.  Pages without id are
    always stored whole, and no page refers to them.
    """
    spark = pages.sparkSession
    ship_package(spark)
    spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", "html", F.xxhash64("html").alias("payload_hash"))
    plan = _planned(pages, chunk_bytes).select(F.col("page_id").alias("id"), F.col("payload_hash").alias("hash"), "payload_bytes", "payload_digest", "refers_to")
    both = pages.join(plan.hint("shuffle_hash"), F.col("page_id").eqNullSafe(F.col("id")) & (F.col("payload_hash") == F.col("hash")))
    records = chunk_table(both.withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html"))), chunk_bytes)
    records.select(_warc_record(date)).write.option("lineSep", _END).option("compression", "gzip").text(path)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each WARC record, from pieces of whole files."""
    end, held, size = _END.encode(), bytearray(), None
    for batch in batches:
        for piece in batch.column(0):
            held += piece.as_buffer()
            held += end
            while size is not None or end in held:
                if size is None:
                    head = held[:held.index(end)]
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    start = len(head) + len(end)
                    size = start + int(fields["Content-Length"]) + len(end)
                if len(held) < size:
                    break
                yield fields, bytes(held[start:size - len(end)])
                del held[:size]
                size = None


def _pages(records: Iterator[tuple[dict[str, str], bytes]]) -> Iterator[tuple]:
    """One row per page, its length and digest taken from what is stored of it."""
    page, digest = None, None
    for fields, block in records:
        if fields["WARC-Type"] != "continuation":
            if page:
                yield page[0], page[1], page[2] or _base32(digest), *page[3:]
            http, _, block = block.partition(_END.encode())
            own, other = (fields.get(name, "").removeprefix(f"<{_PAGE}").removesuffix(">") or None for name in ("WARC-Record-ID", "WARC-Refers-To"))
            page, digest = [own, 0, None, "response", None], hashlib.sha1()
            if fields["WARC-Type"] == "revisit":
                page = [own, int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", other]
        page[1] += len(block)
        digest.update(block)
    if page:
        yield page[0], page[1], page[2] or _base32(digest), *page[3:]


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pages = _pages(_records(batches))
    while rows := list(islice(pages, 10_000)):
        yield _page_batch(rows)


def _page_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                      ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages of a folder of WARC files: page_id and refers_to as text, payload_bytes,
    payload_digest (SHA-1 in base32) and record_type."""
    ship_package(spark)
    spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))
    pieces = spark.read.option("lineSep", _END).text(path)
    return pieces.select(F.col("value").cast("binary")).mapInArrow(_read_pages, _FOUND)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    path = runtime.fresh_dir(spark, "warc")
    pages = read_documents(spark, tables_dir, "pages")
    write_archives(pages, path)
    page_type = pages.schema["page_id"].dataType
    return read_archives(spark, path).withColumns({c: F.col(c).cast(page_type) for c in ("page_id", "refers_to")})
