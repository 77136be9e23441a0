"""Archives read back what was written, whatever bytes the pages hold.

All pages are made up for the tests; some imitate the archive's own format on purpose.
"""

import base64
import glob
import gzip
import hashlib

import pytest

from shopscope.llm import warc_archive as W

PAGES = [(5, "http://a/ b", "<p>é漢\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc</p>\r\n"), (2, None, "same"), (9, "http://c", "same"), (3, "u", None),
         (4, "u", ""), (7, "u", "\r\n\r\n\r\n"), (8, "u", "\r"), (6, "http://long", "漢字\r\n" * 9_000), (10, "u", "漢字\r\n" * 9_000), (11, "u", "\n\r\n\r")]


def _expected(pages):
    firsts, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        payload = (html or "").encode()
        first = firsts.setdefault(payload, page_id)
        rows.append((str(page_id), len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                     "response" if first == page_id else "revisit", None if first == page_id else str(first)))
    return sorted(rows)


@pytest.mark.parametrize("chunk_bytes", [1000, W.CHUNK_BYTES])
def test_round_trip(spark, scratch, chunk_bytes):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, chunk string").repartition(3)
    W.write_archives(pages, f"{scratch}/warc", "2024-03-01T00:00:00Z", chunk_bytes)
    assert sorted(map(tuple, W.read_archives(spark, f"{scratch}/warc").collect())) == _expected(PAGES)
    archive = b"".join(gzip.open(f).read() for f in glob.glob(f"{scratch}/warc/part-*.gz"))
    assert archive.count(b"WARC-Type: continuation") == (71 if chunk_bytes == 1000 else 0)
    assert b"<p>\xc3\xa9\xe6\xbc\xa2\r\n\r\nWARC/1.1" in archive


def test_missing_ids_repeated_rows_and_no_rows(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "a"), (None, "u", "a"), (1, "u", "a"), (1, "u", "a"), (2, "u", "a"), (2, "u", "b")],
                                  "page_id long, url string, html string")
    W.write_archives(pages, f"{scratch}/some")
    found = sorted((r.page_id or "", r.record_type, r.refers_to) for r in W.read_archives(spark, f"{scratch}/some").collect())
    assert found == [("", "response", None)] * 2 + [("1", "response", None)] * 2 + [("2", "response", None), ("2", "revisit", "1")]
    W.write_archives(pages.limit(0), f"{scratch}/none")
    assert W.read_archives(spark, f"{scratch}/none").count() == 0


def test_all_pages_of_the_corpus(spark, data_dir):
    pages = [tuple(r) for r in spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet").select("page_id", "url", "html").collect()]
    found = [(str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to and str(r.refers_to))
             for r in W.page_archives(spark, f"{data_dir}/sf0.001").collect()]
    assert sorted(found) == _expected(pages)
