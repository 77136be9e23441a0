"""Rank all documents for each search item by running the search the other way round.

The items' terms make up an inverted index, which every task gets.  Documents stream past it:
the terms that a document shares with the items add up to its score for each of them, and every
item keeps a heap of its best documents so far.  The heaps of all tasks are merged at the end.
Neither the documents' terms nor their scores are ever stored or shuffled.

Items are taken in parts of bounded size.  For each, the documents are read once to count its
terms and once to score.

With N documents that have terms, L terms in them, df documents that hold a term, and a document
of n terms that holds it tf times, a term adds w * ((10^9 * tf) div (1000 * tf + 12 * m)), where
w = floor(1000 * ln((2N + 2) / (2df + 1))) and m = 75 + (25 * n * N) div L.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, ship_package

TOP_DOCUMENTS = 20
#: Limits of a part: what its index and its heaps take up in each task.
PART_BYTES = 4 << 20
PART_ITEMS = 20_000
#: Lower-cases A-Z, keeps a-z, 0-9 and everything beyond ASCII, and blanks the rest.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def _count_terms(vocabulary):
    """A task's documents and terms, and how many of its documents hold each known term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, documents, terms = vocabulary.value, 0, 0
        holders = np.zeros(len(places), np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = terms_of(text)
                documents, terms = documents + bool(found), terms + len(found)
                holders[[places[t] for t in places.keys() & set(found)]] += 1
        held = np.flatnonzero(holders)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(([-2, -1], held))), pa.array(np.concatenate(([documents, terms], holders[held])))], ["place", "n"])
    return run


class ItemIndex:
    """For each term of a part's items: its weight, and the items that hold it, how often."""

    def __init__(self, postings: dict[bytes, dict[int, int]], holders: dict[int, int], items: int) -> None:
        self.items, self.documents, self.terms = items, holders.get(-2, 0), holders.get(-1, 0)
        self.entries = {}
        for place, (term, found) in enumerate(postings.items()):
            weight = math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders.get(place, 0) + 1)))
            if weight > 0:
                self.entries[term] = (np.array(list(found), np.int64), weight * np.array(list(found.values()), np.int64))

    def scores(self, terms: list[bytes]) -> np.ndarray:
        """The document's score for each item."""
        total, counts = np.zeros(self.items, np.int64), Counter(terms)
        length = 75 + 25 * len(terms) * self.documents // max(self.terms, 1)
        for term in self.entries.keys() & counts.keys():
            items, weights = self.entries[term]
            total[items] += weights * (1_000_000_000 * counts[term] // (1000 * counts[term] + 12 * length))
        return total


def _best_documents(shared, top: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        heaps, least = [[] for _ in range(index.items)], np.ones(index.items, np.int64)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                scores = index.scores(terms_of(text))
                for item in np.flatnonzero(scores >= least).tolist():
                    heap, entry = heaps[item], (int(scores[item]), -doc_id)
                    if len(heap) < top:
                        heapq.heappush(heap, entry)
                    else:
                        heapq.heappushpop(heap, entry)
                    if len(heap) == top:
                        least[item] = heap[0][0]
        found = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*found) if found else ([], [], []))],
                                         ["item", "doc_id", "score"])
    return run


def search(documents: DataFrame, items: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """The ``top`` best documents of each item with a score above 0: item_id, rank, doc_id, score.

    ``documents`` has a whole-number doc_id and a text, ``items`` has item_id and text; other
    columns are left out.  Equal scores rank by doc_id.  Null and empty texts have no terms: such
    documents don't count, such items find nothing.  Documents without id count but aren't listed.
    Repeated documents each take a rank.  Repeated items count once; different texts with one id
    are one item that has the terms of all.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL").distinct()
    size, count = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    parts, found = max(1, -(-size // PART_BYTES), -(-count // PART_ITEMS)), []
    schema = items.select("item_id").schema.add("item", "long")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        ids = {item_id: i for i, item_id in enumerate(dict.fromkeys(r.item_id for r in rows))}
        postings = defaultdict(Counter)
        for item_id, text in rows:
            for term in terms_of(text):
                postings[term][ids[item_id]] += 1
        places = spark.sparkContext.broadcast({term: i for i, term in enumerate(postings)})
        holders = texts.select("text").mapInArrow(_count_terms(places), "place long, n long").groupBy("place").agg(F.sum("n")).collect()
        index = spark.sparkContext.broadcast(ItemIndex(postings, dict(map(tuple, holders)), len(ids)))
        best = texts.where("doc_id IS NOT NULL").mapInArrow(_best_documents(index, top), "item long, doc_id long, score long")
        rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
        names = spark.createDataFrame([(item_id, i) for item_id, i in ids.items()], schema)
        found.append(best.withColumn("rank", rank).where(F.col("rank") <= top).join(F.broadcast(names), "item")
                     .select("item_id", "rank", "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return search(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))


# ------------------------------------- SQL stating the answer (DuckDB dialect), used in tests
_TERMS = (r"regexp_extract_all(translate({0}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), "
          r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')")

BENCHMARK_SEARCH_SQL = f"""
WITH t AS (SELECT doc_id, unnest({_TERMS.format('text')}) AS term FROM documents),
size AS (SELECT doc_id, count(*) AS n FROM t GROUP BY doc_id),
total AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM size),
tf AS (SELECT doc_id, term, count(*) AS tf FROM t GROUP BY doc_id, term),
w AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM tf, total GROUP BY term),
q AS (SELECT item_id, unnest({_TERMS.format('text')}) AS term FROM benchmark),
s AS (
  SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * docs // terms))))::BIGINT AS score
  FROM q JOIN tf USING (term) JOIN w USING (term) JOIN size USING (doc_id), total GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
FROM s WHERE score > 0 QUALIFY rank <= 20
"""
