"""Group near-duplicate documents by SimHash fingerprints with a multi-index hash table.

Each half of a 64-bit fingerprint is looked up by its Hamming ball of radius one: 33
values.  If two fingerprints differ in at most four bits, one of their halves differs in
at most two, so their balls in that half share a value and both stand in one entry of the
table.  Full distances are then compared within each entry, which yields links that join
whatever is connected there, never all pairs.  Documents with equal fingerprints are one
entry from the start, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, ship_package, stored

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_BALL = np.concatenate((np.zeros(1, np.uint64), np.uint64(1) << np.arange(32, dtype=np.uint64)))


def fingerprint(text: bytes | None, n: int) -> int:
    """SimHash of a text's n-word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(n, len(words))
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                       for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint_column(n: int):
    def run(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, n) for text in texts.to_pylist()], pa.int64())
    return F.arrow_udf(run, "long")(F.col("text").cast("binary"))


def _table_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under each value of its halves' balls; the first key bit above
    the value tells the halves apart."""
    for batch in batches:
        values = batch.column("fingerprint").to_numpy().view(np.uint64)
        low, high = values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)
        keys = np.concatenate([half[:, None] ^ _BALL | np.uint64(i << 32) for i, half in enumerate((low, high))], axis=1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys.ravel().view(np.int64)), pa.array(np.repeat(values, keys.shape[1]).view(np.int64))],
            ["key", "fingerprint"])


def _join_up(values: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all values within ``max_bits`` of each other, one per value at most."""
    links, waiting, rest = [], [], values
    while len(rest):
        value = waiting.pop() if waiting else None
        if value is None:
            value, rest = rest[0], rest[1:]
        near = np.bitwise_count(rest ^ value) <= max_bits
        if near.any():
            found, rest = rest[near], rest[~near]
            links.append((np.full(len(found), value), found))
            waiting.extend(found)
    return links


def _links(max_bits: int):
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Keys and fingerprints in pieces that hold all rows of their keys."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = (batch.column(x).to_numpy() for x in ("key", "fingerprint"))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if len(keys) and (last or held and held[0][0][-1] != keys[-1]):
                if last == 0:  # the rows held are complete, and this batch is all one key
                    yield tuple(map(np.concatenate, zip(*held)))
                    held = []
                else:
                    yield tuple(map(np.concatenate, zip(*held, (keys[:last], values[:last]))))
                    held = []
            if len(keys):
                held.append((keys[last:], values[last:]))
        if held:
            yield tuple(map(np.concatenate, zip(*held)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in entries(batches):
            values = values.view(np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
            sizes = np.diff(starts)
            pairs = starts[:-1][sizes == 2]
            near = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= max_bits]
            links = [(values[near], values[near + 1])]
            for i in np.flatnonzero(sizes > 2).tolist():
                links += _join_up(values[starts[i]:starts[i + 1]], max_bits)
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*links))
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
    return run


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest value that each linked value (a, b) can reach, as (value, root).

    Alternates two steps until nothing changes: every value hands its larger neighbours,
    then its smaller ones, to the smallest it knows.  Each round is written out.
    """
    def to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
        sides = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = sides.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        joined = sides.join(least, "a")
        if larger:
            return joined.where("b > a").select(F.col("least").alias("a"), "b").distinct()
        return joined.select(F.col("least").alias("a"), "b").union(least.select(F.col("least").alias("a"), F.col("a").alias("b"))).where("a < b").distinct()

    edges, before = stored(links, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("b").alias("value"), F.col("a").alias("root"))
        edges, before = stored(to_smallest(to_smallest(edges, True), False), "links"), state


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add ``root`` to rows with a ``fingerprint``: the same for all that links connect."""
    if not 0 <= max_bits <= 5:
        raise ValueError("two halves with balls of radius one find up to 5 differing bits")
    entries = rows.select("fingerprint").distinct().mapInArrow(_table_entries, "key long, fingerprint long")
    links = (entries.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_links(max_bits), "a long, b long").distinct())
    roots = connected_groups(links).withColumnRenamed("value", "fingerprint")
    return rows.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For each document (doc_id, text): its fingerprint and component_id, the smallest
    doc_id that chains of near-duplicates lead to.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows
    each give a row.  Rows without id belong to groups but don't name them; a group of
    such rows alone has no component_id.  Other columns are left out.
    """
    ship_package(documents.sparkSession)
    rows = stored(documents.select("doc_id", fingerprint_column(shingle_words).alias("fingerprint")), "fingerprints")
    firsts = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = fingerprint_groups(firsts, max_bits)
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return rows.join(grouped.join(names, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def one_document_of_each_group(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep exactly one row of each near-duplicate group: the one with the smallest doc_id,
    or any one if none has an id.  All columns stay."""
    ship_package(documents.sparkSession)
    rows = stored(documents.select(F.struct("*").alias("row"), fingerprint_column(shingle_words).alias("fingerprint"),
                                   F.monotonically_increasing_id().alias("place")), "fingerprinted-documents")
    order = F.struct(F.col("row.doc_id").isNull(), "row.doc_id", "place")
    firsts = rows.groupBy("fingerprint").agg(F.min(order).alias("first"))
    kept = fingerprint_groups(firsts, max_bits).groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select("first.place"), "place", "left_semi").select("row.*")


def corpus_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with its fingerprint in hex."""
    return near_duplicate_groups(read_documents(spark, tables_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
