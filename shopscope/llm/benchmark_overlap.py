"""Find benchmark passages in documents by a prefix-filtered join on rare shingles.

An item window is ten consecutive words of a benchmark item (all of them if it has
fewer).  A document that contains a window contains all of its shingles, so one shingle,
the rarest in the corpus, is enough to find the candidates: it is the whole prefix that
exact containment needs.  A candidate's position fixes where the window would start; what
would begin before the document or end behind it is dropped, and the rest is compared
word by word.

The benchmark is cut into parts of bounded size.  Each part is sent to all executors and
all documents are read once to count its shingles and once to find its windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.common import WindowHashes, WordHashes, read_documents, ship_package, stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
PART_BYTES = 4 << 20
#: Lower-cases A-Z, keeps a-z, 0-9 and everything beyond ASCII, and blanks the rest.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                 for c in range(256))
_OVERLAP = "struct<n_words: long, n_hit: long, spans: array<array<int>>, items: array<string>>"
_WORDS, _WINDOWS = WordHashes(), WindowHashes()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_LETTERS).split()


def _item_windows(items: list, window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Distinct windows of (item id, text) rows, with the items that have them."""
    found = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found[tuple(words[i:i + window])].add(item_id)
    return found


def _shingles(words: np.ndarray, n: int) -> np.ndarray:
    return _WINDOWS.of(words, n)


def _look_up(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that a sorted array holds, and their places in it."""
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    places = np.flatnonzero(ordered[at] == values)
    return places, at[places]


def _count_shingles(vocabulary):
    """How often each shingle of the benchmark part occurs in a task's documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        totals = {n: np.zeros(len(ordered), np.int64) for n, ordered in known.items()}
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = _WORDS.of(words_of(text))
                for n, ordered in known.items():
                    totals[n] += np.bincount(_look_up(_shingles(words, n), ordered)[1], minlength=len(ordered))
        for n, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(seen), n, np.int32)), pa.array(seen), pa.array(total[seen])], ["size", "place", "n"])
    return run


def _prefixes(documents: DataFrame, windows: list[tuple[bytes, ...]]) -> dict[int, tuple[np.ndarray, list]]:
    """By shingle size: the rarest shingles, sorted, and for each its windows with the
    shingle's offset.  Documents are counted over all rows."""
    hashes = [_WORDS.of(list(window)) for window in windows]
    shingles = [_shingles(own, min(SHINGLE_WORDS, len(own))) for own in hashes]
    by_size = defaultdict(list)
    for own, found in zip(hashes, shingles):
        by_size[min(SHINGLE_WORDS, len(own))].append(found)
    vocabulary = {n: np.unique(np.concatenate(found)) for n, found in by_size.items()}
    counts = {n: np.zeros(len(ordered), np.int64) for n, ordered in vocabulary.items()}
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    rows = (documents.select("text").mapInArrow(_count_shingles(shared), "size int, place long, n long")
            .groupBy("size", "place").agg(F.sum("n").alias("n")).collect())
    for size, place, n in rows:
        counts[size][place] = n
    found = {n: defaultdict(list) for n in vocabulary}
    for i, (own, of_window) in enumerate(zip(hashes, shingles)):
        n = min(SHINGLE_WORDS, len(own))
        places = np.searchsorted(vocabulary[n], of_window)
        offset = int(np.lexsort((places, counts[n][places]))[0])
        found[n][of_window[offset]].append((i, offset))
    return {n: (np.array(keys := sorted(x), np.uint64), [x[k] for k in keys]) for n, x in found.items()}


def _mark(part):
    """Column function: adds a benchmark part's hits to what earlier parts found."""
    def run(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        windows, items, prefixes = part.value
        out = []
        for text, before in zip(texts.to_pylist(), earlier.to_pylist()):
            words = words_of(text)
            hashes = _WORDS.of(words)
            spans, found = (before["spans"], set(before["items"])) if before else ([], set())
            for n, (ordered, candidates) in prefixes.items():
                for place, key in zip(*(x.tolist() for x in _look_up(_shingles(hashes, n), ordered))):
                    for i, offset in candidates[key]:
                        start, length = place - offset, len(windows[i])
                        if 0 <= start <= len(words) - length and tuple(words[start:start + length]) == windows[i]:
                            spans.append((start, start + length))
                            found |= items[i]
            merged = _merge(spans)
            out.append((len(words), sum(stop - start for start, stop in merged), merged, sorted(found)))
        fields = zip(*out) if out else [()] * 4
        span = pa.list_(pa.list_(pa.int32()))
        return pa.StructArray.from_arrays(
            [pa.array(x, t) for x, t in zip(fields, (pa.int64(), pa.int64(), span, pa.list_(pa.string())))],
            ["n_words", "n_hit", "spans", "items"])
    return F.arrow_udf(run, _OVERLAP)


def _merge(spans: list) -> list[list[int]]:
    """Overlapping and adjoining (start, stop) spans as one, in order."""
    out: list[list[int]] = []
    for start, stop in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return out


def find_benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents with a struct ``overlap``: n_words, n_hit, the spans of hit words as
    [first, last + 1] pairs, and the sorted ids of the items found.

    ``documents`` needs a text; its other columns are kept, one named ``overlap`` is
    replaced.  ``benchmark`` has item_id and text.  A word is hit if it lies in any
    occurrence of an item window.  Null and empty texts have no words, and items without
    words find nothing.  Items that share an id count once; an item without id marks
    words but isn't listed.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    texts = documents.select(F.col("text").cast("binary").alias("text"))
    found = documents.withColumn("overlap", F.lit(None).cast(_OVERLAP))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        item_windows = _item_windows(rows, window)
        windows = list(item_windows)
        shared = spark.sparkContext.broadcast(
            (windows, [item_windows[w] - {None} for w in windows], _prefixes(texts, windows) if windows else {}))
        found = found.withColumn("overlap", _mark(shared)(F.col("text").cast("binary"), "overlap"))
        if part < parts - 1:
            found = stored(found, "benchmark-overlap")
    return found


def benchmark_overlap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    found = find_benchmark_overlap(read_documents(spark, tables_dir).select("doc_id", "text"),
                                   read_documents(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"))


def without_benchmark_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any benchmark item, with all their columns."""
    rows = documents.select("text", F.struct("*").alias("row"))
    return find_benchmark_overlap(rows, benchmark).where("overlap.n_hit = 0").select("row.*")
