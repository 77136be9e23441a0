"""Remove passages that occur more than once in a corpus, with Aho-Corasick automata.

A window is a fixed number of consecutive words.  Every word of a window whose word
sequence also starts elsewhere, in the same document or another, is removed.

1. Documents are packed into blocks of a few MB, written once.
2. Each window names one of its short phrases, the one with the smallest hash, so equal
   windows name equal phrases.  Only windows whose phrase recurs can recur.
3. Those windows are counted over all blocks by 128 bits of hash, which confirms the
   recurring ones.
4. For each block, the passages made of the first place of each recurring window there
   are compiled into an automaton, and all documents of the block stream through it to
   locate every occurrence.

Work and memory follow the text: a passage found in a third of all documents reaches
each block once, and no task sees more than its own blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.common import WindowHashes, hashes_of_words, read_documents, ship_package, sliding, stored

WINDOW_WORDS = 35
BLOCK_BYTES = 4 << 20
_WINDOWS, _CHECKS = WindowHashes(), WindowHashes(0xC2B2AE3D27D4EB4F)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of neighbouring documents, numbered by task and order.  Their texts are
    compressed together, as they are shuffled twice."""
    block = TaskContext.get().partitionId() << 33
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(group)]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                offsets = pa.array([0, stop - start], pa.int32())
                texts = b"".join(text or b"" for text in batch.column("text").slice(start, stop - start).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block]), pa.ListArray.from_arrays(offsets, batch.column("doc_id").slice(start, stop - start)),
                     pa.ListArray.from_arrays(offsets, pa.array(lengths[start:stop].astype(np.int32))),
                     pa.array([zstandard.compress(texts)])], ["block", "doc_ids", "lengths", "texts"])
                block += 1


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, list[bytes], np.ndarray]]:
    """Each block's number, document ids, texts, and the keys joined to it."""
    for batch in batches:
        for i in range(batch.num_rows):
            keys = batch.column("keys")[i].values if "keys" in batch.schema.names else None
            texts = zstandard.decompress(batch.column("texts")[i].as_py())
            ends = np.cumsum(batch.column("lengths")[i].values.to_numpy(), dtype=np.int64).tolist()
            yield (batch.column("block")[i].as_py(), batch.column("doc_ids")[i].values, [texts[start:end] for start, end in zip([0, *ends], ends)],
                   np.sort((keys.to_numpy() if keys is not None else np.empty(0, np.int64)).view(np.uint64)))


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _counts(block: int, hashes: list[np.ndarray]) -> pa.RecordBatch:
    keys, n = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]), return_counts=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), block)), pa.array(n)], ["key", "block", "n"])


def _phrase_words(window: int) -> int:
    return max(1, window // 3)


def _phrases(hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all phrases of a document, and for each window the phrase it names."""
    phrases = _WINDOWS.of(hashes, _phrase_words(window))
    return phrases, sliding(np.minimum, phrases, window - _phrase_words(window) + 1)


def _named_phrases(window: int):
    """Phrases that some window names, with their number of places in the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, documents, _ in _blocks(batches):
            found = []
            for text in documents:
                hashes = hashes_of_words(text)
                if len(hashes) >= window:
                    phrases, named = _phrases(hashes, window)
                    margin = np.zeros(len(phrases) - len(named), np.uint64)
                    nearby = sliding(np.maximum, np.concatenate((margin, named, margin)), len(margin) + 1)
                    found.append(phrases[nearby == phrases])
            yield _counts(block, found)
    return run


def _likely_windows(window: int):
    """Windows that name a recurring phrase, with their number of places in the block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, documents, recurring in _blocks(batches):
            found, checks = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in documents:
                hashes = hashes_of_words(text)
                if len(hashes) >= window:
                    named = _phrases(hashes, window)[1]
                    # Neighbouring windows mostly name the same phrase, which is looked up once.
                    starts = np.flatnonzero(np.concatenate(([True], named[1:] != named[:-1])))
                    likely = np.repeat(_among(named[starts], recurring), np.diff(starts, append=len(named)))
                    if likely.any():
                        found.append(_WINDOWS.of(hashes, window)[likely])
                        checks.append(_CHECKS.of(hashes, window)[likely])
            keys, first, n = np.unique(np.concatenate(found), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(np.concatenate(checks)[first].view(np.int64)),
                 pa.array(np.full(len(keys), block)), pa.array(n)], ["key", "check", "block", "n"])
    return run


class PassageFinder:
    """Finds where documents share at least ``window`` words in a row with a passage.

    The automaton holds each passage cut into pieces of half a window, so any shared
    window contains a whole piece; from there the match is extended to both sides.
    """

    def __init__(self, window: int) -> None:
        self.window, self.piece = window, (window + 1) // 2
        self.passages: list[np.ndarray] = []
        self.places: dict[str, list[tuple[int, int]]] = {}
        self.automaton = ahocorasick.Automaton()

    def add(self, words: list[bytes], hashes: np.ndarray) -> None:
        for start in range(0, len(words) - self.piece + 1, self.piece):
            key = self._text(words[start:start + self.piece])
            self.places.setdefault(key, []).append((len(self.passages), start))
        self.passages.append(hashes)

    def compile(self) -> None:
        for key, places in self.places.items():
            self.automaton.add_word(key, places)
        self.automaton.make_automaton()

    @staticmethod
    def _text(words: list[bytes]) -> str:
        return b" ".join((b"", *words, b"")).decode("latin-1")

    def covered(self, words: list[bytes], hashes: np.ndarray) -> np.ndarray:
        """For each word, whether it lies in a shared window."""
        out = np.zeros(len(words), bool)
        text = self._text(words)
        found = list(self.automaton.iter(text))
        if not found:
            return out
        ends = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == ord(" "))[1:]
        stops = (np.searchsorted(ends, [end for end, _ in found]) + 1).tolist()
        compared: dict[tuple[int, int], int] = {}  # how far, for a passage at a shift
        for stop, (_, places) in zip(stops, found):
            start = stop - self.piece
            for passage, offset in places:
                shift = start - offset
                if compared.get((passage, shift), 0) >= stop:
                    continue
                other = self.passages[passage]
                low, high = max(0, shift), min(len(words), shift + len(other))
                differ = (hashes[low:high] != other[low - shift:high - shift]).nonzero()[0]
                at = int(differ.searchsorted(start - low))
                left = low + int(differ[at - 1]) + 1 if at else low
                right = low + int(differ[at]) if at < len(differ) else high
                compared[passage, shift] = right
                if right - left >= self.window:
                    out[left:right] = True
        return out


def _first_places(documents: list[np.ndarray], recurring: np.ndarray) -> list[np.ndarray]:
    """For each document's windows, which are the block's first of a recurring kind."""
    everything = np.concatenate([np.empty(0, np.uint64), *documents])
    places = np.flatnonzero(_among(everything, recurring))
    flags = np.zeros(len(everything), bool)
    flags[places[np.unique(everything[places], return_index=True)[1]]] = True
    return np.split(flags, np.cumsum([len(x) for x in documents])[:-1]) if documents else []


def _without_repeats(window: int):
    """Each document's text without the words that the block's automaton locates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, doc_ids, block_texts, recurring in _blocks(batches):
            documents, finder = [text.split() for text in block_texts], None
            if len(recurring):
                finder = PassageFinder(window)
                hashes = list(map(hashes_of_words, block_texts))
                firsts = _first_places([_WINDOWS.of(x, window) for x in hashes], recurring)
                for words, own, first in zip(documents, hashes, firsts):
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], first.astype(np.int8), [0]))))
                    for start, stop in edges.reshape(-1, 2).tolist():
                        finder.add(words[start:stop + window - 1], own[start:stop + window - 1])
                finder.compile()
            texts, removed = [], []
            for i, words in enumerate(documents):
                if finder and len(words) >= window:
                    covered = finder.covered(words, hashes[i])
                    removed.append(int(covered.sum()))
                    texts.append(b" ".join(compress(words, (~covered).tolist()) if removed[-1] else words))
                else:
                    removed.append(0)
                    texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(texts, pa.binary()), pa.array([len(x) for x in documents], pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "text", "n_words", "n_removed"])
    return run


def _recurring(counts: DataFrame, *same: str) -> DataFrame:
    """For each block, the keys in it that have two places or more over all blocks.  Rows
    count together if they agree in the columns ``same``."""
    total = F.sum("n").over(Window.partitionBy(*same))
    return (counts.withColumn("total", total).where("total > 1")
            .groupBy("block").agg(F.collect_list("key").alias("keys")))


def remove_repeated_phrases(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents (doc_id, text) without passages of ``window`` words or more that recur.

    Returns one row per input row: doc_id, text (the kept words joined by one space),
    n_words and n_removed.  Null and empty texts have no words and give an empty text.
    Texts shorter than a window are kept whole.  Repeated rows are documents of their
    own, so their passages count as recurring.  Other columns are left out.
    """
    spark = documents.sparkSession
    ship_package(spark)
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    block_type = f"block long, doc_ids array<{doc_type}>, lengths array<int>, texts binary"
    blocks = stored(documents.select("doc_id", F.col("text").cast("binary").alias("text"))
                    .mapInArrow(_pack, block_type), "document-blocks")
    phrases = _recurring(blocks.mapInArrow(_named_phrases(window), "key long, block long, n long"), "key")
    windows = _recurring(blocks.join(phrases, "block").mapInArrow(
        _likely_windows(window), "key long, check long, block long, n long"), "key", "check")
    return (blocks.join(windows, "block", "left")
            .mapInArrow(_without_repeats(window), f"doc_id {doc_type}, text binary, n_words long, n_removed long")
            .withColumn("text", F.col("text").cast("string")))


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much recurring text each document loses, with a digest of what it keeps."""
    cleaned = remove_repeated_phrases(read_documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
