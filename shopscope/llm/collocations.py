"""Find phrases whose words stand together far more often than their parts would by chance.

A suffix is what follows a position of a text, up to five words.  Counting a phrase means counting
the suffixes that begin with it.  All suffixes are routed by their leading words: each task gets a
range of them in alphabetical order, whatever its most common words are.  There a multikey
quicksort parts them word by word into smaller, equal and larger ones.  The size of an equal part
is a phrase's count, and parts that are too small for any frequent phrase are dropped at once.

Only phrases at the two ends of a range can continue in another; their counts are added up.  Equal
suffixes are counted before they are sent, and sent in compressed blocks.  Each block has its own
list of words, and its suffixes are rows of places in that list.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, ship_package, stored

MAX_WORDS = 5
MIN_COUNT = 100
TOP_PHRASES = 2000
NO_LANGUAGE = "und"
#: Suffixes that a task sorts at a time, and from how many one is drawn to set the ranges.
_RANGE_SUFFIXES = 1 << 20
_DRAWN = 1 << 14
#: Suffixes that a task counts before it sends them on.
_HELD_SUFFIXES = 1 << 21
#: Lower-cases A-Z and turns all that parts pieces into full stops.
_PIECES = bytes(c + 32 if 65 <= c <= 90 else 46 if c in b".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_STOP = b"."


def words_and_stops(text: bytes | None) -> list[bytes]:
    """The words of a text, and a full stop for each mark that parts pieces and at the end."""
    return [*(text or b"").translate(_PIECES).replace(_STOP, b" . ").split(), _STOP]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and a few suffixes, evenly drawn, with the count 0."""
    def rows() -> pa.RecordBatch:
        found = [(lang, word, n) for lang, words in counts.items() for word, n in words.items() if word != _STOP]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found) if found else [()] * 3, (pa.string(), pa.binary(), pa.int64()))],
                                          ["lang", "phrase", "n"])

    counts, place = defaultdict(Counter), _DRAWN // 2
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            words = words_and_stops(text)
            counts[lang].update(words)
            for i in range(place, len(words), _DRAWN):
                suffix = words[i:i + MAX_WORDS]
                if suffix[0] != _STOP:
                    # The space behind it tells it from a word.
                    counts[lang][b" ".join(suffix[:suffix.index(_STOP)] if _STOP in suffix else suffix) + b" "] += 0
            place = (place - len(words)) % _DRAWN if place < len(words) else place - len(words)
        if sum(map(len, counts.values())) > _HELD_SUFFIXES:
            yield rows()
    if counts:
        yield rows()


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of two words or more in order, and how often each occurs.

    ``codes`` are those of words in a row, 0 where a piece ends; shorter suffixes are filled up
    with 0.
    """
    padded = np.concatenate((codes, np.zeros(MAX_WORDS, codes.dtype)))
    starts = np.flatnonzero((codes > 0) & (padded[1:len(codes) + 1] > 0))
    rows = np.empty((MAX_WORDS, len(starts)), codes.dtype)
    for i in range(MAX_WORDS):
        rows[i] = padded[starts + i]
        if i > 1:
            rows[i][rows[i - 1] == 0] = 0
    rows = rows[:, np.lexsort([*(rows[i].astype(np.int64) << 32 | rows[i + 1] for i in range(MAX_WORDS - 2, -1, -2)), *rows[:MAX_WORDS % 2]])]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(starts)), bool), (rows[:, 1:] != rows[:, :-1]).any(axis=0))))
    return rows[:, first].T, np.diff(first, append=len(starts))


def _blocks(shared):
    """A task's suffixes in sorted blocks, one per language and range."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders, held = shared.value, defaultdict(lambda: (defaultdict(count().__next__), []))
        pack, size = zstandard.ZstdCompressor(3).compress, 0

        def rows() -> pa.RecordBatch:
            found = []
            for lang, (places, texts) in held.items():
                names = [_STOP, *sorted(places.keys() - {_STOP})]
                codes = np.empty(len(names), np.int32)
                codes[[places[name] for name in names]] = np.arange(len(names))
                suffixes, numbers = _suffixes(codes[np.concatenate(texts)])

                def words_of(row: np.ndarray) -> tuple[bytes, ...]:
                    return tuple(names[c] for c in row if c)

                first = bisect_left(borders, (lang, ()))
                own = [suffix for of, suffix in borders[first:bisect_left(borders, (lang + "\0", ()))]]
                cuts = [0, *(bisect_left(suffixes, border, key=words_of) for border in own), len(suffixes)]
                for route, (a, b) in enumerate(zip(cuts, cuts[1:]), first):
                    if a < b:
                        used = np.zeros(len(names), bool)
                        used[suffixes[a:b]] = used[0] = True
                        words = b" ".join(names[c] for c in np.flatnonzero(used))
                        own_codes = (np.cumsum(used, dtype=np.int32) - 1)[suffixes[a:b]]
                        found.append((route, lang, pack(words), pack(own_codes.T.tobytes()), pack(numbers[a:b].tobytes())))
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*found) if found else [()] * 5, (pa.int32(), pa.string(), pa.binary(), pa.binary(), pa.binary()))],
                ["route", "lang", "words", "suffixes", "numbers"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                words = words_and_stops(text)
                places, texts = held[lang]
                texts.append(np.fromiter(map(places.__getitem__, words), np.int32, len(words)))
                size += len(words)
                if size > _HELD_SUFFIXES:
                    yield rows()
                    size = 0
        if held:
            yield rows()
    return run


def equal_parts(words: np.ndarray, numbers: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey quicksort of pointers to rows of word codes (0 fills up short rows).

    Gives (row, length, sum of numbers) for each run of first words that ``least`` rows share.
    """
    parts = [(np.arange(len(words)), 0)] if len(words) else []
    while parts:
        rows, depth = parts.pop()
        keys = words[rows, depth]
        pivot = keys[len(keys) // 2]
        equal = rows[keys == pivot]
        total = int(numbers[equal].sum())
        if pivot and total >= least:
            yield int(equal[0]), depth + 1, total
            if depth + 1 < words.shape[1]:
                parts.append((equal, depth + 1))
        for part in (rows[keys < pivot], rows[keys > pivot]):
            if len(part) and numbers[part].sum() >= least:
                parts.append((part, depth))


def without_rare_words(words: np.ndarray, numbers: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row at the first word that fewer than ``least`` have at that place, as no phrase
    that many share goes on there, and leave out rows of less than two words."""
    columns = np.asfortranarray(words)
    for i in range(columns.shape[1]):
        column = columns[:, i]
        kept = (np.bincount(column, numbers) >= least)[column] & (column > 0)
        if i < 2:
            columns, numbers = np.asfortranarray(columns[kept]), numbers[kept]
        else:
            columns[~kept, i:] = 0
    return columns, numbers


def _frequent(least: int):
    def run(table: pa.Table) -> pa.Table:
        """Phrases of one range, and those at its ends however rare."""
        unpack, found = zstandard.ZstdDecompressor().decompress, []
        by_lang = defaultdict(list)
        for lang, *block in zip(*(table.column(c).to_pylist() for c in ("lang", "words", "suffixes", "numbers"))):
            by_lang[lang].append(map(unpack, block))
        for lang, blocks in by_lang.items():
            codes = defaultdict(count().__next__, {})
            codes[_STOP]
            arrays, totals, outer = [], [], []
            for words, suffixes, numbers in blocks:
                own = words.split(b" ")
                rows = np.frombuffer(suffixes, np.int32).reshape(MAX_WORDS, -1).T
                outer += [tuple(own[c] for c in rows[i] if c) for i in (0, -1)]
                arrays.append(np.array([codes[word] for word in own], np.int32)[rows])
                totals.append(np.frombuffer(numbers, np.int64))
            words, numbers = np.concatenate(arrays), np.concatenate(totals)
            names = list(codes)
            ends = {suffix[:k] for suffix in (min(outer), max(outer)) for k in range(2, len(suffix) + 1)}
            for phrase in ends:
                same = (words[:, :len(phrase)] == [codes[w] for w in phrase]).all(axis=1)
                found.append((lang, b" ".join(phrase), len(phrase), int(numbers[same].sum())))
            words, numbers = without_rare_words(words, numbers, least)
            for row, length, total in equal_parts(words, numbers, least):
                phrase = tuple(names[c] for c in words[row, :length])
                if length > 1 and phrase not in ends:
                    found.append((lang, b" ".join(phrase), length, total))
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*found) if found else [()] * 4, (pa.string(), pa.binary(), pa.int32(), pa.int64()))],
                                    ["lang", "phrase", "words", "n"])
    return run


def frequent_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(phrases, sizes): phrases of one to five words that occur ``min_count`` times, as lang, phrase,
    words and n; and the number of words of each language."""
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    counted = stored(texts.mapInArrow(_count_words, "lang string, phrase binary, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "words")
    sizes = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    total = counted.agg(F.sum("n")).first()[0] or 0
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // _RANGE_SUFFIXES))
    drawn = sorted((lang, tuple(phrase.split())) for lang, phrase in counted.where("n = 0").select("lang", "phrase").collect())
    borders = sorted({drawn[i * len(drawn) // ranges] for i in range(1, ranges)}) if drawn else []
    blocks = texts.mapInArrow(_blocks(spark.sparkContext.broadcast(borders)), "route int, lang string, words binary, suffixes binary, numbers binary")
    longer = (blocks.groupBy("route").applyInArrow(_frequent(min_count), "lang string, phrase binary, words int, n long")
              .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")))
    phrases = counted.select("lang", "phrase", F.lit(1).alias("words"), "n").union(longer.select("lang", "phrase", "words", "n")).where(F.col("n") >= min_count)
    return phrases.withColumn("phrase", F.col("phrase").cast("string")), sizes


def collocations(documents: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``documents`` needs lang and text; null counts as ``und`` and as no text.  A phrase has two to
    five words without punctuation between them and occurs ``a`` >= ``min_count`` times.  Cut in two
    parts that occur l and r times among n words, its score is 1000 * a * n / (l * r), rounded down,
    for the cut where that is least.  Phrases that always stand in one longer phrase are left out.
    Repeated documents count as often as they are there.
    """
    phrases, sizes = frequent_phrases(documents, min_count)
    phrases = stored(phrases, "phrases")
    longer = phrases.where("words > 2").withColumn("all", F.split("phrase", " "))
    inner = longer.select("lang", F.explode(F.array(*[F.array_join(F.slice("all", start, F.col("words") - 1), " ") for start in (1, 2)])).alias("phrase"), "n")
    candidates = phrases.where("words > 1").join(inner, ["lang", "phrase", "n"], "left_anti").withColumnRenamed("n", "a")
    all_words = F.split("phrase", " ")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice(all_words, F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice(all_words, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(16, 0)) * CAST(n AS DECIMAL(18, 0))) div (CAST(l AS DECIMAL(16, 0)) * CAST(r AS DECIMAL(16, 0)))")
    least = F.min(F.struct("score", "k", "l", "r", "n")).alias("cut")
    scored = cuts.join(sizes, "lang").withColumn("score", score).groupBy("lang", "phrase", "a").agg(least)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("cut.score").desc(), F.col("a").desc(), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")


def corpus_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language of the corpus."""
    return collocations(read_documents(spark, tables_dir))
