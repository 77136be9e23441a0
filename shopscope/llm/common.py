"""What the corpus operators share: words and their hashes, and tables that cut lineage."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import shopscope
from shopscope import runtime

#: Characters between words: space, tab, newline, vertical tab, form feed, return.  They
#: are also what ``bytes.split`` splits on, so Python and SQL code see the same words.
SPACES = " \t\n\x0b\f\r"
_MAX_CACHED_WORDS = 1_000_000
_BASE = 0x9E3779B97F4A7C15


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application, so that jobs also
    run where it isn't installed on the executors."""
    context, folder = spark.sparkContext, os.path.dirname(shopscope.__file__)
    if getattr(ship_package, "shipped_to", None) == context.applicationId or not os.path.isdir(folder):
        return
    target = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="shopscope-package-")), "shopscope")
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(folder), os.path.basename(folder)))
    ship_package.shipped_to = context.applicationId


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder shared by the cluster and read it back: later steps
    start from the files, whatever happens to the executors that made them."""
    path = runtime.fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text as an array; none for null and for white space alone."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, "[ \t-\r]+")).otherwise(F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(word_array(text)).cast("long")


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it stays in the table."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_IS_LETTER = np.array([chr(c) not in SPACES for c in range(256)])
_LETTERS = np.where(_IS_LETTER, np.arange(1, 257), 0).astype(np.uint64)


def hashes_of_words(text: bytes) -> np.ndarray:
    """64-bit hashes of all words of a text at once: polynomials of their bytes, mixed."""
    data = np.frombuffer(text, np.uint8)
    letter = _IS_LETTER[data]
    starts = np.flatnonzero(letter & ~np.concatenate(([False], letter))[:-1])
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(starts, append=len(data))
    powers = np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(lengths.max() - 1, _BASE, np.uint64))))
    places = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    return _mixed(np.add.reduceat(_LETTERS[data[starts[0]:]] * powers[places], starts - starts[0]))


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class WindowHashes:
    """Hashes of every run of n consecutive words, from the words' own hashes.

    The hash of a window is a polynomial in an odd base modulo 2**64.  Running sums give
    all windows of a text in one pass, whatever their length.  Another base gives hashes
    that collide elsewhere.
    """

    def __init__(self, base: int = _BASE) -> None:
        self._base = base
        self._powers = self._inverses = np.ones(1, np.uint64)

    def of(self, words: np.ndarray, n: int) -> np.ndarray:
        if len(words) < n:
            return np.empty(0, np.uint64)
        if len(self._powers) < len(words):
            size = 2 * len(words)
            base, inverse = np.uint64(self._base), np.uint64(pow(self._base, -1, 1 << 64))
            self._powers, self._inverses = (
                np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(size - 1, x)))) for x in (base, inverse))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self._powers[:len(words)])))
        return _mixed((sums[n:] - sums[:-n]) * self._inverses[:len(words) - n + 1])


def sliding(extreme: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``np.minimum`` or ``np.maximum`` over each ``width`` neighbouring values."""
    span, out = 1, values
    while 2 * span <= width:
        out, span = extreme(out[:-span], out[span:]), 2 * span
    count = len(values) - width + 1
    return extreme(out[:count], out[width - span:][:count])
