"""Score document quality with a ranking learned from pairs of better and worse documents.

A Bradley-Terry model gives each document a strength, a weighted sum of its features, such
that the better document of a pair is likelier to have the greater one.  Fitting it is a
logistic regression on the feature differences of all pairs of a good and a bad document.
Each step of the fit sums up the labelled documents by range of strength, so that two ranges
stand for all pairs between them.  The strength at the quantile that parts good labels from
bad becomes a score of 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, ship_package, stored

#: Ranges of strength by which the documents of each label are summed up.
_RANGES = 128
#: Standardised features are rounded to this part of 1, so that sums of their products are
#: exact and don't depend on the order of tasks.
_GRAIN = 1024
_SYMBOLS, _CAPITALS, _DIGITS = b"#*$%&|<>{}[]=_~^\\@+/", bytes(range(65, 91)), b"0123456789"
_MARKS, _SPACES = b"!?", b" \t\n\x0b\f\r"


def features(text: bytes | None) -> list[float]:
    """Shares of symbols, capitals, digits, loud marks, repeated neighbouring words,
    repeated four-word shingles and repeated lines, each also on a logarithmic scale that
    tells small shares apart; then word length and number of words."""
    text = text or b""
    words = text.split()
    letters = max(1, sum(map(len, words)))
    lines = [line for line in text.split(b"\n") if line.strip(_SPACES)]
    shingles = max(0, len(words) - 3)

    def share_of(characters: bytes) -> float:
        return (len(text) - len(text.translate(None, characters))) / letters

    shares = [
        share_of(_SYMBOLS), share_of(_CAPITALS), share_of(_DIGITS), share_of(_MARKS),
        sum(map(eq, words, words[1:])) / max(1, len(words)),
        1 - len(set(map(hash, zip(words, words[1:], words[2:], words[3:])))) / shingles if shingles else 0.0,
        1 - len(set(lines)) / max(1, len(lines))]
    return [*shares, *(math.log(0.002 + x) for x in shares), math.log1p(letters / max(1, len(words))), math.log1p(len(words))]


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features, and the strength that parts good from bad."""

    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights - self.threshold, -500, 500)))


def _moments(examples: DataFrame, weights: np.ndarray, centre: np.ndarray, scale: np.ndarray, reach: float) -> np.ndarray:
    """By label (bad, good) and range of strength, the sum of each example's outer product with
    itself: a one and its standardised features.  The ranges lie between -reach and reach."""
    size = len(weights) + 1
    shape = (2 * _RANGES, size, size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            rows = batch.column("features").flatten().to_numpy().reshape(-1, size - 1)
            rows = np.rint((rows - centre) / scale * _GRAIN) / _GRAIN
            part = np.clip((rows @ weights / reach + 1) * (_RANGES / 2), 0, _RANGES - 1).astype(int)
            part += _RANGES * batch.column("good").to_numpy(zero_copy_only=False)
            rows = np.column_stack((np.ones(len(rows)), rows))
            for i in np.unique(part):
                own = rows[part == i]
                sums[i] += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()])], ["sums"])

    parts = examples.mapInArrow(run, "sums binary").rdd.map(lambda row: np.frombuffer(row.sums).reshape(shape))
    return parts.treeAggregate(np.zeros(shape), np.add, np.add).reshape(2, _RANGES, size, size)


def _newton_step(moments: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """Step towards the least mean logistic loss over all pairs of a good and a bad example."""
    (n_bad, bad, bad_squares), (n_good, good, good_squares) = (
        (own[:, 0, 0], own[:, 0, 1:], own[:, 1:, 1:]) for own in (m[m[:, 0, 0] > 0] for m in moments))
    lead = (good @ weights / n_good)[:, None] - bad @ weights / n_bad
    wrong = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
    unsure, pairs = wrong * (1 - wrong), n_good.sum() * n_bad.sum()
    slope = penalty * weights - ((wrong @ n_bad) @ good - (n_good @ wrong) @ bad) / pairs
    across = good.T @ unsure @ bad
    curve = np.tensordot(unsure @ n_bad, good_squares, 1) + np.tensordot(n_good @ unsure, bad_squares, 1) - across - across.T
    return -np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)


def _parting_strength(strengths: DataFrame, below: int) -> float:
    """The middle between the ``below``-th smallest strength and the next."""
    low, high = strengths.agg(F.min("strength"), F.max("strength")).first()
    while low < high:
        part = F.least(F.floor((F.col("strength") - low) / (high - low) * 1000), F.lit(999))
        parts = sorted(strengths.where(F.col("strength").between(low, high)).groupBy(part.alias("part"))
                       .agg(F.count("*").alias("n"), F.min("strength").alias("low"), F.max("strength").alias("high")).collect())
        upto = np.cumsum([x.n for x in parts])
        at = int(np.searchsorted(upto, below))
        if upto[at] == below and at + 1 < len(parts):
            return (parts[at].high + parts[at + 1].low) / 2
        below -= int(upto[at]) - parts[at].n
        low, high = parts[at].low, parts[at].high
    return low


def fit_pairs(examples: DataFrame, penalty: float = 1e-3) -> QualityModel:
    """Fit the ranking to all ``examples`` (good, features).  Without both kinds of label every
    document scores 0.5."""
    size = len(features(b""))
    own = [F.get("features", F.lit(i)) for i in range(size)]
    n, n_good, *measures = examples.agg(F.count("*"), F.count_if("good"), *map(F.avg, own), *map(F.stddev_pop, own)).first()
    weights, reach = np.zeros(size), 1.0
    if not 0 < n_good < n:
        return QualityModel(weights, 0.0)
    centre, scale = np.array([float(f"{x:.6g}") for x in measures]).reshape(2, size)
    scale += 1e-9
    for _ in range(30):  # Newton's method on the mean logistic loss
        moments = _moments(examples, weights, centre, scale, reach)
        step = _newton_step(moments, weights, penalty)
        weights = weights + step
        spread = weights @ moments.sum(axis=(0, 1))[1:, 1:] @ weights / n
        reach = max(1e-6, 6 * math.sqrt(max(0.0, spread)))
        if np.abs(step).max() < 2e-3:  # the next would be far smaller, were it not for the ranges' width
            break
    weights = weights / scale
    strength = F.aggregate(F.zip_with("features", F.lit(weights.tolist()), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    return QualityModel(weights, _parting_strength(examples.select(strength.alias("strength")), n - n_good))


def held_out() -> Column:
    """Every third document by the CRC-32 of its id; their labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(x) for x in texts.to_pylist()], pa.list_(pa.float64()))


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to all ``labels`` (doc_id, quality 0 or 1) of documents (doc_id, text)
    that aren't held out."""
    ship_package(documents.sparkSession)
    known = labels.where(~held_out() & F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 1).alias("good"))
    # Features are taken before the join, which then moves only them and no texts.
    described = documents.where(~held_out()).select("doc_id", F.arrow_udf(_features, "array<double>")(F.col("text").cast("binary")).alias("features"))
    return fit_pairs(stored(described.join(known, "doc_id").select("good", "features"), "quality-examples"))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score between 0 and 1 of a text, null and empty ones included."""
    def run(texts: pa.Array) -> pa.Array:
        rows = np.array([features(x) for x in texts.to_pylist()]).reshape(-1, len(model.weights))
        return pa.array(model.scores(rows))
    return F.arrow_udf(run, "double")(text.cast("binary"))


def without_poor_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score 0.5 or more, all columns kept."""
    return documents.where(quality_score(learn_quality(documents, labels), F.col("text")) >= 0.5)


def corpus_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and the label it predicts."""
    documents = read_documents(spark, tables_dir)
    model = learn_quality(documents, read_documents(spark, tables_dir, "labels"))
    scored = documents.select("doc_id", held_out().alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
