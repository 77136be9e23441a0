"""Mix sources to target weights with thresholds on document hashes.

Each source gets a share of the whole by its weight, but no more than a few times its own
size; what it can't take is shared again among the others.  A source that must supply
more than it has repeats all of its documents, and the rest is made up by the documents
whose hash lies below a threshold.  The threshold comes from word counts summed by source
and hash range, refined only where the budget is crossed.  A smaller budget has a lower
threshold, so its documents are always part of a larger mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, stored, word_count
from shopscope.llm.weighted_cuts import hash_key, weighted_cuts

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3


def cycled_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Give the sources, in the order of their names and null last, these weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def share_targets(sources: DataFrame, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): ``share`` of all sizes divided by
    weight, where no source exceeds ``max_repeats`` times its size.

    The sources that reach their limit are those with the least room for their weight.
    Taken in that order, they are passed until the rest divides without another limit.
    The table has one row for each source and is small enough for one task.
    """
    everything = Window.partitionBy()
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    below_limit = F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))
    return (sources.withColumn("limit", F.col("source_size") * max_repeats).withColumn("level", left / weight_left)
            .withColumn("level", F.max(below_limit).over(everything))
            .withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")))
            .drop("limit", "level"))


def mixing_plan(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """For each source of (source, key, size) rows: source_size, target, how often all its
    documents are taken (``copies``) and the ``cut`` below which a key is taken once more."""
    sources = cycled_weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    targets = stored(share_targets(sources, share, max_repeats).withColumn(
        "copies", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")), "targets")
    cuts = weighted_cuts(
        sizes.select(F.col("source").alias("group"), "key", F.col("size").alias("weight")),
        targets.select(F.col("source").alias("group"), (F.col("target") - F.col("copies") * F.col("source_size")).alias("budget")))
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("group"))).drop("group")
                  .withColumnRenamed("source", "of_source"), "mixing-plan")


def _sizes(documents: DataFrame) -> DataFrame:
    return stored(documents.select("doc_id", "source", hash_key("doc_id", "text").alias("key"), word_count(F.col("text")).alias("size")), "sizes")


def _times() -> Column:
    return F.col("copies") + (F.col("key") < F.col("cut")).cast("int")


def mixed_sizes(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """For each document (doc_id, source, text): its size in words, its source's size and
    target, and the words the mix takes of it, repeats counted.

    Null and empty texts have size 0.  A null source is a source of its own.  Rows that
    repeat an id and text are taken or left together.  Other columns are left out.
    """
    sizes = _sizes(documents)
    plan = mixing_plan(sizes, weights, share, max_repeats)
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * _times()).alias("taken"))


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.0, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every document as many times as the mix takes it, all columns kept."""
    plan = mixing_plan(_sizes(documents), weights, share, max_repeats)
    rows = documents.select(F.struct("*").alias("row"), hash_key("doc_id", "text").alias("key"))
    return (rows.join(plan, F.col("row.source").eqNullSafe(F.col("of_source"))).where(_times() > 0)
            .select("row", F.explode(F.array_repeat(F.lit(0), _times()))).select("row.*"))


def corpus_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes of each."""
    return mixed_sizes(read_documents(spark, tables_dir))
