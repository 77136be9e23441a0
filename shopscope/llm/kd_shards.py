"""Cut a corpus into shards of near equal bytes with a k-d tree over its metadata.

The tree starts with all documents.  Each region that is to hold more than one shard is
split along its widest dimension at the weighted median, or at the matching fraction if
its number of shards is odd, until every leaf has the bytes of one shard.  Documents that
agree in a dimension are ordered by hash, so a split never has to put them on one side.

Only the tree's few numbers for each region are ever brought together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscope.llm.common import read_documents, stored
from shopscope.llm.weighted_cuts import weighted_cuts

SHARDS = 8
_PLACES = (1 << 28) - 1


def alphabetic_place(text: Column) -> Column:
    """The first six bytes of a text as a number, so that similar names lie together."""
    start = F.rpad(F.hex(F.substring(text.cast("binary"), 1, 6)), 12, "0")
    return F.conv(start, 16, 10).cast("double")


def document_size() -> Column:
    """UTF-8 bytes of the text and one more, so that every document has some."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def document_dimensions() -> list[Column]:
    """Length on a logarithmic scale, source and language."""
    return [F.log2(document_size()), alphabetic_place(F.col("source")), alphabetic_place(F.col("lang"))]


def _with_keys(documents: DataFrame, dimensions: list[Column]) -> DataFrame:
    """Add ``keys``, for each dimension the place between its least and greatest value in
    28 bits and 32 bits of hash, and ``hash``.  Null lies below everything."""
    ends = documents.agg(*(f(d.cast("double")) for d in dimensions for f in (F.min, F.max))).first()
    keys = []
    for d, low, high in zip(dimensions, ends[::2], ends[1::2]):
        width = (high - low if low is not None else 0) or 1.0
        place = F.coalesce(F.greatest(F.lit(1), ((d - F.lit(low)) / F.lit(width) * _PLACES).cast("long")), F.lit(0))
        keys.append(F.shiftleft(place.cast("long"), 32) + F.col("hash"))
    return (documents.withColumn("hash", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 32))
            .withColumn("keys", F.array(*keys)))


def _split(rows: DataFrame, splits: DataFrame) -> DataFrame:
    """Move rows on from regions (``shard``, the region's first, and ``shards``, their number)."""
    above = F.coalesce(F.element_at("keys", F.col("dimension")) >= F.col("cut"), F.lit(False))
    half, whole = F.floor(F.col("shards") / 2).cast("int"), F.col("cut").isNull()
    return (rows.join(splits.withColumnRenamed("region", "shard"), "shard", "left")
            .select(*(c for c in rows.columns if c not in ("shard", "shards")),
                    (F.col("shard") + F.when(above, half).otherwise(0)).alias("shard"),
                    F.when(whole, F.col("shards")).when(above, F.col("shards") - half).otherwise(half).alias("shards")))


def _in_one_region(rows: DataFrame, shards: int) -> DataFrame:
    return rows.withColumn("shard", F.lit(0)).withColumn("shards", F.lit(shards))


def split_tree(rows: DataFrame, dimensions: int, shards: int) -> list[DataFrame]:
    """The splits of each level, as (region, dimension, cut), for rows with keys and size."""
    tree, rows = [], _in_one_region(rows, shards)
    for _ in range((shards - 1).bit_length()):
        key = [F.element_at("keys", i + 1) for i in range(dimensions)]
        widths = F.array(*(F.max(k) - F.min(k) for k in key))
        regions = stored(
            rows.where("shards > 1").groupBy("shard", "shards").agg(F.sum("size").alias("size"), widths.alias("widths"))
            .select(F.col("shard").alias("region"), F.array_position("widths", F.array_max("widths")).cast("int").alias("dimension"),
                    (F.col("size") * F.floor(F.col("shards") / 2) / F.col("shards")).alias("budget")), "regions")
        cuts = weighted_cuts(
            rows.join(regions, F.col("shard") == F.col("region"))
            .select(F.col("region").alias("group"), F.element_at("keys", F.col("dimension")).alias("key"), F.col("size").alias("weight")),
            regions.select(F.col("region").alias("group"), "budget"))
        tree.append(stored(regions.join(cuts, F.col("region") == F.col("group")).select("region", "dimension", "cut"), "splits"))
        rows = _split(rows, tree[-1])
    return tree


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``slot``, counting each shard's rows from 0.  Ranges of hashes are counted first,
    so rows are only ever sorted within a range."""
    rows = rows.withColumn("part", F.shiftright("hash", 20))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    upto = F.sum("n").over(Window.partitionBy("shard").orderBy("part"))
    starts = counts.select("shard", "part", (upto - F.col("n")).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("hash", "doc_id", "text_crc32"))
    return rows.withColumn("place", place).join(starts, ["shard", "part"]).withColumn("slot", F.col("start") + F.col("place") - 1)


def shard_places(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """For each document (doc_id, text, lang, source): its size, the CRC-32 of its text,
    its shard and its slot there, from 0 without gaps.

    Null texts count as empty.  Rows that repeat each other are placed one by one.  Other
    columns are left out.
    """
    dimensions = document_dimensions()
    rows = stored(_with_keys(documents.select("doc_id", "text", "lang", "source"), dimensions).select(
        "doc_id", document_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "hash", "keys"), "metadata")
    placed = reduce(_split, split_tree(rows, len(dimensions), shards), _in_one_region(rows, shards))
    return _numbered(placed).select("doc_id", "size", "text_crc32", "shard", "slot")


def with_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """All columns of the documents, and ``shard``, which replaces a column of that name."""
    dimensions = document_dimensions()
    keyed = _with_keys(documents.select("doc_id", "text", "lang", "source", F.struct("*").alias("row")), dimensions)
    rows = stored(keyed.select(document_size().alias("size"), "keys"), "metadata")
    placed = reduce(_split, split_tree(rows, len(dimensions), shards), _in_one_region(keyed.select("row", "keys"), shards))
    return placed.select(*(F.col("row")[c].alias(c) for c in documents.columns if c != "shard"), "shard")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of eight shards of near equal bytes."""
    return shard_places(read_documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
