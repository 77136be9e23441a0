"""Turn raw documents into sharded training data, one written stage after another.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps.  All but
the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.llm.benchmark_overlap import without_benchmark_documents
from shopscope.llm.common import read_documents, stored
from shopscope.llm.kd_shards import with_shards
from shopscope.llm.quality_ranking import without_poor_documents
from shopscope.llm.simhash_groups import one_document_of_each_group
from shopscope.llm.source_mixture import mix


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a classifier trained on the labels finds good."""
    return without_poor_documents(docs, read_documents(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints link."""
    return one_document_of_each_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_benchmark_documents(docs, read_documents(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mix(docs)


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the shard that each belongs to."""
    return with_shards(docs)


STAGES = [
    ("quality classifier", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixture", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
