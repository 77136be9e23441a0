"""Continuous log collection.

Each micro-batch goes through the same job as a batch of landed logs.  So a record that is
delivered twice is kept once, however far apart its copies land, no line is ever too late, and a
micro-batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopscope.plans.logs import LogCollectionPaths, collect_logs_job
from shopscope.sinks.files import stream_to_job


def start_log_collection(records: DataFrame, paths: LogCollectionPaths, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Stamp, archive, route and reject log records as they land."""
    return stream_to_job(records, lambda batch: collect_logs_job(batch.sparkSession, batch, paths), checkpoint, trigger)


def read_collected(spark: SparkSession, paths: LogCollectionPaths) -> DataFrame:
    """All accepted records collected so far."""
    stored = spark.read.schema("log_seq long, topic string, log_date date, ts long, value string, accepted boolean").parquet(paths.records)
    return stored.where("accepted").select("log_seq", "topic", "log_date", "ts", "value")
