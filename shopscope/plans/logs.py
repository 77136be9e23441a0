"""Log collection jobs and queries.

``collect_logs_job`` parses every landed record once, writes the classified records as a
table (this cuts lineage: the archive, topic folders and rejects are plain selections
over it) and then writes:

* the archive: one stamped JSON line per accepted record, a text folder per UTC day;
* the topics: stamped messages in a text folder per topic (and day);
* the rejects: unreadable bodies with their reason.

Every batch has a folder of its own inside each day.  Running it again changes nothing, not
even a file, so streams that read the topics get each message once; a record that two batches
deliver is kept once.  If a run ends early, the next one first completes the outputs of the
records it stored.  Runs over the same folders must follow one another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.time import instant_parts
from shopscope.operators import logs as L
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import (add_batch, batch_finished, batch_name_and_days, finish_batch, not_in_other_batches,
                                   read_batch, settle_batch, start_batch, unsettled_batches, write_table)
from shopscope.sources.tables import read_table


@dataclass(frozen=True)
class LogCollectionPaths:
    records: str
    archive: str
    topics: str
    rejects: str

    @classmethod
    def under(cls, root: str) -> "LogCollectionPaths":
        return cls(f"{root}/records", f"{root}/archive", f"{root}/topics", f"{root}/rejects")


def collect_logs_job(spark: SparkSession, records: DataFrame, paths: LogCollectionPaths) -> DataFrame:
    """Stamp, archive, route and reject; returns the batch's accepted records as written."""
    batch, days = batch_name_and_days(records, instant_parts(F.col("received_at"))[0], "log_seq")
    classified = L.classify(L.one_per_record(records)).select(
        "log_seq", "accepted", "topic", "log_date", "ts", "value", "reason",
        F.when(F.col("reason") == L.REASON_MALFORMED, F.col("body")).alias("body"))
    for other in unsettled_batches(spark, paths.records):
        if other != batch:
            _publish(read_batch(spark, paths.records, classified.schema, other), paths, other)
            settle_batch(spark, paths.records, other)
    if not batch_finished(spark, paths.records, batch):
        run = start_batch(spark, paths.records, batch)
        new = not_in_other_batches(classified, paths.records, "log_date", ["log_seq"], batch, days)
        add_batch(new, paths.records, "log_date", batch)
        _publish(read_batch(spark, paths.records, classified.schema, batch), paths, batch)
        finish_batch(spark, paths.records, run)
    written = read_batch(spark, paths.records, classified.schema, batch)
    return written.where("accepted").select("log_seq", "topic", "log_date", "ts", "value")


def _publish(written: DataFrame, paths: LogCollectionPaths, batch: str) -> None:
    """Archive, topics and rejects of a batch's stored records."""
    accepted = written.where("accepted")
    # The staged table is already laid out by day: archive and topics copy it as is.
    add_batch(accepted.select("value", "log_date"), paths.archive, "log_date", batch, fmt="text", rebalance=False)
    add_batch(accepted.select("value", "topic", "log_date"), paths.topics, ["topic", "log_date"], batch,
              fmt="text", rebalance=False)
    rejects = written.where(F.col("reason") == L.REASON_MALFORMED).select("log_seq", "reason", "body", "log_date")
    add_batch(rejects, paths.rejects, "log_date", batch, rebalance=False)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Archived lines: one row per line with its UTC day folder (log_date, value)."""
    lines = spark.read.format("text").load(archive_path)
    return lines.select("value", F.col("log_date").cast("date").alias("log_date"))


def read_topic(spark: SparkSession, topics_path: str) -> DataFrame:
    """Published messages (value, topic, log_date) of the offline topic folders."""
    msgs = spark.read.format("text").load(topics_path)
    return msgs.select("value", F.col("topic").cast("string").alias("topic"),
                       F.col("log_date").cast("date").alias("log_date"))


# ---------------------------------------------------------------- registered queries

def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_logs")


def log_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the collection job over the landed logs; the accepted, stamped and routed records."""
    paths = LogCollectionPaths.under(fresh_dir(spark, "log_collection"))
    return collect_logs_job(spark, _logs(spark, tables_dir), paths)


def raw_log_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing area as records with arrival time, one per delivered record."""
    return L.raw_log_source(_logs(spark, tables_dir))


def stamp_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted logs with the client timestamp replaced by the arrival time."""
    return L.stamp_logs(_logs(spark, tables_dir))


def route_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic of each accepted log."""
    return L.route_logs(_logs(spark, tables_dir))


def log_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the daily archive; its lines, keyed by the record they came from."""
    paths = LogCollectionPaths.under(fresh_dir(spark, "log_archive"))
    accepted = collect_logs_job(spark, _logs(spark, tables_dir), paths)
    return accepted.select("log_seq", "log_date", F.col("value").alias("line"))


def topic_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish routed messages to the per-topic folders; the published messages."""
    paths = LogCollectionPaths.under(fresh_dir(spark, "topic_sink"))
    accepted = collect_logs_job(spark, _logs(spark, tables_dir), paths)
    return accepted.select("log_seq", "topic", "value")


def log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the unusable log records, each with its first reason, to their own folder."""
    path = f"{fresh_dir(spark, 'log_rejects')}/rejects"
    write_table(L.log_rejects(_logs(spark, tables_dir)), path)
    return spark.read.schema("log_seq long, reason string, body string").parquet(path)


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
# Shared start: one row per record, the body kept as JSON only when it parses.
RECORDS_CTE = """
WITH rec AS (SELECT DISTINCT log_seq, received_at, body FROM app_logs),
p AS (
  SELECT log_seq, received_at, body,
         epoch_us(received_at) // 1000 AS ts,
         CAST(make_timestamp(epoch_us(received_at)) AS DATE) AS log_date,
         CASE WHEN json_valid(body) THEN body END AS j
  FROM rec),
c AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS accepted,
         coalesce(json_type(j, '$.type') = 'VARCHAR' AND json_extract_string(j, '$.type') = 'startup', false) AS startup,
         coalesce(json_type(j, '$.mid') = 'VARCHAR' AND json_extract_string(j, '$.mid') <> '', false) AS device
  FROM p)
"""

LOG_COLLECTION_SQL = RECORDS_CTE + """
SELECT log_seq, CASE WHEN startup THEN 'startup' ELSE 'event' END AS topic, log_date, ts,
       CAST(json_merge_patch(j, json_object('ts', ts)) AS VARCHAR) AS value
FROM c WHERE accepted
"""

RAW_LOG_SOURCE_SQL = """
SELECT DISTINCT log_seq, received_at, collector, body, epoch_us(received_at) // 1000 AS ts FROM app_logs
"""

STAMP_LOGS_SQL = RECORDS_CTE + """
SELECT log_seq, CAST(json_merge_patch(j, json_object('ts', ts)) AS VARCHAR) AS stamped FROM c WHERE accepted
"""

ROUTE_LOGS_SQL = RECORDS_CTE + """
SELECT log_seq, CASE WHEN startup THEN 'startup' ELSE 'event' END AS topic FROM c WHERE accepted
"""

LOG_ARCHIVE_SQL = RECORDS_CTE + """
SELECT log_seq, log_date, CAST(json_merge_patch(j, json_object('ts', ts)) AS VARCHAR) AS line FROM c WHERE accepted
"""

TOPIC_SINK_SQL = RECORDS_CTE + """
SELECT log_seq, CASE WHEN startup THEN 'startup' ELSE 'event' END AS topic,
       CAST(json_merge_patch(j, json_object('ts', ts)) AS VARCHAR) AS value
FROM c WHERE accepted
"""

LOG_REJECTS_SQL = RECORDS_CTE + """
SELECT log_seq, CASE WHEN NOT accepted THEN 'malformed' ELSE 'no_device' END AS reason, body
FROM c WHERE NOT accepted OR (startup AND NOT device)
"""
