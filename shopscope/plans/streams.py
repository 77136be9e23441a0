"""Registered streaming queries.

Each runs its continuous job over the given table as a stream source, processing all
that is available (``availableNow``), and then returns the sink's committed content.
In production the same ``start_*`` functions run with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope import schemas
from shopscope.plans.changes import CHANGE_ORDER_TABLE
from shopscope.plans.logs import RECORDS_CTE, LogCollectionPaths
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import write_table
from shopscope.sources.served import read_served
from shopscope.sources.tables import stream_table_file
from shopscope.streaming import actives as SA
from shopscope.streaming import alerts as SW
from shopscope.streaming import logs as SL
from shopscope.streaming import orders as SO
from shopscope.streaming.runner import LateRows, await_all


def _stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return stream_table_file(spark, tables_dir, name)


def stream_log_collection(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_log_collection")
    paths = LogCollectionPaths.under(f"{root}/out")
    await_all([SL.start_log_collection(_stream(spark, tables_dir, "app_logs"), paths, f"{root}/checkpoint")])
    return SL.read_collected(spark, paths)


def _run_stream_dau(spark: SparkSession, tables_dir: str, root: str) -> str:
    """Run the dau stream; beside the table, record how many startups it dropped as too late."""
    dau = f"{root}/dau"
    late_rows = LateRows()
    spark.streams.addListener(late_rows)
    try:
        query = SA.start_dau(_stream(spark, tables_dir, "app_logs"), dau, f"{root}/checkpoints/dau")
        await_all([query])
        late = spark.createDataFrame([(late_rows.of_ended(query),)], "rows_dropped_by_watermark long")
    finally:
        spark.streams.removeListener(late_rows)
    write_table(late, f"{root}/late_rows")
    return dau


def stream_daily_active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_daily_active_devices")
    return read_served(spark, _run_stream_dau(spark, tables_dir, root), "dau")


def stream_dau_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_dau_total")
    dau = _run_stream_dau(spark, tables_dir, root)
    await_all([SA.start_dau_counts(spark, dau, f"{root}/counts", f"{root}/checkpoints/counts")])
    return spark.read.parquet(f"{root}/counts").select(F.col("log_date").cast("date"), F.col("dau").cast("long"))


def stream_dau_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_dau_by_hour")
    dau = _run_stream_dau(spark, tables_dir, root)
    await_all([SA.start_dau_counts(spark, dau, f"{root}/counts", f"{root}/checkpoints/counts", by_hour=True)])
    return spark.read.parquet(f"{root}/counts").select(F.col("log_date").cast("date"), "log_hour",
                                                       F.col("dau").cast("long"))


def stream_order_cleansing(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_order_cleansing")
    await_all(SO.start_order_cleansing(_stream(spark, tables_dir, "order_msgs"), f"{root}/orders",
                                       f"{root}/rejects", f"{root}/checkpoints"))
    return read_served(spark, f"{root}/orders", "order")


def stream_order_amount_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_order_amount_by_hour")
    await_all([SO.start_order_amount_by_hour(_stream(spark, tables_dir, "order_msgs"), f"{root}/sums",
                                             f"{root}/checkpoints/sums")])
    return spark.read.parquet(f"{root}/sums").select(F.col("create_date").cast("date"), "create_hour",
                                                     "order_amount")


def stream_change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_change_capture")
    await_all([SO.start_change_capture(_stream(spark, tables_dir, "db_changes"), f"{root}/messages", f"{root}/topic",
                                       f"{root}/checkpoint")])
    return spark.read.schema("entry_seq long, row_no int, message string").parquet(f"{root}/messages").select(
        "entry_seq", "row_no", "message")


def stream_changes_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_changes_to_orders")
    await_all([SO.start_changes_to_orders(_stream(spark, tables_dir, "db_changes"), f"{root}/orders", f"{root}/rejects",
                                          f"{root}/checkpoint")])
    return read_served(spark, f"{root}/orders", "order", CHANGE_ORDER_TABLE)


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "topic_source")
    msgs = stream_table_file(spark, tables_dir, "order_msgs").select("topic_partition", "msg_offset", "msg_ts", "value")
    await_all([SO.start_topic_copy(msgs, f"{root}/messages", f"{root}/checkpoints/messages")])
    return spark.read.schema(schemas.ORDER_MSGS).parquet(f"{root}/messages")


def table_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the dau and order streams to their served tables; rows per table and day."""
    root = fresh_dir(spark, "table_append")
    dau = _run_stream_dau(spark, tables_dir, root)
    await_all(SO.start_order_cleansing(_stream(spark, tables_dir, "order_msgs"), f"{root}/orders",
                                       f"{root}/rejects", f"{root}/checkpoints"))
    d = read_served(spark, dau, "dau").groupBy(F.col("log_date").alias("day")).count()
    o = read_served(spark, f"{root}/orders", "order").groupBy(F.col("create_date").alias("day")).count()
    return (d.select(F.lit("dau").alias("table_name"), "day", F.col("count").alias("rows"))
            .unionByName(o.select(F.lit("order").alias("table_name"), "day", F.col("count").alias("rows"))))


def shared_device_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "shared_device_alerts")
    await_all([SW.start_shared_device_alerts(_stream(spark, tables_dir, "app_logs"), f"{root}/alerts", f"{root}/checkpoint")])
    return SW.read_alerts(spark, f"{root}/alerts")


# ------------------------------------- SQL stating the answer (DuckDB dialect), used in tests
SHARED_DEVICE_ALERTS_SQL = RECORDS_CTE + """
, l AS (
  SELECT json_extract_string(j, '$.mid') AS mid, json_extract_string(j, '$.uid') AS uid,
         unnest(range(0, 5)) AS back, epoch_us(received_at) // 60000000 AS minute
  FROM c WHERE accepted AND device)
SELECT mid, to_timestamp((minute - back) * 60) AS window_start, count(DISTINCT uid) AS accounts
FROM l WHERE uid <> '' GROUP BY ALL HAVING count(DISTINCT uid) >= 3
"""
