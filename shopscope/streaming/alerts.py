"""Warnings about devices that several accounts use within a few minutes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.functions import json as J
from shopscope.functions.time import instant_parts
from shopscope.operators.logs import has_device
from shopscope.sinks.files import replace_batch

USERS = 3
SPAN_MINUTES = 5
#: State of a window is released once a log this much later has been read.
STATE_DELAY = "4 days"


def shared_devices(records: DataFrame, users: int = USERS, span_minutes: int = SPAN_MINUTES) -> DataFrame:
    """Devices and windows with logs of at least ``users`` accounts: mid, window_start, accounts.
    A window starts at every whole minute."""
    logs = J.parse_fields(records, "body", ["received_at"], lambda v: [
        has_device(v).alias("usable"), J.text(v, "mid").alias("mid"), J.text(v, "uid").alias("uid")])
    span = F.window("received_at", f"{span_minutes} minutes", "1 minute")
    counted = logs.where("usable AND uid <> ''").withWatermark("received_at", STATE_DELAY).groupBy("mid", span).agg(
        F.size(F.collect_set("uid")).cast("long").alias("accounts"))
    return counted.where(F.col("accounts") >= users).select("mid", F.col("window.start").alias("window_start"), "accounts")


def start_shared_device_alerts(records: DataFrame, alerts_path: str, checkpoint: str, users: int = USERS,
                               span_minutes: int = SPAN_MINUTES, trigger: dict | None = None) -> StreamingQuery:
    """Store each alert with the micro-batch that completes it, and again when its accounts grow."""
    def store(batch: DataFrame, batch_id: int) -> None:
        day, _, _ = instant_parts(F.col("window_start"))
        replace_batch(batch.withColumn("alert_date", day), alerts_path, "alert_date", f"stream-{batch_id}")

    return (shared_devices(records, users, span_minutes).writeStream.outputMode("update").foreachBatch(store)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Every alert once, with the most accounts found so far."""
    stored = spark.read.schema("mid string, window_start timestamp, accounts long").parquet(alerts_path)
    return stored.groupBy("mid", "window_start").agg(F.max("accounts").alias("accounts"))
