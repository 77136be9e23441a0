"""Continuous order cleansing and change capture.

Cleansing is stateless: each micro-batch of order messages is decoded, validated and
appended to the order table (partitioned by creation day) or to the rejects, each sink
exactly once across restarts.  Changes go through the batch jobs, which keep an entry once
however often and far apart it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.operators import changes as C
from shopscope.operators import orders as O
from shopscope.plans.changes import change_capture_job, changes_to_orders_job
from shopscope.sinks.files import stream_snapshot, stream_to_files, stream_to_job


def start_order_cleansing(msgs: DataFrame, orders_path: str, rejects_path: str, checkpoints: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    classified = O.classify_orders(msgs)
    return [
        stream_to_files(classified.where(F.col("reason").isNull()).drop("reason"), orders_path,
                        f"{checkpoints}/orders", "create_date", trigger=trigger),
        stream_to_files(classified.where(F.col("reason").isNotNull()).select(*O.MSG_KEYS, "reason", "consignee_tel"),
                        rejects_path, f"{checkpoints}/rejects", trigger=trigger),
    ]


def start_order_amount_by_hour(msgs: DataFrame, snapshot_path: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep the amount per creation day and hour current (orders arriving days late still
    count in their own hour: the aggregate keeps every (day, hour) group)."""
    orders = O.cleanse_orders(msgs, fields=["total_amount"])
    sums = orders.groupBy("create_date", "create_hour").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("order_amount"))
    return stream_snapshot(sums, snapshot_path, checkpoint, "create_date", trigger=trigger)


def start_change_capture(changes: DataFrame, messages_path: str, topic_path: str, checkpoint: str,
                         database: str = C.DEFAULT_DATABASE, table: str = C.DEFAULT_TABLE,
                         trigger: dict | None = None) -> StreamingQuery:
    """Publish inserted rows to the order topic's folder as they are read."""
    return stream_to_job(changes, lambda batch: change_capture_job(batch.sparkSession, batch, messages_path, topic_path, database, table),
                         checkpoint, trigger)


def start_changes_to_orders(changes: DataFrame, orders_path: str, rejects_path: str, checkpoint: str,
                            database: str = C.DEFAULT_DATABASE, table: str = C.DEFAULT_TABLE,
                            trigger: dict | None = None) -> StreamingQuery:
    """Bring inserted order rows straight to the order table as they are read."""
    return stream_to_job(changes, lambda batch: changes_to_orders_job(batch.sparkSession, batch, orders_path, rejects_path, database, table),
                         checkpoint, trigger)


def start_topic_copy(msgs: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Consume the order topic into a table of messages (offsets kept in the checkpoint)."""
    return stream_to_files(msgs.select(*O.MSG_KEYS, "msg_ts", "value"), path, checkpoint, trigger=trigger)

