"""App-log collection: acceptance, stamping with arrival time, routing and rejects.

Input is the landing table of app logs (``log_seq``, ``received_at``, ``collector``,
``body``).  A record delivered twice keeps its ``log_seq``; per-record outputs therefore
drop copies by ``log_seq`` (one hash aggregate with a map-side partial step).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions import json as J
from shopscope.functions.time import epoch_millis, instant_parts

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"

REASON_MALFORMED = "malformed"
REASON_NO_DEVICE = "no_device"


def one_per_record(records: DataFrame) -> DataFrame:
    """Copies of a record share ``log_seq`` and are equal in every column: keep one.

    Where only a few values of a record are wanted, decode first: bodies then stay out of
    the shuffle.

    Rows are routed by ``log_seq`` and equal rows dropped inside each task with a hash
    aggregate.  (``dropDuplicates`` on the key would plan a sort-based aggregate over
    the whole bodies, about twice as slow; copies are rare, so a map-side pre-step
    would remove almost nothing.)
    """
    return records.repartition("log_seq").distinct()


def raw_log_source(records: DataFrame) -> DataFrame:
    """One row per delivered record with its arrival time in epoch milliseconds."""
    return one_per_record(records).select(
        "log_seq", "received_at", "collector", "body", epoch_millis(F.col("received_at")).alias("ts"))


def is_startup(v) -> F.Column:
    """The object's ``type`` is exactly the JSON string ``startup`` (case and spaces matter)."""
    return F.coalesce(J.text(v, "type") == F.lit(STARTUP_TOPIC), F.lit(False))


def has_device(v) -> F.Column:
    """``mid`` is a non-empty JSON string."""
    return J.is_string(v, "mid") & F.coalesce(J.text(v, "mid") != F.lit(""), F.lit(False))


def classify(records: DataFrame) -> DataFrame:
    """Parse each record once and describe it.

    Columns: log_seq, received_at, ts, log_date (UTC), accepted, topic, value (the stamped
    JSON, for accepted records), reason ('malformed' or 'no_device', null otherwise), body.
    """
    log_date, _, _ = instant_parts(F.col("received_at"))
    staged = J.parse_fields(records, "body", ["log_seq", "received_at", "body"], lambda v: [
        J.as_object(v).alias("obj"),
        is_startup(v).alias("startup"),
        has_device(v).alias("device"),
    ]).withColumn("ts", epoch_millis(F.col("received_at"))).withColumn("log_date", log_date)
    accepted = F.col("obj").isNotNull()
    return staged.select(
        "log_seq", "received_at", "ts", "log_date",
        accepted.alias("accepted"),
        F.when(accepted, F.when(F.col("startup"), F.lit(STARTUP_TOPIC)).otherwise(F.lit(EVENT_TOPIC))).alias("topic"),
        F.when(accepted, J.with_key(F.col("obj"), "ts", F.col("ts"), F.col("body"))).alias("value"),
        F.when(~accepted, F.lit(REASON_MALFORMED))
        .when(F.col("startup") & ~F.col("device"), F.lit(REASON_NO_DEVICE)).alias("reason"),
        "body",
    )


def collect_logs(records: DataFrame) -> DataFrame:
    """Accepted records, stamped and routed: log_seq, topic, log_date, ts, value."""
    c = classify(one_per_record(records))
    return c.where("accepted").select("log_seq", "topic", "log_date", "ts", "value")


def stamp_logs(records: DataFrame) -> DataFrame:
    """Accepted records with ``ts`` set to the arrival time in ms: log_seq, stamped."""
    return collect_logs(records).select("log_seq", F.col("value").alias("stamped"))


def route_logs(records: DataFrame) -> DataFrame:
    """Topic of every accepted record: log_seq, topic."""
    return one_per_record(classify(records).where("accepted").select("log_seq", "topic"))


def archive_lines(records: DataFrame) -> DataFrame:
    """The archive's content: one stamped JSON line per accepted record, by UTC day."""
    return collect_logs(records).select("log_seq", "log_date", F.col("value").alias("line"))


def topic_messages(records: DataFrame) -> DataFrame:
    """Messages published per topic: log_seq, topic, value."""
    return collect_logs(records).select("log_seq", "topic", "value")


def log_rejects(records: DataFrame) -> DataFrame:
    """Unusable records with the first reason that applies: log_seq, reason, body."""
    return one_per_record(classify(records).where(F.col("reason").isNotNull()).select("log_seq", "reason", "body"))
