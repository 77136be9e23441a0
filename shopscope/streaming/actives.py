"""Continuous daily active devices.

Startups are de-duplicated per (UTC day, device) across micro-batches.  The day's start
instant is both part of the key and the watermarked column, so state for a day is
released once a startup two days later has been seen (``state_delay``); startups of
such closed days are dropped and counted in ``numRowsDroppedByWatermark`` (a batch
rebuild from the archive recovers them).  New rows are appended to the dau table by a
file sink; running counts per day (and hour) are complete-mode aggregates over that
table's stream, kept as small snapshot tables.

``start_dau_table`` keeps no state and drops nothing: it rewrites the days of which it gets
startups, however late, from the first startups that all its micro-batches have stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopscope import schemas
from shopscope.functions.time import instant_parts
from shopscope.operators.actives import dau_rows, first_startup, startup_rejects, startups
from shopscope.sinks.files import read_batch, replace_batch, replace_partitions, stream_snapshot, stream_to_files

STATE_DELAY = "2 days"

FIRST_STARTUPS = T.StructType(
    [T.StructField(f.name, f.dataType) for f in schemas.DAU.fields if f.name not in ("log_hour", "log_hour_minute")]
    + [T.StructField("log_seq", T.LongType())])


def thin_repeats(starts: DataFrame) -> DataFrame:
    """Drop repeated (day, device) startups inside each input batch before the shuffle.

    The state store partitions by (day, device), and streaming has no adaptive skew
    handling: a device sending a large share of all lines would otherwise put that share
    of every micro-batch into one task.  After this step it contributes at most one row
    per input batch.  Which of a batch's repeats survives does not matter to the stream,
    which keeps any startup of the first micro-batch that saw the device that day.
    """

    # Defined here so that it travels to the Python workers by value: they need not be
    # able to import this package.
    def first_per_device_in_batch(batches):
        for batch in batches:
            yield batch.drop_duplicates(["log_date", "mid"])

    return starts.mapInPandas(first_per_device_in_batch, starts.schema)


def new_devices(records: DataFrame, state_delay: str = STATE_DELAY) -> DataFrame:
    """Streaming dau rows: the first startup of each (day, device) seen by the stream."""
    starts = thin_repeats(startups(records)).withColumn(
        "day_start", F.timestamp_seconds(F.unix_date("log_date").cast("long") * F.lit(86_400)))
    first = starts.withWatermark("day_start", state_delay).dropDuplicates(["day_start", "mid"])
    _, hour, minute = instant_parts(F.timestamp_millis(F.col("ts")))
    return first.withColumn("log_hour", hour).withColumn("log_hour_minute", minute).select(*schemas.DAU.fieldNames())


def start_dau(records: DataFrame, dau_path: str, checkpoint: str, state_delay: str = STATE_DELAY,
              trigger: dict | None = None) -> StreamingQuery:
    return stream_to_files(new_devices(records, state_delay), dau_path, checkpoint, "log_date", trigger=trigger)


def start_dau_table(records: DataFrame, dau_path: str, firsts_path: str, rejects_path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Keep the dau table equal to one built from everything the stream has read.

    Each micro-batch stores its own first startup of every (day, device), then rewrites its
    days from what all micro-batches have stored of them.  Repeating one changes nothing.
    Startups without a usable device go to the rejects.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        name = f"stream-{batch_id}"
        replace_batch(first_startup(startups(batch)), firsts_path, "log_date", name)
        replace_batch(startup_rejects(batch), rejects_path, "log_date", name)
        spark = batch.sparkSession
        days = [r.log_date for r in read_batch(spark, firsts_path, FIRST_STARTUPS, name).select("log_date").distinct().collect()]
        firsts = spark.read.schema(FIRST_STARTUPS).parquet(firsts_path).where(F.col("log_date").isin(days))
        replace_partitions(dau_rows(first_startup(firsts)), dau_path, "log_date")

    return (records.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_dau_counts(spark: SparkSession, dau_path: str, snapshot_path: str, checkpoint: str,
                     by_hour: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Keep the count of dau rows per day (or day and hour) current."""
    rows = spark.readStream.schema(schemas.DAU).parquet(dau_path)
    keys = ["log_date", "log_hour"] if by_hour else ["log_date"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("dau"))
    return stream_snapshot(counts, snapshot_path, checkpoint, "log_date", trigger=trigger)
