"""Message topics as streams of unkeyed strings.

In production a topic is a Kafka topic; offline, a folder of files.  Both give the same
columns: ``topic_partition``, ``msg_offset``, ``msg_ts`` and ``value``.  Offsets are kept in
the consuming query's checkpoint, so a restart resumes after the last processed message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.sources.tables import make_folder, stream_table


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                       starting_offsets: str = "latest") -> DataFrame:
    """Subscribe to one Kafka topic as message strings.

    With no stored offsets the stream starts at the newest message, like a consumer
    group without committed offsets; afterwards the checkpoint decides.
    Needs the spark-sql-kafka package on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def file_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None) -> DataFrame:
    """The order topic landed as parquet files with the topic's columns."""
    return stream_table(spark, folder, "order_msgs", max_files_per_trigger, file_glob)


def topic_source(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Order messages as a stream: one row per (topic_partition, msg_offset), value untouched."""
    return file_topic_stream(spark, folder, max_files_per_trigger, file_glob).select(
        "topic_partition", "msg_offset", "msg_ts", "value")


def text_topic_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of a topic folder as the jobs publish them, one JSON text per line.

    Text lines have no broker position: partition and offset are null.  A topic without
    messages yet may lack its folder, which is then made.
    """
    make_folder(spark, folder)
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(
        F.lit(None).cast("int").alias("topic_partition"), F.lit(None).cast("long").alias("msg_offset"),
        F.current_timestamp().alias("msg_ts"), "value")


def stamped_records(messages: DataFrame) -> DataFrame:
    """Published log messages as log records again: their stamped ``ts`` is the arrival time."""
    ts = F.get_json_object("value", "$.ts").cast("long")
    return messages.select(F.lit(None).cast("long").alias("log_seq"), F.timestamp_millis(ts).alias("received_at"),
                           F.col("value").alias("body"))
