"""Publishing unkeyed JSON messages to topics.

In production each message goes to a Kafka topic (needs the spark-sql-kafka package);
offline, to a text folder per topic.  Both take a frame with ``topic`` and ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscope.sinks.files import stream_to_files
from shopscope.sources.topics import text_topic_stream


def kafka_topic_sink(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Stream ``topic, value`` rows to Kafka, each row to its own topic, without a key."""
    writer = (messages.select("topic", "value").writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def folder_topic_sink(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Offline stand-in: one text folder per topic, one message per line."""
    return stream_to_files(messages.select("value", "topic"), path, checkpoint, "topic", fmt="text", trigger=trigger)


def relay_topic_folder(spark: SparkSession, folder: str, topic: str, bootstrap_servers: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Send the messages that jobs have put into a topic's folder on to a Kafka topic.

    The checkpoint keeps track of the files sent, so that every run of the relay continues
    where the last one stopped.  If the relay itself dies while sending, Kafka may get the
    messages of that moment twice.
    """
    messages = text_topic_stream(spark, folder).select(F.lit(topic).alias("topic"), "value")
    return kafka_topic_sink(messages, bootstrap_servers, checkpoint, trigger)
