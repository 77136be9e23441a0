"""The whole realtime flow, from raw logs and database changes to the day report.

Logs are collected into the startup and event topics, inserted orders into the order topic.
From there on only the topics are read: startups feed the dau table, orders the order table.

    app logs   -> collect -> startup topic -> dau table   -+-> report
    db changes -> capture -> order topic   -> order table -+

Every step remembers what it has done, so a run may bring any part of the input, again or for
the first time, and may end anywhere: the next one carries on.  Runs must follow one another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators.reports import realtime_day_report as day_report
from shopscope.plans.actives import STARTUPS_CTE
from shopscope.plans.changes import CHANGES_TO_ORDERS_SQL, change_capture_job
from shopscope.plans.logs import LogCollectionPaths, collect_logs_job
from shopscope.runtime import fresh_dir
from shopscope.sinks.topics import relay_topic_folder
from shopscope.sources.served import read_served
from shopscope.sources.tables import read_table
from shopscope.sources.topics import kafka_topic_stream, stamped_records, text_topic_stream
from shopscope.streaming.actives import start_dau_table
from shopscope.streaming.orders import start_order_cleansing
from shopscope.streaming.runner import await_all

STARTUP_TOPIC = "startup"
EVENT_TOPIC = "event"
ORDER_TOPIC = "order"


def realtime_flow_job(spark: SparkSession, records: DataFrame | None, changes: DataFrame | None, root: str,
                      kafka_servers: str | None = None) -> DataFrame:
    """Take in new logs and database changes, if any, and bring all tables under ``root`` up to
    date; the report over them.

    Topics are folders.  With ``kafka_servers`` their messages are sent on to Kafka, and the
    tables are fed from there.
    """
    logs = LogCollectionPaths.under(f"{root}/logs")
    folders = {t: f"{logs.topics}/topic={t}" for t in (STARTUP_TOPIC, EVENT_TOPIC)} | {ORDER_TOPIC: f"{root}/order_topic"}
    if records is not None:
        collect_logs_job(spark, records, logs)
    if changes is not None:
        change_capture_job(spark, changes, f"{root}/order_messages", folders[ORDER_TOPIC])
    if kafka_servers:
        await_all([relay_topic_folder(spark, folder, topic, kafka_servers, f"{root}/checkpoints/relay-{topic}")
                   for topic, folder in folders.items()])

    def messages(topic: str) -> DataFrame:
        if kafka_servers:
            return kafka_topic_stream(spark, kafka_servers, topic, starting_offsets="earliest")
        return text_topic_stream(spark, folders[topic])

    await_all([
        start_dau_table(stamped_records(messages(STARTUP_TOPIC)), f"{root}/dau", f"{root}/first_startups",
                        f"{root}/startup_rejects", f"{root}/checkpoints/dau"),
        *start_order_cleansing(messages(ORDER_TOPIC), f"{root}/orders", f"{root}/order_rejects", f"{root}/checkpoints"),
    ])
    return day_report(read_served(spark, f"{root}/dau", "dau"), read_served(spark, f"{root}/orders", "order"))


# ---------------------------------------------------------------- registered query

def realtime_day_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the flow over all landed logs and changes; devices and turnover of each day."""
    return realtime_flow_job(spark, read_table(spark, tables_dir, "app_logs"), read_table(spark, tables_dir, "db_changes"),
                             fresh_dir(spark, "realtime"))


# ------------------------------------- SQL stating the answer (DuckDB dialect), used in tests
REALTIME_DAY_REPORT_SQL = f"""
WITH devices AS ({STARTUPS_CTE} SELECT log_date AS day, count(*) AS dau FROM dau GROUP BY log_date),
bought AS ({CHANGES_TO_ORDERS_SQL}),
turnover AS (SELECT create_date AS day, count(*) AS orders, sum(total_amount) AS order_amount FROM bought GROUP BY create_date)
SELECT day, coalesce(dau, 0) AS dau, coalesce(orders, 0) AS orders, CAST(coalesce(order_amount, 0) AS DECIMAL(28, 2)) AS order_amount
FROM devices FULL JOIN turnover USING (day)
"""
