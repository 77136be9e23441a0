"""Queries about the behaviour of devices and users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopscope.operators import engagement as E
from shopscope.operators.actives import startups
from shopscope.operators.orders import cleanse_orders
from shopscope.plans.actives import STARTUPS_CTE
from shopscope.plans.logs import RECORDS_CTE, LogCollectionPaths, collect_logs_job, read_topic
from shopscope.plans.orders import ORDERS_CTE
from shopscope.runtime import fresh_dir
from shopscope.sources.tables import read_table


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_logs")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_orders(read_table(spark, tables_dir, "order_msgs"), fields=["id", "user_id", "create_time", "total_amount"])


def device_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.device_sessions(_logs(spark, tables_dir))


def device_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.device_retention(startups(_logs(spark, tables_dir), attributes=()))


def event_routing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collect the logs, then count what the event topic holds."""
    paths = LogCollectionPaths.under(fresh_dir(spark, "event_routing_counts"))
    collect_logs_job(spark, _logs(spark, tables_dir), paths)
    return E.event_counts(read_topic(spark, paths.topics).where("topic = 'event'"))


def shopping_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.shopping_funnel(_logs(spark, tables_dir), _orders(spark, tables_dir))


def channel_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.channel_turnover(_logs(spark, tables_dir), _orders(spark, tables_dir))


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
DEVICE_SESSIONS_SQL = RECORDS_CTE + """
, l AS (SELECT json_extract_string(j, '$.mid') AS mid, ts, startup FROM c WHERE accepted AND device),
g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) <= 1800000 THEN 0 ELSE 1 END AS opens FROM l),
s AS (SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY ts, opens DESC ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) FILTER (startup) AS startups, count(*) FILTER (NOT startup) AS events
FROM s GROUP BY mid, session
"""

DEVICE_RETENTION_SQL = STARTUPS_CTE + """
, f AS (SELECT log_date, mid, min(log_date) OVER (PARTITION BY mid) AS cohort_date FROM dau),
sizes AS (SELECT cohort_date, count(DISTINCT mid) AS cohort_size FROM f GROUP BY cohort_date)
SELECT cohort_date, CAST(log_date - cohort_date AS INTEGER) AS day_no, cohort_size, count(*) AS active
FROM f JOIN sizes USING (cohort_date) GROUP BY ALL
"""

EVENT_ROUTING_COUNTS_SQL = RECORDS_CTE + """
SELECT log_date, json_extract_string(j, '$.evid') AS evid, json_extract_string(j, '$.pgid') AS pgid, count(*) AS events
FROM c WHERE accepted AND NOT startup GROUP BY ALL
"""

SHOPPING_FUNNEL_SQL = ORDERS_CTE + """
, rec AS (SELECT received_at, CASE WHEN json_valid(body) THEN body END AS j FROM app_logs),
l AS (
  SELECT CAST(make_timestamp(epoch_us(received_at) + 8 * 3600000000) AS DATE) AS day, json_extract_string(j, '$.uid') AS usr,
         json_extract_string(j, '$.evid') AS evid FROM rec WHERE json_type(j) = 'OBJECT'),
u AS (
  SELECT day, usr, coalesce(bool_or(evid = 'clickItem'), false) AS clicked, coalesce(bool_or(evid = 'addCart'), false) AS carted
  FROM l WHERE usr <> '' GROUP BY day, usr),
b AS (SELECT DISTINCT create_date AS day, user_id AS usr FROM o)
SELECT day, count(*) AS visited, count(*) FILTER (clicked) AS clicked, count(*) FILTER (clicked AND carted) AS carted,
       count(*) FILTER (clicked AND carted AND b.usr IS NOT NULL) AS ordered
FROM u LEFT JOIN b USING (day, usr) GROUP BY day
"""

CHANNEL_TURNOVER_SQL = f"""
WITH bought AS ({ORDERS_CTE} SELECT *, epoch_ms(strptime(substr(create_time, 1, 19), '%Y-%m-%d %H:%M:%S')) - 8 * 3600000
                  + CAST(rpad(regexp_extract(create_time, '\\.([0-9]{{1,3}})', 1), 3, '0') AS BIGINT) AS moment FROM o),
starts AS ({STARTUPS_CTE} SELECT uid, ts, max_by(ch, log_seq) AS ch FROM st WHERE ch IS NOT NULL AND uid <> '' GROUP BY uid, ts)
SELECT create_date, ch, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS order_amount
FROM bought ASOF LEFT JOIN starts ON bought.user_id = starts.uid AND bought.moment >= starts.ts GROUP BY create_date, ch
"""
