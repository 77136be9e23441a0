"""Report queries: daily and hourly devices and order amounts, day over day, by
dimension, estimated counts, and the day's headline figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import reports as R
from shopscope.operators.orders import cleanse_orders
from shopscope.plans import params
from shopscope.plans.actives import STARTUPS_CTE
from shopscope.plans.orders import ORDERS_CTE
from shopscope.sources.tables import read_table


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "app_logs")


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_orders(read_table(spark, tables_dir, "order_msgs"), fields=["total_amount"])


def dau_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dau_total(_logs(spark, tables_dir), params.DAY)


def dau_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dau_by_hour(_logs(spark, tables_dir), params.DAY)


def dau_hourly_vs_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dau_hourly_vs_yesterday(_logs(spark, tables_dir), params.DAY)


def dau_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dau_daily_series(_logs(spark, tables_dir))


def dau_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.dau_by_dimension(_logs(spark, tables_dir), params.DIMENSION)


def approx_dau_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_dau_by_day(_logs(spark, tables_dir))


def approx_dau_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_dau_by_dimension(_logs(spark, tables_dir), params.DIMENSION)


def order_amount_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_amount_total(_orders(spark, tables_dir), params.DAY)


def order_amount_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_amount_by_hour(_orders(spark, tables_dir), params.DAY)


def order_amount_hourly_vs_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_amount_hourly_vs_yesterday(_orders(spark, tables_dir), params.DAY)


def order_amount_daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.order_amount_daily_series(_orders(spark, tables_dir))


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_totals(R.dau_total(_logs(spark, tables_dir), params.DAY),
                          R.order_amount_total(_orders(spark, tables_dir), params.DAY))


def hourly_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The realtime hourly answers for the day, by metric id: dau and orderAmount."""
    logs, orders = _logs(spark, tables_dir), _orders(spark, tables_dir)
    answers = [R.hourly_report_json(R.hourly_vs_yesterday(m, logs, orders, params.DAY))
               .select(F.lit(m).alias("id"), "report") for m in R.HOURLY_METRICS]
    return answers[0].unionByName(answers[1])


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
_DAY = params.DAY

DAU_TOTAL_SQL = STARTUPS_CTE + f"""
SELECT DATE '{_DAY}' AS day, (SELECT count(*) FROM dau WHERE log_date = DATE '{_DAY}') AS dau
"""

DAU_BY_HOUR_SQL = STARTUPS_CTE + f"""
SELECT log_hour, count(*) AS dau FROM dau WHERE log_date = DATE '{_DAY}' GROUP BY log_hour
"""

DAU_HOURLY_VS_YESTERDAY_SQL = STARTUPS_CTE + f"""
SELECT log_hour AS hour,
       nullif(count(*) FILTER (WHERE log_date = DATE '{_DAY}'), 0) AS today,
       nullif(count(*) FILTER (WHERE log_date = DATE '{_DAY}' - INTERVAL 1 DAY), 0) AS yesterday
FROM dau WHERE log_date IN (DATE '{_DAY}', DATE '{_DAY}' - INTERVAL 1 DAY)
GROUP BY log_hour
"""

DAU_DAILY_SERIES_SQL = STARTUPS_CTE + "SELECT log_date, count(*) AS dau FROM dau GROUP BY log_date"

DAU_BY_DIMENSION_SQL = STARTUPS_CTE + f"""
SELECT log_date, {params.DIMENSION} AS value, count(*) AS dau FROM dau GROUP BY log_date, {params.DIMENSION}
"""

ORDER_AMOUNT_TOTAL_SQL = ORDERS_CTE + f"""
SELECT DATE '{_DAY}' AS day,
       CAST(coalesce((SELECT sum(total_amount) FROM o WHERE create_date = DATE '{_DAY}'), 0) AS DECIMAL(28, 2)) AS order_amount
"""

ORDER_AMOUNT_BY_HOUR_SQL = ORDERS_CTE + f"""
SELECT create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS order_amount
FROM o WHERE create_date = DATE '{_DAY}' GROUP BY create_hour
"""

ORDER_AMOUNT_HOURLY_VS_YESTERDAY_SQL = ORDERS_CTE + f"""
SELECT create_hour AS hour,
  CAST(CASE WHEN count(*) FILTER (WHERE create_date = DATE '{_DAY}') > 0
       THEN coalesce(sum(total_amount) FILTER (WHERE create_date = DATE '{_DAY}'), 0) END AS DECIMAL(28, 2)) AS today,
  CAST(CASE WHEN count(*) FILTER (WHERE create_date = DATE '{_DAY}' - INTERVAL 1 DAY) > 0
       THEN coalesce(sum(total_amount) FILTER (WHERE create_date = DATE '{_DAY}' - INTERVAL 1 DAY), 0) END
       AS DECIMAL(28, 2)) AS yesterday
FROM o WHERE create_date IN (DATE '{_DAY}', DATE '{_DAY}' - INTERVAL 1 DAY)
GROUP BY create_hour
"""

ORDER_AMOUNT_BY_DAY_HOUR_SQL = ORDERS_CTE + """
SELECT create_date, create_hour, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS order_amount
FROM o GROUP BY create_date, create_hour
"""

ORDER_AMOUNT_DAILY_SERIES_SQL = ORDERS_CTE + """
SELECT create_date, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS order_amount
FROM o GROUP BY create_date
"""

DAILY_TOTALS_SQL = f"""
WITH a AS ({DAU_TOTAL_SQL}), b AS ({ORDER_AMOUNT_TOTAL_SQL})
SELECT 'dau' AS id, '新增日活' AS name, CAST(dau AS DECIMAL(28, 2)) AS value FROM a
UNION ALL
SELECT 'orderAmount', '新增交易额', order_amount FROM b
"""
