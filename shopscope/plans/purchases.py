"""Jobs and queries about what customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.operators import purchases as P
from shopscope.operators.orders import classify_orders
from shopscope.plans import params
from shopscope.plans.changes import CHANGES_TO_ORDERS_SQL
from shopscope.plans.orders import ORDERS_CTE
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import replace_partitions
from shopscope.sources.tables import read_table

DETAIL_TABLE = "order_detail"
DAYCOUNT_COLUMNS = "user_id STRING, sku_id STRING, sku_num BIGINT, order_count BIGINT, dt DATE"


def build_daycount_table_job(spark: SparkSession, changes: DataFrame, table: str, path: str, rejects_path: str,
                             database: str = params.DATABASE) -> DataFrame:
    """Build the catalog table ``table`` of daily units per user and SKU, stored at ``path``.

    Days that the changes hold are replaced, others stay.  Details that can't be counted go to
    the rejects with a reason.
    """
    details = P.order_details(changes, database, params.TABLE, DETAIL_TABLE)
    replace_partitions(P.user_sku_daycount(details.where("reason IS NULL")), path, "dt")
    replace_partitions(details.where("reason IS NOT NULL").select("entry_seq", "row_no", "order_id", "reason"), rejects_path, "reason")
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({DAYCOUNT_COLUMNS}) USING parquet PARTITIONED BY (dt) LOCATION '{location}'")
    spark.catalog.recoverPartitions(table)
    return spark.table(table).select("dt", "user_id", "sku_id", "sku_num", "order_count")


# ---------------------------------------------------------------- registered queries

def user_sku_daycount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the table from the order database's log under a name of its own; all its days."""
    root = fresh_dir(spark, "user_sku_daycount")
    table = root.rpartition("/")[2].replace("-", "_")
    return build_daycount_table_job(spark, read_table(spark, tables_dir, "db_changes"), table, f"{root}/table", f"{root}/rejects")


def brand_repurchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.brand_repurchase(read_table(spark, tables_dir, "sale_daycount"))


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = read_table(spark, tables_dir, "order_msgs")
    orders = classify_orders(msgs, keep=("msg_ts",), fields=["id", "user_id", "total_amount"]).where(F.col("reason").isNull())
    return P.customer_value(orders)


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
def _value(name: str) -> str:
    return f"list_extract(list_transform(list_filter(after, lambda c: c.name = '{name}'), lambda c: c.value), 1)"


USER_SKU_DAYCOUNT_SQL = f"""
WITH sold AS (SELECT DISTINCT ON (id) id, create_date, user_id FROM ({CHANGES_TO_ORDERS_SQL}) ORDER BY id, entry_seq DESC, row_no DESC),
ent AS (
  SELECT DISTINCT ON (entry_seq) entry_seq, rows FROM db_changes WHERE entry_type = 'ROWDATA' AND db_name = '{params.DATABASE}'
     AND table_name = '{DETAIL_TABLE}' AND event_type = 'INSERT' ORDER BY entry_seq),
r AS (SELECT unnest(rows).after AS after FROM ent),
d AS (SELECT {_value('order_id')} AS order_id, {_value('sku_id')} AS sku_id, {_value('sku_num')} AS units FROM r)
SELECT create_date AS dt, user_id, sku_id, CAST(sum(TRY_CAST(units AS BIGINT)) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count
FROM d JOIN sold ON order_id = id
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL AND regexp_full_match(units, '[0-9]+') GROUP BY ALL
"""

BRAND_REPURCHASE_SQL = """
WITH b AS (
  SELECT substr(dt, 1, 7) AS month, sku_category1_id, sku_tm_id, user_id, count(DISTINCT dt) AS days FROM sale_daycount
  WHERE regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL GROUP BY ALL)
SELECT month, sku_category1_id, sku_tm_id, count(*) AS buyers, count(*) FILTER (days >= 2) AS buyers_twice,
       count(*) FILTER (days >= 3) AS buyers_thrice, count(*) FILTER (days >= 2) / count(*) AS repurchase_rate
FROM b GROUP BY ALL
"""

CUSTOMER_VALUE_SQL = ORDERS_CTE + """
, last AS (
  SELECT DISTINCT ON (id) o.* FROM o JOIN order_msgs USING (topic_partition, msg_offset) WHERE id <> '' AND user_id <> ''
  ORDER BY id, msg_ts DESC, topic_partition DESC, msg_offset DESC),
u AS (
  SELECT user_id, max(create_date) AS last_order, count(*) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28, 2)) AS order_amount FROM last GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY order_amount) - 1) // count(*) OVER () AS INTEGER) AS amount_score
FROM u
"""
