"""Order cleansing jobs and queries.

``cleanse_orders_job`` turns order-topic messages into the order table (partitioned by
creation day) and writes the rejected messages, with a reason and
a masked phone, to their own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.time import instant_parts
from shopscope.operators import orders as O
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import batch_name, not_in_other_batches, replace_batch, write_table
from shopscope.sources.served import read_served
from shopscope.sources.tables import read_table


def cleanse_orders_job(spark: SparkSession, msgs: DataFrame, orders_path: str, rejects_path: str) -> DataFrame:
    """Write the order table and the rejects (partitioned by the message's UTC day).

    Running a batch again changes nothing; later batches add their orders to the same days,
    and a message that two batches deliver is stored once.
    """
    batch = batch_name(msgs, *O.MSG_KEYS)
    classified = O.classify_orders(msgs, keep=("msg_ts",))
    orders = classified.where("reason IS NULL").drop("reason", "msg_ts")
    replace_batch(not_in_other_batches(orders, orders_path, "create_date", list(O.MSG_KEYS), batch), orders_path,
                  "create_date", batch)
    msg_date, _, _ = instant_parts(F.col("msg_ts"))
    rejects = classified.where("reason IS NOT NULL").select(
        *O.MSG_KEYS, "reason", "consignee_tel", msg_date.alias("msg_date"))
    replace_batch(not_in_other_batches(rejects, rejects_path, "msg_date", list(O.MSG_KEYS), batch), rejects_path,
                  "msg_date", batch)
    return read_served(spark, orders_path, "order")


# ---------------------------------------------------------------- registered queries

def _msgs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_msgs")


def order_cleansing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the order table and rejects from the order topic; the table as written."""
    root = fresh_dir(spark, "order_cleansing")
    return cleanse_orders_job(spark, _msgs(spark, tables_dir), f"{root}/orders", f"{root}/rejects")


def order_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_rejects(_msgs(spark, tables_dir))


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed order rows; messages that are not JSON objects go to a rejects table."""
    rows, rejects = O.decode_orders(_msgs(spark, tables_dir))
    write_table(rejects, f"{fresh_dir(spark, 'decode_orders')}/rejects")
    return rows


def mask_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.mask_phones(_msgs(spark, tables_dir))


def order_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_time_parts(_msgs(spark, tables_dir))


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
_ORDER_TEXT = ", ".join(
    f"json_extract_string(j, '$.{k}') AS {n}" for n, k in [
        ("id", "id"), ("user_id", "userId"), ("area", "area"), ("consignee", "consignee"),
        ("consignee_tel_raw", "consigneeTel"), ("delivery_address", "deliveryAddress"),
        ("order_comment", "orderComment"), ("order_status", "orderStatus"), ("payment_way", "paymentWay"),
        ("img_url", "imgUrl"), ("amount_text", "totalAmount"), ("create_time", "createTime"),
        ("operate_time", "operateTime"), ("expire_time", "expireTime"), ("tracking_no", "trackingNo"),
        ("parent_order_id", "parentOrderId"), ("out_trade_no", "outTradeNo"), ("trade_body", "tradeBody"),
    ])

ORDERS_CTE = f"""
WITH p AS (SELECT topic_partition, msg_offset, CASE WHEN json_valid(value) THEN value END AS j FROM order_msgs),
d AS (
  SELECT topic_partition, msg_offset, coalesce(json_type(j) = 'OBJECT', false) AS is_object,
         json_type(j, '$.totalAmount') AS amount_kind, {_ORDER_TEXT}
  FROM p),
e AS (
  SELECT *,
    coalesce(regexp_full_match(create_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]+)?')
             AND try_strptime(substr(create_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok,
    (amount_kind IS NULL OR amount_kind = 'NULL' OR amount_kind IN ('UBIGINT', 'BIGINT', 'DOUBLE')
     OR (amount_kind = 'VARCHAR' AND regexp_full_match(amount_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) AS amount_ok,
    substring(consignee_tel_raw, 1, 4) || '*******' AS consignee_tel,
    CAST(round(TRY_CAST(amount_text AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS amount
  FROM d),
o AS (
  SELECT topic_partition, msg_offset, id, user_id, area, consignee, consignee_tel, delivery_address,
         order_comment, order_status, payment_way, img_url, amount AS total_amount, create_time, operate_time,
         expire_time, tracking_no, parent_order_id, out_trade_no, trade_body,
         CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
         substr(create_time, 12, 2) AS create_hour, substr(create_time, 12, 5) AS create_hour_minute
  FROM e WHERE is_object AND time_ok AND amount_ok)
"""

ORDER_CLEANSING_SQL = ORDERS_CTE + "SELECT * FROM o"

ORDER_REJECTS_SQL = ORDERS_CTE + """
SELECT topic_partition, msg_offset,
       CASE WHEN NOT is_object THEN 'malformed' WHEN NOT time_ok THEN 'bad_time' ELSE 'bad_amount' END AS reason,
       consignee_tel
FROM e WHERE NOT is_object OR NOT time_ok OR NOT amount_ok
"""

DECODE_ORDERS_SQL = ORDERS_CTE + """
SELECT topic_partition, msg_offset, id, user_id, area, consignee, consignee_tel_raw AS consignee_tel,
       delivery_address, order_comment, order_status, payment_way, img_url,
       CASE WHEN amount_ok THEN amount END AS total_amount, create_time, operate_time, expire_time, tracking_no,
       parent_order_id, out_trade_no, trade_body
FROM e WHERE is_object
"""

MASK_PHONE_SQL = ORDERS_CTE + "SELECT topic_partition, msg_offset, consignee_tel FROM e WHERE is_object"

ORDER_TIME_PARTS_SQL = ORDERS_CTE + """
SELECT topic_partition, msg_offset, CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
       substr(create_time, 12, 2) AS create_hour, substr(create_time, 12, 5) AS create_hour_minute
FROM e WHERE is_object AND time_ok
"""
