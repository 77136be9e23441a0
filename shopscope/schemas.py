"""Declared schemas of the input tables, the served tables and the decoded records."""

from pyspark.sql import types as T

STR, LONG, INT = T.StringType(), T.LongType(), T.IntegerType()
MONEY = T.DecimalType(18, 2)

APP_LOGS = T.StructType([
    T.StructField("log_seq", LONG),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("collector", STR),
    T.StructField("body", STR),
])

ORDER_MSGS = T.StructType([
    T.StructField("topic_partition", INT),
    T.StructField("msg_offset", LONG),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("value", STR),
])

CHANGE_COLUMN = T.StructType([T.StructField("name", STR), T.StructField("value", STR)])
CHANGE_IMAGE = T.ArrayType(CHANGE_COLUMN)
CHANGE_ROWS = T.ArrayType(T.StructType([
    T.StructField("before", CHANGE_IMAGE),
    T.StructField("after", CHANGE_IMAGE),
]))

DB_CHANGES = T.StructType([
    T.StructField("entry_seq", LONG),
    T.StructField("log_file", STR),
    T.StructField("log_offset", LONG),
    T.StructField("execute_time", T.TimestampType()),
    T.StructField("entry_type", STR),
    T.StructField("db_name", STR),
    T.StructField("table_name", STR),
    T.StructField("event_type", STR),
    T.StructField("rows", CHANGE_ROWS),
])

# Warehouse layout of the daily sale table, as stored.
SALE_DAYCOUNT = T.StructType([
    T.StructField("user_id", STR),
    T.StructField("sku_id", STR),
    T.StructField("user_gender", STR),
    T.StructField("user_age", INT),
    T.StructField("user_level", STR),
    T.StructField("sku_price", T.DoubleType()),
    T.StructField("sku_name", STR),
    T.StructField("sku_tm_id", STR),
    T.StructField("sku_category1_id", STR),
    T.StructField("sku_category2_id", STR),
    T.StructField("sku_category3_id", STR),
    T.StructField("sku_category1_name", STR),
    T.StructField("sku_category2_name", STR),
    T.StructField("sku_category3_name", STR),
    T.StructField("spu_id", STR),
    T.StructField("sku_num", LONG),
    T.StructField("order_count", LONG),
    T.StructField("order_amount", T.DoubleType()),
    T.StructField("dt", STR),
])

# The served sale table: same names, money as two-place decimals, day as a date.
SALE = T.StructType([
    T.StructField(f.name, MONEY if f.name in ("sku_price", "order_amount") else
                  T.DateType() if f.name == "dt" else f.dataType)
    for f in SALE_DAYCOUNT.fields
])

SEEN_DEVICES = T.StructType([T.StructField("set_key", STR), T.StructField("member", STR)])

DAU = T.StructType([
    T.StructField("log_date", T.DateType()),
    T.StructField("mid", STR),
    T.StructField("uid", STR),
    T.StructField("appid", STR),
    T.StructField("area", STR),
    T.StructField("os", STR),
    T.StructField("ch", STR),
    T.StructField("log_type", STR),
    T.StructField("vs", STR),
    T.StructField("ts", LONG),
    T.StructField("log_hour", STR),
    T.StructField("log_hour_minute", STR),
])

# Order fields: snake_case column -> lowerCamel key on the wire, amount excluded.
ORDER_TEXT_FIELDS = [
    "id", "user_id", "area", "consignee", "consignee_tel", "delivery_address", "order_comment",
    "order_status", "payment_way", "img_url",
]
ORDER_TIME_FIELDS = [
    "create_time", "operate_time", "expire_time", "tracking_no", "parent_order_id", "out_trade_no",
    "trade_body",
]
ORDER_FIELDS = ORDER_TEXT_FIELDS + ["total_amount"] + ORDER_TIME_FIELDS

ORDER = T.StructType(
    [T.StructField(n, MONEY if n == "total_amount" else STR) for n in ORDER_FIELDS]
    + [T.StructField("create_date", T.DateType()),
       T.StructField("create_hour", STR),
       T.StructField("create_hour_minute", STR)]
)


def camel(name: str) -> str:
    """snake_case -> lowerCamel, as the order wire format names its keys."""
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)
