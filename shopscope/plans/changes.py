"""Change-capture jobs and queries.

``change_capture_job`` publishes each inserted order row as a lowerCamel JSON message to
the order topic (a text folder offline); ``changes_to_orders_job`` takes the same rows
straight to the order table and quarantines unusable rows.  An entry read twice is
published once: entries are de-duplicated by ``entry_seq`` after the table filter.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope import schemas
from shopscope.functions.time import instant_parts
from shopscope.operators import changes as C
from shopscope.plans import params
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import (add_batch, batch_finished, batch_name_and_days, finish_batch, not_in_other_batches,
                                   read_batch, replace_batch, settle_batch, start_batch, unsettled_batches)
from shopscope.sources.served import read_served
from shopscope.sources.tables import read_table


CHANGE_ORDER_TABLE = T.StructType(
    [T.StructField("entry_seq", T.LongType()), T.StructField("row_no", T.IntegerType())] + schemas.ORDER.fields)


ENTRY_KEYS = ["entry_seq", "row_no"]


def _batch(changes: DataFrame) -> tuple[str, list[_dt.date | None]]:
    """The name of a batch of entries and the UTC days their statements ran."""
    return batch_name_and_days(changes, instant_parts(F.col("execute_time"))[0], "entry_seq")


def _entry_rows(changes: DataFrame, database: str, table: str) -> DataFrame:
    """Inserted rows with the UTC day their statement ran (the output partition)."""
    rows = C.explode_rows(C.inserts(changes, database, table), "execute_time")
    day, _, _ = instant_parts(F.col("execute_time"))
    return rows.withColumn("entry_date", day).drop("execute_time")


def change_capture_job(spark: SparkSession, changes: DataFrame, messages_path: str, topic_path: str,
                       database: str = params.DATABASE, table: str = params.TABLE) -> DataFrame:
    """Write the messages, as a keyed table and as the topic's text folder, both by statement
    day; the batch's messages as written.

    Running a batch again changes no file, and an entry that two batches hold is published once.
    If a run ends early, the next one first publishes the messages it stored.  Runs over the same
    folders must follow one another.
    """
    batch, days = _batch(changes)
    rows = _entry_rows(changes, database, table)
    messages = rows.select("entry_seq", "row_no", C.image_to_json(F.col("after")).alias("message"), "entry_date")
    for other in unsettled_batches(spark, messages_path):
        if other != batch:
            _publish(read_batch(spark, messages_path, messages.schema, other), topic_path, other)
            settle_batch(spark, messages_path, other)
    if not batch_finished(spark, messages_path, batch):
        run = start_batch(spark, messages_path, batch)
        new = not_in_other_batches(messages, messages_path, "entry_date", ENTRY_KEYS, batch, days)
        add_batch(new, messages_path, "entry_date", batch)
        _publish(read_batch(spark, messages_path, messages.schema, batch), topic_path, batch)
        finish_batch(spark, messages_path, run)
    return read_batch(spark, messages_path, messages.schema, batch).select("entry_seq", "row_no", "message")


def _publish(written: DataFrame, topic_path: str, batch: str) -> None:
    add_batch(written.select("message", "entry_date"), topic_path, "entry_date", batch, fmt="text", rebalance=False)


def changes_to_orders_job(spark: SparkSession, changes: DataFrame, orders_path: str, rejects_path: str,
                          database: str = params.DATABASE, table: str = params.TABLE) -> DataFrame:
    """Write inserted order rows to the order table and unusable ones to the rejects, each
    entry once, whatever batches hold it."""
    batch, days = _batch(changes)
    classified = C.classify_change_orders(_entry_rows(changes, database, table), keep=("entry_date",))
    orders = classified.where("reason IS NULL").drop("reason", "entry_date")
    replace_batch(not_in_other_batches(orders, orders_path, "create_date", ENTRY_KEYS, batch), orders_path, "create_date", batch)
    rejects = classified.where("reason IS NOT NULL").select("entry_seq", "row_no", "reason", "entry_date")
    rejects = not_in_other_batches(rejects, rejects_path, "entry_date", ENTRY_KEYS, batch, days)
    replace_batch(rejects, rejects_path, "entry_date", batch)
    return read_served(spark, orders_path, "order", CHANGE_ORDER_TABLE)


# ---------------------------------------------------------------- registered queries

def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "db_changes")


def change_capture(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "change_capture")
    return change_capture_job(spark, _changes(spark, tables_dir), f"{root}/messages", f"{root}/topic")


def changes_to_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "changes_to_orders")
    return changes_to_orders_job(spark, _changes(spark, tables_dir), f"{root}/orders", f"{root}/rejects")


def change_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_source(_changes(spark, tables_dir), params.DATABASE, params.TABLE)


def change_inserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_inserts(_changes(spark, tables_dir), params.DATABASE, params.TABLE)


def change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_rows(_changes(spark, tables_dir), params.DATABASE, params.TABLE).select(
        "entry_seq", "row_no", "after")


def change_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_columns(_changes(spark, tables_dir), params.DATABASE, params.TABLE)


def change_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.change_to_json(_changes(spark, tables_dir))


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
_KEPT = f"""
WITH ent AS (
  SELECT DISTINCT ON (entry_seq) entry_seq, execute_time, table_name, event_type, rows FROM db_changes
  WHERE entry_type = 'ROWDATA' AND db_name = '{params.DATABASE}' AND table_name = '{params.TABLE}'
  ORDER BY entry_seq),
ins AS (SELECT * FROM ent WHERE event_type = 'INSERT'),
r AS (
  SELECT entry_seq, CAST(g.i - 1 AS INTEGER) AS row_no, rows[g.i].after AS after
  FROM ins, LATERAL (SELECT unnest(range(1, len(rows) + 1)) AS i) AS g)
"""

# JSON object of an image with lowerCamel keys, values as strings (SQL null as null).
_CAMEL = ("list_reduce(list_transform(string_split(c.name, '_'), lambda p, i: CASE WHEN i = 1 THEN p "
          "ELSE upper(substr(p, 1, 1)) || substr(p, 2) END), lambda a, b: a || b)")
_IMAGE_JSON = ("CAST(to_json(map_from_entries(list_transform(after, lambda c: struct_pack(k := " + _CAMEL
               + ", v := c.value)))) AS VARCHAR)")

CHANGE_SOURCE_SQL = f"""
SELECT DISTINCT ON (entry_seq) entry_seq, execute_time, event_type, rows FROM db_changes
WHERE entry_type = 'ROWDATA' AND db_name = '{params.DATABASE}' AND table_name = '{params.TABLE}'
ORDER BY entry_seq
"""

CHANGE_INSERTS_SQL = _KEPT + "SELECT entry_seq, execute_time, CAST(coalesce(len(rows), 0) AS INTEGER) AS row_count FROM ins"

CHANGE_ROWS_SQL = _KEPT + "SELECT entry_seq, row_no, after FROM r"

CHANGE_COLUMNS_SQL = _KEPT + """
SELECT entry_seq, row_no, CAST(g.k - 1 AS INTEGER) AS col_no, after[g.k].name AS name, after[g.k].value AS value
FROM r, LATERAL (SELECT unnest(range(1, len(after) + 1)) AS k) AS g
"""

CHANGE_CAPTURE_SQL = _KEPT + f"SELECT entry_seq, row_no, {_IMAGE_JSON} AS message FROM r"

CHANGE_TO_JSON_SQL = f"""
WITH ent AS (
  SELECT DISTINCT ON (entry_seq) entry_seq, table_name, rows FROM db_changes
  WHERE entry_type = 'ROWDATA' ORDER BY entry_seq),
r AS (
  SELECT entry_seq, table_name, CAST(g.i - 1 AS INTEGER) AS row_no, rows[g.i].after AS after
  FROM ent, LATERAL (SELECT unnest(range(1, len(rows) + 1)) AS i) AS g)
SELECT entry_seq, row_no, table_name, {_IMAGE_JSON} AS json FROM r WHERE len(after) > 0
"""

def _image_value(name: str) -> str:
    return f"list_extract(list_transform(list_filter(after, lambda c: c.name = '{name}'), lambda c: c.value), 1)"


CHANGES_TO_ORDERS_SQL = _KEPT + """
, d AS (SELECT entry_seq, row_no, """ + ", ".join(
    f"{_image_value(n)} AS {('amount_text' if n == 'total_amount' else n)}" for n in schemas.ORDER_FIELDS) + """
  FROM r),
e AS (
  SELECT *,
    coalesce(regexp_full_match(create_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
             AND try_strptime(substr(create_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS time_ok,
    (amount_text IS NULL OR regexp_full_match(amount_text, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')) AS amount_ok
  FROM d)
SELECT entry_seq, row_no, id, user_id, area, consignee, substring(consignee_tel, 1, 4) || '*******' AS consignee_tel,
       delivery_address, order_comment, order_status, payment_way, img_url,
       CAST(round(TRY_CAST(amount_text AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS total_amount,
       create_time, operate_time, expire_time, tracking_no, parent_order_id, out_trade_no, trade_body,
       CAST(substr(create_time, 1, 10) AS DATE) AS create_date,
       substr(create_time, 12, 2) AS create_hour, substr(create_time, 12, 5) AS create_hour_minute
FROM e WHERE time_ok AND amount_ok
"""
