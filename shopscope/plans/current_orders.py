"""Jobs and queries over the order table as it stands now.

``apply_order_changes_job`` adds the summed-up changes of each batch to a store and rewrites
the part of the current order table that they touch.  Nothing in the store is ever rewritten,
so a run may end anywhere; the next one carries on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope import schemas
from shopscope.functions.time import instant_parts
from shopscope.operators import current_orders as C
from shopscope.plans import params
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import (add_batch, batch_finished, batch_name, finish_batch, read_batch, replace_batch,
                                   replace_partitions, settle_batch, start_batch, unsettled_batches, write_table)
from shopscope.sources.tables import read_table

#: Parts of the current order table.  A run rewrites those whose orders have changed.
BUCKETS = 32

CURRENT_ORDERS = T.StructType([f for f in schemas.ORDER.fields if f.name in schemas.ORDER_FIELDS]
                              + [T.StructField("present", T.BooleanType())])


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The orders that exist, as ``apply_order_changes_job`` wrote them."""
    return spark.read.schema(CURRENT_ORDERS).parquet(path).where("present").select(*schemas.ORDER_FIELDS)


def apply_order_changes_job(spark: SparkSession, changes: DataFrame, store_path: str, orders_path: str, rejects_path: str,
                            database: str = params.DATABASE, table: str = params.TABLE, buckets: int = BUCKETS) -> DataFrame:
    """Bring the current order table up to date with new entries of the change log.

    Runs may bring the log in any parts and order, also parts that were applied before.  Changes
    without an id go to the rejects.  An order that was deleted keeps a row without values, so
    that no part of the table runs empty and keeps its old rows.  ``buckets`` must stay the same
    for one table.  Runs over the same folders must follow one another.
    """
    batch = batch_name(changes, "entry_seq")
    if not batch_finished(spark, store_path, batch):
        interrupted = [other for other in unsettled_batches(spark, store_path) if other != batch]
        run = start_batch(spark, store_path, batch)
        rows = C.row_changes(changes, database, table)
        bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
        add_batch(C.order_states(rows).withColumn("bucket", bucket), store_path, "bucket", batch)
        rejects = rows.where("id IS NULL").select("entry_seq", "row_no", "event_type", F.lit(C.REASON_NO_ID).alias("reason"),
                                                  instant_parts(F.col("execute_time"))[0].alias("entry_date"))
        replace_batch(rejects.distinct(), rejects_path, "entry_date", batch)
        stored = T.StructType([*C.ORDER_STATE.fields, T.StructField("bucket", T.IntegerType())])
        touched = {r.bucket for name in (batch, *interrupted)
                   for r in read_batch(spark, store_path, stored, name).select("bucket").distinct().collect()}
        merged = C.merge_order_states(
            spark.read.schema(stored).parquet(store_path).where(F.col("bucket").isin(sorted(touched))))
        replace_partitions(C.with_order_values(merged).withColumn("bucket", bucket), orders_path, "bucket")
        for other in interrupted:
            settle_batch(spark, store_path, other)
        finish_batch(spark, store_path, run)
    return read_current_orders(spark, orders_path)


# ---------------------------------------------------------------- registered queries

def orders_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the whole change log; the orders that exist at its end."""
    root = fresh_dir(spark, "orders_current_state")
    return apply_order_changes_job(spark, read_table(spark, tables_dir, "db_changes"), f"{root}/store", f"{root}/orders",
                                   f"{root}/rejects")


def order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is paid and open of each order; unusable payments go to a rejects table."""
    changes = read_table(spark, tables_dir, "db_changes")
    found = C.payments(changes)
    write_table(found.where("reason IS NOT NULL").select("entry_seq", "row_no", "reason"),
                f"{fresh_dir(spark, 'order_payments')}/rejects")
    return C.reconcile_payments(C.current_orders(changes), found.where("reason IS NULL"))


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
def _value(name: str, image: str = "image") -> str:
    return f"list_extract(list_transform(list_filter({image}, lambda c: c.name = '{name}'), lambda c: c.value), 1)"


_AMOUNT = r"CASE WHEN regexp_full_match({0}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(round(CAST({0} AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END"

_ORDERS = f"""
WITH ent AS (SELECT DISTINCT ON (entry_seq) entry_seq, db_name, table_name, event_type, rows FROM db_changes WHERE entry_type = 'ROWDATA'),
r AS (SELECT entry_seq, table_name, event_type, g.i AS row_no, CASE WHEN event_type = 'DELETE' THEN rows[g.i].before ELSE rows[g.i].after END AS image
      FROM ent, LATERAL (SELECT unnest(range(1, len(rows) + 1)) AS i) AS g WHERE db_name = '{params.DATABASE}'),
c AS (SELECT *, {_value('id')} AS id, entry_seq * 1000000 + row_no AS pos FROM r
      WHERE table_name = '{params.TABLE}' AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND {_value('id')} IS NOT NULL),
last AS (SELECT id, max(pos) FILTER (event_type = 'INSERT') AS born, max(pos) FILTER (event_type = 'DELETE') AS gone FROM c GROUP BY id),
o AS (
  SELECT id, {", ".join(f"struct_extract(arg_max(struct_pack(v := {_value(n)}), pos) FILTER (len(list_filter(image, lambda c: c.name = '{n}')) > 0), 'v') AS {n}" for n in C.VALUE_COLUMNS)}
  FROM c JOIN last USING (id) WHERE born IS NOT NULL AND (gone IS NULL OR born > gone) AND pos >= born GROUP BY id),
found AS (
  SELECT {", ".join({"total_amount": f"{_AMOUNT.format('total_amount')} AS total_amount", "consignee_tel": "substring(consignee_tel, 1, 4) || '*******' AS consignee_tel"}.get(n, n) for n in schemas.ORDER_FIELDS)}
  FROM o)
"""

ORDERS_CURRENT_STATE_SQL = _ORDERS + "SELECT * FROM found"

ORDER_PAYMENTS_SQL = _ORDERS + f"""
, paid AS (
  SELECT {_value('order_id')} AS order_id, {_AMOUNT.format(_value('total_amount'))} AS amount FROM r
  WHERE table_name = 'payment_info' AND event_type = 'INSERT'),
sums AS (SELECT order_id, count(*) AS payments, sum(amount) AS paid FROM paid WHERE order_id IS NOT NULL AND amount IS NOT NULL GROUP BY order_id)
SELECT coalesce(found.id, sums.order_id) AS order_id, found.id IS NOT NULL AS order_exists, total_amount AS order_amount, coalesce(payments, 0) AS payments,
       CAST(coalesce(paid, 0) AS DECIMAL(28, 2)) AS paid_amount, CAST(total_amount - coalesce(paid, 0) AS DECIMAL(28, 2)) AS open_amount
FROM found FULL JOIN sums ON found.id = sums.order_id
"""
