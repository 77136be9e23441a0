"""The order table as it stands after the change log's inserts, updates and deletes.

What matters of an order's changes is the latest insert, the latest delete, and the latest
value written to each column.  All of these are maxima by position in the log, so changes can
be summed up in parts, in any order and more than once: parts of the log that arrive out of
order, or twice, give the same table, and an order with very many changes is summed up before
it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope import schemas
from shopscope.functions.money import is_decimal_text, to_money
from shopscope.functions.text import mask_phone
from shopscope.operators.changes import DEFAULT_DATABASE, DEFAULT_TABLE, ROW_DATA, image_value

VALUE_COLUMNS = [name for name in schemas.ORDER_FIELDS if name != "id"]
REASON_NO_ID = "no_id"

_AT = [T.StructField("entry_seq", T.LongType()), T.StructField("row_no", T.IntegerType())]
#: One row per order: when it was last inserted and deleted, and the last write to each column.
ORDER_STATE = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("inserted", T.StructType(_AT)), T.StructField("deleted", T.StructType(_AT))]
    + [T.StructField(name, T.StructType(_AT + [T.StructField("value", T.StringType())])) for name in VALUE_COLUMNS])


def row_changes(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Every changed row of one table with the image that counts: the one before a delete, else the
    one after.  Entries read twice give their rows twice.

    Columns: entry_seq, row_no, event_type, execute_time, image, id.
    """
    kept = changes.where((F.col("entry_type") == ROW_DATA) & (F.col("db_name") == database) & (F.col("table_name") == table)
                         & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    rows = kept.select("entry_seq", "event_type", "execute_time", F.posexplode("rows").alias("row_no", "row"))
    image = F.when(F.col("event_type") == "DELETE", F.col("row.before")).otherwise(F.col("row.after"))
    return rows.select("entry_seq", "row_no", "event_type", "execute_time", image.alias("image")).withColumn(
        "id", image_value(F.col("image"), "id"))


def merge_order_states(states: DataFrame) -> DataFrame:
    """Order states from several parts of the change log as one row per order."""
    return states.groupBy("id").agg(*[F.max(name).alias(name) for name in ORDER_STATE.fieldNames() if name != "id"])


def order_states(rows: DataFrame) -> DataFrame:
    """The state of each order after the rows of ``row_changes``; rows without id are left out."""
    def written(name: str) -> Column:
        named = F.exists("image", lambda c: c["name"] == name) & (F.col("event_type") != "DELETE")
        return F.when(named, F.struct("entry_seq", "row_no", image_value(F.col("image"), name).alias("value")))

    def at(event: str) -> Column:
        return F.when(F.col("event_type") == event, F.struct("entry_seq", "row_no"))

    return merge_order_states(rows.where("id IS NOT NULL").select(
        "id", at("INSERT").alias("inserted"), at("DELETE").alias("deleted"), *[written(n).alias(n) for n in VALUE_COLUMNS]))


def with_order_values(states: DataFrame) -> DataFrame:
    """Order columns (phone masked) of each state, and ``present``: whether the order exists.

    A column has its last written value, if that was written by the order's last insert or
    after it.  Orders that don't exist have no values.
    """
    present = F.col("inserted").isNotNull() & (F.col("deleted").isNull() | (F.col("inserted") > F.col("deleted")))

    def value(name: str) -> Column:
        own = F.struct(F.col(name)["entry_seq"], F.col(name)["row_no"]) >= F.struct("inserted.entry_seq", "inserted.row_no")
        return F.when(present & own, F.col(name)["value"])

    def typed(name: str) -> Column:
        if name == "total_amount":
            return F.when(is_decimal_text(value(name)), to_money(value(name)))
        return mask_phone(value(name)) if name == "consignee_tel" else value(name)

    return states.select("id", *[typed(n).alias(n) for n in VALUE_COLUMNS], present.alias("present")).select(
        *schemas.ORDER_FIELDS, "present")


def current_orders(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """The orders that exist after all given changes."""
    return with_order_values(order_states(row_changes(changes, database, table))).where("present").drop("present")


def payments(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = "payment_info") -> DataFrame:
    """Inserted payments, each once: entry_seq, row_no, order_id, amount, and the reason why one
    can't be used, if any."""
    rows = row_changes(changes, database, table).where("event_type = 'INSERT'")
    read = rows.select("entry_seq", "row_no", image_value(F.col("image"), "order_id").alias("order_id"),
                       image_value(F.col("image"), "total_amount").alias("text")).distinct()
    reason = F.when(F.col("order_id").isNull(), "no_order_id").when(~is_decimal_text(F.col("text")), "bad_amount")
    return read.select("entry_seq", "row_no", "order_id", to_money(F.col("text")).alias("amount"), reason.alias("reason"))


def reconcile_payments(orders: DataFrame, paid: DataFrame) -> DataFrame:
    """Every order id of current orders or usable payments: what it costs, what was paid, what is open."""
    sums = paid.groupBy("order_id").agg(F.count("*").alias("payments"), F.sum("amount").alias("paid_amount"))
    both = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("order_exists"), F.col("total_amount").alias("order_amount"))
    amount = F.coalesce("paid_amount", F.lit(0)).cast("decimal(28,2)")
    return both.join(sums, "order_id", "full").select(
        "order_id", F.coalesce("order_exists", F.lit(False)).alias("order_exists"), "order_amount",
        F.coalesce("payments", F.lit(0)).cast("long").alias("payments"), amount.alias("paid_amount"),
        (F.col("order_amount") - amount).cast("decimal(28,2)").alias("open_amount"))
