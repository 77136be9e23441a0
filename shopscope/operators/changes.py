"""Database change capture: entries of the change log to order messages and rows.

An entry (one ``entry_seq``; an entry read twice after a client restart appears as equal
copies) carries a list of changed rows, each with a before and an after image of
``(name, value)`` columns.  Inserts of one table become messages with lowerCamel keys,
or go straight to order rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope import schemas
from shopscope.functions.money import is_decimal_text, to_money
from shopscope.functions.text import snake_to_camel
from shopscope.functions.time import is_local_time
from shopscope.operators.orders import REASON_BAD_AMOUNT, REASON_BAD_TIME, order_columns, time_part_columns

ROW_DATA = "ROWDATA"
INSERT = "INSERT"
DEFAULT_DATABASE = "shopdb"
DEFAULT_TABLE = "order_info"


def one_per_entry(entries: DataFrame) -> DataFrame:
    """Copies of an entry share ``entry_seq`` and are equal in every column: keep one
    (routed by ``entry_seq``, then a hash aggregate drops equal rows in each task)."""
    return entries.repartition("entry_seq").distinct()


def _row_data(changes: DataFrame, database: str | None, table: str | None) -> DataFrame:
    cond = F.col("entry_type") == ROW_DATA
    if database is not None:
        cond = cond & (F.col("db_name") == database)
    if table is not None:
        cond = cond & (F.col("table_name") == table)
    return changes.where(cond)


def change_source(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Row-change entries of one table, each entry once: entry_seq, execute_time, event_type, rows."""
    return one_per_entry(_row_data(changes, database, table).select("entry_seq", "execute_time", "event_type", "rows"))


def inserts(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Insert entries of one table, each once (filters run before the de-duplication)."""
    kept = _row_data(changes, database, table).where(F.col("event_type") == INSERT)
    return one_per_entry(kept.select("entry_seq", "execute_time", "table_name", "rows"))


def change_inserts(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """One row per kept insert entry with its number of rows."""
    return inserts(changes, database, table).select(
        "entry_seq", "execute_time",
        F.coalesce(F.size("rows"), F.lit(0)).cast("int").alias("row_count"))


def explode_rows(entries: DataFrame, *keep: str) -> DataFrame:
    """One record per element of ``rows`` with its 0-based position and after image."""
    return entries.select("entry_seq", *keep, F.posexplode("rows").alias("row_no", "row")).select(
        "entry_seq", *keep, F.col("row_no").cast("int").alias("row_no"), F.col("row.after").alias("after"))


def change_rows(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    return explode_rows(inserts(changes, database, table))


def change_columns(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """One (name, value) pair per column of each inserted row's after image."""
    rows = change_rows(changes, database, table)
    return rows.select("entry_seq", "row_no", F.posexplode("after").alias("col_no", "col")).select(
        "entry_seq", "row_no", F.col("col_no").cast("int").alias("col_no"),
        F.col("col.name").alias("name"), F.col("col.value").alias("value"))


def image_to_json(after: Column) -> Column:
    """One JSON object of an image: lowerCamel keys, values as strings, SQL null as null.

    If several columns get the same key, the first of them counts.
    """
    pairs = F.transform(after, lambda c: F.struct(snake_to_camel(c["name"]).alias("key"), c["value"].alias("value")))

    def first_of_each(found: Column) -> Column:
        return F.map_from_entries(F.filter(found, lambda x, i: F.array_position(found["key"], x["key"]) == i + 1))
    return F.to_json(F.get(F.transform(F.array(pairs), first_of_each), F.lit(0)))


def image_value(after: Column, name: str) -> Column:
    """Value of the first column called ``name`` in an image; null when absent."""
    return F.get(F.filter(after, lambda c: c["name"] == F.lit(name)), 0)["value"]


def change_to_json(changes: DataFrame) -> DataFrame:
    """Every changed row with a non-empty after image, of any table and event, as JSON."""
    entries = one_per_entry(_row_data(changes, None, None).select("entry_seq", "table_name", "rows"))
    rows = explode_rows(entries, "table_name").where(F.size("after") > 0)
    return rows.select("entry_seq", "row_no", "table_name", image_to_json(F.col("after")).alias("json"))


def change_capture(changes: DataFrame, database: str = DEFAULT_DATABASE, table: str = DEFAULT_TABLE) -> DataFrame:
    """Inserted rows of one table as order messages: entry_seq, row_no, message."""
    rows = change_rows(changes, database, table)
    return rows.select("entry_seq", "row_no", image_to_json(F.col("after")).alias("message"))


def classify_change_orders(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Inserted order rows (entry_seq, row_no, after) as order-table columns plus the
    first reason a row cannot be used, null when it can; ``keep`` names columns to carry
    along (after the keys)."""
    fields = rows.select(
        "entry_seq", "row_no", *keep,
        *[image_value(F.col("after"), n).alias(n) for n in schemas.ORDER_FIELDS if n != "total_amount"],
        image_value(F.col("after"), "total_amount").alias("amount_text"),
    )
    reason = (
        F.when(~is_local_time(F.col("create_time")), F.lit(REASON_BAD_TIME))
        .when(F.col("amount_text").isNotNull() & ~is_decimal_text(F.col("amount_text")), F.lit(REASON_BAD_AMOUNT))
    )
    return fields.select(
        "entry_seq", "row_no", *keep, *order_columns(to_money(F.col("amount_text"))), *time_part_columns(),
        reason.alias("reason"))


def changes_to_orders(changes: DataFrame, database: str = DEFAULT_DATABASE,
                      table: str = DEFAULT_TABLE) -> tuple[DataFrame, DataFrame]:
    """(orders, rejects) straight from the change log's inserted order rows."""
    c = classify_change_orders(change_rows(changes, database, table))
    orders = c.where(F.col("reason").isNull()).drop("reason")
    rejects = c.where(F.col("reason").isNotNull()).select("entry_seq", "row_no", "reason")
    return orders, rejects
