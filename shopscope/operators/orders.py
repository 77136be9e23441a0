"""Order messages: decoding, validation, phone masking and creation-time parts.

An order message is JSON with lowerCamel keys.  Every field is read as text;
``totalAmount`` may be a JSON number or a decimal string and becomes DECIMAL(18,2),
rounded half up.  ``createTime`` is local wall time written 'yyyy-MM-dd HH:mm:ss[.f]';
its day, hour and minute are read from the text with no zone shift.

All operators are row-local (no shuffle), so they serve batch and stream alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope import schemas
from shopscope.functions import json as J
from shopscope.functions.money import is_decimal_text, to_money
from shopscope.functions.text import mask_phone
from shopscope.functions.time import is_local_time, local_time_parts

MSG_KEYS = ["topic_partition", "msg_offset"]

REASON_MALFORMED = "malformed"
REASON_BAD_TIME = "bad_time"
REASON_BAD_AMOUNT = "bad_amount"


def _decoded(msgs: DataFrame, keep: tuple[str, ...] = (), fields: Sequence[str] = schemas.ORDER_FIELDS) -> DataFrame:
    """Parse once; the wanted fields as text, plus the amount's JSON kind."""
    return J.parse_fields(msgs, "value", [*MSG_KEYS, *keep], lambda v: [
        J.is_object(v).alias("is_object"),
        *[J.text(v, schemas.camel(n)).alias(n) for n in fields if n != "total_amount"],
        J.text(v, "totalAmount").alias("amount_text"),
        J.is_number(v, "totalAmount").alias("amount_is_number"),
        J.is_string(v, "totalAmount").alias("amount_is_string"),
    ])


def amount_ok(text: Column, is_number: Column, is_string: Column) -> Column:
    """Missing or null, a JSON number, or a string holding only a decimal number."""
    return text.isNull() | is_number | (is_string & is_decimal_text(text))


def order_columns(total_amount: Column, mask: bool = True, fields: Sequence[str] = schemas.ORDER_FIELDS) -> list[Column]:
    """The order fields in table order, with the amount and (optionally) masked phone."""
    cols = []
    for n in fields:
        if n == "total_amount":
            cols.append(total_amount.alias(n))
        elif n == "consignee_tel" and mask:
            cols.append(mask_phone(F.col(n)).alias(n))
        else:
            cols.append(F.col(n))
    return cols


def time_part_columns() -> list[Column]:
    day, hour, minute = local_time_parts(F.col("create_time"))
    return [day.alias("create_date"), hour.alias("create_hour"), minute.alias("create_hour_minute")]


def decode_orders(msgs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects): typed rows for every message that is one JSON object, phones
    unmasked, amount null when missing or unreadable; rejects hold the others."""
    d = _decoded(msgs)
    amount = F.when(
        amount_ok(F.col("amount_text"), F.col("amount_is_number"), F.col("amount_is_string")),
        to_money(F.col("amount_text")))
    rows = d.where("is_object").select(*MSG_KEYS, *order_columns(amount, mask=False))
    rejects = d.where(~F.col("is_object")).select(*MSG_KEYS, F.lit(REASON_MALFORMED).alias("reason"))
    return rows, rejects


def classify_orders(msgs: DataFrame, keep: tuple[str, ...] = (), fields: Sequence[str] = schemas.ORDER_FIELDS) -> DataFrame:
    """Every message with its order columns (phone masked) and the first reason it
    cannot become an order row, or null when it can; ``keep`` names message columns
    to carry along (after the keys).  ``fields`` names the order fields to decode; the
    amount and the creation time are always read, as the reason depends on them."""
    d = _decoded(msgs, keep, [n for n in schemas.ORDER_FIELDS if n in {*fields, "create_time"}])
    ok_amount = amount_ok(F.col("amount_text"), F.col("amount_is_number"), F.col("amount_is_string"))
    reason = (
        F.when(~F.col("is_object"), F.lit(REASON_MALFORMED))
        .when(~is_local_time(F.col("create_time")), F.lit(REASON_BAD_TIME))
        .when(~ok_amount, F.lit(REASON_BAD_AMOUNT))
    )
    return d.select(
        *MSG_KEYS, *keep, *order_columns(to_money(F.col("amount_text")), fields=fields), *time_part_columns(),
        reason.alias("reason"))


def cleanse_orders(msgs: DataFrame, fields: Sequence[str] = schemas.ORDER_FIELDS) -> DataFrame:
    """The order table's rows: one per valid message, repeats included.  Reports that need few
    of the order's own ``fields`` name them."""
    return classify_orders(msgs, fields=fields).where(F.col("reason").isNull()).drop("reason")


def order_rejects(msgs: DataFrame) -> DataFrame:
    """Rejected messages with their reason and a masked phone (never the raw one)."""
    return classify_orders(msgs, fields=["consignee_tel"]).where(F.col("reason").isNotNull()).select(
        *MSG_KEYS, "reason", "consignee_tel")


def mask_phones(msgs: DataFrame) -> DataFrame:
    """Masked consignee phone of every message that is one JSON object."""
    d = _decoded(msgs, fields=["consignee_tel"])
    return d.where("is_object").select(*MSG_KEYS, mask_phone(F.col("consignee_tel")).alias("consignee_tel"))


def order_time_parts(msgs: DataFrame) -> DataFrame:
    """Creation day, hour and hour-minute of messages with a usable createTime."""
    d = _decoded(msgs, fields=["create_time"])
    return d.where(F.col("is_object") & is_local_time(F.col("create_time"))).select(
        *MSG_KEYS, *time_part_columns())
