"""Amounts: text or JSON numbers to two-place decimals, rounded half up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number written as text: optional sign, digits, optional fraction.
DECIMAL_TEXT_REGEX = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_TEXT_REGEX), F.lit(False))


def to_money(text: Column) -> Column:
    """DECIMAL(18,2) of a number's text, rounded half up; null when unreadable.

    The third decimal place decides.  Of a long plain fraction only three places are read,
    as the cast would round the rest up into them.
    """
    short = F.when(F.length(text) > 18, F.regexp_replace(text, r"^([+-]?\d*\.\d{3})\d+\z", "$1")).otherwise(text)
    return F.round(short.try_cast("decimal(38,18)"), 2).try_cast("decimal(18,2)")


def money(x: Column) -> Column:
    """DECIMAL(18,2) of a stored double, rounded half up on its shortest decimal text."""
    return to_money(x.cast("string"))
