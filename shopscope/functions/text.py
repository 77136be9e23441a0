"""Text expressions: phone masking, key renaming and search tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Masking of consignee phones: first four characters kept, then exactly seven asterisks.
PHONE_KEEP = 4
PHONE_MASK = "*******"

# A search token: one Han character, or a run of other letters and digits (after lower-casing).
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def mask_phone(tel: Column) -> Column:
    """First four characters (code points) followed by seven '*'; null stays null."""
    return F.concat(F.substring(tel, 1, PHONE_KEEP), F.lit(PHONE_MASK))


def snake_to_camel(name: Column) -> Column:
    """snake_case -> lowerCamel: the first piece as is, later pieces with an upper-case
    first letter, joined without separator."""
    pieces = F.split(name, "_")
    later = F.transform(
        F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))),
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)),
    )
    return F.concat(F.get(pieces, 0), F.array_join(later, ""))


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Search tokens of a text, in order, repeats kept; null text gives null."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


def keyword_tokens(keyword: str, pattern: str = TOKEN_PATTERN) -> Column:
    """Distinct tokens of a keyword literal; folded to a constant by the optimizer."""
    return F.array_distinct(tokens(F.lit(keyword), pattern))
