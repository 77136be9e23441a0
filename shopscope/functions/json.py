"""Column expressions over JSON text, built on Spark's VARIANT type.

A body is parsed once into a VARIANT; keys are then read from the binary form, which is
far cheaper than re-scanning the text for every field.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_object(v: Column) -> Column:
    """The parsed value as MAP<STRING, VARIANT> when it is one JSON object, else null."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    """True when the parsed value is one JSON object (never null)."""
    return F.coalesce(as_object(v).isNotNull(), F.lit(False))


def _path(key: str) -> str:
    return f"$['{key}']"


def text(v: Column, key: str) -> Column:
    """Value of a top-level key as text: strings unquoted, numbers and nested values as
    their JSON text; null when the key is missing or JSON null."""
    return F.try_variant_get(v, _path(key), "string")


def kind(v: Column, key: str) -> Column:
    """JSON kind of a top-level key's value (STRING, BIGINT, DECIMAL(..), OBJECT.., VOID
    for JSON null); null when the key is missing."""
    return F.schema_of_variant(F.try_variant_get(v, _path(key), "variant"))


def is_string(v: Column, key: str) -> Column:
    """True when the key holds a JSON string (never null)."""
    return F.coalesce(kind(v, key) == "STRING", F.lit(False))


def is_number(v: Column, key: str) -> Column:
    k = kind(v, key)
    return F.coalesce(
        k.startswith("DECIMAL") | k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
        F.lit(False),
    )


def with_key(obj: Column, key: str, value: Column, source: Column) -> Column:
    """JSON text of the object map with ``key`` set to ``value``; other keys keep their
    values and JSON types.

    ``source`` is the text that the object was parsed from.  A VARIANT holds integers of up to
    38 digits, so objects with longer ones take the values other than strings from this text.
    """
    kept = F.map_filter(obj, lambda k, _: k != F.lit(key))
    new = F.create_map(F.lit(key), value.cast("variant"))
    sent = F.map_entries(F.from_json(source, "map<string,string>"))

    def member(k: Column, v: Column) -> Column:
        as_sent = F.element_at(F.filter(sent, lambda entry: entry["key"] == k), -1)["value"]
        is_text = F.schema_of_variant(v) == "STRING"
        pair = F.to_json(F.create_map(k, v))
        # {"key":value} with the value replaced; a null in its place fixes where it starts
        head = F.to_json(F.create_map(k, F.lit(None).cast("string")), {"ignoreNullFields": "false"})
        return F.when(is_text | as_sent.isNull(), F.substr(pair, F.lit(2), F.length(pair) - 2)).otherwise(
            F.concat(F.substr(head, F.lit(2), F.length(head) - 6), as_sent))

    members = F.transform(F.map_entries(F.map_concat(kept, new)), lambda e: F.when(
        e["key"] == F.lit(key), F.concat(F.lit(f'"{key}":'), value.cast("string"))).otherwise(member(e["key"], e["value"])))
    return F.when(source.rlike(r"\d{39}"), F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))).otherwise(
        F.to_json(F.map_concat(kept, new)))


def parse_fields(df: DataFrame, text_col: str, keep: list[str], fields: Callable[[Column], list[Column]]) -> DataFrame:
    """Parse ``text_col`` once and return ``keep`` plus the named ``fields`` read from it.

    The parsed value is null unless the text is exactly one JSON value.  In an object that
    repeats a key the last value counts, whatever the session was set to before.

    The fields leave through a one-row generator.  A later filter on them therefore
    stays above the parse; pushed below it, the optimizer would copy the parse into
    the filter and every row would be parsed again for each condition.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text, mark = F.col(text_col), F.xxhash64(text_col)
    # The parser ignores what follows a complete value.  So the text is parsed as the first
    # element of a list, which its own hash must follow directly.
    listed = df.select(*keep, mark.alias("_mark"), F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))).alias("_list"))
    alone = F.try_variant_get("_list", "$[1]", "bigint") == F.col("_mark")
    parsed = listed.select(*keep, F.when(alone, F.try_variant_get("_list", "$[0]", "variant")).alias("_payload"))
    return parsed.select(*keep, F.inline(F.array(F.struct(*fields(F.col("_payload"))))))
