"""The sale table: day scans, typing, keyword search, relevance ranking and facets.

Keyword semantics: a text's tokens are, after lower-casing, each Han character alone and
each maximal run of other letters or digits.  A row matches when its ``sku_name`` holds
every token of the keyword; a keyword without tokens matches nothing.  Relevance is BM25
with statistics taken from the queried day (so the day filter still prunes the scan).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscope import schemas
from shopscope.functions.money import money
from shopscope.functions.text import TOKEN_PATTERN, keyword_tokens, tokens
from shopscope.functions.time import parse_day
from shopscope.runtime import checkpoint_root

# BM25 parameters (term saturation k1 and length normalisation b).
BM25_K1 = 1.2
BM25_B = 0.75
SCORE_DIGITS = 6

#: Rows that a task keeps at most to find a page of the search.
TOP_ROWS = 10_000


def rank_order() -> list[Column]:
    """Relevance order: score descending, then user_id and sku_id ascending."""
    return [F.col("score").desc(), F.col("user_id").asc(), F.col("sku_id").asc()]


def valid_day_text(dt: Column) -> Column:
    return F.coalesce(dt.rlike(r"^\d{4}-\d{2}-\d{2}\z") & F.try_to_date(dt, "yyyy-MM-dd").isNotNull(), F.lit(False))


def sale_day_scan(sales: DataFrame, day: str | _dt.date) -> DataFrame:
    """All stored columns of the rows whose dt text equals the day."""
    d = parse_day(day).isoformat()
    return sales.where(F.col("dt") == d)


def conform(sales: DataFrame) -> DataFrame:
    """Bind warehouse columns by name to the typed sale record (money as DECIMAL(18,2)
    rounded half up, dt as a date).  Rows with an invalid dt are not filtered here."""
    cols = [c.alias(n) for c, n in zip(_typed_columns(), schemas.SALE.fieldNames())]
    return sales.select(*cols)


def conform_sales(sales: DataFrame) -> DataFrame:
    """Typed sale rows of every day whose dt is a valid yyyy-MM-dd date."""
    return conform(sales.where(valid_day_text(F.col("dt"))))


def invalid_day_rows(sales: DataFrame) -> DataFrame:
    """Rows whose dt is not a valid yyyy-MM-dd date."""
    return sales.where(~valid_day_text(F.col("dt")))


def _matches(name_tokens: Column, q: Column) -> Column:
    return (F.size(q) > 0) & F.forall(q, lambda t: F.array_contains(name_tokens, t))


def keyword_match(day_rows: DataFrame, keyword: str, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Rows (of one day) whose non-null sku_name holds every keyword token."""
    q = keyword_tokens(keyword, pattern)
    return day_rows.where(F.col("sku_name").isNotNull() & _matches(tokens(F.col("sku_name"), pattern), q))


def match_count(day_rows: DataFrame, keyword: str) -> DataFrame:
    """One row: total matches, repeats counted."""
    return keyword_match(day_rows, keyword).agg(F.count(F.lit(1)).alias("total"))


def facet(matches: DataFrame, field: str, size: int) -> DataFrame:
    """Top ``size`` values of ``field`` by matching-row count, ties by value ascending.

    A grouped count (partial aggregation absorbs hot values) followed by a top-k.
    """
    counted = matches.where(F.col(field).isNotNull()).groupBy(field).agg(F.count(F.lit(1)).alias("doc_count"))
    top = counted.orderBy(F.col("doc_count").desc(), F.col(field).asc()).limit(size)
    value = F.col(field).cast("string")
    if isinstance(counted.schema[field].dataType, (T.DoubleType, T.FloatType)):
        # From 10 million on, and below 0.001, the text has an exponent: written out instead.
        plain = F.regexp_replace(value.try_cast("decimal(38,17)").cast("string"), r"0+$", "")
        value = F.regexp_replace(F.when(value.contains("E"), F.coalesce(plain, value)).otherwise(value), r"\.0?$", "")
    return top.select(value.alias("value"), "doc_count")


def score(day_rows: DataFrame, keyword: str, pattern: str = TOKEN_PATTERN) -> DataFrame:
    """Matches of a day with their BM25 score (rounded to 6 places).

    Corpus statistics (N, mean length, and document frequency of each keyword token) are
    one small aggregate per day, joined back on ``dt``: the statistics table has one row
    per queried day, bounded by the keyword's token count, so the join broadcasts it.
    """
    q = keyword_tokens(keyword, pattern)
    named = day_rows.where(F.col("sku_name").isNotNull()).withColumn("_tokens", tokens(F.col("sku_name"), pattern))
    present = F.filter(q, lambda t: F.array_contains(F.col("_tokens"), t))
    # One pass over the day: each document emits a marker row (null token) carrying its
    # length, plus one row per keyword token it holds.  Grouping by (dt, token) leaves at
    # most one row per keyword token and day, which a second, tiny aggregate folds into
    # N, mean length and the document-frequency map.
    per_doc = named.select(
        "dt", F.size("_tokens").alias("_dl"),
        F.explode(F.concat(F.array(F.lit(None).cast("string")), present)).alias("_t"))
    per_token = per_doc.groupBy("dt", "_t").agg(F.count(F.lit(1)).alias("_n"), F.sum("_dl").alias("_len"))
    stats = F.broadcast(per_token.groupBy("dt").agg(
        F.sum(F.when(F.col("_t").isNull(), F.col("_n"))).alias("_N"),
        (F.sum(F.when(F.col("_t").isNull(), F.col("_len"))) / F.sum(F.when(F.col("_t").isNull(), F.col("_n"))))
        .alias("_avgdl"),
        F.map_from_entries(F.collect_list(F.when(F.col("_t").isNotNull(), F.struct("_t", "_n")))).alias("_df"),
    ))
    matches = named.where(_matches(F.col("_tokens"), q)).join(stats, "dt")

    def term(acc: Column, t: Column) -> Column:
        n = F.coalesce(F.try_element_at(F.col("_df"), t), F.lit(0)).cast("double")
        idf = F.log(F.lit(1.0) + (F.col("_N") - n + F.lit(0.5)) / (n + F.lit(0.5)))
        tf = F.size(F.filter(F.col("_tokens"), lambda x: x == t)).cast("double")
        norm = F.lit(BM25_K1) * (F.lit(1 - BM25_B) + F.lit(BM25_B) * F.size("_tokens") / F.col("_avgdl"))
        return acc + idf * tf * F.lit(BM25_K1 + 1) / (tf + norm)

    s = F.round(F.aggregate(q, F.lit(0.0), term), SCORE_DIGITS)
    return matches.withColumn("score", s).drop("_tokens", "_N", "_avgdl", "_df")


def global_rank(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """1-based position of every row in a total order, without moving all rows into one
    task.

    Rows are range-partitioned by the order, sorted inside each range and checkpointed
    to the session's checkpoint folder: range boundaries come from sampling, so the row
    counts per range and the rows themselves must be read from one materialized copy.
    A row's number within its range comes from ``monotonically_increasing_id`` (which
    counts up inside a partition); the ranges' row counts, one small row per range, are
    prefix-summed and broadcast back.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *order).sortWithinPartitions(*order).checkpoint(eager=True)
    numbered = (ranged.withColumn("_part", F.spark_partition_id())
                .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)))
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per range partition: a size bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("rank", (F.col("_before") + F.col("_local") + F.lit(1)).cast("long"))
            .drop("_part", "_local", "_before"))


def _with_row_hash(scored: DataFrame) -> DataFrame:
    return scored.withColumn("_row_hash", F.xxhash64(*sorted(schemas.SALE.fieldNames())))


def _total_order() -> list[Column]:
    """Relevance order; rows that tie there follow a hash of the whole row, so that every
    ranking agrees."""
    return [*rank_order(), F.col("_row_hash")]


def _ranked(scored: DataFrame, *keep: str) -> DataFrame:
    hashed = _with_row_hash(scored)
    return global_rank(hashed.select(*keep, "_row_hash") if keep else hashed, _total_order())


def rank(day_rows: DataFrame, keyword: str) -> DataFrame:
    """Matches ordered by relevance: rank, score, user_id, sku_id, sku_name."""
    keep = ("score", "user_id", "sku_id", "sku_name")
    return _ranked(score(day_rows, keyword), *keep).select("rank", *keep)


def page(day_rows: DataFrame, keyword: str, page_no: int, page_size: int) -> DataFrame:
    """Whole typed sale rows of one page of the relevance order, with rank and score.

    Pages are ((page_no - 1) * page_size, page_no * page_size] in rank.  Each task keeps only its
    best rows up to the end of the page; pages deeper than ``TOP_ROWS`` are cut from the
    distributed ranking instead, in the same order.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError("page_no and page_size start at 1")
    lo, hi = (page_no - 1) * page_size, page_no * page_size
    if hi <= TOP_ROWS:
        rows = _with_row_hash(score(day_rows, keyword)).orderBy(*_total_order()).offset(lo).limit(page_size)
        ranked = rows.withColumn("rank", (F.row_number().over(Window.orderBy(*_total_order())) + lo).cast("long"))
    else:
        ranked = _ranked(score(day_rows, keyword)).where((F.col("rank") > lo) & (F.col("rank") <= hi))
    return ranked.select("rank", "score", *[c.alias(n) for c, n in zip(_typed_columns(), schemas.SALE.fieldNames())])


def _typed_columns() -> list[Column]:
    cols = []
    for f in schemas.SALE.fields:
        if f.name in ("sku_price", "order_amount"):
            cols.append(money(F.col(f.name)))
        elif f.name == "dt":
            cols.append(F.try_to_date(F.col("dt"), "yyyy-MM-dd"))
        else:
            cols.append(F.col(f.name).cast(f.dataType))
    return cols


def search(day_rows: DataFrame, keyword: str, page_no: int, page_size: int, field: str, size: int) -> DataFrame:
    """The search service's whole answer in one row per queried day: ``total`` matches,
    ``detail`` (one page of whole rows in rank order) and ``aggs`` (facet value -> count).

    Each part is bounded (a page, ``size`` buckets); the three one-row parts are joined on
    the day.
    """
    total = match_count(day_rows, keyword).withColumn("_k", F.lit(1))
    rows = page(day_rows, keyword, page_no, page_size)
    detail = rows.groupBy(F.lit(1).alias("_k")).agg(
        F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("detail"))
    buckets = facet(keyword_match(day_rows, keyword), field, size)
    aggs = buckets.groupBy(F.lit(1).alias("_k")).agg(
        F.map_from_entries(F.collect_list(F.struct("value", "doc_count"))).alias("aggs"))
    return (total.join(detail, "_k", "left").join(aggs, "_k", "left")
            .select("total",
                    F.coalesce("detail", F.array().cast(detail.schema["detail"].dataType)).alias("detail"),
                    F.coalesce("aggs", F.create_map().cast(aggs.schema["aggs"].dataType)).alias("aggs")))
