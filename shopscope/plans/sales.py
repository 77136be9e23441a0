"""Sale export jobs and search queries.

``export_day_job`` publishes one warehouse day to the served sale table (typed, day
replaced, other days untouched; a day without rows changes nothing).
``export_backfill_job`` publishes every valid day in one run and quarantines rows whose
``dt`` is not a date.  Search answers (match count, ranked matches, one page, one facet)
read the warehouse table for the queried day only.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscope.functions.time import parse_day
from shopscope.operators import sales as S
from shopscope.plans import params
from shopscope.runtime import fresh_dir
from shopscope.sinks.files import batch_name, replace_batch, replace_partitions
from shopscope.sources.served import read_served
from shopscope.sources.tables import read_table

# Files of the served sale table hold at most this many rows each.
EXPORT_ROWS_PER_FILE = 1_000_000


def export_day_job(spark: SparkSession, sales: DataFrame, day: str | _dt.date, served_path: str) -> DataFrame:
    d = parse_day(day)
    replace_partitions(S.conform(S.sale_day_scan(sales, d)), served_path, "dt",
                       max_records_per_file=EXPORT_ROWS_PER_FILE)
    return read_served(spark, served_path, "sale").where(F.col("dt") == F.lit(d))


def export_backfill_job(spark: SparkSession, sales: DataFrame, served_path: str, rejects_path: str) -> DataFrame:
    replace_partitions(S.conform_sales(sales), served_path, "dt", max_records_per_file=EXPORT_ROWS_PER_FILE)
    rejects = S.invalid_day_rows(sales)
    replace_batch(rejects.withColumn("reason", F.lit("bad_day")), rejects_path, "reason",
                  batch_name(rejects, "user_id", "sku_id", "dt"))
    return read_served(spark, served_path, "sale")


# ---------------------------------------------------------------- registered queries

def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sale_daycount")


def _day_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sale_day_scan(_sales(spark, tables_dir), params.DAY)


def sale_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "sale_export")
    return export_day_job(spark, _sales(spark, tables_dir), params.DAY, f"{root}/sale")


def sale_export_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_dir(spark, "sale_export_backfill")
    return export_backfill_job(spark, _sales(spark, tables_dir), f"{root}/sale", f"{root}/rejects")


def served_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every day, publish one day again, then read the served table back by name."""
    root = fresh_dir(spark, "served_table_scan")
    sales = _sales(spark, tables_dir)
    export_backfill_job(spark, sales, f"{root}/sale", f"{root}/rejects")
    export_day_job(spark, sales, params.DAY, f"{root}/sale")
    return read_served(spark, f"{root}/sale", "sale")


def sale_day_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _day_rows(spark, tables_dir)


def conform_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.conform_sales(_sales(spark, tables_dir))


def keyword_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.keyword_match(_day_rows(spark, tables_dir), params.KEYWORD).select("user_id", "sku_id", "sku_name")


def sale_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.match_count(_day_rows(spark, tables_dir), params.KEYWORD)


def sale_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    matches = S.keyword_match(_day_rows(spark, tables_dir), params.KEYWORD)
    return S.facet(matches, params.FACET_FIELD, params.FACET_SIZE)


def sale_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.rank(_day_rows(spark, tables_dir), params.KEYWORD)


def sale_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.page(_day_rows(spark, tables_dir), params.KEYWORD, params.PAGE_NO, params.PAGE_SIZE)


def sale_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match count, one page and one facet of a day's keyword search, as one answer."""
    return S.search(_day_rows(spark, tables_dir), params.KEYWORD, params.PAGE_NO, params.PAGE_SIZE,
                    params.FACET_FIELD, params.FACET_SIZE)


# ------------------------------------- SQL stating each answer (DuckDB dialect), used in tests
_DAY = params.DAY
# Tokens: Han characters alone, runs of other letters or digits (RE2 spelling).
_TOKEN_RE = r"\p{Han}|(?:[^\P{L}\p{Han}]|\p{N})+"
_TYPED = """user_id, sku_id, user_gender, user_age, user_level,
       CAST(round(CAST(CAST(sku_price AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS sku_price,
       sku_name, sku_tm_id, sku_category1_id, sku_category2_id, sku_category3_id,
       sku_category1_name, sku_category2_name, sku_category3_name, spu_id, sku_num, order_count,
       CAST(round(CAST(CAST(order_amount AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) AS order_amount,
       CAST(dt AS DATE) AS dt"""
_VALID_DT = "regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dt, '%Y-%m-%d') IS NOT NULL"

SALE_DAY_SCAN_SQL = f"SELECT * FROM sale_daycount WHERE dt = '{_DAY}'"

SALE_EXPORT_SQL = f"SELECT {_TYPED} FROM sale_daycount WHERE dt = '{_DAY}'"

CONFORM_SALES_SQL = f"SELECT {_TYPED} FROM sale_daycount WHERE {_VALID_DT}"

SALE_EXPORT_BACKFILL_SQL = CONFORM_SALES_SQL

SERVED_TABLE_SCAN_SQL = CONFORM_SALES_SQL

_MATCH_CTE = f"""
WITH q AS (SELECT list_distinct(regexp_extract_all(lower('{params.KEYWORD}'), '{_TOKEN_RE}')) AS qt),
day AS (SELECT *, regexp_extract_all(lower(sku_name), '{_TOKEN_RE}') AS tk
        FROM sale_daycount WHERE dt = '{_DAY}' AND sku_name IS NOT NULL),
m AS (SELECT day.* FROM day, q WHERE len(qt) > 0 AND list_has_all(tk, qt))
"""

KEYWORD_MATCH_SQL = _MATCH_CTE + "SELECT user_id, sku_id, sku_name FROM m"

SALE_MATCH_COUNT_SQL = _MATCH_CTE + "SELECT count(*) AS total FROM m"

SALE_FACET_SQL = _MATCH_CTE + f"""
SELECT CAST({params.FACET_FIELD} AS VARCHAR) AS value, count(*) AS doc_count FROM m
WHERE {params.FACET_FIELD} IS NOT NULL
GROUP BY {params.FACET_FIELD} ORDER BY doc_count DESC, {params.FACET_FIELD} LIMIT {params.FACET_SIZE}
"""

_SCORED_CTE = _MATCH_CTE + f"""
, stats AS (SELECT count(*) AS n_docs, avg(len(tk)) AS avgdl FROM day),
terms AS (SELECT unnest(qt) AS t FROM q),
dfreq AS (SELECT t, (SELECT count(*) FROM day WHERE list_contains(day.tk, t)) AS n FROM terms),
scored AS (
  SELECT m.*, round((
    SELECT sum(ln(1 + (stats.n_docs - dfreq.n + 0.5) / (dfreq.n + 0.5))
               * tf * {S.BM25_K1 + 1} / (tf + {S.BM25_K1} * ({1 - S.BM25_B} + {S.BM25_B} * len(m.tk) / stats.avgdl)))
    FROM (SELECT dfreq.*, len(list_filter(m.tk, lambda x: x = dfreq.t)) AS tf FROM dfreq) AS dfreq, stats), 6) AS score
  FROM m),
ranked AS (SELECT row_number() OVER (ORDER BY score DESC, user_id, sku_id) AS rank, * FROM scored)
"""

SALE_RANK_SQL = _SCORED_CTE + "SELECT rank, score, user_id, sku_id, sku_name FROM ranked"

SALE_PAGE_SQL = _SCORED_CTE + f"""
SELECT rank, score, {_TYPED} FROM ranked
WHERE rank > {(params.PAGE_NO - 1) * params.PAGE_SIZE} AND rank <= {params.PAGE_NO * params.PAGE_SIZE}
"""
