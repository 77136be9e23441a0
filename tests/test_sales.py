import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopscope.operators import sales as S
from tests.rows import sale_rows

# Product titles made up for the tests.
TITLES = ["青禾X 手机 8GB 冰川蓝", "Play手机壳 PLAY", "ＰＬＡＹ 手表", "play 手机 手机", None, "远帆 笔记本 i5",
          "机手", "手机", "PlayStation 手机"]


def _py_tokens(s):
    # A brute-force tokenizer for the test: Han characters alone, runs of other letters/digits.
    out, run = [], ""
    for ch in s.lower():
        han = re.match(r"[㐀-䶿一-鿿豈-﫿]", ch) is not None
        if han or not ch.isalnum():
            if run:
                out.append(run)
                run = ""
            if han:
                out.append(ch)
        else:
            run += ch
    if run:
        out.append(run)
    return out


def day_rows(spark):
    rows = [dict(user_id=f"u{i}", sku_id=f"s{i}", sku_name=t, user_age=20 + i % 3) for i, t in enumerate(TITLES)]
    rows.append(dict(user_id="u0", sku_id="s0", sku_name=TITLES[0], user_age=20))  # a repeated row
    rows.append(dict(user_id="v", sku_id="w", sku_name="手机", dt="2024-03-02"))
    return sale_rows(spark, rows)


def test_tokens_match_brute_force(spark):
    df = spark.createDataFrame([(t,) for t in TITLES if t], "t string")
    from shopscope.functions.text import tokens
    for r in df.select("t", tokens(F.col("t")).alias("k")).collect():
        assert r["k"] == _py_tokens(r["t"])


@pytest.mark.parametrize("keyword,expected", [
    ("手机", {"s0", "s1", "s3", "s6", "s7", "s8"}),
    ("PLAY 手机", {"s1", "s3"}),
    ("play", {"s1", "s3"}),
    ("ｐｌａｙ", {"s2"}),
    ("机 手", {"s0", "s1", "s3", "s6", "s7", "s8"}),
    ("   ", set()),
    ("冰川蓝 手机 8gb", {"s0"}),
])
def test_keyword_match(spark, keyword, expected):
    day = S.sale_day_scan(day_rows(spark), "2024-03-01")
    assert {r["sku_id"] for r in S.keyword_match(day, keyword).collect()} == expected


def test_match_count_keeps_repeats_and_other_days_do_not_leak(spark):
    day = S.sale_day_scan(day_rows(spark), "2024-03-01")
    assert S.match_count(day, "手机").collect()[0]["total"] == 7
    assert S.match_count(day, "!!").collect()[0]["total"] == 0


def test_facet_orders_by_count_then_value(spark):
    rows = [dict(sku_id=f"s{i}", sku_name="手机", user_age=a) for i, a in enumerate([9, 10, 10, 9, 100, None, None])]
    day = S.sale_day_scan(sale_rows(spark, rows), "2024-03-01")
    got = [(r["value"], r["doc_count"]) for r in S.facet(S.keyword_match(day, "手机"), "user_age", 3).collect()]
    assert got == [("9", 2), ("10", 2), ("100", 1)]


def test_bm25_matches_brute_force(spark):
    day = S.sale_day_scan(day_rows(spark), "2024-03-01")
    got = {(r["user_id"], r["sku_id"]): r["score"] for r in S.score(day, "手机 play").collect()}
    docs = [_py_tokens(t) for t in TITLES if t] + [_py_tokens(TITLES[0])]
    n_docs, avgdl = len(docs), sum(map(len, docs)) / len(docs)
    q = list(dict.fromkeys(_py_tokens("手机 play")))
    expected = {}
    for i, t in enumerate(TITLES):
        if t is None:
            continue
        tk = _py_tokens(t)
        if not all(x in tk for x in q):
            continue
        s = 0.0
        for term in q:
            n = sum(term in d for d in docs)
            tf = tk.count(term)
            idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
            s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(tk) / avgdl))
        expected[(f"u{i}", f"s{i}")] = round(s, 6)
    assert got == pytest.approx(expected)


def test_global_rank_equals_sorted_position(spark):
    # Heavy ties: many rows share one score, as a hot product would.
    rows = [(float(i % 3), f"u{i % 7:02d}", f"s{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "score double, user_id string, sku_id string")
    ranked = S.global_rank(df, S.rank_order(), partitions=5).collect()
    expected = sorted(rows, key=lambda r: (-r[0], r[1], r[2]))
    assert [r["rank"] for r in sorted(ranked, key=lambda r: r["rank"])] == list(range(1, 301))
    assert [(r["score"], r["user_id"], r["sku_id"]) for r in sorted(ranked, key=lambda r: r["rank"])] == expected


def test_pages_are_disjoint_and_cover_all_matches(spark):
    rows = [dict(user_id=f"u{i % 4}", sku_id=f"s{i:02d}", sku_name="手机 " * (1 + i % 3)) for i in range(23)]
    day = S.sale_day_scan(sale_rows(spark, rows), "2024-03-01")
    full = {r["rank"]: (r["user_id"], r["sku_id"]) for r in S.rank(day, "手机").collect()}
    seen = {}
    for p in range(1, 6):
        for r in S.page(day, "手机", p, 5).collect():
            assert r["rank"] not in seen
            seen[r["rank"]] = (r["user_id"], r["sku_id"])
            assert isinstance(r["sku_price"], Decimal)
    assert seen == full and sorted(full) == list(range(1, 24))
    assert S.page(day, "手机", 9, 5).count() == 0


def test_conform_keeps_cents_and_binds_by_name(spark):
    df = sale_rows(spark, [dict(sku_price=5269.55, order_amount=0.125, dt="2024-03-01"),
                           dict(dt="2024-3-1"), dict(dt="2024-02-30")])
    (row,) = S.conform_sales(df.select(*reversed(df.columns))).collect()
    assert row["sku_price"] == Decimal("5269.55") and row["order_amount"] == Decimal("0.13")
    assert str(row["dt"]) == "2024-03-01"


def test_search_answer_combines_count_page_and_facet(spark):
    rows = [dict(user_id=f"u{i}", sku_id=f"s{i:02d}", sku_name="手机 壳" if i % 2 else "手机", user_age=20 + i % 3)
            for i in range(9)]
    day = S.sale_day_scan(sale_rows(spark, rows), "2024-03-01")
    (answer,) = S.search(day, "手机", 2, 3, "user_age", 2).collect()
    assert answer["total"] == 9
    assert [r["rank"] for r in answer["detail"]] == [4, 5, 6]
    assert answer["aggs"] == {"20": 3, "21": 3}
    (empty,) = S.search(day, "电视", 1, 3, "user_age", 2).collect()
    assert (empty["total"], empty["detail"], empty["aggs"]) == (0, [], {})


def test_global_rank_many_ranges_against_sort(spark):
    # Enough rows that range boundaries come from a sample rather than from every row.
    n = 200_000
    df = spark.range(n).selectExpr("cast(id % 997 as double) AS score", "format_string('u%05d', id % 1013) AS user_id",
                                   "format_string('s%07d', id) AS sku_id")
    ranked = S.global_rank(df, S.rank_order(), partitions=16)
    check = ranked.selectExpr(
        "rank", "row_number() OVER (ORDER BY score DESC, user_id, sku_id) AS expected")
    assert check.where("rank <> expected").count() == 0
    assert ranked.count() == n


def test_facet_ties_on_text_values_sort_by_code_point(spark):
    rows = [dict(sku_id=f"s{i}", sku_name="手机", sku_tm_id=v) for i, v in enumerate(["9", "10", "B", "a", "9", "10"])]
    day = S.sale_day_scan(sale_rows(spark, rows), "2024-03-01")
    got = [(r["value"], r["doc_count"]) for r in S.facet(S.keyword_match(day, "手机"), "sku_tm_id", 4).collect()]
    assert got == [("10", 2), ("9", 2), ("B", 1), ("a", 1)]
