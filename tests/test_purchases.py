"""Daily units per user and SKU as a catalog table, repeat purchases and customer scores.

All orders, details and sales are made up for the tests.
"""

from pyspark.sql import functions as F

from shopscope.operators import purchases as P
from shopscope.operators import sales as S
from shopscope.operators.orders import classify_orders
from shopscope.plans import purchases as PP
from shopscope.sources.tables import read_catalog_table
from tests.rows import db_changes, image, order_msgs, sale_rows


def _inserted(table, *rows):
    return ("ROWDATA", "shopdb", table, "INSERT", [([], image(**row)) for row in rows])


def test_daycount_table_counts_details_of_known_orders(spark, scratch):
    entries = [
        _inserted("order_detail", dict(order_id="1", sku_id="s", sku_num="2")),  # before its order
        _inserted("order_info", dict(id="1", user_id="u", create_time="2024-03-01 10:00:00"), dict(id="2", user_id="u", create_time="2024-03-01 11:00:00"),
                  dict(id="3", create_time="2024-03-02 11:00:00")),
        _inserted("order_detail", dict(order_id="1", sku_id="s", sku_num="1"), dict(order_id="2", sku_id="s", sku_num="4"), dict(order_id="2", sku_num="1"),
                  dict(order_id="2", sku_id="s", sku_num="1.5"), dict(order_id="3", sku_id="s", sku_num="1"), dict(order_id="9", sku_id="s", sku_num="1")),
    ]
    changes = db_changes(spark, [(i, *e) for i, e in enumerate(entries)] * 2)
    for _ in range(2):
        found = PP.build_daycount_table_job(spark, changes, "daycount_test", f"{scratch}/table", f"{scratch}/rejects")
    assert [tuple(map(str, r)) for r in found.collect()] == [("2024-03-01", "u", "s", "7", "2")]
    assert spark.sql("SELECT sum(sku_num) FROM daycount_test WHERE dt = '2024-03-01'").first()[0] == 7
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()) == ["bad_number", "no_order", "no_sku", "no_user"]
    spark.sql("DROP TABLE daycount_test")


def test_a_sale_day_is_read_by_table_name(spark, scratch):
    rows = sale_rows(spark, [dict(dt=f"2024-03-0{i}", sku_id=str(i)) for i in range(1, 5)])
    rows.write.partitionBy("dt").option("path", f"{scratch}/sales").saveAsTable("sales_test")
    day = S.sale_day_scan(read_catalog_table(spark, "sales_test", "sale_daycount"), "2024-03-02")
    assert day.columns == rows.columns and [r.sku_id for r in day.collect()] == ["2"]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "2024-03-02" in plan[plan.index("PartitionFilters: ["):].split("]")[0]
    spark.sql("DROP TABLE sales_test")


def test_loading_sales_twice_changes_no_repurchase(spark):
    rows = sale_rows(spark, [dict(user_id=u, dt=d) for u, d in
                             [("a", "2024-03-01"), ("a", "2024-03-02"), ("b", "2024-03-01"), ("b", "2024-04-01"), ("c", "2024-3-1")]])
    found = P.brand_repurchase(rows.union(rows)).select("month", "buyers", "buyers_twice", "buyers_thrice", "repurchase_rate")
    assert sorted(map(tuple, found.collect())) == [("2024-03", 2, 1, 0, 0.5), ("2024-04", 1, 0, 0, 0.0)]


def test_equal_customers_get_equal_scores(spark):
    amounts = [1, 1, 1, 2, 2, 3, 4]
    orders = ['{"id":"%d","userId":"u%d","createTime":"2024-03-01 10:00:00","totalAmount":%d}' % (i, i, a) for i, a in enumerate(amounts)]
    corrected = '{"id":"0","userId":"u0","createTime":"2024-03-01 10:00:00","totalAmount":1}'
    msgs = classify_orders(order_msgs(spark, [orders[0].replace(":1}", ":9}"), *orders[1:], corrected]), keep=("msg_ts",))
    found = {r.user_id: r for r in P.customer_value(msgs.where(F.col("reason").isNull())).collect()}
    assert [found[f"u{i}"].amount_score for i in range(7)] == [1 + 5 * sum(x < a for x in amounts) // 7 for a in amounts]
    assert {(r.recency_score, r.frequency_score, r.orders) for r in found.values()} == {(1, 1, 1)}
