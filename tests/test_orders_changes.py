import json
from decimal import Decimal

from shopscope.operators import changes as C
from shopscope.operators import orders as O
from shopscope.operators import reports as R
from tests.rows import db_changes, image, order_msgs


def order(**kw):
    base = {"id": "1", "consigneeTel": "13800000000", "createTime": "2024-03-01 08:28:20", "totalAmount": "10.005"}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...}, ensure_ascii=False)


def test_mask_phone_examples(spark):
    tels = ["12", "+8613800000000", "138 0000-0000", "", None, "😀😀😀😀😀"]
    df = order_msgs(spark, [order(consigneeTel=t) for t in tels] + ["not json"])
    got = {r["msg_offset"]: r["consignee_tel"] for r in O.mask_phones(df).collect()}
    assert got == {0: "12*******", 1: "+861*******", 2: "138 *******", 3: "*******", 4: None,
                   5: "😀😀😀😀*******"}


def test_amount_rounds_half_up_and_validates(spark):
    amounts = ["10.005", 886.425, "N/A", "12,50", "", "¥5", ..., None, "-1.235", "7"]
    df = order_msgs(spark, [order(totalAmount=a) for a in amounts])
    rows = {r["msg_offset"]: r["total_amount"] for r in O.cleanse_orders(df).collect()}
    assert rows == {0: Decimal("10.01"), 1: Decimal("886.43"), 6: None, 7: None, 8: Decimal("-1.24"),
                    9: Decimal("7.00")}
    reasons = {r["msg_offset"]: r["reason"] for r in O.order_rejects(df).collect()}
    assert reasons == {2: "bad_amount", 3: "bad_amount", 4: "bad_amount", 5: "bad_amount"}


def test_time_parts_as_written_and_bad_times_rejected(spark):
    times = ["2024-03-01 08:28:20", "2024-03-01 23:59:59.0", "2024-03-01", ..., None, "2024-02-30 10:00:00",
             "2024-03-01T08:00:00"]
    df = order_msgs(spark, [order(createTime=t) for t in times] + ["{}", "[1]"])
    parts = {r["msg_offset"]: (str(r["create_date"]), r["create_hour"], r["create_hour_minute"])
             for r in O.cleanse_orders(df).collect()}
    assert parts == {0: ("2024-03-01", "08", "08:28"), 1: ("2024-03-01", "23", "23:59")}
    reasons = {r["msg_offset"]: r["reason"] for r in O.order_rejects(df).collect()}
    assert reasons == {2: "bad_time", 3: "bad_time", 4: "bad_time", 5: "bad_time", 6: "bad_time",
                       7: "bad_time", 8: "malformed"}
    assert all(r["consignee_tel"] in (None, "1380*******") for r in O.order_rejects(df).collect())


def test_order_sums_count_repeats_and_default_to_zero(spark):
    df = order_msgs(spark, [order(totalAmount="1.10"), order(totalAmount="1.10"), order(totalAmount=...),
                            order(createTime="2024-02-29 23:00:00", totalAmount="5")])
    orders = O.cleanse_orders(df)
    assert R.order_amount_total(orders, "2024-03-01").collect()[0]["order_amount"] == Decimal("2.20")
    assert R.order_amount_total(orders, "2024-03-05").collect()[0]["order_amount"] == Decimal("0.00")
    side = {r["hour"]: (r["today"], r["yesterday"])
            for r in R.order_amount_hourly_vs_yesterday(orders, "2024-03-01").collect()}
    assert side == {"08": (Decimal("2.20"), None), "23": (None, Decimal("5.00"))}
    only_null = O.cleanse_orders(order_msgs(spark, [order(totalAmount=...)]))
    assert R.order_amount_by_hour(only_null, "2024-03-01").collect()[0]["order_amount"] == Decimal("0.00")


def test_change_capture_filters_dedups_and_camel_cases(spark):
    ins = [([], image(id="1", consignee_tel="138", total_amount=None, create_time="2024-03-01 08:00:00"))]
    df = db_changes(spark, [
        (1, "ROWDATA", "shopdb", "order_info", "INSERT", ins),
        (1, "ROWDATA", "shopdb", "order_info", "INSERT", ins),
        (2, "ROWDATA", "shopdb", "order_info", "UPDATE", ins),
        (3, "ROWDATA", "shopdb_audit", "order_info", "INSERT", ins),
        (4, "ROWDATA", "shopdb", "order_detail", "INSERT", ins),
        (5, "TRANSACTIONBEGIN", None, None, None, None),
        (6, "ROWDATA", "shopdb", "order_info", "INSERT", []),
        (7, "ROWDATA", "shopdb", "order_info", "INSERT", ins + ins),
    ])
    msgs = C.change_capture(df).collect()
    assert sorted((r["entry_seq"], r["row_no"]) for r in msgs) == [(1, 0), (7, 0), (7, 1)]
    assert json.loads(msgs[0]["message"]) == {"id": "1", "consigneeTel": "138", "totalAmount": None,
                                              "createTime": "2024-03-01 08:00:00"}
    counts = {r["entry_seq"]: r["row_count"] for r in C.change_inserts(df).collect()}
    assert counts == {1: 1, 6: 0, 7: 2}
    assert C.change_source(df).count() == 4
    everything = {(r["entry_seq"], r["table_name"]) for r in C.change_to_json(df).collect()}
    assert everything == {(1, "order_info"), (2, "order_info"), (3, "order_info"), (4, "order_detail"),
                          (7, "order_info")}


def test_camel_case_rule(spark):
    from pyspark.sql import functions as F
    from shopscope.functions.text import snake_to_camel
    names = ["consignee_tel", "id", "a_b_c", "parent_order_id", "x__y", "_lead"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = {r["n"]: r["c"] for r in df.select("n", snake_to_camel(F.col("n")).alias("c")).collect()}
    assert got == {"consignee_tel": "consigneeTel", "id": "id", "a_b_c": "aBC", "parent_order_id": "parentOrderId",
                   "x__y": "xY", "_lead": "Lead"}


def test_change_orders_decode_like_topic_orders(spark):
    good = image(id="9", consignee_tel="13800000000", total_amount="3.145", create_time="2024-03-01 10:11:12")
    bad_time = image(id="8", create_time="2024-03-01")
    bad_amount = image(id="7", total_amount="N/A", create_time="2024-03-01 10:11:12")
    df = db_changes(spark, [(1, "ROWDATA", "shopdb", "order_info", "INSERT",
                             [([], good), ([], bad_time), ([], bad_amount)])])
    orders, rejects = C.changes_to_orders(df)
    (row,) = orders.collect()
    assert (row["consignee_tel"], row["total_amount"], row["create_hour_minute"]) == (
        "1380*******", Decimal("3.15"), "10:11")
    assert {(r["row_no"], r["reason"]) for r in rejects.collect()} == {(1, "bad_time"), (2, "bad_amount")}
    # A captured message decodes with the order-topic decoder to the same row.
    msg = C.change_capture(df).where("row_no = 0").collect()[0]["message"]
    (topic_row,) = O.cleanse_orders(order_msgs(spark, [msg])).collect()
    assert topic_row["total_amount"] == row["total_amount"] and topic_row["consignee_tel"] == row["consignee_tel"]
