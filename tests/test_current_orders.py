"""The current order table equals a plain replay of the change log, for any split into runs.

All orders and changes are made up for the tests.
"""

import random

import pytest
from pyspark.sql import functions as F

from shopscope import schemas
from shopscope.operators import current_orders as C
from shopscope.plans import current_orders as P
from tests.rows import db_changes, image


def _random_entries(seed, count):
    rng, entries = random.Random(seed), []
    for seq in range(count):
        rows = []
        event = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE"])
        for _ in range(rng.randint(0, 3)):
            columns = {n: rng.choice([None, f"{n}-{rng.randint(0, 99)}"]) for n in ("user_id", "area", "trade_body") if rng.random() < 0.6}
            row = image(id=rng.choice(["1", "2", "3", "4", None]), **columns)
            rows.append((row, []) if event == "DELETE" else ([], row))
        table = rng.choice(["order_info"] * 5 + ["order_detail"])
        entries.append((seq, "ROWDATA", "shopdb", table, event, rows))
    return entries


def _replayed(entries):
    orders = {}
    for _, _, _, table, event, rows in sorted(entries, key=lambda e: e[0]):
        for before, after in rows if table == "order_info" else []:
            values = {c["name"]: c["value"] for c in (before if event == "DELETE" else after)}
            if event == "INSERT" and values["id"]:
                orders[values["id"]] = values
            elif event == "UPDATE" and values["id"] in orders:
                orders[values["id"]] = orders[values["id"]] | values
            elif event == "DELETE":
                orders.pop(values["id"], None)
    return sorted(tuple(o.get(n) for n in ("id", "user_id", "area", "trade_body")) for o in orders.values())


def _rows(orders):
    return sorted(tuple(r) for r in orders.select("id", "user_id", "area", "trade_body").collect())


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_replay(spark, seed):
    entries = _random_entries(seed, 60)
    assert _rows(C.current_orders(db_changes(spark, entries + entries[:20]))) == _replayed(entries)


def test_any_split_into_runs_gives_the_same_table(spark, scratch, monkeypatch):
    def fail(*_, **__):
        raise OSError("made up for the test")

    entries = _random_entries(9, 40)
    rng = random.Random(1)
    runs = [rng.sample(entries, 12) for _ in range(3)]  # overlapping and out of order
    paths = [f"{scratch}/{name}" for name in ("store", "orders", "rejects")]
    for run in runs:
        P.apply_order_changes_job(spark, db_changes(spark, run), *paths, buckets=3)
    with monkeypatch.context() as m:  # changes are stored, the table isn't rewritten
        m.setattr(P, "replace_partitions", fail)
        with pytest.raises(OSError):
            P.apply_order_changes_job(spark, db_changes(spark, entries[:-3]), *paths, buckets=3)
    got = P.apply_order_changes_job(spark, db_changes(spark, entries[-3:]), *paths, buckets=3)
    assert _rows(got) == _replayed(entries)
    everything = db_changes(spark, entries)
    assert _rows(P.apply_order_changes_job(spark, everything, *paths, buckets=3)) == _replayed(entries)
    without_id = sum(table == "order_info" and not (b or a)[0]["value"] for _, _, _, table, _, rows in entries for b, a in rows)
    assert spark.read.parquet(paths[2]).select("entry_seq", "row_no").distinct().count() == without_id


def test_values_of_an_order(spark):
    found = C.current_orders(db_changes(spark, [
        (1, "ROWDATA", "shopdb", "order_info", "INSERT", [([], image(id="1", consignee_tel="13900001111", total_amount="0.005"))]),
        (2, "ROWDATA", "shopdb", "order_info", "INSERT", [([], image(id="2", total_amount="12,50"))])]))
    assert found.columns == schemas.ORDER_FIELDS
    assert sorted((r.id, r.consignee_tel, r.total_amount and str(r.total_amount)) for r in found.collect()) == [
        ("1", "1390*******", "0.01"), ("2", None, None)]


def test_payments_of_orders(spark):
    orders = spark.createDataFrame([("1", 5.0), ("2", None), ("3", 1.0)], "id string, total_amount double").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(18,2)"))
    rows = [("1", "2.50"), ("1", "2.50"), ("2", "1"), ("9", "7"), (None, "1"), ("3", "N/A")]
    paid = C.payments(db_changes(spark, [(i, "ROWDATA", "shopdb", "payment_info", "INSERT", [([], image(order_id=o, total_amount=a))])
                                         for i, (o, a) in enumerate(rows)] * 2))
    assert sorted(r.reason for r in paid.collect() if r.reason) == ["bad_amount", "no_order_id"]
    found = C.reconcile_payments(orders, paid.where("reason IS NULL")).collect()
    assert sorted((r.order_id, r.order_exists, r.payments, str(r.paid_amount), str(r.open_amount)) for r in found) == [
        ("1", True, 2, "5.00", "0.00"), ("2", True, 1, "1.00", "None"), ("3", True, 0, "0.00", "1.00"), ("9", False, 1, "7.00", "None")]
