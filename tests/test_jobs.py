"""Jobs that write tables: re-runs replace, never double; other days stay untouched."""

import json

import pytest
from pyspark.sql import functions as F

from shopscope.plans import actives as PA
from shopscope.plans import logs as PL
from shopscope.plans import sales as PS
from shopscope.sources.served import read_served
from tests.rows import app_logs, sale_rows


def test_export_day_replaces_only_that_day(spark, scratch):
    served = f"{scratch}/sale"
    df = sale_rows(spark, [dict(sku_id="a", dt="2024-03-01"), dict(sku_id="b", dt="2024-03-02"),
                           dict(sku_id="b", dt="2024-03-02")])
    PS.export_backfill_job(spark, df, served, f"{scratch}/rejects")
    PS.export_day_job(spark, df, "2024-03-02", served)
    PS.export_day_job(spark, df, "2024-03-02", served)
    counts = {str(r["dt"]): r["count"] for r in read_served(spark, served, "sale").groupBy("dt").count().collect()}
    assert counts == {"2024-03-01": 1, "2024-03-02": 2}
    # A day without input rows leaves the table as it was.
    PS.export_day_job(spark, df, "2024-03-05", served)
    assert read_served(spark, served, "sale").count() == 3
    with pytest.raises(ValueError):
        PS.export_day_job(spark, df, "03/02/2024", served)


def test_backfill_quarantines_bad_days(spark, scratch):
    df = sale_rows(spark, [dict(dt="2024-03-01"), dict(dt="2024-13-01"), dict(dt="yesterday")])
    out = PS.export_backfill_job(spark, df, f"{scratch}/sale", f"{scratch}/rejects")
    assert out.count() == 1
    assert spark.read.parquet(f"{scratch}/rejects").count() == 2


def test_log_collection_rerun_neither_loses_nor_repeats(spark, scratch):
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"event","mid":"a"}', "{bad", '{"x":1}']
    df = app_logs(spark, [(i, f"2024-03-0{1 + i % 2} 10:00:00", b) for i, b in enumerate(bodies)])
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    PL.collect_logs_job(spark, df, paths)
    PL.collect_logs_job(spark, df, paths)
    archive = PL.read_archive(spark, paths.archive)
    assert archive.count() == 3
    assert {json.loads(r["value"])["ts"] for r in archive.collect()} == {1709287200000, 1709373600000}
    topics = {r["topic"]: r["count"] for r in PL.read_topic(spark, paths.topics).groupBy("topic").count().collect()}
    assert topics == {"startup": 1, "event": 2}
    assert spark.read.parquet(paths.rejects).count() == 1
    assert spark.read.parquet(paths.records).count() == 4


def test_rebuild_from_archive_replaces_chosen_days_only(spark, scratch):
    df = app_logs(spark, [(1, "2024-03-01 10:00:00", '{"type":"startup","mid":"a","area":"x"}'),
                          (2, "2024-03-02 10:00:00", '{"type":"startup","mid":"b"}'),
                          (3, "2024-03-02 09:00:00", '{"type":"startup","mid":"b","area":"early"}')])
    paths = PL.LogCollectionPaths.under(f"{scratch}/logs")
    PL.collect_logs_job(spark, df, paths)
    dau = f"{scratch}/dau"
    # A dau table that lacks device b on 2024-03-02 (dropped by a stream as too late).
    PA.build_dau_job(spark, df.where("log_seq = 1"), dau, f"{scratch}/rejects")
    PA.rebuild_dau_from_archive_job(spark, paths.archive, dau, ["2024-03-02"])
    PA.rebuild_dau_from_archive_job(spark, paths.archive, dau, ["2024-03-02"])
    rows = {(str(r["log_date"]), r["mid"]): r["area"] for r in read_served(spark, dau, "dau").collect()}
    assert rows == {("2024-03-01", "a"): "x", ("2024-03-02", "b"): "early"}


def test_incremental_dau_stores_rows_then_marks_seen(spark, scratch):
    seen = spark.createDataFrame([("dau:2024-03-01", "a")], "set_key string, member string")
    df = app_logs(spark, [(1, "2024-03-01 10:00:00", '{"type":"startup","mid":"a"}'),
                          (2, "2024-03-01 11:00:00", '{"type":"startup","mid":"b"}')])
    rows = PA.incremental_dau_job(spark, df, seen, f"{scratch}/dau", f"{scratch}/seen1")
    assert [r["mid"] for r in rows.collect()] == ["b"]
    seen2 = PA.read_seen_dump(spark, f"{scratch}/seen1")
    assert sorted(tuple(r) for r in seen2.collect()) == [("dau:2024-03-01", "a"), ("dau:2024-03-01", "b")]
    again = PA.incremental_dau_job(spark, df, seen2, f"{scratch}/dau", f"{scratch}/seen2")
    assert again.count() == 0
    assert read_served(spark, f"{scratch}/dau", "dau").where(F.col("mid") == "b").count() == 1


def test_reports_over_served_tables_prune_days(spark, scratch, data_dir):
    from shopscope.operators import reports as R
    from shopscope.sources.tables import read_table
    tables = f"{data_dir}/sf0.001"
    logs = read_table(spark, tables, "app_logs")
    dau = PA.build_dau_job(spark, logs, f"{scratch}/dau", f"{scratch}/rejects")
    day = "2024-03-15"
    served = R.served_dau_hourly_vs_yesterday(dau, day)
    plan = served._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [log_date" in plan and "IN (2024-03-14,2024-03-15)" in plan
    assert sorted(map(tuple, served.collect())) == sorted(map(tuple, R.dau_hourly_vs_yesterday(logs, day).collect()))
    assert R.served_dau_total(dau, day).collect() == R.dau_total(logs, day).collect()
    assert sorted(map(tuple, R.served_dau_by_hour(dau, day).collect())) == sorted(
        map(tuple, R.dau_by_hour(logs, day).collect()))


def test_daily_totals_rows_carry_their_own_metric(spark):
    from decimal import Decimal
    from shopscope.operators import reports as R
    dau = spark.createDataFrame([(None, 3)], "day date, dau bigint")
    amount = spark.createDataFrame([(None, Decimal("12.50"))], "day date, order_amount decimal(28,2)")
    rows = {r["id"]: (r["name"], r["value"]) for r in R.daily_totals(dau, amount).collect()}
    assert rows == {"dau": ("新增日活", Decimal("3.00")), "orderAmount": ("新增交易额", Decimal("12.50"))}


def test_write_table_never_replaces_an_existing_path(spark, scratch):
    from pyspark.errors import AnalysisException
    from shopscope.sinks.files import write_table
    df = spark.range(3)
    write_table(df, f"{scratch}/t")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), f"{scratch}/t")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_jobs_rerun_into_the_same_paths_change_nothing(spark, scratch, data_dir):
    from shopscope.plans import changes as PC
    from shopscope.plans import orders as PO
    from shopscope.sources.tables import read_table
    tables = f"{data_dir}/sf0.001"
    msgs, entries = read_table(spark, tables, "order_msgs"), read_table(spark, tables, "db_changes")
    sales = read_table(spark, tables, "sale_daycount")
    counts = []
    for _ in range(2):
        counts.append((
            PO.cleanse_orders_job(spark, msgs, f"{scratch}/orders", f"{scratch}/order_rejects").count(),
            spark.read.parquet(f"{scratch}/order_rejects").count(),
            PC.change_capture_job(spark, entries, f"{scratch}/msgs", f"{scratch}/topic").count(),
            spark.read.text(f"{scratch}/topic").count(),
            PC.changes_to_orders_job(spark, entries, f"{scratch}/c_orders", f"{scratch}/c_rejects").count(),
            PS.export_backfill_job(spark, sales, f"{scratch}/sale", f"{scratch}/sale_rejects").count(),
        ))
    assert counts[0] == counts[1] and all(n >= 0 for n in counts[0]) and counts[0][0] > 0


def test_served_tables_read_back_exactly_what_was_written(spark, scratch, data_dir):
    from shopscope.operators import actives as A
    from shopscope.operators import orders as O
    from shopscope.plans import orders as PO
    from shopscope.sources.tables import read_table
    tables = f"{data_dir}/sf0.001"
    logs, msgs = read_table(spark, tables, "app_logs"), read_table(spark, tables, "order_msgs")
    PA.build_dau_job(spark, logs, f"{scratch}/dau", f"{scratch}/dau_rejects")
    PO.cleanse_orders_job(spark, msgs, f"{scratch}/orders", f"{scratch}/order_rejects")
    dau = read_served(spark, f"{scratch}/dau", "dau")
    orders = read_served(spark, f"{scratch}/orders", "order")
    assert dau.schema.fieldNames() == A.daily_active_devices(logs).columns
    assert dau.exceptAll(A.daily_active_devices(logs)).count() == 0
    assert A.daily_active_devices(logs).exceptAll(dau).count() == 0
    direct = O.cleanse_orders(msgs).select(*orders.columns)
    assert orders.exceptAll(direct).count() == 0 and direct.exceptAll(orders).count() == 0
