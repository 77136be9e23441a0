"""The realtime flow gives the same report however its input is split, repeated or interrupted.

All bodies, ids and times are made up for the tests, the broken ones on purpose.
"""

import os

import pytest

from shopscope.plans import logs as PL
from shopscope.plans import realtime as P
from tests.compare import assert_same, duck
from tests.rows import app_logs, db_changes, image

LOGS = [(1, "2024-03-01 10:00:00", '{"type":"startup","mid":"a"}'), (2, "2024-03-01 09:00:00", '{"type":"startup","mid":"a"}'),
        (3, "2024-03-02 10:00:00", '{"type":"startup","mid":"b"}'), (4, "2024-03-02 11:00:00", '{"type":"event","mid":"c"}'),
        (5, "2024-03-01 12:00:00", '{"type":"startup","mid":"c"}'), (6, "2024-03-01 12:00:00", '{"type":"startup"}'),
        (7, "2024-03-03 12:00:00", '{"type":')]
ORDERS = [("2024-03-01 10:00:00", "1.50"), ("2024-03-01 23:00:00", None), ("2024-03-04 10:00:00", "2.25"), ("soon", "9")]
REPORT = [("2024-03-01", 2, 2, "1.50"), ("2024-03-02", 1, 0, "0.00"), ("2024-03-04", 0, 1, "2.25")]


def _changes(spark, low, high):
    return db_changes(spark, [(i, "ROWDATA", "shopdb", "order_info", "INSERT",
                               [([], image(id="same", consignee_tel="13900001111", create_time=t, total_amount=a))])
                              for i, (t, a) in enumerate(ORDERS)][low:high])


def _rows(report):
    return sorted((str(r.day), r.dau, r.orders, str(r.order_amount)) for r in report.collect())


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.startswith("part-")}


def test_split_repeated_and_interrupted_runs(spark, scratch, monkeypatch):
    def fail(*_):
        raise OSError("made up for the test")

    P.realtime_flow_job(spark, app_logs(spark, LOGS[:1] + LOGS[3:5]), None, scratch)
    P.realtime_flow_job(spark, None, _changes(spark, 1, 3), scratch)
    with monkeypatch.context() as m:  # logs are stored, their topics not yet written
        m.setattr(PL, "_publish", fail)
        with pytest.raises(OSError):
            P.realtime_flow_job(spark, app_logs(spark, LOGS[1:3]), None, scratch)
    with monkeypatch.context() as m:  # topics are written, no table reads them
        m.setattr(P, "await_all", fail)
        m.setattr(P, "start_dau_table", lambda *_: None)
        m.setattr(P, "start_order_cleansing", lambda *_: [])
        with pytest.raises(OSError):
            P.realtime_flow_job(spark, app_logs(spark, LOGS), _changes(spark, 0, 4), scratch)
    for _ in range(2):
        assert _rows(P.realtime_flow_job(spark, app_logs(spark, LOGS), _changes(spark, 0, 4), scratch)) == REPORT
        topics = _files(f"{scratch}/logs/topics") | _files(f"{scratch}/order_topic")
        assert _rows(P.realtime_flow_job(spark, app_logs(spark, LOGS[2:]), _changes(spark, 0, 2), scratch)) == REPORT
        assert topics == _files(f"{scratch}/logs/topics") | _files(f"{scratch}/order_topic")
    dau = spark.read.parquet(f"{scratch}/dau").where("mid = 'a'").collect()
    assert [r.log_hour for r in dau] == ["09"]  # an earlier startup that arrived in a later run
    assert spark.read.parquet(f"{scratch}/startup_rejects").count() == 1 == spark.read.parquet(f"{scratch}/logs/rejects").count()
    assert [r.reason for r in spark.read.parquet(f"{scratch}/order_rejects").collect()] == ["bad_time"]
    assert {r.consignee_tel for r in spark.read.parquet(f"{scratch}/orders").collect()} == {"1390*******"}


def test_report_matches_answer_sql(spark, data_dir):
    for tables in (f"{data_dir}/sf0.001", f"{data_dir}/odd"):
        assert_same(P.realtime_day_report(spark, tables), duck(tables), P.REALTIME_DAY_REPORT_SQL)
