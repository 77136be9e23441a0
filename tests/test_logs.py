import json

from shopscope.operators import logs as L
from tests.rows import app_logs


def _by_seq(df, col):
    return {r["log_seq"]: r[col] for r in df.collect()}


def test_stamp_replaces_client_ts_and_keeps_types(spark):
    body = json.dumps({"type": "event", "mid": "m1", "ts": 99999999999999, "n": 1.5, "z": None,
                       "nested": {"a": [1, "x"]}, "text": "é 😀 “q”"}, ensure_ascii=False)
    df = app_logs(spark, [(1, "2024-03-01 10:00:00.123456", body)])
    stamped = json.loads(_by_seq(L.stamp_logs(df), "stamped")[1])
    original = json.loads(body)
    assert stamped.pop("ts") == 1709287200123
    original.pop("ts")
    assert stamped == original


def test_stamp_adds_ts_when_client_sent_none(spark):
    df = app_logs(spark, [(1, "2024-03-01 00:00:00", '{"type":"startup","mid":"m"}')])
    assert json.loads(_by_seq(L.stamp_logs(df), "stamped")[1])["ts"] == 1709251200000


def test_routing_is_exact_and_loses_nothing(spark):
    bodies = ['{"type":"startup","mid":"a"}', '{"type":"Startup","mid":"a"}', '{"type":" startup","mid":"a"}',
              '{"type":"startup ","mid":"a"}', '{"mid":"a"}', '{"type":null}', '{"type":"event"}',
              '{"type":"STARTUP"}', '[]', '', None, '{"type":"startup"', '"startup"', 'null']
    df = app_logs(spark, [(i, "2024-03-01 00:00:00", b) for i, b in enumerate(bodies)])
    topics = _by_seq(L.route_logs(df), "topic")
    assert topics == {0: "startup", 1: "event", 2: "event", 3: "event", 4: "event", 5: "event", 6: "event",
                      7: "event"}


def test_rejects_give_first_reason(spark):
    bodies = ['[]', '', None, '{"type":"startup","mid":""}', '{"type":"startup"}',
              '{"type":"startup","mid":7}', '{"type":"startup","mid":null}', '{"type":"event"}',
              '{"type":"startup","mid":"ok"}', '{"type":"Startup"}']
    df = app_logs(spark, [(i, "2024-03-01 00:00:00", b) for i, b in enumerate(bodies)])
    reasons = _by_seq(L.log_rejects(df), "reason")
    assert reasons == {0: "malformed", 1: "malformed", 2: "malformed", 3: "no_device", 4: "no_device",
                       5: "no_device", 6: "no_device"}


def test_copies_of_a_record_count_once_but_resends_twice(spark):
    body = '{"type":"event","mid":"a"}'
    df = app_logs(spark, [(1, "2024-03-01 00:00:00", body), (1, "2024-03-01 00:00:00", body),
                          (2, "2024-03-01 00:00:05", body)])
    assert L.collect_logs(df).count() == 2
    assert L.raw_log_source(df).count() == 2


def test_archive_day_is_utc_day_of_arrival(spark):
    df = app_logs(spark, [(1, "2024-03-01 23:59:59.999999", '{"a":1}'), (2, "2024-03-02 00:00:00", '{"a":2}')])
    days = {r["log_seq"]: str(r["log_date"]) for r in L.archive_lines(df).collect()}
    assert days == {1: "2024-03-01", 2: "2024-03-02"}
