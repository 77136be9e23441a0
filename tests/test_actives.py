import datetime as dt

import pytest

from shopscope.operators import actives as A
from shopscope.operators import reports as R
from tests.rows import app_logs


def startup(mid, **extra):
    import json
    return json.dumps({"type": "startup", "mid": mid, **extra})


def test_first_startup_earliest_then_smallest_log_seq(spark):
    df = app_logs(spark, [
        (5, "2024-03-01 08:00:00", startup("a", area="x")),
        (3, "2024-03-01 08:00:00", startup("a", area="y")),
        (1, "2024-03-01 09:00:00", startup("a", area="z")),
    ])
    (row,) = A.first_startup(A.startups(df)).collect()
    assert (row["log_seq"], row["area"]) == (3, "y")


def test_device_on_both_sides_of_midnight_has_two_rows(spark):
    df = app_logs(spark, [(1, "2024-03-01 23:59:59", startup("a")), (2, "2024-03-02 00:00:01", startup("a"))])
    rows = sorted((str(r["log_date"]), r["log_hour_minute"]) for r in A.daily_active_devices(df).collect())
    assert rows == [("2024-03-01", "23:59"), ("2024-03-02", "00:00")]


def test_mid_compared_exactly_and_attributes_as_text(spark):
    df = app_logs(spark, [
        (1, "2024-03-01 01:00:00", startup("a", uid=7, os=None)),
        (2, "2024-03-01 01:00:00", startup("A")),
        (3, "2024-03-01 01:00:00", startup(" a")),
    ])
    rows = {r["mid"]: r for r in A.daily_active_devices(df).collect()}
    assert set(rows) == {"a", "A", " a"}
    assert rows["a"]["uid"] == "7" and rows["a"]["os"] is None and rows["a"]["log_type"] == "startup"


def test_time_parts_follow_the_zone(spark):
    df = app_logs(spark, [(1, "2024-03-01 20:30:00", startup("a"))])
    (utc,) = A.startup_time_parts(df).collect()
    (cn,) = A.startup_time_parts(df, "Asia/Shanghai").collect()
    assert (str(utc["log_date"]), utc["log_hour"], utc["log_hour_minute"]) == ("2024-03-01", "20", "20:30")
    assert (str(cn["log_date"]), cn["log_hour"], cn["log_hour_minute"]) == ("2024-03-02", "04", "04:30")


def test_seen_sets_only_well_formed_keys(spark):
    seen = spark.createDataFrame(
        [("dau:2024-03-01", "a"), ("dau:2024-03-01", "a "), ("dau:2024-3-1", "b"), ("x:2024-03-01", "c"),
         ("dau:2024-02-30", "d"), ("dau:2024-03-02", "e")], "set_key string, member string")
    pairs = sorted((str(r["log_date"]), r["mid"]) for r in A.seen_devices_load(seen).collect())
    assert pairs == [("2024-03-01", "a"), ("2024-03-01", "a "), ("2024-03-02", "e")]
    only = A.seen_devices_load(seen, ["2024-03-02"]).collect()
    assert [(r["mid"]) for r in only] == ["e"]


def test_unseen_uses_the_rows_own_day(spark):
    seen = spark.createDataFrame([("dau:2024-03-01", "a")], "set_key string, member string")
    df = app_logs(spark, [(1, "2024-03-01 01:00:00", startup("a")), (2, "2024-03-02 01:00:00", startup("a")),
                          (3, "2024-03-02 02:00:00", startup("a"))])
    assert sorted(r["log_seq"] for r in A.unseen_startups(df, seen).collect()) == [2, 3]
    assert [str(r["log_date"]) for r in A.dau_incremental(df, seen).collect()] == ["2024-03-02"]


def test_seen_update_is_idempotent(spark):
    seen = spark.createDataFrame([("dau:2024-03-01", "a"), ("other", "z")], "set_key string, member string")
    df = app_logs(spark, [(1, "2024-03-01 01:00:00", startup("a")), (2, "2024-03-01 02:00:00", startup("b"))])
    once = A.seen_devices_update(seen, df)
    twice = A.seen_devices_update(once, df)
    expected = [("dau:2024-03-01", "a"), ("dau:2024-03-01", "b"), ("other", "z")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_hours_add_up_to_day_and_yesterday_is_previous_day(spark):
    df = app_logs(spark, [
        (1, "2024-03-01 05:00:00", startup("a")), (2, "2024-03-02 05:10:00", startup("a")),
        (3, "2024-03-02 07:00:00", startup("b")), (4, "2024-03-02 05:00:00", startup("b")),
        (5, "2024-03-02 09:00:00", startup("c")),
    ])
    total = R.dau_total(df, "2024-03-02").collect()[0]["dau"]
    hours = {r["log_hour"]: r["dau"] for r in R.dau_by_hour(df, "2024-03-02").collect()}
    assert total == 3 and hours == {"05": 2, "09": 1}
    side = {r["hour"]: (r["today"], r["yesterday"]) for r in R.dau_hourly_vs_yesterday(df, "2024-03-02").collect()}
    assert side == {"05": (2, 1), "09": (1, None)}
    assert R.dau_total(df, "2024-03-09").collect()[0]["dau"] == 0
    with pytest.raises(ValueError):
        R.dau_hourly_vs_yesterday(df, "2024-3-2")


def test_approx_counts_within_three_percent(spark):
    rows = [(i, f"2024-03-01 {i % 24:02d}:00:00", startup(f"m{i % 4000}")) for i in range(12000)]
    df = app_logs(spark, rows)
    (est,) = R.approx_dau_by_day(df).collect()
    assert abs(est["dau_estimate"] - 4000) <= 0.03 * 4000
    assert est["log_date"] == dt.date(2024, 3, 1)


def test_hourly_report_json_maps_only_present_hours(spark):
    import json
    df = app_logs(spark, [(1, "2024-03-01 05:00:00", startup("a")), (2, "2024-03-02 07:00:00", startup("a")),
                          (3, "2024-03-02 07:30:00", startup("b"))])
    (row,) = R.hourly_report_json(R.dau_hourly_vs_yesterday(df, "2024-03-02")).collect()
    assert json.loads(row["report"]) == {"today": {"07": 2}, "yesterday": {"05": 1}}


def test_hourly_metric_dispatch_and_day_filter(spark):
    df = app_logs(spark, [(1, "2024-03-02 07:00:00", startup("a"))])
    assert R.hourly_vs_yesterday("dau", df, None, "2024-03-02").count() == 1
    with pytest.raises(ValueError):
        R.hourly_vs_yesterday("visits", df, None, "2024-03-02")
    rows = A.daily_active_devices(df)
    assert R.day_filter(rows, "log_date", "2024-03-02").count() == 1
    assert R.day_filter(rows, "log_date", "2024-03-01").count() == 0


def test_time_parts_use_the_zone_offset_at_that_instant(spark):
    import datetime as _dt
    from zoneinfo import ZoneInfo
    # Instants on both sides of the 2024-03-10 daylight-saving change in New York.
    instants = ["2024-03-10 06:59:59", "2024-03-10 07:00:00", "2024-03-10 07:30:00", "2024-03-11 03:15:00"]
    df = app_logs(spark, [(i, t, startup("a")) for i, t in enumerate(instants)])
    got = {r["log_seq"]: (str(r["log_date"]), r["log_hour"], r["log_hour_minute"])
           for r in A.startup_time_parts(df, "America/New_York").collect()}
    for i, t in enumerate(instants):
        local = _dt.datetime.fromisoformat(t).replace(tzinfo=_dt.timezone.utc).astimezone(ZoneInfo("America/New_York"))
        assert got[i] == (local.date().isoformat(), local.strftime("%H"), local.strftime("%H:%M"))
