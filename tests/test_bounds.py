"""Queries whose answer is a bound rather than an exact value, checked on the given tables."""

import os

import pytest

from shopscope.plans import actives, reports, streams
from shopscope.plans.actives import STARTUPS_CTE
from tests.compare import duck


def _table_sets(data_dir):
    return [d for d in (os.path.join(data_dir, "sf0.001"), os.path.join(data_dir, "odd")) if os.path.isdir(d)]


EXACT_BY_DAY = STARTUPS_CTE + "SELECT log_date, count(DISTINCT mid) AS n FROM st GROUP BY log_date"
EXACT_BY_AREA = STARTUPS_CTE + "SELECT log_date, area, count(DISTINCT mid) AS n FROM st GROUP BY log_date, area"


@pytest.mark.parametrize("which", ["day", "dimension"])
def test_estimates_within_three_percent(spark, data_dir, which):
    for tables in _table_sets(data_dir):
        con = duck(tables)
        if which == "day":
            exact = {str(d): n for d, n in con.execute(EXACT_BY_DAY).fetchall()}
            est = {str(r["log_date"]): r["dau_estimate"] for r in reports.approx_dau_by_day(spark, tables).collect()}
        else:
            exact = {(str(d), a): n for d, a, n in con.execute(EXACT_BY_AREA).fetchall()}
            est = {(str(r["log_date"]), r["value"]): r["dau_estimate"]
                   for r in reports.approx_dau_by_dimension(spark, tables).collect()}
        assert set(est) == set(exact)
        for k, n in exact.items():
            assert abs(est[k] - n) <= 0.03 * n, (k, est[k], n)


def test_stream_counts_never_exceed_exact(spark, data_dir):
    tables = _table_sets(data_dir)[0]
    exact = {r["log_date"]: r["dau"] for r in reports.dau_daily_series(spark, tables).collect()}
    totals = {r["log_date"]: r["dau"] for r in streams.stream_dau_total(spark, tables).collect()}
    assert set(totals) <= set(exact) and all(totals[d] <= exact[d] for d in totals)
    hourly = streams.stream_dau_by_hour(spark, tables).collect()
    per_day = {}
    for r in hourly:
        per_day[r["log_date"]] = per_day.get(r["log_date"], 0) + r["dau"]
    assert per_day == totals
    pairs = {(r["log_date"], r["mid"]) for r in streams.stream_daily_active_devices(spark, tables).collect()}
    batch = {(r["log_date"], r["mid"]) for r in actives.daily_active_devices(spark, tables).collect()}
    assert pairs <= batch


def test_table_append_counts_match_written_tables(spark, data_dir):
    tables = _table_sets(data_dir)[0]
    rows = {(r["table_name"], r["day"]): r["rows"] for r in streams.table_append(spark, tables).collect()}
    dau = {("dau", r["log_date"]): r["dau"] for r in reports.dau_daily_series(spark, tables).collect()}
    orders = {("order", r["create_date"]): r["orders"] for r in reports.order_amount_daily_series(spark, tables).collect()}
    assert rows == {**dau, **orders}
