"""Plan checks: day filters reach the scan, and no query runs Python per row."""

import pytest

from shopscope.operators import reports as R
from shopscope.operators import sales as S
from shopscope.plans import actives, changes, logs, reports, sales
from shopscope.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dau_report_pushes_the_day_to_the_scan(spark, data_dir):
    df = R.dau_by_hour(read_table(spark, f"{data_dir}/sf0.001", "app_logs"), "2024-03-15")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(received_at), GreaterThanOrEqual(received_at" in p


def test_sale_day_scan_pushes_dt_and_prunes_columns(spark, data_dir):
    day = S.sale_day_scan(read_table(spark, f"{data_dir}/sf0.001", "sale_daycount"), "2024-03-15")
    p = plan(S.match_count(day, "手机"))
    assert "EqualTo(dt,2024-03-15)" in p
    assert "ReadSchema: struct<sku_name:string,dt:string>" in p


@pytest.mark.parametrize("query", [
    logs.log_rejects, logs.route_logs, actives.first_startup, actives.unseen_startups, reports.dau_by_dimension,
    reports.order_amount_daily_series, changes.change_to_json, sales.sale_rank, sales.sale_facet,
])
def test_no_python_in_plans(spark, data_dir, query):
    p = plan(query(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in p and "ArrowEval" not in p and "BatchEvalPython" not in p
