"""Sessions, cohorts, the shopping funnel and channels on small inputs made up for the tests."""

from shopscope.operators import engagement as E
from shopscope.operators import orders as O
from tests.rows import app_logs, order_msgs

LOG = '{"type":"%s","mid":"%s"}'


def test_a_pause_as_long_as_the_gap_stays_in_the_session(spark):
    rows = [(1, "2024-03-01 23:50:00.000", LOG % ("startup", "a")), (2, "2024-03-02 00:20:00.000", LOG % ("event", "a")),
            (3, "2024-03-02 00:50:00.001", LOG % ("event", "a")), (3, "2024-03-02 00:50:00.001", LOG % ("event", "a")),
            (4, "2024-03-01 23:50:00.000", LOG % ("event", "b")), (5, "2024-03-01 23:50:00.000", '{"type":"startup","mid":7}')]
    found = sorted((r.mid, r.end_ts - r.start_ts, r.startups, r.events) for r in E.device_sessions(app_logs(spark, rows)).collect())
    assert found == [("a", 0, 0, 1), ("a", 1_800_000, 1, 1), ("b", 0, 0, 1)]


def test_a_device_with_most_logs_is_summed_up_before_the_shuffle(spark):
    rows = [(i, f"2024-03-01 {i // 3600:02}:{i // 60 % 60:02}:{i % 60:02}", LOG % ("event", "rig")) for i in range(0, 20_000, 2)]
    sessions = E.device_sessions(app_logs(spark, rows))
    assert [(r.events, r.startups) for r in sessions.collect()] == [(10_000, 0)]
    plan = sessions._jdf.queryExecution().sparkPlan().toString()
    window = plan.index("Window ")
    assert plan.count("HashAggregate", window) >= 2  # slots are aggregated below the window


def test_cohorts_add_up(spark):
    days = [("2024-03-01", "a"), ("2024-03-01", "b"), ("2024-03-03", "a"), ("2024-03-03", "a"), ("2024-03-03", "c")]
    active = spark.createDataFrame(days, "log_date string, mid string").selectExpr("CAST(log_date AS DATE) AS log_date", "mid")
    found = sorted((str(r.cohort_date), r.day_no, r.cohort_size, r.active) for r in E.device_retention(active).collect())
    assert found == [("2024-03-01", 0, 2, 2), ("2024-03-01", 2, 2, 1), ("2024-03-03", 0, 1, 1)]


def test_funnel_days_begin_at_local_midnight(spark):
    step = '{"uid":"%s","evid":"%s"}'
    logs = app_logs(spark, [(1, "2024-03-01 15:59:59", step % ("u", "clickItem")), (2, "2024-03-01 16:00:00", step % ("u", "addCart")),
                            (3, "2024-03-01 17:00:00", step % ("u", "clickItem")), (4, "2024-03-01 17:00:00", step % ("", "clickItem")),
                            (5, "2024-03-01 17:00:00", step % ("v", "addCart")), (6, "2024-03-01 17:00:00", '[{"uid":"w"}]')])
    orders = O.cleanse_orders(order_msgs(spark, ['{"userId":"%s","createTime":"%s 00:00:00"}' % x for x in
                                                 (("u", "2024-03-02"), ("u", "2024-03-02"), ("v", "2024-03-02"), ("u", "2024-03-01"))]))
    found = sorted((str(r.day), r.visited, r.clicked, r.carted, r.ordered) for r in E.shopping_funnel(logs, orders).collect())
    assert found == [("2024-03-01", 1, 1, 0, 0), ("2024-03-02", 2, 1, 1, 1)]


def test_orders_go_to_the_latest_channel_before_them(spark):
    start = '{"type":"startup","mid":"m","uid":"%s","ch":%s}'
    logs = app_logs(spark, [(1, "2024-03-01 01:00:00", start % ("u", '"old"')), (3, "2024-03-01 02:00:30", start % ("u", '"a"')),
                            (2, "2024-03-01 02:00:30", start % ("u", '"b"')), (4, "2024-03-01 02:00:31", start % ("u", "null")),
                            (5, "2024-03-01 02:00:45", start % ("u", '"late"')), (6, "2024-03-01 01:00:00", start % ("", '"x"'))])
    orders = O.cleanse_orders(order_msgs(spark, ['{"userId":%s,"createTime":"2024-03-01 %s","totalAmount":"1"}' % x for x in (
        ('"u"', "10:00:30"), ('"u"', "10:00:29"), ('"u"', "10:00:44.9"), ('"u"', "08:59:59"), ('""', "10:00:00"), ("null", "10:00:00"))]))
    found = {r.ch: (r.orders, str(r.order_amount)) for r in E.channel_turnover(logs, orders).collect()}
    assert found == {"a": (2, "2.00"), "old": (1, "1.00"), None: (3, "3.00")}
