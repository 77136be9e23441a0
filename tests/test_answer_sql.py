"""Every query with answer SQL returns what the SQL returns, on the smallest table
set and on the set with nulls, repeated rows and repeated keys."""

import os

import pytest

from shopscope.plans import actives, changes, current_orders, engagement, logs, orders, purchases, reports, sales, streams
from tests.compare import assert_same, duck

CASES = [
    ("log_collection", logs.log_collection, logs.LOG_COLLECTION_SQL),
    ("raw_log_source", logs.raw_log_source, logs.RAW_LOG_SOURCE_SQL),
    ("stamp_logs", logs.stamp_logs, logs.STAMP_LOGS_SQL),
    ("route_logs", logs.route_logs, logs.ROUTE_LOGS_SQL),
    ("log_archive", logs.log_archive, logs.LOG_ARCHIVE_SQL),
    ("topic_sink", logs.topic_sink, logs.TOPIC_SINK_SQL),
    ("log_rejects", logs.log_rejects, logs.LOG_REJECTS_SQL),
    ("daily_active_devices", actives.daily_active_devices, actives.DAILY_ACTIVE_DEVICES_SQL),
    ("decode_startups", actives.decode_startups, actives.DECODE_STARTUPS_SQL),
    ("startup_time_parts", actives.startup_time_parts, actives.STARTUP_TIME_PARTS_SQL),
    ("first_startup", actives.first_startup, actives.FIRST_STARTUP_SQL),
    ("unseen_startups", actives.unseen_startups, actives.UNSEEN_STARTUPS_SQL),
    ("seen_devices_load", actives.seen_devices_load, actives.SEEN_DEVICES_LOAD_SQL),
    ("seen_devices_update", actives.seen_devices_update, actives.SEEN_DEVICES_UPDATE_SQL),
    ("dau_incremental", actives.dau_incremental, actives.DAU_INCREMENTAL_SQL),
    ("dau_rebuild_from_archive", actives.dau_rebuild_from_archive, actives.DAU_REBUILD_FROM_ARCHIVE_SQL),
    ("dau_total", reports.dau_total, reports.DAU_TOTAL_SQL),
    ("dau_by_hour", reports.dau_by_hour, reports.DAU_BY_HOUR_SQL),
    ("dau_hourly_vs_yesterday", reports.dau_hourly_vs_yesterday, reports.DAU_HOURLY_VS_YESTERDAY_SQL),
    ("dau_daily_series", reports.dau_daily_series, reports.DAU_DAILY_SERIES_SQL),
    ("dau_by_dimension", reports.dau_by_dimension, reports.DAU_BY_DIMENSION_SQL),
    ("daily_totals", reports.daily_totals, reports.DAILY_TOTALS_SQL),
    ("order_cleansing", orders.order_cleansing, orders.ORDER_CLEANSING_SQL),
    ("order_rejects", orders.order_rejects, orders.ORDER_REJECTS_SQL),
    ("decode_orders", orders.decode_orders, orders.DECODE_ORDERS_SQL),
    ("mask_phone", orders.mask_phone, orders.MASK_PHONE_SQL),
    ("order_time_parts", orders.order_time_parts, orders.ORDER_TIME_PARTS_SQL),
    ("order_amount_total", reports.order_amount_total, reports.ORDER_AMOUNT_TOTAL_SQL),
    ("order_amount_by_hour", reports.order_amount_by_hour, reports.ORDER_AMOUNT_BY_HOUR_SQL),
    ("order_amount_hourly_vs_yesterday", reports.order_amount_hourly_vs_yesterday,
     reports.ORDER_AMOUNT_HOURLY_VS_YESTERDAY_SQL),
    ("order_amount_daily_series", reports.order_amount_daily_series, reports.ORDER_AMOUNT_DAILY_SERIES_SQL),
    ("change_capture", changes.change_capture, changes.CHANGE_CAPTURE_SQL),
    ("changes_to_orders", changes.changes_to_orders, changes.CHANGES_TO_ORDERS_SQL),
    ("change_source", changes.change_source, changes.CHANGE_SOURCE_SQL),
    ("change_inserts", changes.change_inserts, changes.CHANGE_INSERTS_SQL),
    ("change_rows", changes.change_rows, changes.CHANGE_ROWS_SQL),
    ("change_columns", changes.change_columns, changes.CHANGE_COLUMNS_SQL),
    ("change_to_json", changes.change_to_json, changes.CHANGE_TO_JSON_SQL),
    ("sale_export", sales.sale_export, sales.SALE_EXPORT_SQL),
    ("sale_export_backfill", sales.sale_export_backfill, sales.SALE_EXPORT_BACKFILL_SQL),
    ("served_table_scan", sales.served_table_scan, sales.SERVED_TABLE_SCAN_SQL),
    ("sale_day_scan", sales.sale_day_scan, sales.SALE_DAY_SCAN_SQL),
    ("conform_sales", sales.conform_sales, sales.CONFORM_SALES_SQL),
    ("keyword_match", sales.keyword_match, sales.KEYWORD_MATCH_SQL),
    ("sale_match_count", sales.sale_match_count, sales.SALE_MATCH_COUNT_SQL),
    ("sale_facet", sales.sale_facet, sales.SALE_FACET_SQL),
    ("sale_rank", sales.sale_rank, sales.SALE_RANK_SQL),
    ("sale_page", sales.sale_page, sales.SALE_PAGE_SQL),
    ("orders_current_state", current_orders.orders_current_state, current_orders.ORDERS_CURRENT_STATE_SQL),
    ("order_payments", current_orders.order_payments, current_orders.ORDER_PAYMENTS_SQL),
    ("device_sessions", engagement.device_sessions, engagement.DEVICE_SESSIONS_SQL),
    ("device_retention", engagement.device_retention, engagement.DEVICE_RETENTION_SQL),
    ("event_routing_counts", engagement.event_routing_counts, engagement.EVENT_ROUTING_COUNTS_SQL),
    ("shopping_funnel", engagement.shopping_funnel, engagement.SHOPPING_FUNNEL_SQL),
    ("channel_turnover", engagement.channel_turnover, engagement.CHANNEL_TURNOVER_SQL),
    ("user_sku_daycount", purchases.user_sku_daycount, purchases.USER_SKU_DAYCOUNT_SQL),
    ("brand_repurchase", purchases.brand_repurchase, purchases.BRAND_REPURCHASE_SQL),
    ("customer_value", purchases.customer_value, purchases.CUSTOMER_VALUE_SQL),
    ("stream_log_collection", streams.stream_log_collection, logs.LOG_COLLECTION_SQL),
    ("shared_device_alerts", streams.shared_device_alerts, streams.SHARED_DEVICE_ALERTS_SQL),
    ("stream_order_cleansing", streams.stream_order_cleansing, orders.ORDER_CLEANSING_SQL),
    ("stream_order_amount_by_hour", streams.stream_order_amount_by_hour, reports.ORDER_AMOUNT_BY_DAY_HOUR_SQL),
    ("stream_change_capture", streams.stream_change_capture, changes.CHANGE_CAPTURE_SQL),
    ("stream_changes_to_orders", streams.stream_changes_to_orders, changes.CHANGES_TO_ORDERS_SQL),
]


def _table_sets(data_dir):
    sets = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        sets.append(odd)
    return sets


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_answer_sql(spark, data_dir, name, query, sql):
    for tables in _table_sets(data_dir):
        assert_same(query(spark, tables), duck(tables), sql)
