"""Small hand-built inputs for operator tests.

Device ids, phones, names and texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shopscope import schemas

UTC = dt.timezone.utc


def at(s: str) -> dt.datetime:
    """An instant written 'yyyy-MM-dd HH:MM:SS[.ffffff]' in UTC."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def app_logs(spark, rows):
    """rows: (log_seq, 'yyyy-MM-dd HH:MM:SS', body)."""
    return spark.createDataFrame([(s, at(t), "edge-01", b) for s, t, b in rows], schemas.APP_LOGS)


def order_msgs(spark, values):
    """values: JSON texts, one message each, offsets 0.. in partition 0."""
    return spark.createDataFrame(
        [(0, i, at("2024-03-01 00:00:00"), v) for i, v in enumerate(values)], schemas.ORDER_MSGS)


def image(**cols):
    return [{"name": k, "value": v} for k, v in cols.items()]


def db_changes(spark, entries):
    """entries: (entry_seq, entry_type, db, table, event, rows as [(before, after)])."""
    data = []
    for seq, etype, db, table, event, rows in entries:
        data.append((seq, "mysql-bin.000001", seq * 100, at("2024-03-01 00:00:00"), etype, db, table, event,
                     None if rows is None else [{"before": b, "after": a} for b, a in rows]))
    return spark.createDataFrame(data, schemas.DB_CHANGES)


def sale_rows(spark, rows):
    """rows: dicts with any sale columns; the rest are filled with defaults."""
    defaults = {f.name: None for f in schemas.SALE_DAYCOUNT.fields}
    defaults.update(user_id="u1", sku_id="s1", dt="2024-03-01", sku_price=1.0, order_amount=1.0,
                    sku_num=1, order_count=1, user_age=30)
    return spark.createDataFrame([{**defaults, **r} for r in rows], schemas.SALE_DAYCOUNT)
