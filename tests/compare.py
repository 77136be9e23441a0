"""Compare a Spark result with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import json
import math

import duckdb
import pandas as pd

TABLES = ["app_logs", "order_msgs", "db_changes", "sale_daycount", "seen_devices"]
JSON_COLUMNS = {"value", "stamped", "line", "message", "json"}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v, col: str):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if col in JSON_COLUMNS and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True, ensure_ascii=False)
        except ValueError:
            return v
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (datetime.datetime, pd.Timestamp)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return str(t)
    if isinstance(v, datetime.date):
        return str(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return json.dumps([_norm(x, "") for x in v], default=str, ensure_ascii=False)
    if isinstance(v, dict):
        return json.dumps({k: _norm(x, "") for k, x in v.items()}, default=str, ensure_ascii=False, sort_keys=True)
    return v


def normalized(records: list[dict], cols: list[str]) -> list[tuple]:
    return sorted((tuple(_norm(r[c], c) for c in cols) for r in records), key=lambda t: json.dumps(t, default=str))


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    cols = spark_df.columns
    got = normalized([r.asDict(recursive=True) for r in spark_df.collect()], cols)
    res = con.execute(sql)
    dcols = [d[0] for d in res.description]
    assert dcols == cols, f"columns {cols} vs expected {dcols}"
    want = normalized([dict(zip(dcols, r)) for r in res.fetchall()], cols)
    if got != want:
        extra = [x for x in got if x not in set(want)][:3]
        missing = [x for x in want if x not in set(got)][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; only ours: {extra}; only expected: {missing}")
    return len(got)
