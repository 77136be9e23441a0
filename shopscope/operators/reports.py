"""Reports over daily active devices and orders.

Every day-scoped report filters the arrival or creation day first, so the scan prunes,
then aggregates with a partial step before the shuffle.  Hourly answers have at most 24
rows; hours without data are absent.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopscope.functions.time import instant_parts, parse_day, received_on
from shopscope.operators.actives import DIMENSIONS, first_startup, startups

DAU_LABEL = ("dau", "新增日活")  # id and display name of the daily-active-devices figure
ORDER_AMOUNT_LABEL = ("orderAmount", "新增交易额")  # id and display name of the turnover figure

# Size of the distinct-count sketch (log2 of its register count).  The DataSketches HLL
# keeps exact coupon lists while a group is small and switches to 2^16 registers as it
# grows; its relative standard error is then about 0.4%, so a 3% bound sits beyond seven
# standard errors.  (Spark's HLL++ has no small-count mode: one register collision costs
# 1/n, more than 3% for groups under about 35 devices.)
APPROX_LG_K = 16


def _days(records: DataFrame, first: _dt.date, last: _dt.date | None = None) -> DataFrame:
    return records.where(received_on(F.col("received_at"), first, last))


def _first_ts_per_device(records: DataFrame) -> DataFrame:
    """(log_date, mid, ts) of each device's earliest startup per UTC day."""
    return startups(records, attributes=()).groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))


def _hour(ts_col: str = "ts"):
    _, hour, _ = instant_parts(F.timestamp_millis(F.col(ts_col)))
    return hour


def dau_total(records: DataFrame, day: str | _dt.date) -> DataFrame:
    """One row: the day and its number of distinct devices with a startup (0 if none)."""
    d = parse_day(day)
    starts = startups(_days(records, d), attributes=()).where(F.col("log_date") == F.lit(d))
    counted = starts.agg(F.count_distinct("mid").alias("dau"))
    return counted.select(F.lit(d).alias("day"), F.col("dau").cast("long").alias("dau"))


def dau_by_hour(records: DataFrame, day: str | _dt.date) -> DataFrame:
    """Devices of the day per UTC hour of their first startup that day."""
    d = parse_day(day)
    firsts = _first_ts_per_device(_days(records, d)).where(F.col("log_date") == F.lit(d))
    return firsts.groupBy(_hour().alias("log_hour")).agg(F.count(F.lit(1)).alias("dau"))


def dau_hourly_vs_yesterday(records: DataFrame, day: str | _dt.date) -> DataFrame:
    """Hourly new devices of a day beside those of the day before; null where a day has
    none in the hour.  Both days come from one scan."""
    d = parse_day(day)
    y = d - _dt.timedelta(days=1)
    firsts = _first_ts_per_device(_days(records, y, d))
    hourly = firsts.groupBy(_hour().alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(d)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(y)).alias("yesterday"))
    return hourly.select("hour", F.nullif("today", F.lit(0)).alias("today"),
                         F.nullif("yesterday", F.lit(0)).alias("yesterday"))


def dau_daily_series(records: DataFrame) -> DataFrame:
    """Distinct devices per UTC day with startups."""
    return startups(records, attributes=()).groupBy("log_date").agg(F.count_distinct("mid").cast("long").alias("dau"))


def dau_by_dimension(records: DataFrame, dimension: str) -> DataFrame:
    """Dau rows per day and value of one attribute of the device's first startup."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, got {dimension!r}")
    firsts = first_startup(startups(records))
    return firsts.groupBy("log_date", F.col(dimension).alias("value")).agg(F.count(F.lit(1)).alias("dau"))


def device_sketches(starts: DataFrame, *keys: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """One mergeable HLL sketch of the devices of startup rows per group (partial
    sketches are built before the shuffle; no device ids are kept).  Sketches of days
    can later be unioned with ``hll_union_agg`` for longer spans."""
    return starts.groupBy(*keys).agg(F.hll_sketch_agg("mid", lg_k).alias("sketch"))


def approx_dau_by_day(records: DataFrame, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct devices per day."""
    return device_sketches(startups(records, attributes=()), "log_date", lg_k=lg_k).select(
        "log_date", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate"))


def approx_dau_by_dimension(records: DataFrame, dimension: str, lg_k: int = APPROX_LG_K) -> DataFrame:
    """Estimated distinct devices per day and attribute value (a device counts under
    every value its startups carried that day)."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {DIMENSIONS}, got {dimension!r}")
    rows = startups(records, attributes=[dimension]).withColumn("value", F.col(dimension))
    return device_sketches(rows, "log_date", "value", lg_k=lg_k).select(
        "log_date", "value", F.hll_sketch_estimate("sketch").cast("double").alias("dau_estimate"))


def _orders_created(orders: DataFrame, days: list[_dt.date]) -> DataFrame:
    return orders.where(F.col("create_date").isin(days))


def order_amount_total(orders: DataFrame, day: str | _dt.date) -> DataFrame:
    """One row: the day and the sum of its orders' amounts (0 when none)."""
    d = parse_day(day)
    total = _orders_created(orders, [d]).agg(F.sum("total_amount").alias("s"))
    return total.select(F.lit(d).alias("day"),
                        F.coalesce(F.col("s"), F.lit(0)).cast("decimal(28,2)").alias("order_amount"))


def order_amount_by_hour(orders: DataFrame, day: str | _dt.date) -> DataFrame:
    """Order amount per creation hour of a day."""
    d = parse_day(day)
    hourly = _orders_created(orders, [d]).groupBy("create_hour").agg(F.sum("total_amount").alias("s"))
    return hourly.select("create_hour", F.coalesce("s", F.lit(0)).cast("decimal(28,2)").alias("order_amount"))


def order_amount_hourly_vs_yesterday(orders: DataFrame, day: str | _dt.date) -> DataFrame:
    """Hourly order amount of a day beside the day before; null where a day has no
    order in the hour, 0 where its orders there all lack an amount."""
    d = parse_day(day)
    y = d - _dt.timedelta(days=1)

    def side(on: _dt.date):
        here = F.col("create_date") == F.lit(on)
        amount = F.sum(F.when(here, F.col("total_amount")))
        return F.when(F.count_if(here) > 0, F.coalesce(amount, F.lit(0))).cast("decimal(28,2)")

    return _orders_created(orders, [y, d]).groupBy(F.col("create_hour").alias("hour")).agg(
        side(d).alias("today"), side(y).alias("yesterday"))


def order_amount_daily_series(orders: DataFrame) -> DataFrame:
    """Orders and amount per creation day."""
    return orders.groupBy("create_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("order_amount"))


def order_amount_by_day_hour(orders: DataFrame) -> DataFrame:
    """Order amount per creation day and hour."""
    return orders.groupBy("create_date", "create_hour").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("order_amount"))


def daily_totals(dau: DataFrame, amount: DataFrame) -> DataFrame:
    """The two headline figures of a day as (id, name, value) rows, each its own metric."""
    a = dau.select(F.lit(DAU_LABEL[0]).alias("id"), F.lit(DAU_LABEL[1]).alias("name"),
                   F.col("dau").cast("decimal(28,2)").alias("value"))
    b = amount.select(F.lit(ORDER_AMOUNT_LABEL[0]).alias("id"), F.lit(ORDER_AMOUNT_LABEL[1]).alias("name"),
                      F.col("order_amount").cast("decimal(28,2)").alias("value"))
    return a.unionByName(b)


def hourly_report_json(hourly: DataFrame) -> DataFrame:
    """The realtime hourly answer as one JSON text: {"today": {HH: v}, "yesterday": {HH: v}}.

    ``hourly`` is the output of dau_hourly_vs_yesterday or order_amount_hourly_vs_yesterday
    (at most 24 rows); hours a day lacks are left out of its map.
    """
    def side(col: str):
        entries = F.array_sort(F.collect_list(F.when(F.col(col).isNotNull(), F.struct("hour", col))))
        return F.map_from_entries(entries)

    return hourly.agg(side("today").alias("today"), side("yesterday").alias("yesterday")).select(
        F.to_json(F.struct("today", "yesterday")).alias("report"))


def day_filter(df: DataFrame, field: str, day: str | _dt.date) -> DataFrame:
    """Rows whose day column (``log_date``, ``create_date`` or ``dt``) equals the day.

    A date column is compared as a date, a text column as its yyyy-MM-dd text; either
    way the predicate reaches the scan and prunes day folders.
    """
    d = parse_day(day)
    value = F.lit(d.isoformat()) if dict(df.dtypes)[field] == "string" else F.lit(d)
    return df.where(F.col(field) == value)


HOURLY_METRICS = (DAU_LABEL[0], ORDER_AMOUNT_LABEL[0])


def hourly_vs_yesterday(metric_id: str, records: DataFrame | None, orders: DataFrame | None,
                        day: str | _dt.date) -> DataFrame:
    """The hourly series of one metric id for a day and the day before.

    ``dau`` reads app-log records, ``orderAmount`` the order rows; any other id raises.
    """
    if metric_id == DAU_LABEL[0]:
        return dau_hourly_vs_yesterday(records, day)
    if metric_id == ORDER_AMOUNT_LABEL[0]:
        return order_amount_hourly_vs_yesterday(orders, day)
    raise ValueError(f"metric id must be one of {HOURLY_METRICS}, got {metric_id!r}")


# Reports over the served dau table (one row per device and day, partitioned by
# log_date): the day predicate becomes a partition filter, so only the asked days'
# folders are read.  The order reports above already accept the served order table.

def served_dau_total(dau: DataFrame, day: str | _dt.date) -> DataFrame:
    d = parse_day(day)
    counted = day_filter(dau, "log_date", d).agg(F.count(F.lit(1)).alias("dau"))
    return counted.select(F.lit(d).alias("day"), F.col("dau").cast("long").alias("dau"))


def served_dau_by_hour(dau: DataFrame, day: str | _dt.date) -> DataFrame:
    return day_filter(dau, "log_date", day).groupBy("log_hour").agg(F.count(F.lit(1)).alias("dau"))


def served_dau_hourly_vs_yesterday(dau: DataFrame, day: str | _dt.date) -> DataFrame:
    d = parse_day(day)
    y = d - _dt.timedelta(days=1)
    hourly = dau.where(F.col("log_date").isin([y, d])).groupBy(F.col("log_hour").alias("hour")).agg(
        F.count_if(F.col("log_date") == F.lit(d)).alias("today"),
        F.count_if(F.col("log_date") == F.lit(y)).alias("yesterday"))
    return hourly.select("hour", F.nullif("today", F.lit(0)).alias("today"),
                         F.nullif("yesterday", F.lit(0)).alias("yesterday"))


def realtime_day_report(dau: DataFrame, orders: DataFrame) -> DataFrame:
    """Devices and turnover of every day that the dau or the order table holds, 0 where one
    of them has nothing."""
    devices = dau.groupBy(F.col("log_date").alias("day")).agg(F.count("*").alias("dau"))
    turnover = orders.groupBy(F.col("create_date").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("order_amount"))
    return devices.join(turnover, "day", "full").select(
        "day", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("order_amount", F.lit(0)).cast("decimal(28,2)").alias("order_amount"))
