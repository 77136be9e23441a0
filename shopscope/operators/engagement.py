"""How devices and users behave over time: sessions, retention, the way to an order, channels.

One device or user may send a large share of all logs.  Its rows are therefore summed up per
span of time before they are shuffled; what reaches one task is bounded by the length of the
covered time, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.functions import json as J
from shopscope.functions.time import epoch_millis, instant_parts
from shopscope.operators.actives import startups
from shopscope.operators.logs import has_device, is_startup, one_per_record

SESSION_GAP_MINUTES = 30
SHOP_ZONE = "+08:00"
CLICK_ACTION = "clickItem"
CART_ACTION = "addCart"
_HOUR_MS = 3_600_000


def device_sessions(records: DataFrame, gap_minutes: float = SESSION_GAP_MINUTES) -> DataFrame:
    """Logs of each device cut where more than ``gap_minutes`` pass without one.

    Time is divided into slots as long as the gap.  Logs of one slot always belong together,
    so each slot is summed up first, and only slots are put in order.
    """
    gap = max(1, round(gap_minutes * 60_000))
    logs = one_per_record(J.parse_fields(records, "body", ["log_seq", "received_at"], lambda v: [
        has_device(v).alias("usable"), J.text(v, "mid").alias("mid"), is_startup(v).alias("startup"),
    ]).where("usable").select("log_seq", epoch_millis(F.col("received_at")).alias("ts"), "mid", "startup"))

    def sums(*more: Column) -> list[Column]:
        return [F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                F.sum("startups").alias("startups"), F.sum("events").alias("events"), *more]

    each = logs.select("mid", F.col("ts").alias("start_ts"), F.col("ts").alias("end_ts"),
                       F.col("startup").cast("long").alias("startups"), (~F.col("startup")).cast("long").alias("events"))
    slots = each.groupBy("mid", (F.col("start_ts") - F.pmod("start_ts", F.lit(gap))).alias("slot")).agg(*sums())
    in_order = Window.partitionBy("mid").orderBy("start_ts")
    opens = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(in_order) > gap, F.lit(True))
    numbered = slots.withColumn("opens", opens.cast("int")).withColumn(
        "session", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("mid", "session").agg(*sums()).drop("session")


def device_retention(active: DataFrame) -> DataFrame:
    """For (log_date, mid) pairs: how many of the devices first seen on a day are back n days later."""
    days = active.select("log_date", "mid").distinct()
    since = days.withColumn("cohort_date", F.min("log_date").over(Window.partitionBy("mid")))
    counts = since.groupBy("cohort_date", F.date_diff("log_date", "cohort_date").alias("day_no")).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("active"))).over(Window.partitionBy("cohort_date"))
    return counts.select("cohort_date", "day_no", size.alias("cohort_size"), "active")


def event_counts(messages: DataFrame) -> DataFrame:
    """Messages of the event topic (value, log_date) per day, action and page."""
    fields = J.parse_fields(messages, "value", ["log_date"], lambda v: [J.text(v, "evid").alias("evid"), J.text(v, "pgid").alias("pgid")])
    return fields.groupBy("log_date", "evid", "pgid").agg(F.count("*").alias("events"))


def shopping_funnel(records: DataFrame, orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Users per shop-local day who visited; of those, who clicked an item; of those, who filled the
    cart; of those, who ordered that day."""
    day, _, _ = instant_parts(F.col("received_at"), zone)
    logs = J.parse_fields(records, "body", ["received_at"], lambda v: [
        J.is_object(v).alias("accepted"), J.text(v, "uid").alias("user"), J.text(v, "evid").alias("evid")])
    users = logs.where("accepted AND user <> ''").groupBy(day.alias("day"), "user").agg(
        F.bool_or(F.coalesce(F.col("evid") == CLICK_ACTION, F.lit(False))).alias("clicked"),
        F.bool_or(F.coalesce(F.col("evid") == CART_ACTION, F.lit(False))).alias("carted"))
    buyers = orders.select(F.col("create_date").alias("day"), F.col("user_id").alias("user"), F.lit(True).alias("ordered")).distinct()
    return users.join(buyers, ["day", "user"], "left").groupBy("day").agg(
        F.count("*").alias("visited"), F.count_if("clicked").alias("clicked"),
        F.count_if(F.expr("clicked AND carted")).alias("carted"),
        F.count_if(F.expr("clicked AND carted AND ordered")).alias("ordered"))


def channel_turnover(records: DataFrame, orders: DataFrame, zone: str = SHOP_ZONE) -> DataFrame:
    """Orders and their amount per day and channel of the buyer's latest startup before the order.

    ``orders`` are rows of the order table.  The latest startup stands either in the minute of
    the order or is the last one of an earlier minute.  So startups and orders meet minute by
    minute, and beyond that only the last startup of each minute counts.  Users without id match
    nothing and are never put in order.
    """
    found = one_per_record(startups(records, attributes=("uid", "ch")).where("ch IS NOT NULL AND uid <> ''").select("log_seq", "ts", "uid", "ch"))
    minute = F.col("ts") - F.pmod("ts", F.lit(60_000))
    starts = found.select(F.col("uid").alias("user"), minute.alias("minute"), "ts", F.struct("ts", "log_seq", "ch").alias("start"))
    moment = F.unix_millis(F.to_timestamp(F.concat(F.substring("create_time", 1, 19), F.lit(zone)), "yyyy-MM-dd HH:mm:ssXXX"))
    fraction = F.rpad(F.regexp_extract("create_time", r"\.(\d{1,3})", 1), 3, "0").cast("long")
    sums = [F.sum("orders").alias("orders"), F.sum("amount").alias("amount")]
    bought = orders.select(F.nullif("user_id", F.lit("")).alias("user"), (moment + fraction).alias("ts"), "create_date",
                           F.lit(1).alias("orders"), F.col("total_amount").alias("amount")).groupBy("user", "ts", "create_date").agg(*sums)

    def latest(rows: DataFrame, others: DataFrame, *order: Column) -> DataFrame:
        """Order rows with the last ``start`` that precedes them among both."""
        before = Window.partitionBy(*order[0]).orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
        return rows.drop("start").unionByName(others, allowMissingColumns=True).withColumn(
            "start", F.last("start", ignorenulls=True).over(before)).where("orders IS NOT NULL")

    is_order = F.col("orders").isNotNull()
    known = bought.where("user IS NOT NULL").withColumn("minute", minute)
    within = latest(known, starts, ["user", "minute"], F.col("ts"), is_order, F.col("start"))
    # Seen from its own minute's orders, a minute's last startup is still to come or was found above.
    last_ones = starts.groupBy("user", "minute").agg(F.max("start").alias("start"))
    earlier = latest(within.where("start IS NULL"), last_ones, ["user"], F.col("minute"), ~is_order)
    credited = within.where("start IS NOT NULL").unionByName(earlier).select("create_date", "orders", "amount", F.col("start.ch").alias("ch"))
    rest = bought.where("user IS NULL").select("create_date", "orders", "amount", F.lit(None).cast("string").alias("ch"))
    return credited.union(rest).groupBy("create_date", "ch").agg(*sums).select(
        "create_date", "ch", "orders", F.coalesce("amount", F.lit(0)).cast("decimal(28,2)").alias("order_amount"))
