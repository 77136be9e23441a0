"""What customers buy: daily units per user and SKU, repeat purchases, and a score per customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.operators.changes import change_rows, classify_change_orders, image_value
from shopscope.operators.sales import global_rank, valid_day_text

SCORE_STEPS = 5


def order_details(changes: DataFrame, database: str, order_table: str, detail_table: str) -> DataFrame:
    """Inserted order details with the day and user of their order, wherever in the log it stands.

    Columns: entry_seq, row_no, dt, user_id, order_id, sku_id, sku_num, and the first reason why
    a detail can't be counted.  Of several orders with one id, the last in the log counts.
    """
    of_order = change_rows(changes, database, order_table)
    last = F.max_by(F.struct("create_date", "user_id"), F.struct("entry_seq", "row_no")).alias("order")
    orders = classify_change_orders(of_order).where("reason IS NULL AND id IS NOT NULL").groupBy(F.col("id").alias("order_id")).agg(last)
    image, units = F.col("after"), F.col("units")
    details = change_rows(changes, database, detail_table).select(
        "entry_seq", "row_no", *[image_value(image, n).alias(n) for n in ("order_id", "sku_id")], image_value(image, "sku_num").alias("units"))
    number = F.when(units.rlike(r"^\d+\z"), units.try_cast("long"))
    reason = (F.when(F.col("order").isNull(), "no_order").when(F.col("order.user_id").isNull(), "no_user")
              .when(F.col("sku_id").isNull(), "no_sku").when(number.isNull(), "bad_number"))
    return details.join(orders, "order_id", "left").select(
        "entry_seq", "row_no", F.col("order.create_date").alias("dt"), "order.user_id", "order_id", "sku_id", number.alias("sku_num"),
        reason.alias("reason"))


def user_sku_daycount(details: DataFrame) -> DataFrame:
    """Units and distinct orders per day, user and SKU of usable order details."""
    per_order = details.groupBy("dt", "user_id", "sku_id", "order_id").agg(F.sum("sku_num").alias("sku_num"))
    return per_order.groupBy("dt", "user_id", "sku_id").agg(F.sum("sku_num").alias("sku_num"), F.count("*").alias("order_count"))


def brand_repurchase(sales: DataFrame) -> DataFrame:
    """Buyers per month, top category and brand, and how many of them bought on several days."""
    group = ["month", "sku_category1_id", "sku_tm_id"]
    days = sales.where(valid_day_text(F.col("dt"))).select(F.substring("dt", 1, 7).alias("month"), *group[1:], "user_id", "dt").distinct()
    buyers = days.groupBy(*group, "user_id").agg(F.count("*").alias("days"))
    return buyers.groupBy(*group).agg(
        F.count("*").alias("buyers"), F.count_if(F.col("days") >= 2).alias("buyers_twice"), F.count_if(F.col("days") >= 3).alias("buyers_thrice"),
    ).withColumn("repurchase_rate", F.col("buyers_twice") / F.col("buyers"))


def _fifth(customers: DataFrame, measure: str, customer_count: int) -> Column:
    """Score of a measure: 1 and one more for each fifth of the customers that lies below it.

    The borders between the fifths are single customers of the distributed ranking, in which
    those with equal measures are spread out by their id.
    """
    places = [-(-step * customer_count // SCORE_STEPS) for step in range(1, SCORE_STEPS)]
    ranked = global_rank(customers.select(measure, "user_id"), [F.col(measure), F.col("user_id")])
    border = {r["rank"]: r[measure] for r in ranked.where(F.col("rank").isin(places)).collect()}
    return sum((F.when(F.col(measure) > F.lit(border[place]), 1).otherwise(0) for place in places if place in border), F.lit(1)).cast("int")


def customer_value(orders: DataFrame) -> DataFrame:
    """Latest order, number of orders and amount of each customer, each with a score from 1 to 5.

    ``orders`` are rows of the order table with ``msg_ts``.  Of several with one id, the last sent
    counts; orders without id or user are left out.
    """
    sent = F.struct("msg_ts", "topic_partition", "msg_offset")
    last = orders.where("id <> '' AND user_id <> ''").groupBy("id").agg(
        F.max_by(F.struct("user_id", "create_date", "total_amount"), sent).alias("last")).select("last.*")
    customers = last.groupBy("user_id").agg(
        F.max("create_date").alias("last_order"), F.count("*").alias("orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(28,2)").alias("order_amount"))
    count = customers.count()
    measures = {"recency_score": "last_order", "frequency_score": "orders", "amount_score": "order_amount"}
    return customers.select("*", *[_fifth(customers, measure, count).alias(score) for score, measure in measures.items()])
