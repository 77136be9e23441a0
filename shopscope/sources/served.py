"""Readers of the served tables (dau, order, sale) with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopscope import schemas

ORDER_TABLE = T.StructType(
    [T.StructField(n, T.IntegerType() if n == "topic_partition" else T.LongType())
     for n in ("topic_partition", "msg_offset")] + schemas.ORDER.fields)

SERVED: dict[str, tuple[T.StructType, str]] = {
    "dau": (schemas.DAU, "log_date"),
    "order": (ORDER_TABLE, "create_date"),
    "sale": (schemas.SALE, "dt"),
}


def read_served(spark: SparkSession, path: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a served table back by name: all days, declared column types and order.

    The day column is the folder partitioning; a filter on it prunes folders.
    """
    declared, _ = SERVED[name]
    s = schema or declared
    return spark.read.schema(s).parquet(path).select(*s.fieldNames())
