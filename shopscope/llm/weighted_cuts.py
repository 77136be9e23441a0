"""Find the key at which each group's running weight reaches a budget, without sorting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscope.llm.common import stored

#: Keys have 60 bits; every pass settles 15 of them.
KEY_BITS = 60
_STEP = 15


def hash_key(*columns: str) -> Column:
    """A key spread evenly over the 60 bits."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - KEY_BITS)


def weighted_cuts(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """For each group, the cut below which its keys weigh as near to its budget as whole
    keys allow, as (group, cut).

    ``rows`` has group, key and weight (whole numbers), ``groups`` has group and budget.
    Each pass sums weights by group and range of keys, then refines only the range that
    crosses the budget, so a group of any size is a few thousand sums.  A null group is a
    group like any other.  Groups without rows get no cut.
    """
    state = stored(groups.select(F.col("group").alias("of"), "budget", F.lit(0).cast("long").alias("range"),
                                 F.lit(0).cast("long").alias("before")), "cuts")
    for shift in range(KEY_BITS - _STEP, -1, -_STEP):
        inside = rows.join(state, F.col("group").eqNullSafe(F.col("of")) & (F.shiftright("key", shift + _STEP) == F.col("range")))
        sums = inside.groupBy("of", "budget", "before", F.shiftright("key", shift).alias("part")).agg(F.sum("weight").alias("weight"))
        upto = F.col("before") + F.sum("weight").over(Window.partitionBy("of").orderBy("part"))
        first_above = F.struct(F.col("upto") <= F.col("budget"), F.when(F.col("upto") > F.col("budget"), F.col("part")).otherwise(-F.col("part")))
        found = F.struct(F.col("part").alias("range"), (F.col("upto") - F.col("weight")).alias("before"), F.col("weight").alias("range_weight"))
        state = stored(sums.withColumn("upto", upto).groupBy("of", "budget").agg(F.min_by(found, first_above).alias("found"))
                       .select("of", "budget", "found.*"), "cuts")
    nearer_with = F.col("budget") - F.col("before") > F.col("range_weight") / 2
    return state.select(F.col("of").alias("group"), (F.col("range") + nearer_with.cast("int")).alias("cut"))
