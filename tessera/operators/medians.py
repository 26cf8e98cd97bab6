"""Exact medians per group, for groups that may hold a large part of all rows.

A sketch of bounded size first gives two values between which the middle must lie.  Only the few
values between them are put in order; the rest are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shares of a group's rows below the two bounds, and the sketch's accuracy (its error is one in so many rows).
AROUND = (0.48, 0.52)
ACCURACY = 1000


def middle_sums(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group of ``keys`` the sum of its two middle values, which is twice the median, as column ``name``.

    ``value`` is a bigint below 2**53 in size, so nothing is rounded; for an odd number of rows the middle
    one counts twice.  Rows with NULL in ``value`` or a key are left out.  ``rows`` are read twice.
    """
    rows = rows.select(*keys, F.col(value).alias("_v")).dropna()
    bounds = rows.groupBy(*keys).agg(F.count("*").alias("_all"), F.percentile_approx("_v", list(AROUND), ACCURACY).alias("_b"))
    counts = rows.groupBy(*keys, "_v").agg(F.count("*").alias("_n")).join(bounds, keys)
    low, high = F.col("_b")[0], F.col("_b")[1]
    # All values below the lower bound become one row that only counts.
    near = (counts.where(F.col("_v") <= high).withColumn("_v", F.when(F.col("_v") >= low, F.col("_v")))
            .groupBy(*keys, "_all", "_v").agg(F.sum("_n").alias("_n")))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("_v")))
    placed = near.withColumn("_to", upto).withColumn("_from", F.col("_to") - F.col("_n"))

    def at(place: str) -> F.Column:
        return F.sum(F.when(F.expr(f"_from < {place} and {place} <= _to"), F.col("_v")))

    return placed.groupBy(*keys).agg((at("(_all + 1) div 2") + at("_all div 2 + 1")).alias(name))
