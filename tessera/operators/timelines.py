"""The row before or after each row of a key, for keys that may hold a large part of all rows.

A key's rows are cut by time into slots and put in order inside each slot only.  Neighbours across a slot's edge come from a
table with one row per key and slot, so no task has to hold all rows of a busy key.  Every function reads
its rows twice: pass a written table if they are costly to compute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, keys: list[str], slot: str, order: list[str], value: Column, name: str,
                   following: bool = False) -> DataFrame:
    """Add ``value`` of the key's row before (or ``following``) in ``order`` as column ``name``; NULL at the end.

    ``keys``, ``slot`` and ``value`` must not be NULL, and slots must rise with ``order``.
    """
    shift, nearest = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    inside = Window.partitionBy(*keys, slot).orderBy(*order)
    edges = rows.groupBy(*keys, slot).agg(nearest(value, F.struct(*order)).alias("_edge"))
    across = edges.select(*keys, slot, shift("_edge").over(Window.partitionBy(*keys).orderBy(slot)).alias("_edge"))
    return (rows.withColumn(name, shift(value).over(inside)).join(across, [*keys, slot])
            .withColumn(name, F.coalesce(name, "_edge")).drop("_edge"))


def with_position(rows: DataFrame, keys: list[str], slot: str, order: list[str], name: str) -> DataFrame:
    """Add the row's place among its key's rows in ``order``, from 1, as column ``name``."""
    inside = Window.partitionBy(*keys, slot).orderBy(*order)
    earlier = Window.partitionBy(*keys).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(*keys, slot).agg(F.count("*").alias("_n"))
    offsets = counts.select(*keys, slot, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (rows.withColumn(name, F.row_number().over(inside)).join(offsets, [*keys, slot])
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_offset"))
