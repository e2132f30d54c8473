"""Running totals along an order, for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, order: str, part: Column, *counts: str) -> DataFrame:
    """``rows`` with ``<count>_below`` for each of ``counts``: its sum over the rows of the same key that come before.

    ``rows`` has a column ``key`` and one row for each key and value of ``order``.  ``part`` cuts the order into stretches,
    and must never fall as ``order`` rises.  Only one stretch of a key is ever sorted in one task, and beside that the list of a key's
    stretches.  ``rows`` is read twice, so it should be stored.
    """
    parted = rows.withColumn("part", part)
    sums = parted.groupBy("key", "part").agg(*(F.sum(c).alias(c) for c in counts))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("key", "part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in counts))
    within = Window.partitionBy("key", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    below = ((F.col(f"{c}_before") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"{c}_below") for c in counts)
    return parted.join(before, ["key", "part"]).select(*rows.columns, *below)
