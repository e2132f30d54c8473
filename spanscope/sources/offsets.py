"""Taking only new records of a topic in each run, and each record once."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.sources.parts import Parts

RANGES = "topic string, partition int, first long, end long"


class OffsetRuns:
    """The offsets that runs over a topic have taken, listed below ``folder``. Only one run may go on at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._ranges = Parts(spark, folder, RANGES)

    def _beyond(self) -> Column:
        """Whether a record lies beyond all offsets taken so far. One range for each partition of the topic."""
        ends = self._ranges.read().groupBy("topic", "partition").agg(F.max("end").alias("end")).collect()
        older = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & (F.col("offset") < r["end"]) for r in ends]
        return ~reduce(Column.__or__, older, F.lit(False))

    def _taken(self, number: int) -> Column:
        """Whether a record belongs to run ``number``, the last one."""
        ranges = self._ranges.read([part for part in self._ranges.live() if part.last == number]).collect()
        taken = [(F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"]) & F.col("offset").between(r["first"], r["end"] - 1) for r in ranges]
        return reduce(Column.__or__, taken)

    def run(self, records: DataFrame, added: Parts, make: Callable[[DataFrame], DataFrame]) -> None:
        """Add to ``added`` what ``make`` makes of the records beyond the offsets of all runs before.

        The offsets are written down first. If the last run wrote its offsets but no result, it is finished with these same offsets before.
        """
        runs = self._ranges.live()
        number = runs[-1].last + 1 if runs else 0
        if runs and not added.holds(number - 1):
            added.write(make(records.where(self._taken(number - 1))), number - 1)
        new = records.where(self._beyond()).groupBy("topic", "partition").agg(F.min("offset").alias("first"), (F.max("offset") + 1).alias("end"))
        if not new.isEmpty():
            self._ranges.write(new.coalesce(1), number)
            added.write(make(records.where(self._taken(number))), number)
            self._ranges.merge(lambda ranges: ranges.groupBy("topic", "partition").agg(F.min("first").alias("first"), F.max("end").alias("end")))
