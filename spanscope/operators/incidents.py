"""Traces that were active in a time window, found without searching all spans.

An index beside the span archive holds one row for each trace, day and load: the first start and the last end of the spans that the load filed there. A window
is first compared with these, which gives every affected trace and perhaps some that paused during the window. Only the days on which these traces have spans are then read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.operators.archive import SpanArchive
from spanscope.operators.filters import service_col
from spanscope.sources.parts import Parts

INDEX = "trace long, first decimal(20,0), last decimal(20,0), load string, day string"


def span_end() -> Column:
    """End of a span; a missing or negative duration counts as 0, and wrong times may pass 64 bits."""
    return F.col("timestamp").cast("decimal(20,0)") + F.greatest(F.coalesce("duration", F.lit(0)), F.lit(0))


class IncidentIndex:
    """The index of ``archive``, kept below ``folder``. Only one refresh may run at a time."""

    def __init__(self, archive: SpanArchive, folder: str):
        self.archive = archive
        self._parts = Parts(archive.spark, folder, INDEX)

    def _version(self) -> Column:
        return F.concat_ws(" ", "load", F.coalesce("day", F.lit("")))

    def refresh(self) -> None:
        """Index what loads have written since the last refresh."""
        parts = self._parts.live()
        done = {tuple(row) for row in self._parts.read().select("day", "load").distinct().collect()}
        new = self.archive.versions() - done
        if not new:
            return
        start = F.col("timestamp").cast("decimal(20,0)")
        traces = self.archive.written(new).groupBy(F.xxhash64("traceId").alias("trace"), "load", "day").agg(F.min(start).alias("first"), F.max(span_end()).cast("decimal(20,0)").alias("last"))
        self._parts.write(traces.select("trace", "first", "last", "load", "day"), len(parts), partition_by=("load", "day"))

    def extract(self, from_us: int, to_us: int) -> DataFrame:
        """All spans of every trace with a span that began before ``to_us`` and ended at or after ``from_us``.

        in_window tells which spans those are. Spans without a time are never among them, but come with their trace.
        """
        current = [f"{load} {day or ''}" for day, load in self.archive.versions()]
        index = self._parts.read().where(self._version().isin(current))
        near = index.where((F.col("first") < to_us) & (F.col("last") >= from_us)).select("trace").distinct()
        days = {row["day"] for row in index.join(near, "trace", "left_semi").select("day").distinct().collect()}
        touches = F.coalesce((F.col("timestamp") < to_us) & (span_end() >= from_us), F.lit(False))
        spans = self.archive.spans(days).withColumn("trace", F.xxhash64("traceId")).join(near, "trace", "left_semi")
        found = spans.select("traceId", "id", "kind", "name", service_col().alias("service"), "timestamp", "duration", touches.alias("in_window"))
        return found.join(found.where("in_window").select("traceId").distinct(), "traceId", "left_semi")
