"""Recent spans without reading the whole topic.

A span can't begin after its record has arrived, but for wrong clocks. So the spans since some moment are those of the records that arrived since, which the
scan finds by the records' times, and the few older ones that claim a later time than their record. The latter are kept aside, by runs that read
new records only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from spanscope.functions.time import LOOKBACK_MS, cutoff_micros
from spanscope.operators.decode import decode_spans
from spanscope.schemas import SPAN, SPAN_FIELDS
from spanscope.sources.offsets import OffsetRuns
from spanscope.sources.parts import Parts

#: Clocks may be ahead by this much before a span is kept aside.
SLACK_US = 3_600_000_000
AHEAD = StructType([StructField("arrived", TimestampType()), *SPAN.fields])


def _arrived_spans(records: DataFrame) -> DataFrame:
    return decode_spans(records.withColumnRenamed("timestamp", "arrived"), keep=("arrived",), with_position=False)


class RecentSpans:
    """Finds recent spans of a topic, with those ahead of their time kept below ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = OffsetRuns(spark, f"{folder}/ranges")
        self._ahead = Parts(spark, f"{folder}/ahead", AHEAD)

    def refresh(self, records: DataFrame) -> None:
        """Look through the records added since the last time. Spans that come after it are found in any case if they are not ahead of their time."""
        ahead = F.col("timestamp") > F.unix_micros("arrived") + SLACK_US
        self._runs.run(records, self._ahead, lambda new: _arrived_spans(new).where(ahead))
        self._ahead.merge(lambda rows: rows)

    def since(self, records: DataFrame, as_of=None, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
        """The spans at or after the lookback cutoff, as a filter over all spans would find them: the ten span fields."""
        cutoff = cutoff_micros(as_of, lookback_ms)
        first = F.timestamp_micros(F.lit(cutoff - SLACK_US))
        new = _arrived_spans(records.where(F.col("timestamp") >= first))
        return new.unionByName(self._ahead.read().where(F.col("arrived") < first)).where(F.col("timestamp") >= cutoff).select(*SPAN_FIELDS)
