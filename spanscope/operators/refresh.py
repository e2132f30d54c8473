"""The hourly report of every operation, kept up to date from new records alone.

A run first writes down which offsets it takes, then what they add: counts, sums and sketches that can be merged. So a run that stops half-way is
finished by the next one with the same offsets, and a run without new records does nothing. Stored additions are merged as they gather.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.operators.decode import decode_spans
from spanscope.operators.reports import with_hour
from spanscope.sources.offsets import OffsetRuns
from spanscope.sources.parts import Parts

ADDED = "name string, time string, spans long, durations long, total decimal(38,0), spread binary, traces binary"
#: Size of the sketches: ranks of durations are off by less than 1 %, distinct traces by 2 % in most cases.
SPREAD_SIZE, TRACES_SIZE = 400, 12


def operation_additions(spans: DataFrame) -> DataFrame:
    """What ``spans`` add to the report, for each (name, hour label)."""
    return with_hour(spans).groupBy("name", "time").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count("duration").alias("durations"),
        F.sum(F.col("duration").cast("decimal(38,0)")).alias("total"),
        F.kll_sketch_agg_bigint("duration", SPREAD_SIZE).alias("spread"),
        F.hll_sketch_agg("traceId", TRACES_SIZE).alias("traces"),
    )


def merge_additions(added: DataFrame) -> DataFrame:
    """``added`` with one row for each (name, hour label)."""
    return added.groupBy("name", "time").agg(
        F.sum("spans").alias("spans"),
        F.sum("durations").alias("durations"),
        F.sum("total").cast("decimal(38,0)").alias("total"),
        F.kll_merge_agg_bigint("spread").alias("spread"),
        F.hll_union_agg("traces").alias("traces"),
    )


def new_operation_additions(records: DataFrame) -> DataFrame:
    """What the spans of ``records`` add to the report; copies of a record, told by its place in the topic, count once."""
    place = ("topic", "partition", "offset")
    # Only the few fields that the report needs are shuffled, not the payloads.
    spans = decode_spans(records, ("traceId", "name", "timestamp", "duration"), keep=place)
    return operation_additions(spans.dropDuplicates([*place, "position"]))


class OperationReport:
    """The report kept below ``folder``. Only one run may add to it at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = OffsetRuns(spark, f"{folder}/ranges")
        self._added = Parts(spark, f"{folder}/added", ADDED)

    def refresh(self, records: DataFrame) -> None:
        """Add the records beyond the offsets of all runs before."""
        self._runs.run(records, self._added, new_operation_additions)
        self._added.merge(merge_additions)

    def rows(self) -> DataFrame:
        """The report: name, time, spans, avg_duration, p50 and traces (both approximate)."""
        merged = merge_additions(self._added.read())
        some = F.col("durations") > 0
        return merged.select(
            "name",
            "time",
            "spans",
            F.when(some, F.col("total").cast("double") / F.col("durations")).alias("avg_duration"),
            F.when(some, F.kll_sketch_get_quantile_bigint("spread", F.lit(0.5).cast("double"))).alias("p50"),
            F.hll_sketch_estimate("traces").alias("traces"),
        )
