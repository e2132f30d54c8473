"""Which traces to keep for good."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.filters import has_tag
from spanscope.operators.running import running_totals
from spanscope.operators.traces import trace_summary

#: Steps in which the share of ordinary traces can be set.
STEPS = 1_000_000


def choose_traces(spans: DataFrame, share: float = 0.05, cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """One row per trace: the reason to keep it, whether it is kept, and how many traces it then stands for.

    Failed traces are kept ('error'), and those longer than 99 % of the traces with the same root operation ('slow').  Of the 'rest', ``share``
    is kept by a hash of the traceId, so the same traces are chosen on every run.  Repeated spans change nothing.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, got {share}")
    # Wrong times may lie further apart than 64 bits can tell.
    length = F.col("end_us").cast("decimal(20,0)") - F.col("start_us")
    found = trace_summary(spans, failed=has_tag("error"))
    found = cut_lineage(found.select("traceId", "failed", F.struct("root_name").alias("key"), length.alias("length")))
    lengths = cut_lineage(found.where(F.col("length").isNotNull()).groupBy("key", "length").agg(F.count(F.lit(1)).alias("n")))
    placed = running_totals(lengths, "length", F.floor(F.col("length") / 1000), "n")
    # From the first length on that exceeds 99 %, all longer ones do.
    limits = placed.join(lengths.groupBy("key").agg(F.sum("n").alias("all")), "key").where("n_below * 100 >= all * 99")
    limits = limits.groupBy("key").agg(F.min("length").alias("slow_from"))
    reason = F.when(F.col("failed"), "error").when(F.col("length") >= F.col("slow_from"), "slow").otherwise("rest")
    chosen = F.pmod(F.xxhash64("traceId"), F.lit(STEPS)) < round(share * STEPS)
    return (
        found.join(limits, "key", "left")
        .select("traceId", reason.alias("reason"))
        .select("traceId", "reason", ((F.col("reason") != "rest") | chosen).alias("kept"))
        .withColumn("weight", F.when(~F.col("kept"), 0.0).when(F.col("reason") == "rest", 1 / share).otherwise(1.0))
    )
