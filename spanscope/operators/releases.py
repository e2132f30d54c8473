"""Operations before and after a release."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.operators.filters import has_tag, service_col
from spanscope.operators.running import running_totals

SIDES = ("before", "after")


def compare_release(spans: DataFrame, release_us: int, cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """For each service and operation: spans, failed spans and exact median duration before and after ``release_us``.

    ``spans`` are free of copies; those without a time are left out.  slower is the chance that a span from after the release takes longer than
    one from before, equal ones counting half: 0.5 means no change.  It needs durations on both sides, or it is null.
    """
    after = F.col("timestamp") >= release_us
    side = {"before": ~after, "after": after}
    timed = spans.where(F.col("timestamp").isNotNull())
    key = F.struct(service_col().alias("service"), "name").alias("key")
    counts = [F.count(F.when(side[s], 1)).alias(s) for s in SIDES] + [F.count(F.when(side[s] & has_tag("error"), 1)).alias(f"failed_{s}") for s in SIDES]
    # One row for each different duration; those of null durations only add to the numbers of spans.
    values = cut_lineage(timed.groupBy(key, "duration").agg(*counts))
    known = values.where(F.col("duration").isNotNull())
    totals = values.groupBy("key").agg(
        *(F.sum(s).alias(f"spans_{s}") for s in SIDES),
        *(F.sum(f"failed_{s}").alias(f"failed_{s}") for s in SIDES),
        *(F.coalesce(F.sum(F.when(F.col("duration").isNotNull(), F.col(s))), F.lit(0)).alias(f"n_{s}") for s in SIDES),
    )
    placed = running_totals(known.select("key", "duration", *SIDES), "duration", F.floor(F.col("duration") / 1000), *SIDES)

    def ranked(s: str, rank: str) -> Column:
        inside = F.expr(f"{rank} > {s}_below and {rank} <= {s}_below + {s}")
        return F.max(F.when(inside, F.col("duration").cast("double")))

    wide = "decimal(20,0)"
    wins = F.col("after").cast(wide) * (F.col("before_below") * 2 + F.col("before")).cast(wide)
    compared = placed.join(totals.select("key", "n_before", "n_after"), "key").groupBy("key").agg(
        *(((ranked(s, f"(n_{s} + 1) div 2") + ranked(s, f"(n_{s} div 2 + 1)")) / 2).alias(f"median_{s}") for s in SIDES),
        F.sum(wins).cast("double").alias("wins"),
    )
    pairs = F.col("n_before").cast("double") * F.col("n_after") * 2
    return totals.join(compared, "key", "left").select(
        "key.service", "key.name", "spans_before", "spans_after", "failed_before", "failed_after", "median_before", "median_after",
        F.when(pairs > 0, F.col("wins") / pairs).alias("slower"),
    )
