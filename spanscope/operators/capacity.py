"""Load of services: how many requests they handle at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.operators.filters import service_col
from spanscope.operators.running import running_totals

MINUTE_US = 60_000_000
#: Times are summed and added up as sent, and wrong ones can exceed 64 bits.
TIME, TIME_SUM = "decimal(20,0)", "decimal(38,0)"


def peak_concurrency(spans: DataFrame, cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """For each service the SERVER spans, the most in progress at one moment, that moment, and the usual peak.

    ``spans`` are free of copies.  Those without a time or with a duration of 0 or less are left out.  A span that starts as another ends
    doesn't overlap it.  The usual peak is the smallest number that is exceeded during at most 1 % of the busy time.
    """
    start = F.col("timestamp").cast(TIME)
    served = spans.where((F.col("kind") == "SERVER") & F.col("timestamp").isNotNull() & (F.col("duration") > 0))
    ends = F.array(
        F.struct(start.alias("at"), F.lit(1).alias("change"), F.lit(1).alias("started")),
        F.struct((start + F.col("duration")).cast(TIME).alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("started")),
    )
    moments = served.select(F.struct(service_col().alias("service")).alias("key"), F.inline(ends))
    moments = cut_lineage(moments.groupBy("key", "at").agg(F.sum("change").alias("change"), F.sum("started").alias("started")))
    levels = running_totals(moments, "at", F.floor(F.col("at") / MINUTE_US), "change")
    levels = cut_lineage(levels.select("key", "at", "started", F.col("change_below").alias("before"), (F.col("change_below") + F.col("change")).alias("after")))
    top = levels.groupBy("key").agg(F.sum("started").alias("spans"), F.max(F.struct("after", (-F.col("at")).alias("earlier"))).alias("top"))
    # A stretch at some level begins where the level is reached and ends where it is left.
    at = F.col("at").cast(TIME_SUM)
    borders = F.array(F.struct(F.col("before").alias("level"), at.alias("us")), F.struct(F.col("after").alias("level"), (-at).alias("us")))
    lasting = levels.select("key", F.inline(borders)).where("level > 0").groupBy("key", "level").agg(F.sum("us").alias("us"))
    higher = Window.partitionBy("key").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    above = lasting.select("key", "level", F.coalesce(F.sum("us").over(higher), F.lit(0)).alias("above"), F.sum("us").over(Window.partitionBy("key")).alias("busy"))
    usual = above.where(F.col("above") * 100 <= F.col("busy")).groupBy("key").agg(F.min("level").alias("usual_peak"))
    return top.join(usual, "key").select(
        "key.service", "spans", F.col("top.after").alias("peak"), (-F.col("top.earlier")).cast("bigint").alias("peak_us"), "usual_peak"
    )
