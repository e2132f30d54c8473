"""Duration anomalies: learn each operation's normal duration profile, flag outliers.

The profile of an operation (service, name) is the quartiles of its log durations,
estimated with ``percentile_approx`` (a mergeable sketch, so a hot operation is
combined map-side like a sum).  A span is anomalous when its log duration lies
beyond Tukey's far-out fences, more than ``k`` interquartile ranges outside the
quartiles, and its operation has at least ``min_spans`` timed spans.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.filters import service_col

ACCURACY = 10_000


#: Least interquartile range of ln(duration): quartiles 5 per cent apart.
MIN_SPREAD = 0.05


def duration_profiles(spans: DataFrame) -> DataFrame:
    """Per (service, name): spans with a positive duration and quartiles of ln(duration)."""
    timed = spans.where(F.col("duration") > 0).select(
        service_col().alias("service"), "name", F.ln(F.col("duration").cast("double")).alias("log_d")
    )
    return timed.groupBy("service", "name").agg(
        F.count(F.lit(1)).alias("profile_spans"),
        F.percentile_approx("log_d", [0.25, 0.5, 0.75], ACCURACY).alias("q"),
    ).select(
        "service",
        "name",
        "profile_spans",
        F.col("q")[0].alias("log_q1"),
        F.col("q")[1].alias("log_median"),
        F.col("q")[2].alias("log_q3"),
    )


def flag_duration_anomalies(
    spans: DataFrame,
    k: float = 3.0,
    min_spans: int = 20,
    cut_lineage: Callable[[DataFrame], DataFrame] = lambda df: df.checkpoint(),
) -> DataFrame:
    """Every span with a positive duration, its operation's median and an anomaly flag.

    score is the distance from the median in interquartile ranges (log scale); the
    flag needs the span outside the fences, and the range is taken to be MIN_SPREAD at
    least, so an operation of constant duration flags only clear departures.  The timed spans feed both the profile
    and the join back to it, so they are materialised once with ``cut_lineage`` (a
    reliable checkpoint by default) rather than decoded twice.
    """
    timed = cut_lineage(
        spans.where(F.col("duration") > 0).select(
            "traceId", "id", service_col().alias("service"), "name", "timestamp", "duration"
        )
    )
    profiles = duration_profiles(timed.withColumn("localEndpoint", F.struct(F.col("service").alias("serviceName"))))
    joined = timed.join(
        profiles,
        timed["service"].eqNullSafe(profiles["service"]) & timed["name"].eqNullSafe(profiles["name"]),
    ).drop(profiles["service"]).drop(profiles["name"])
    log_d = F.ln(F.col("duration").cast("double"))
    # Operations that nearly always take the same time still vary by a few per cent.
    iqr = F.greatest(F.col("log_q3") - F.col("log_q1"), F.lit(MIN_SPREAD))
    outside = (log_d > F.col("log_q3") + F.lit(k) * iqr) | (log_d < F.col("log_q1") - F.lit(k) * iqr)
    return joined.select(
        "traceId",
        "id",
        "service",
        "name",
        "timestamp",
        "duration",
        F.round(F.exp("log_median")).cast("bigint").alias("median_duration"),
        ((log_d - F.col("log_median")) / iqr).alias("score"),
        ((F.col("profile_spans") >= min_spans) & outside).alias("is_anomaly"),
    )
