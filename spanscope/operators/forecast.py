"""Forecasting each service's spans per hour from its daily pattern, for capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.filters import service_col

HOUR_US = 3_600_000_000
#: Days of history that the pattern is learned from.
DAYS = 13
#: Weight of the hours before and after in an hour's pattern: traffic changes slowly, and their counts steady the estimate.
NEIGHBOURS = 0.2


def forecast_traffic(spans: DataFrame, cutoff_us: int, neighbours: float = NEIGHBOURS) -> DataFrame:
    """Spans of each service in the 24 hours from ``cutoff_us``: hour_start, actual and predicted.

    predicted is the service's mean for that hour of the day over the DAYS days before, blended with the hours
    next to it.  Only spans before the cutoff take part in it.  Services without any of those are left out.
    """
    # Wrong times can be too far away to subtract.
    since = F.when(F.col("timestamp").between(cutoff_us - 24 * DAYS * HOUR_US, cutoff_us + 24 * HOUR_US), F.col("timestamp") - F.lit(cutoff_us))
    hours = (
        spans.select(service_col().alias("service"), ((since - F.pmod(since, F.lit(HOUR_US))) / HOUR_US).cast("bigint").alias("hour"))
        .where(F.col("service").isNotNull() & F.col("hour").between(-24 * DAYS, 23))
        .groupBy("service", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row per service from here on: maps from hour of day to counts.
    of_day = hours.groupBy("service", F.pmod("hour", F.lit(24)).alias("of_day")).agg(
        F.sum(F.when(F.col("hour") < 0, F.col("n"))).alias("past"), F.coalesce(F.sum(F.when(F.col("hour") >= 0, F.col("n"))), F.lit(0)).alias("actual")
    )
    entry = F.struct("of_day", F.struct("past", "actual"))
    services = of_day.groupBy("service").agg(F.map_from_entries(F.collect_list(entry)).alias("day"), F.sum("past").alias("known"))
    services = services.where(F.col("known").isNotNull()).select("service", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))

    def mean(shift: int):
        return F.coalesce(F.col("day")[F.pmod(F.col("h") + shift, F.lit(24)).cast("bigint")]["past"], F.lit(0)) / DAYS

    return services.select(
        "service",
        F.timestamp_micros(F.lit(cutoff_us) + F.col("h").cast("bigint") * HOUR_US).alias("hour_start"),
        F.coalesce(F.col("day")[F.col("h").cast("bigint")]["actual"], F.lit(0)).alias("actual"),
        ((1 - 2 * neighbours) * mean(0) + neighbours * (mean(-1) + mean(1))).alias("predicted"),
    )
