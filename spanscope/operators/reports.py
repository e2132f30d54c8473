"""Grouped span reports: counts, means and distinct estimates per operation, service and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.functions.time import HOUR_MS, hour_label, hour_start_ms, resolve_as_of
from spanscope.operators import filters


def with_hour(df: DataFrame, ts: str = "timestamp", out: str = "time") -> DataFrame:
    """Add the local hour label of an epoch-µs column."""
    return df.withColumn(out, hour_label(ts))


def span_millis(ts: str = "timestamp"):
    """Epoch-µs column cut to milliseconds toward zero."""
    return F.expr(f"`{ts}` div 1000")


def flagship_filter(df: DataFrame, as_of=None) -> DataFrame:
    """The batch report's spans: recent, not CLIENT, not named get (nulls dropped)."""
    return df.transform(filters.recent, as_of).transform(filters.not_kind, "CLIENT").transform(filters.not_name, "get")


def count_by(df: DataFrame, *keys, name: str = "count") -> DataFrame:
    """Rows per group; null keys form their own groups; empty groups are absent."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def operation_hour_counts(df: DataFrame) -> DataFrame:
    """Spans per (name, hour label)."""
    return count_by(with_hour(df), "name", "time")


def operation_hour_mean_duration(df: DataFrame) -> DataFrame:
    """Mean non-null duration per (name, hour label); null when none."""
    return with_hour(df).groupBy("name", "time").agg(F.avg("duration").alias("avg_duration"))


def operation_hour_trace_ids(df: DataFrame) -> DataFrame:
    """Non-null trace ids per (name, hour label), repeats counted."""
    return with_hour(df).groupBy("name", "time").agg(F.count("traceId").alias("trace_id_count"))


def preview(df: DataFrame, order=("name", "time"), n: int = 20) -> DataFrame:
    """First ``n`` rows in a defined order (binary string order); a top-k, not a sample."""
    return df.orderBy(*order).limit(n)


def busiest_hours(counts: DataFrame) -> DataFrame:
    """Hours ordered by count descending, ties by time ascending with null last."""
    return counts.orderBy(F.col("count").desc(), F.col("time").asc_nulls_last())


def last_24_hours(spark, df: DataFrame, as_of=None) -> DataFrame:
    """Span counts on the 24 local hour starts ending at as_of's hour, 0 for empty hours."""
    as_of_ms = resolve_as_of(as_of)
    last = hour_start_ms(F.lit(as_of_ms))
    # Steps back in time, so that a clock change neither repeats a local hour nor makes one up.
    axis = spark.range(27).select(hour_start_ms(F.lit(as_of_ms) - F.col("id") * HOUR_MS).alias("hour_start_ms"))
    axis = axis.distinct().orderBy(F.desc("hour_start_ms")).limit(24)
    first = last - 27 * HOUR_MS
    hours = df.select(hour_start_ms(span_millis("timestamp")).alias("hour_start_ms"))
    counts = count_by(hours.where((F.col("hour_start_ms") >= first) & (F.col("hour_start_ms") <= last)), "hour_start_ms")
    # At most 28 count rows survive the filter, so shipping them is bounded.
    return axis.join(F.broadcast(counts), "hour_start_ms", "left").select(
        "hour_start_ms", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    ).orderBy("hour_start_ms")


def lookback_flag(df: DataFrame, as_of=None, lookback_ms: int = 82_800_000) -> DataFrame:
    """Add is_recent: span ms time at or after as_of − lookback; null time gives null."""
    return df.withColumn("is_recent", span_millis("timestamp") >= F.lit(resolve_as_of(as_of) - lookback_ms))


def health_by_hour(spans: DataFrame, entries: DataFrame) -> DataFrame:
    """Spans, failing spans, log entries and warnings per (service, hour label), 0 where a source has nothing.

    ``entries`` has at, level and service.  Both sources are counted before they meet, so only counts are shuffled.
    """
    failing = F.count(F.when(filters.has_tag("error"), 1))
    calls = with_hour(spans).groupBy(filters.service_col().alias("service"), "time").agg(F.count(F.lit(1)).alias("spans"), failing.alias("error_spans"))
    logged = with_hour(entries.withColumn("timestamp", F.unix_micros("at"))).groupBy("service", "time").agg(
        F.count(F.lit(1)).alias("log_entries"), F.count(F.when(F.col("level") == "WARN", 1)).alias("warnings")
    )
    counts = ("spans", "error_spans", "log_entries", "warnings")
    both = calls.unionByName(logged, allowMissingColumns=True).groupBy("service", "time")
    return both.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
