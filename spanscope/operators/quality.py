"""Data-quality checks on topic records and span times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.filters import service_col

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
# Epoch µs below this are too small for real µs times (1973-03-03): likely milliseconds.
MIN_MICROS = 10**14


def late_spans(decoded: DataFrame, threshold_us: int = HOUR_US) -> DataFrame:
    """Spans whose record reached the topic more than ``threshold_us`` after the span ended.

    ``decoded`` carries the record columns partition, offset and broker_ts.
    """
    end = F.try_add("timestamp", "duration")
    lateness = F.try_subtract(F.unix_micros("broker_ts"), F.col("span_end_us"))
    return (
        decoded.where(F.col("timestamp").isNotNull() & F.col("duration").isNotNull())
        .select("partition", "offset", "traceId", "id", end.alias("span_end_us"), "broker_ts")
        .withColumn("lateness_us", lateness)
        .where(F.col("lateness_us") > threshold_us)
    )


def time_quality(decoded: DataFrame) -> DataFrame:
    """Spans per (service, time-quality class): missing, zero, millis, future or ok.

    'future' means more than a day after the record's broker time.
    """
    ts = F.col("timestamp")
    quality = (
        F.when(ts.isNull(), "missing")
        .when(ts <= 0, "zero")
        .when(ts < MIN_MICROS, "millis")
        .when(ts > F.unix_micros("broker_ts") + DAY_US, "future")
        .otherwise("ok")
    )
    return decoded.groupBy(service_col().alias("service"), quality.alias("quality")).agg(
        F.count(F.lit(1)).alias("spans")
    )


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads stored at two or more distinct (partition, offset) positions.

    Grouping by the full value would shuffle every payload.  Instead a first pass
    groups only a 64-bit hash and the length with the smallest and largest position,
    which is a map-side combinable aggregate; only records whose (hash, length) group
    spans two positions are then grouped by their exact bytes.  Rows repeated at one
    position are identical copies and count once.
    """
    vals = messages.where(F.col("value").isNotNull() & (F.octet_length("value") > 0)).select(
        "partition",
        "offset",
        "value",
        F.xxhash64("value").alias("h"),
        F.octet_length("value").cast("bigint").alias("value_bytes"),
    )
    # Fixed-width min/max keep this first, full-table aggregate hash-based; a group covers
    # two positions exactly when its partitions or its offsets are not all equal.
    candidates = (
        vals.groupBy("h", "value_bytes")
        .agg(
            F.min("partition").alias("p0"),
            F.max("partition").alias("p1"),
            F.min("offset").alias("o0"),
            F.max("offset").alias("o1"),
        )
        .where((F.col("p0") != F.col("p1")) | (F.col("o0") != F.col("o1")))
        .select("h", "value_bytes")
    )
    pos = F.struct("partition", "offset")
    suspects = vals.join(candidates, ["h", "value_bytes"], "left_semi").dropDuplicates(["partition", "offset"])
    return (
        suspects.groupBy("h", "value_bytes", "value")
        .agg(F.min(pos).alias("first"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(
            F.col("first.partition").alias("first_partition"),
            F.col("first.offset").alias("first_offset"),
            "copies",
            "value_bytes",
        )
    )


def offset_ranges(messages: DataFrame) -> DataFrame:
    """Per partition: offset range, distinct offsets, gaps, repeated rows and time range.

    Rows are first combined per (partition, offset) so the distinct count is a plain
    sum in the second step and no partition's offsets meet in one set.
    """
    per_offset = messages.groupBy("partition", "offset").agg(
        F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    return per_offset.groupBy("partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("rows") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    ).select(
        "partition",
        "first_offset",
        "last_offset",
        "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        "repeated_rows",
        "first_ts",
        "last_ts",
    )


def tag_key_counts(spans: DataFrame) -> DataFrame:
    """Per (service, tag key): spans carrying the key and the longest value in characters."""
    return (
        spans.select(service_col().alias("service"), F.explode("tags").alias("tag_key", "tag_value"))
        .groupBy("service", "tag_key")
        .agg(F.count(F.lit(1)).alias("spans"), F.max(F.length("tag_value")).cast("bigint").alias("max_value_chars"))
    )
