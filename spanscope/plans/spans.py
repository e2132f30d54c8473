"""Span reports over the trace_messages topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.time import register_hour_label
from spanscope.operators import filters, reports
from spanscope.operators.anomaly import flag_duration_anomalies
from spanscope.operators.decode import conform_spans, decode_spans
from spanscope.operators.forecast import forecast_traffic
from spanscope.operators.lookup import keep_keys
from spanscope.operators.quality import late_spans, tag_key_counts, time_quality
from spanscope.operators.recent import RecentSpans
from spanscope.operators.refresh import OperationReport
from spanscope.operators.text import log_entries
from spanscope.plans.inputs import messages, span_table, table, text_files
from spanscope.session import run_dir
from spanscope.sources.text import files_of_format

DEFAULT_SERVICE = "edge-gateway"

# The decoded spans in SQL (DuckDB dialect, table trace_messages): the first part of the
# statements below that state some of these jobs' results for tests.  Objects give one
# span; lists give their non-null elements unless one is neither an object nor null.
DECODED_SPANS_SQL = r"""
WITH texts AS (
    SELECT "partition", "offset", epoch_us("timestamp") AS broker_us, TRY(decode(value)) AS t
    FROM trace_messages WHERE value IS NOT NULL
), docs AS (
    SELECT "partition", "offset", broker_us, CAST(t AS JSON) AS doc FROM texts WHERE t IS NOT NULL AND json_valid(t)
), elements AS (
    SELECT "partition", "offset", broker_us, 0 AS position, doc AS e FROM docs WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT "partition", "offset", broker_us, position, e FROM (
        SELECT "partition", "offset", broker_us, unnest(CAST(doc AS JSON[])) AS e,
               generate_subscripts(CAST(doc AS JSON[]), 1) - 1 AS position
        FROM docs
        WHERE json_type(doc) = 'ARRAY'
          AND NOT list_contains(list_transform(CAST(doc AS JSON[]), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')), true)
    ) WHERE json_type(e) = 'OBJECT'
), spans AS (
    SELECT "partition", "offset", broker_us, position,
           e ->> '$.traceId' AS traceId, e ->> '$.parentId' AS parentId, e ->> '$.id' AS id,
           e ->> '$.kind' AS kind, e ->> '$.name' AS name,
           CASE WHEN json_type(e, '$.timestamp') = 'BIGINT'
                  OR (json_type(e, '$.timestamp') = 'UBIGINT'
                      AND CAST(e ->> '$.timestamp' AS HUGEINT) <= 9223372036854775807)
                THEN CAST(e ->> '$.timestamp' AS BIGINT) END AS "timestamp",
           CASE WHEN json_type(e, '$.duration') = 'BIGINT'
                  OR (json_type(e, '$.duration') = 'UBIGINT'
                      AND CAST(e ->> '$.duration' AS HUGEINT) <= 9223372036854775807)
                THEN CAST(e ->> '$.duration' AS BIGINT) END AS duration,
           json_type(e, '$.tags') = 'OBJECT' AND list_contains(json_keys(e, '$.tags'), 'error') AS has_error,
           CASE WHEN json_type(e, '$.tags') = 'OBJECT' THEN e -> '$.tags' END AS tags,
           CASE WHEN json_type(e, '$.localEndpoint') = 'OBJECT' THEN e ->> '$.localEndpoint.serviceName' END AS service,
           CASE WHEN json_type(e, '$.remoteEndpoint') = 'OBJECT' THEN e ->> '$.remoteEndpoint.serviceName' END AS remote_service
    FROM elements
), labelled AS (
    SELECT *, CASE WHEN "timestamp" IS NOT NULL THEN strftime(make_timestamp(
                  (CASE WHEN "timestamp" >= 0 THEN "timestamp" // 1000 ELSE -((-"timestamp") // 1000) END) * 1000),
                  '%Y-%m-%dT%H:00:00') END AS time
    FROM spans
)
"""

# Spans per (name, hour label), session time zone UTC.
SPAN_HOURLY_COUNTS_SQL = DECODED_SPANS_SQL + """
SELECT name, time, count(*) AS count FROM labelled GROUP BY ALL
"""

# Spans per hour label, session time zone UTC.
HOURS_BY_COUNT_SQL = DECODED_SPANS_SQL + """
SELECT time, count(*) AS count FROM labelled GROUP BY ALL ORDER BY count DESC, time ASC NULLS LAST
"""

# Spans and error-tagged spans per (service, hour label), session time zone UTC.
SERVICE_HOURLY_COUNTS_SQL = DECODED_SPANS_SQL + """
SELECT service, time, count(*) AS span_count, count(*) FILTER (WHERE has_error) AS error_count
FROM labelled GROUP BY ALL
"""

# Duration statistics per (service, name).
OPERATION_DURATION_STATS_SQL = DECODED_SPANS_SQL + """
SELECT service, name, count(*) AS span_count, count(duration) AS timed_count,
       min(duration) AS min_duration, max(duration) AS max_duration, avg(duration) AS avg_duration
FROM spans GROUP BY ALL
"""

# CLIENT spans per (caller, callee) with their mean duration.
REMOTE_CALL_COUNTS_SQL = DECODED_SPANS_SQL + """
SELECT service AS caller, remote_service AS callee, count(*) AS calls, avg(duration) AS avg_duration
FROM spans WHERE kind = 'CLIENT' GROUP BY ALL
"""

# The SERVER spans.
SERVER_SPANS_SQL = DECODED_SPANS_SQL + """
SELECT traceId, id, name, service, "timestamp", duration FROM spans WHERE kind = 'SERVER'
"""

# Each span with its hour label, session time zone UTC.
SPAN_WITH_HOUR_SQL = DECODED_SPANS_SQL + """
SELECT traceId, id, name, "timestamp", time FROM labelled
"""

# Spans per (service, time-quality class); broker times are epoch microseconds.
SPAN_TIME_QUALITY_SQL = DECODED_SPANS_SQL + """
SELECT service,
       CASE WHEN "timestamp" IS NULL THEN 'missing'
            WHEN "timestamp" <= 0 THEN 'zero'
            WHEN "timestamp" < 100000000000000 THEN 'millis'
            WHEN "timestamp" > broker_us + 86400000000 THEN 'future'
            ELSE 'ok' END AS quality,
       count(*) AS spans
FROM spans GROUP BY ALL
"""

# Spans carrying each tag key per service, with the longest value in characters.
SPAN_TAG_KEY_COUNTS_SQL = DECODED_SPANS_SQL + """
, tagged AS (SELECT service, tags, unnest(json_keys(tags)) AS tag_key FROM spans WHERE tags IS NOT NULL)
SELECT service, tag_key, count(*) AS spans, CAST(max(length(tags ->> tag_key)) AS BIGINT) AS max_value_chars
FROM tagged GROUP BY ALL
"""

# Spans delivered more than an hour after they ended; broker_ts as UTC wall-clock time.
LATE_SPANS_SQL = DECODED_SPANS_SQL + """
, ended AS (
    SELECT "partition", "offset", traceId, id, broker_us,
           CAST("timestamp" AS HUGEINT) + duration AS span_end
    FROM spans WHERE "timestamp" IS NOT NULL AND duration IS NOT NULL
)
SELECT "partition", "offset", traceId, id, CAST(span_end AS BIGINT) AS span_end_us,
       make_timestamp(broker_us) AS broker_ts, CAST(broker_us - span_end AS BIGINT) AS lateness_us
FROM ended
WHERE span_end BETWEEN -9223372036854775808 AND 9223372036854775807 AND broker_us - span_end > 3600000000
"""

# Spans of the services on the watch list (table watched_services).
WATCHED_SPANS_SQL = DECODED_SPANS_SQL + """
SELECT traceId, id, kind, name, service, "timestamp" FROM spans
WHERE service IN (SELECT service_name FROM watched_services)
"""

# Spans per (service, name, hour label) for the services on the watch list.
WATCHED_SERVICE_HOURLY_COUNTS_SQL = DECODED_SPANS_SQL + """
SELECT service, name, time, count(*) AS count FROM labelled
WHERE service IN (SELECT service_name FROM watched_services) GROUP BY ALL
"""


def span_decode(spark: SparkSession, data_dir: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Every span of every record, object or list, with partition, offset and position."""
    return decode_spans(messages(spark, data_dir), mode=mode)


def span_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded spans checked against and reduced to the ten span columns, in order."""
    return conform_spans(decode_spans(messages(spark, data_dir)))


def span_endpoint_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each span's ids, local endpoint and tag map, for inspection."""
    return span_table(spark, data_dir, ("traceId", "id", "localEndpoint", "tags")).select(
        "traceId", "id", "localEndpoint", "tags"
    )


def span_with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each span with its local hour label, computed by the registered SQL function hour_label."""
    fn = register_hour_label(spark)
    return span_table(spark, data_dir, ("traceId", "id", "name", "timestamp")).select(
        "traceId", "id", "name", "timestamp", F.call_function(fn, F.col("timestamp")).alias("time")
    )


def recent_operation_counts(spark: SparkSession, data_dir: str, as_of=None, show: bool = False) -> DataFrame:
    """Span count per operation name and local hour over the 23 hours before as_of
    (no upper bound), leaving out CLIENT spans and spans named get.

    With ``show`` the first 20 rows (by name, then time) are printed.
    """
    s = span_table(spark, data_dir, ("kind", "name", "timestamp"))
    out = reports.operation_hour_counts(reports.flagship_filter(s, as_of))
    if show:
        reports.preview(out).show(truncate=False)
    return out


def recent_operation_preview(spark: SparkSession, data_dir: str, as_of=None, n: int = 20) -> DataFrame:
    """The first 20 rows of the flagship report by name, then time."""
    return reports.preview(recent_operation_counts(spark, data_dir, as_of), ("name", "time"), n)


def spans_before_cutoff(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spans at or before the lookback cutoff; a missing time counts as the epoch."""
    s = span_table(spark, data_dir, ("traceId", "id", "kind", "name", "timestamp"))
    return filters.older(s, as_of).select("traceId", "id", "kind", "name", "timestamp")


def server_spans(spark: SparkSession, data_dir: str, kind: str = "SERVER") -> DataFrame:
    """Spans of one kind (exact match)."""
    s = span_table(spark, data_dir, ("traceId", "id", "kind", "name", "timestamp", "duration", "localEndpoint"))
    return filters.of_kind(s, kind).select(
        "traceId", "id", "name", filters.service_col().alias("service"), "timestamp", "duration"
    )


def service_post_spans(
    spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE, key: str = "http.method", value: str = "POST"
) -> DataFrame:
    """One service's spans whose tag ``key`` equals ``value``."""
    s = span_table(spark, data_dir, ("traceId", "id", "kind", "name", "timestamp", "tags", "localEndpoint"))
    return (
        s.transform(filters.tag_equals, key, value)
        .transform(filters.of_service, service)
        .select("traceId", "id", "kind", "name", "timestamp")
    )


def span_mean_duration(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean duration per operation and hour over the flagship report's spans."""
    s = span_table(spark, data_dir, ("kind", "name", "timestamp", "duration"))
    return reports.operation_hour_mean_duration(reports.flagship_filter(s, as_of))


def span_trace_id_count(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Non-null trace ids (not distinct) per operation and hour over the flagship's spans."""
    s = span_table(spark, data_dir, ("traceId", "kind", "name", "timestamp"))
    return reports.operation_hour_trace_ids(reports.flagship_filter(s, as_of))


def span_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span count per operation name and hour over all spans; null groups included."""
    return reports.operation_hour_counts(span_table(spark, data_dir, ("name", "timestamp")))


def service_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans and error-tagged spans per reporting service and hour."""
    s = span_table(spark, data_dir, ("timestamp", "tags", "localEndpoint"))
    return (
        reports.with_hour(s)
        .groupBy(filters.service_col().alias("service"), "time")
        .agg(
            F.count(F.lit(1)).alias("span_count"),
            F.count(F.when(filters.has_tag("error"), 1)).alias("error_count"),
        )
    )


def operation_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration statistics per service and operation name."""
    s = span_table(spark, data_dir, ("name", "duration", "localEndpoint"))
    return s.groupBy(filters.service_col().alias("service"), "name").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.count("duration").alias("timed_count"),
        F.min("duration").alias("min_duration"),
        F.max("duration").alias("max_duration"),
        F.avg("duration").alias("avg_duration"),
    )


def remote_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and mean duration per (caller, callee) service pair, from CLIENT spans."""
    s = span_table(spark, data_dir, ("kind", "duration", "localEndpoint", "remoteEndpoint"))
    return (
        filters.of_kind(s, "CLIENT")
        .groupBy(
            F.col("localEndpoint.serviceName").alias("caller"), F.col("remoteEndpoint.serviceName").alias("callee")
        )
        .agg(F.count(F.lit(1)).alias("calls"), F.avg("duration").alias("avg_duration"))
    )


def hours_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All local hours by span count, busiest first; the null hour is its own row."""
    s = reports.with_hour(span_table(spark, data_dir, ("timestamp",)))
    return reports.busiest_hours(reports.count_by(s, "time"))


def approx_distinct_traces_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trace ids per hour label."""
    s = reports.with_hour(span_table(spark, data_dir, ("traceId", "timestamp")))
    return (
        s.where(F.col("time").isNotNull())
        .groupBy("time")
        .agg(F.approx_count_distinct("traceId", rsd).cast("double").alias("distinct_traces"))
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per operation name."""
    s = span_table(spark, data_dir, ("name", "duration")).where(F.col("duration").isNotNull())
    return s.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select("name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def span_lookback_flag(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Each span marked inside or outside the 23-hour lookback ending at as_of."""
    s = span_table(spark, data_dir, ("traceId", "id", "timestamp"))
    return reports.lookback_flag(s, as_of).select("traceId", "id", "timestamp", "is_recent")


def last_24_hours_counts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Span counts on the 24-hour axis ending at as_of's local hour, zero for empty hours."""
    return reports.last_24_hours(spark, span_table(spark, data_dir, ("timestamp",)), as_of)


def _watched(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    s = span_table(spark, data_dir, fields)
    return keep_keys(s, filters.service_col(), table(spark, data_dir, "watched_services"), "service_name")


def broadcast_service_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of the services on the watch list, which is shipped to every task."""
    s = _watched(spark, data_dir, ("traceId", "id", "kind", "name", "timestamp", "localEndpoint"))
    return s.select("traceId", "id", "kind", "name", filters.service_col().alias("service"), "timestamp")


def watched_service_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans per (service, name, hour) for the services on the watch list."""
    s = reports.with_hour(_watched(spark, data_dir, ("name", "timestamp", "localEndpoint")))
    return reports.count_by(s.withColumn("service", filters.service_col()), "service", "name", "time")


def server_hourly_mean_duration(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Mean SERVER span duration per service and hour over the lookback."""
    s = span_table(spark, data_dir, ("kind", "timestamp", "duration", "localEndpoint"))
    s = reports.with_hour(filters.recent(filters.of_kind(s, "SERVER"), as_of))
    return s.groupBy(filters.service_col().alias("service"), "time").agg(
        F.count(F.lit(1)).alias("spans"), F.avg("duration").alias("avg_duration")
    )


def span_tag_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag vocabulary: spans carrying each tag key per service, longest value length."""
    return tag_key_counts(span_table(spark, data_dir, ("tags", "localEndpoint")))


def operation_duration_anomaly(spark: SparkSession, data_dir: str, k: float = 3.0, min_spans: int = 20) -> DataFrame:
    """Spans flagged against their operation's learned duration profile."""
    from spanscope.session import work_dir

    work_dir(spark)  # makes sure reliable checkpoints have a folder
    s = span_table(spark, data_dir, ("traceId", "id", "name", "timestamp", "duration", "localEndpoint"))
    return flag_duration_anomalies(s, k, min_spans)


def _decoded_with_broker_ts(spark: SparkSession, data_dir: str, fields, keep=("partition", "offset")) -> DataFrame:
    """Decoded spans with the record's broker time as broker_ts beside the span fields."""
    msgs = messages(spark, data_dir).withColumnRenamed("timestamp", "broker_ts")
    return decode_spans(msgs, fields, keep=(*keep, "broker_ts"), with_position=False)


def late_span_report(spark: SparkSession, data_dir: str, threshold_us: int = 3_600_000_000) -> DataFrame:
    """Spans whose record reached the topic more than the threshold after the span ended."""
    d = _decoded_with_broker_ts(spark, data_dir, ("traceId", "id", "timestamp", "duration"))
    return late_spans(d, threshold_us)


def span_time_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans per (service, time-quality class) before any span is dropped."""
    return time_quality(_decoded_with_broker_ts(spark, data_dir, ("timestamp", "localEndpoint"), keep=()))


# ---------------------------------------------------------------- per-message views and single filters


def span_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with its payload parsed as a single span object.

    Never drops a record: a list, malformed text or blank payload gives a struct of
    nulls (or null), as ``from_json`` with the object schema does.
    """
    from spanscope.functions.json import raw_text
    from spanscope.schemas import SPAN

    return messages(spark, data_dir).select("partition", "offset", F.from_json(raw_text("value"), SPAN).alias("span"))


def span_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-record span object with its ten fields lifted to columns."""
    return span_parse(spark, data_dir).select("partition", "offset", "span.*")


def span_list_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record decoded as a span list (an object is a list of one); null when undecodable."""
    from spanscope.operators.decode import parsed_spans, span_count
    from spanscope.operators.once import evaluate_once

    lists = evaluate_once(messages(spark, data_dir), ("partition", "offset"), spans=F.array_compact(parsed_spans("value")))
    return lists.select("partition", "offset", "spans", span_count(F.col("spans")).alias("span_count"))


def _all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_table(spark, data_dir)


def filter_recent(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spans at or after the 23-hour cutoff before as_of; no upper bound."""
    return filters.recent(_all_fields(spark, data_dir), as_of)


def filter_not_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans whose kind is present and not CLIENT."""
    return filters.not_kind(_all_fields(spark, data_dir), "CLIENT")


def filter_not_name(spark: SparkSession, data_dir: str, name: str = "get") -> DataFrame:
    """Spans whose name is present and not exactly ``name``."""
    return filters.not_name(_all_fields(spark, data_dir), name)


def filter_named_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans whose name is present and neither get nor post."""
    return filters.named(_all_fields(spark, data_dir))


def filter_name_literals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans whose name is present and none of post, get or the text null."""
    return filters.named(_all_fields(spark, data_dir), ("post", "get", "null"))


def filter_older(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Spans at or before the cutoff, a missing time counting as the epoch; ten fields."""
    return filters.older(_all_fields(spark, data_dir), as_of)


def filter_kind(spark: SparkSession, data_dir: str, kind: str = "SERVER") -> DataFrame:
    """Spans of exactly one kind; ten fields."""
    return filters.of_kind(_all_fields(spark, data_dir), kind)


def filter_tag(spark: SparkSession, data_dir: str, key: str = "http.method", value: str = "POST") -> DataFrame:
    """Spans whose tag ``key`` equals ``value``; ten fields."""
    return filters.tag_equals(_all_fields(spark, data_dir), key, value)


def filter_service(spark: SparkSession, data_dir: str, service: str = DEFAULT_SERVICE) -> DataFrame:
    """Spans reported by one service (local endpoint); ten fields."""
    return filters.of_service(_all_fields(spark, data_dir), service)


# ---------------------------------------------------------------- service health


def service_error_rate_hourly(spark: SparkSession, data_dir: str, min_spans: int = 1) -> DataFrame:
    """Share of error-tagged SERVER spans per service and hour, for groups with enough spans."""
    s = filters.of_kind(span_table(spark, data_dir, ("kind", "timestamp", "tags", "localEndpoint")), "SERVER")
    return (
        reports.with_hour(s)
        .groupBy(filters.service_col().alias("service"), "time")
        .agg(F.count(F.lit(1)).alias("spans"), F.count(F.when(filters.has_tag("error"), 1)).alias("error_spans"))
        .where(F.col("spans") >= min_spans)
        .withColumn("error_rate", F.col("error_spans") / F.col("spans"))
    )


def operation_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span durations per operation in power-of-two buckets: bucket b holds [2^b, 2^(b+1)) µs.

    Durations of 0 or less fall in bucket -1; spans without a duration are left out.
    The buckets merge across partitions like counts, so a hot operation costs no more
    than any other.
    """
    s = span_table(spark, data_dir, ("name", "duration", "localEndpoint")).where(F.col("duration").isNotNull())
    # Exact floor(log2(d)) for d > 0: the number of binary digits minus one.
    bucket = F.when(F.col("duration") <= 0, F.lit(-1)).otherwise(F.length(F.bin("duration")) - 1)
    return s.groupBy(filters.service_col().alias("service"), "name", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("spans")
    )


def service_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each service's traces and log files side by side per hour, to find troubled hours."""
    entries = log_entries(files_of_format(text_files(spark, data_dir), "log"))
    return reports.health_by_hour(span_table(spark, data_dir, ("timestamp", "tags", "localEndpoint")), entries)


#: 2025-06-15 00:00 UTC in epoch microseconds.
FORECAST_FROM = 1_749_945_600_000_000


def service_traffic_forecast(spark: SparkSession, data_dir: str, cutoff_us: int = FORECAST_FROM) -> DataFrame:
    """Each service's spans per hour for the day from ``cutoff_us``, as forecast from the days before and as counted."""
    return forecast_traffic(span_table(spark, data_dir, ("timestamp", "localEndpoint")), cutoff_us)


def operation_report_refresh(spark: SparkSession, data_dir: str, folder: str | None = None, runs: int = 3) -> DataFrame:
    """The hourly report of every operation, built from the topic in several runs as it would grow between them."""
    report, records = OperationReport(spark, folder or run_dir(spark, "operation_report")), messages(spark, data_dir)
    ends = records.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    records = records.join(F.broadcast(ends), "partition")
    for run in range(1, runs + 1):
        report.refresh(records.where((F.col("offset") - F.col("first")) * runs <= (F.col("last") - F.col("first")) * run))
    return report.rows()


def recent_span_scan(spark: SparkSession, data_dir: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Spans of the last 23 hours before ``as_of``, by default the newest record's time, found without reading older records again."""
    recent, records = RecentSpans(spark, folder or run_dir(spark, "recent_spans")), messages(spark, data_dir)
    recent.refresh(records)
    return recent.since(records, records.agg(F.max(F.unix_millis("timestamp"))).first()[0] if as_of is None else as_of)
