"""Trace-level jobs over the topic table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.operators import calltree, capacity, failures, releases, retention, shapes, traces
from spanscope.operators.archive import SpanArchive
from spanscope.operators.decode import decode_spans
from spanscope.operators.incidents import IncidentIndex
from spanscope.plans.inputs import decoded, messages, span_table
from spanscope.plans.spans import DECODED_SPANS_SQL
from spanscope.session import run_dir, work_dir


# One row per trace (DuckDB dialect over the decoded spans of trace_messages).
TRACE_SUMMARY_SQL = DECODED_SPANS_SQL + """
SELECT traceId,
       count(*) AS span_count,
       count(DISTINCT service) AS service_count,
       min("timestamp") AS start_us,
       CAST(max(CAST("timestamp" AS HUGEINT) + duration) AS BIGINT) AS end_us,
       arg_min(name, {'no_ts': "timestamp" IS NULL, 'ts': coalesce("timestamp", 0), 'id': coalesce(id, '')})
           FILTER (WHERE parentId IS NULL) AS root_name
FROM spans
WHERE traceId IS NOT NULL
GROUP BY traceId
"""

# Traces holding an error-tagged span (DuckDB dialect over the decoded spans).
ERROR_TRACES_SQL = DECODED_SPANS_SQL + """
SELECT traceId,
       count(*) AS error_spans,
       list_sort(list_distinct(list(service))) AS services,
       min("timestamp") AS first_error_us
FROM spans
WHERE traceId IS NOT NULL AND has_error
GROUP BY traceId
"""


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trace: spans, services, start, end and root operation."""
    s = span_table(spark, data_dir, ("traceId", "parentId", "id", "name", "timestamp", "duration", "localEndpoint"))
    return traces.trace_summary(s)


def error_trace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traces holding an error-tagged span, with counts, services and first error time."""
    return traces.error_traces(span_table(spark, data_dir, ("traceId", "timestamp", "tags", "localEndpoint")))


def span_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One span per (traceId, id, kind), written as a table and read back."""
    out = out_dir or run_dir(spark, "spans_dedup")
    traces.dedup_spans(decoded(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Depth and root of every node by walking parent links (DuckDB dialect, recursive).
TRACE_DEPTH_SQL = DECODED_SPANS_SQL.replace("WITH texts AS", "WITH RECURSIVE texts AS", 1) + """
, nodes AS (
    SELECT traceId, id, CASE WHEN min(parentId) = id THEN NULL ELSE min(parentId) END AS link
    FROM spans WHERE traceId IS NOT NULL AND id IS NOT NULL
    GROUP BY traceId, id
), walk(traceId, id, cur, depth, visited) AS (
    SELECT traceId, id, id, 0, [id] FROM nodes
    UNION ALL
    SELECT w.traceId, w.id, n.link, w.depth + 1, list_append(w.visited, n.link)
    FROM walk w JOIN nodes n ON n.traceId = w.traceId AND n.id = w.cur
    WHERE n.link IS NOT NULL AND NOT list_contains(w.visited, n.link)
), last_step AS (
    SELECT traceId, id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY traceId, id
)
SELECT l.traceId, l.id,
       CASE WHEN n.id IS NOT NULL AND n.link IS NULL THEN CAST(l.depth AS INTEGER) END AS depth,
       CASE WHEN n.id IS NOT NULL AND n.link IS NULL THEN l.cur END AS root_id
FROM last_step l LEFT JOIN nodes n ON n.traceId = l.traceId AND n.id = l.cur
"""


def trace_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and root of every span node, by pointer jumping over parent links."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    return traces.trace_depth(span_table(spark, data_dir, ("traceId", "parentId", "id")))


def service_dependency_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily calls and error calls between parent and child services."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    s = span_table(spark, data_dir, ("traceId", "parentId", "id", "kind", "timestamp", "tags", "localEndpoint"))
    return traces.dependency_links(s)


def error_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where failures begin: failed spans below which nothing failed, with the failed calls above each."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    return calltree.error_origins(_tree_spans(spark, data_dir))


def trace_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trace, the chain of spans from the root that bounds its end, with the time each adds."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    return calltree.critical_paths(_tree_spans(spark, data_dir))


def service_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each route that calls take through the services, how many traces use it and where their time goes."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    return calltree.path_profile(_tree_spans(spark, data_dir))


def _tree_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_table(spark, data_dir, ("traceId", "parentId", "id", "kind", "name", "timestamp", "duration", "tags", "localEndpoint"))


def repeated_query_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Database queries that run again and again below one span, a usual cause of slow requests."""
    fields = ("traceId", "parentId", "id", "kind", "duration", "tags", "localEndpoint")
    return traces.repeated_queries(traces.dedup_spans(decoded(spark, data_dir, fields), fields))


def service_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the clocks of calling and called services differ, from the two halves of shared spans."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    fields = ("traceId", "id", "kind", "timestamp", "duration", "localEndpoint")
    return traces.clock_offsets(traces.dedup_spans(decoded(spark, data_dir, fields), fields))


def span_archive_daily(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the topic into a span archive, one arrival day after another: spans and late spans of each day."""
    archive, records = SpanArchive(spark, folder or run_dir(spark, "span_archive")), messages(spark, data_dir)
    for day in sorted(row[0] for row in records.select(F.to_date("timestamp")).distinct().collect()):
        archive.load(records, [day])
    return archive.by_day()


#: Monday 2025-06-09 00:00 UTC in epoch microseconds.
RELEASE_US = 1_749_427_200_000_000
#: An incident on Tuesday 2025-06-10, from 08:00 to 14:00 UTC.
INCIDENT_US = (1_749_542_400_000_000, 1_749_564_000_000_000)


def _single_spans(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Spans free of copies, with their ids and ``fields``."""
    fields = ("traceId", "id", "kind", *fields)
    return traces.dedup_spans(decoded(spark, data_dir, fields), fields)


def service_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many requests each service had to handle at the same time, at its peak and usually."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    return capacity.peak_concurrency(_single_spans(spark, data_dir, "timestamp", "duration", "localEndpoint"))


def operation_release_compare(spark: SparkSession, data_dir: str, release_us: int = RELEASE_US) -> DataFrame:
    """Which operations became slower, or fail more often, since a release."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    spans = _single_spans(spark, data_dir, "name", "timestamp", "duration", "tags", "localEndpoint")
    return releases.compare_release(spans, release_us)


def trace_retention_sample(spark: SparkSession, data_dir: str, share: float = 0.05, out_dir: str | None = None) -> DataFrame:
    """Traces to keep for good: failed and unusually slow ones, and a share of the rest. Writes their spans to ``out_dir``."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    fields = ("traceId", "parentId", "id", "name", "timestamp", "duration", "tags", "localEndpoint")
    chosen = retention.choose_traces(span_table(spark, data_dir, fields), share).checkpoint()
    kept = traces.dedup_spans(decoded(spark, data_dir)).join(chosen.where("kept").select("traceId"), "traceId", "left_semi")
    kept.write.mode("errorifexists").parquet(out_dir or run_dir(spark, "kept_traces"))
    return chosen


def failure_pattern_report(spark: SparkSession, data_dir: str, support: float = 0.01) -> DataFrame:
    """Which properties, alone or in pairs, failed spans share more often than other spans."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    spans = _single_spans(spark, data_dir, "name", "tags", "localEndpoint", "remoteEndpoint")
    return failures.failure_patterns(spans, support)


def incident_trace_extract(spark: SparkSession, data_dir: str, window_us: tuple[int, int] = INCIDENT_US, folder: str | None = None) -> DataFrame:
    """Every trace that was active during an incident, in full. With the same ``folder``, further windows are answered from the span archive there."""
    folder = folder or run_dir(spark, "incidents")
    archive = SpanArchive(spark, f"{folder}/archive")
    archive.load(messages(spark, data_dir))
    index = IncidentIndex(archive, f"{folder}/index")
    index.refresh()
    return index.extract(*window_us)


def trace_shape_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call patterns of all traces, to find rare ones and those that newly appeared."""
    work_dir(spark)  # makes sure reliable checkpoints have a folder
    records = messages(spark, data_dir).withColumnRenamed("timestamp", "arrived")
    nodes = decode_spans(records, ("traceId", "id"), keep=("arrived",), with_position=False).where("traceId is not null and id is not null")
    return shapes.trace_shapes(_tree_spans(spark, data_dir), nodes.groupBy("traceId").agg(F.min("arrived").alias("first_seen")))
