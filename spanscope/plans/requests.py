"""Request-log jobs over the request_log_lines table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.time import clock_label, hour_start_ms, local_time
from spanscope.operators import requests as rq
from spanscope.operators.filters import service_col
from spanscope.plans.spans import DECODED_SPANS_SQL
from spanscope.plans.inputs import request_lines, span_table
from spanscope.session import run_dir


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_lines(spark, data_dir)


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.parse_requests(lines(spark, data_dir))


def request_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-log JSON lines as a typed table; unparseable lines give null fields."""
    return parsed(spark, data_dir).drop("parsed")


# The same result in SQL (DuckDB dialect, table request_log_lines).
REQUEST_BODY_JSON_KINDS_SQL = """
WITH r AS (
    SELECT path, line_no, value ->> '$.body' AS body
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), k AS (
    SELECT path, line_no, body,
           CASE WHEN json_valid(body) THEN json_type(body) END AS t
    FROM r WHERE body IS NOT NULL
)
SELECT path, line_no,
       CASE t WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
              WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
              WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE' THEN 'number'
              WHEN 'HUGEINT' THEN 'number' END AS body_kind,
       CASE WHEN t = 'OBJECT' AND (json_type(body, '$.k') = 'BIGINT'
                 OR (json_type(body, '$.k') = 'UBIGINT' AND CAST(body ->> '$.k' AS HUGEINT) <= 9223372036854775807))
            THEN CAST(body ->> '$.k' AS BIGINT) END AS k
FROM k
"""


def request_body_json_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level JSON type of every request body; bad JSON gives null, never an error."""
    return rq.body_kinds(parsed(spark, data_dir))


# The same result in SQL (DuckDB dialect, table request_log_lines, session time zone UTC).
REQUEST_LOCAL_TIME_SQL = """
WITH r AS (
    SELECT path, line_no,
           CASE WHEN json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                THEN CAST(value ->> '$.time' AS BIGINT) END AS time
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT path, line_no, time, make_timestamp(time * 1000) AS local_time FROM r WHERE time IS NOT NULL
"""


def request_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time of each request with an epoch-ms time."""
    return rq.timed(parsed(spark, data_dir)).select("path", "line_no", "time", local_time("time").alias("local_time"))


# The same result in SQL (DuckDB dialect, table request_log_lines, session time zone UTC).
REQUEST_WALLCLOCK_MILLIS_SQL = r"""
WITH r AS (
    SELECT path, line_no, value ->> '$.time' AS wall_clock
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.time') = 'VARCHAR'
)
SELECT path, line_no, wall_clock,
       CASE WHEN regexp_full_match(wall_clock, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN epoch_ms(try_strptime(wall_clock, '%Y-%m-%d %H:%M:%S')) END AS epoch_ms
FROM r
"""


def request_wallclock_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request times written as local wall-clock text, turned into epoch ms."""
    return rq.wallclock_times(lines(spark, data_dir))


# The same result in SQL (DuckDB dialect, table request_log_lines, session time zone UTC);
# tests compare the job with it.
REQUEST_HOUR_FLOOR_SQL = """
WITH r AS (
    SELECT path, line_no,
           CASE WHEN json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                THEN CAST(value ->> '$.time' AS BIGINT) END AS time
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT path, line_no, time, time - (((time % 3600000) + 3600000) % 3600000) AS hour_start_ms
FROM r
WHERE time IS NOT NULL
"""


def request_hour_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start of the local hour, in epoch ms, of each request."""
    return rq.timed(parsed(spark, data_dir)).select(
        "path", "line_no", "time", hour_start_ms("time").alias("hour_start_ms")
    )


# The same result in SQL (DuckDB dialect, table request_log_lines, session time zone UTC);
# tests compare the job with it.
REQUEST_CLOCK_LABEL_SQL = """
WITH r AS (
    SELECT path, line_no,
           CASE WHEN json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                THEN CAST(value ->> '$.time' AS BIGINT) END AS time
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT path, line_no, time, strftime(make_timestamp(time * 1000), '%H:%M') AS clock
FROM r
WHERE time IS NOT NULL
"""


def request_clock_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """HH:mm clock label, without date, of each request."""
    return rq.timed(parsed(spark, data_dir)).select("path", "line_no", "time", clock_label("time").alias("clock"))


# The same result in SQL (DuckDB dialect, table request_log_lines, session time zone UTC);
# tests compare the job with it.
REQUEST_HOURLY_COUNTS_SQL = """
WITH r AS (
    SELECT value ->> '$.method' AS method,
           CASE WHEN json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                THEN CAST(value ->> '$.time' AS BIGINT) END AS time
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT time - (((time % 3600000) + 3600000) % 3600000) AS hour_start_ms, method, count(*) AS requests
FROM r
WHERE time IS NOT NULL
GROUP BY ALL
"""


def request_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per local hour and HTTP method as written."""
    return rq.hourly_method_counts(parsed(spark, data_dir))


# The same result in SQL (DuckDB dialect, table request_log_lines); tests compare the job with it.
REQUEST_PATH_COUNTS_SQL = """
SELECT value ->> '$.method' AS method,
       value ->> '$.path' AS request_path,
       count(*) AS requests,
       count(DISTINCT value ->> '$.remoteAddress') AS clients
FROM request_log_lines
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
GROUP BY ALL
"""


def request_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per method and request path."""
    return (
        rq.parsed_only(parsed(spark, data_dir))
        .groupBy("method", "request_path")
        .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("remoteAddress").alias("clients"))
    )


# The same result in SQL (DuckDB dialect, table request_log_lines); tests compare the job with it.
REQUEST_SESSION_COUNTS_SQL = """
WITH r AS (
    SELECT value ->> '$.cookie.session[0].value' AS session,
           value ->> '$.remoteAddress' AS address,
           CASE WHEN json_type(value, '$.time') IN ('UBIGINT', 'BIGINT')
                THEN CAST(value ->> '$.time' AS BIGINT) END AS time
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT session, count(*) AS requests, count(DISTINCT address) AS addresses,
       min(time) AS first_time, max(time) AS last_time
FROM r
WHERE session IS NOT NULL
GROUP BY session
"""


def request_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, distinct addresses and time range per session cookie."""
    r = parsed(spark, data_dir).withColumn("session", rq.session_cookie(F.col("cookie")))
    return (
        r.where(F.col("session").isNotNull())
        .groupBy("session")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.countDistinct("remoteAddress").alias("addresses"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def approx_distinct_clients_per_hour(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per local hour."""
    r = rq.with_hour_start(rq.timed(parsed(spark, data_dir)))
    return r.groupBy("hour_start_ms").agg(
        F.approx_count_distinct("remoteAddress", rsd).cast("double").alias("distinct_clients")
    )


# Requests carrying a trace header, with the spans and services of that trace
# (DuckDB dialect, tables request_log_lines and trace_messages).
REQUEST_TRACE_JOIN_SQL = DECODED_SPANS_SQL + """
, headed AS (
    SELECT path, line_no, value -> '$.headers' AS h
    FROM request_log_lines
    WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.headers') = 'OBJECT'
), keyed AS (
    SELECT path, line_no, h,
           list_sort(list_filter(json_keys(h), lambda k: lower(k) = 'x-b3-traceid'))[1] AS header
    FROM headed
), requests AS (
    SELECT path, line_no, (h -> header) ->> 0 AS trace_id FROM keyed WHERE header IS NOT NULL
), per_trace AS (
    SELECT traceId, count(*) AS span_count, count(DISTINCT service) AS service_count
    FROM spans WHERE traceId IS NOT NULL GROUP BY traceId
)
SELECT r.path, r.line_no, r.trace_id,
       coalesce(p.span_count, 0) AS span_count, coalesce(p.service_count, 0) AS service_count
FROM requests r LEFT JOIN per_trace p ON r.trace_id = p.traceId
WHERE r.trace_id IS NOT NULL
"""


def request_trace_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request carrying a trace header, with the span and service counts of that trace.

    Spans are reduced to one row per trace before the join (a map-side combinable
    aggregate), so the join meets one row per trace however hot the trace is.
    """
    reqs = (
        parsed(spark, data_dir)
        .select("path", "line_no", rq.trace_header(F.col("headers")).alias("trace_id"))
        .where(F.col("trace_id").isNotNull())
    )
    s = span_table(spark, data_dir, ("traceId", "localEndpoint")).where(F.col("traceId").isNotNull())
    per_trace = s.groupBy("traceId").agg(
        F.count(F.lit(1)).alias("span_count"), F.countDistinct(service_col()).alias("service_count")
    )
    joined = reqs.join(per_trace, reqs["trace_id"] == per_trace["traceId"], "left")
    return joined.select(
        "path",
        "line_no",
        "trace_id",
        F.coalesce(F.col("span_count"), F.lit(0)).alias("span_count"),
        F.coalesce(F.col("service_count"), F.lit(0)).alias("service_count"),
    )


def json_dynamic_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies parsed without a schema into variants; bad JSON gives null.

    The variant is returned as normalised JSON text beside its top-level type.
    """
    from spanscope.functions.json import is_single_json_value
    from spanscope.operators.once import evaluate_once

    body = F.col("body")
    bodies = parsed(spark, data_dir).where(body.isNotNull())
    v = evaluate_once(bodies, ("path", "line_no"), v=F.when(is_single_json_value(body), F.try_parse_json(body)))
    return v.select("path", "line_no", F.to_json("v").alias("json"), F.schema_of_variant("v").alias("json_type"))


def request_log_clean(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The clean request table: times repaired, double logging removed, unreadable lines set aside.

    Writes ``out_dir/parsed=true`` (requests) and ``out_dir/parsed=false`` (unreadable lines by path and line_no).
    """
    out = out_dir or run_dir(spark, "requests")
    clean = rq.clean_requests(lines(spark, data_dir))
    clean.write.partitionBy("parsed").parquet(out)
    return spark.read.schema(clean.schema).parquet(out).where("parsed").drop("parsed")
