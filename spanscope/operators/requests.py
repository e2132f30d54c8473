"""Request-log operators: typed parsing of JSON access-log lines and request reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanscope.functions.json import json_kind, parse_objects
from spanscope.functions.time import hour_start_ms, wallclock_to_millis
from spanscope.operators.once import evaluate_once
from spanscope.schemas import REQUEST_LOG

TRACE_HEADER = "x-b3-traceid"


def parse_requests(lines: DataFrame) -> DataFrame:
    """One row per line: path, line_no and the typed request-log fields.

    A line that is not exactly one JSON object gives nulls in every parsed field.
    ``request_path`` is the request's own path field; ``first_k`` the first value of
    ``param['k']``.  The validity scan and the parse each run once per line.
    """
    checked = evaluate_once(lines, ("path", "line_no", "value"), parsed=json_kind(F.col("value")) == "object")
    typed = evaluate_once(
        checked, ("path", "line_no", "parsed"), r=F.when(F.col("parsed"), F.get(parse_objects(F.col("value"), REQUEST_LOG), 0))
    )
    return typed.select(
        "path",
        "line_no",
        F.col("r.remoteAddress").alias("remoteAddress"),
        F.col("r.method").alias("method"),
        F.col("r.path").alias("request_path"),
        F.col("r.param").alias("param"),
        F.col("r.headers").alias("headers"),
        F.col("r.cookie").alias("cookie"),
        F.col("r.body").alias("body"),
        F.col("r.time").alias("time"),
        F.get(F.col("r.param")["k"], 0).alias("first_k"),
        "parsed",
    )


def parsed_only(requests: DataFrame) -> DataFrame:
    """Requests whose line was a JSON object."""
    return requests.where(F.col("parsed"))


def timed(requests: DataFrame) -> DataFrame:
    return requests.where(F.col("time").isNotNull())


def with_hour_start(requests: DataFrame) -> DataFrame:
    return requests.withColumn("hour_start_ms", hour_start_ms("time"))


def hourly_method_counts(requests: DataFrame) -> DataFrame:
    """Requests per (local hour start, method as written) among lines with numeric time."""
    return (
        with_hour_start(timed(requests))
        .groupBy("hour_start_ms", "method")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def trace_header(headers: Column) -> Column:
    """First value of the header named x-b3-traceid in any case; smallest such key wins."""
    matching = F.map_filter(headers, lambda k, v: F.lower(k) == TRACE_HEADER)
    entries = F.array_sort(F.map_entries(matching))
    return F.get(F.get(entries, 0)["value"], 0)


def session_cookie(cookie: Column) -> Column:
    """The 'value' entry of the first element of cookie['session']."""
    return F.get(cookie["session"], 0)["value"]


def body_kinds(requests: DataFrame) -> DataFrame:
    """Top-level JSON type of each non-null body, and its integer field k when it is an object."""
    kinds = evaluate_once(
        requests.where(F.col("body").isNotNull()), ("path", "line_no", "body"), body_kind=json_kind(F.col("body"))
    )
    k = F.when(F.col("body_kind") == "object", F.from_json(F.col("body"), "struct<k:bigint>")["k"])
    return kinds.select("path", "line_no", "body_kind", k.alias("k"))


#: Request times from here on are milliseconds; smaller ones were written in seconds.
LEAST_MILLIS = 100_000_000_000


def clean_requests(lines: DataFrame) -> DataFrame:
    """One row per line with repaired times and upper-case methods; ``parsed`` is false for unreadable lines.

    A line equal to the one just before it in its file was logged twice and is left out, unless it is unreadable.
    time_form says how the time was written: ms, seconds, text (wall clock in the session zone) or missing.
    """
    before = lines.select("path", (F.col("line_no") + 1).alias("line_no"), "value").distinct()
    repeated = lines.join(before.withColumn("repeated", F.lit(True)), ["path", "line_no", "value"], "left")
    checked = evaluate_once(repeated, ("path", "line_no", "value", "repeated"), parsed=json_kind(F.col("value")) == "object")
    fields = StructType([REQUEST_LOG[name] for name in ("remoteAddress", "method", "path", "time")])
    typed = evaluate_once(
        checked.where(F.col("repeated").isNull() | ~F.coalesce("parsed", F.lit(False))),
        ("path", "line_no", "value", "parsed"),
        r=F.when(F.col("parsed"), F.get(parse_objects(F.col("value"), fields), 0)),
    )
    # Few times are texts, so only lines without a number are parsed again.
    written = F.when(F.col("parsed") & F.col("r.time").isNull(), F.from_json("value", "struct<time:variant>")["time"])
    typed = evaluate_once(typed, ("path", "line_no", "parsed", "r"), t=written)
    is_text = F.coalesce(F.schema_of_variant("t") == "STRING", F.lit(False))
    time, text = F.col("r.time"), F.when(is_text, F.try_variant_get("t", "$", "string"))
    return typed.select(
        "path",
        "line_no",
        "r.remoteAddress",
        F.upper("r.method").alias("method"),
        F.col("r.path").alias("request_path"),
        F.when(time >= LEAST_MILLIS, time).when(time.isNotNull(), F.try_multiply(time, F.lit(1000))).otherwise(wallclock_to_millis(text)).alias("time_ms"),
        F.when(time >= LEAST_MILLIS, "ms").when(time.isNotNull(), "seconds").when(is_text, "text").otherwise("missing").alias("time_form"),
        F.coalesce("parsed", F.lit(False)).alias("parsed"),
    )


def wallclock_times(lines: DataFrame) -> DataFrame:
    """Lines whose JSON field time is a string: that text and its epoch ms in the session zone."""
    text = F.col("value")
    checked = evaluate_once(lines, ("path", "line_no", "value"), is_object=json_kind(text) == "object")
    raw = evaluate_once(
        checked, ("path", "line_no"), t=F.when(F.col("is_object"), F.from_json(text, "struct<time:variant>")["time"])
    )
    wall = F.when(F.schema_of_variant("t") == "STRING", F.variant_get("t", "$", "string"))
    return (
        evaluate_once(raw, ("path", "line_no"), wall_clock=wall)
        .where(F.col("wall_clock").isNotNull())
        .select("path", "line_no", "wall_clock", wallclock_to_millis("wall_clock").alias("epoch_ms"))
    )
