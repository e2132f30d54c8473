"""Traces assembled while their spans arrive: sessions that end with a quiet period.

Each micro-batch is reduced to sessions of its own. These are stored, and stored sessions of a trace become one when less than the quiet period
lies between them. The outcome doesn't depend on how records were divided into batches or in which order they came: no record is too late, and one that
fills a gap joins the sessions on both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spanscope.operators.decode import decode_spans
from spanscope.operators.filters import service_col
from spanscope.session import run_dir
from spanscope.sources.parts import Parts
from spanscope.sources.topic import stream_topic_table
from spanscope.streaming.sinks import run_to_end, trigger_options

SESSIONS = "traceId string, first_ts timestamp, last_ts timestamp, spans long, services array<string>"
QUIET_SECONDS = 600


def _micros(column: str) -> Column:
    return F.unix_micros(column)


def arrived_sessions(records: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The spans of ``records`` as short sessions, not yet joined with each other.

    Arrivals within one slot as long as the quiet period are always in one session, so they are combined before any trace's
    rows meet, and even a trace with a large share of all spans brings no more than one row for each slot.
    """
    spans = decode_spans(records, ("traceId", "localEndpoint"), keep=("timestamp",), with_position=False).where(F.col("traceId").isNotNull())
    slot = F.floor(_micros("timestamp") / (quiet_seconds * 1_000_000))
    found = spans.groupBy("traceId", slot.alias("slot")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count(F.lit(1)).alias("spans"), F.collect_set(service_col()).alias("services")
    )
    return found.drop("slot")


def merge_sessions(sessions: DataFrame, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """``sessions`` with those of a trace joined between which less than the quiet period lies."""
    order = Window.partitionBy("traceId").orderBy("first_ts", "last_ts")
    before = F.max("last_ts").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (_micros("first_ts") - F.unix_micros(before) >= quiet_seconds * 1_000_000)
    numbered = sessions.withColumn("begins", begins.cast("int")).withColumn("session", F.sum("begins").over(order))
    joined = numbered.groupBy("traceId", "session").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("spans").alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("services"))).alias("services"),
    )
    return joined.drop("session")


def run_trace_sessions(
    spark: SparkSession, records: DataFrame, folder: str, quiet_seconds: int = QUIET_SECONDS, processing_time: str | None = None
):
    """Keep the sessions of a record stream in ``folder`` up to date; a further run on the same folder resumes."""
    stored = Parts(spark, f"{folder}/sessions", SESSIONS)

    def keep(batch: DataFrame, number: int) -> None:
        stored.write(merge_sessions(arrived_sessions(batch, quiet_seconds), quiet_seconds), number)
        stored.merge(lambda sessions: merge_sessions(sessions, quiet_seconds))

    stream = records.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(keep)
    return stream.trigger(**trigger_options(processing_time)).start()


def trace_sessions(spark: SparkSession, folder: str, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The sessions kept in ``folder``: traceId, first_ts, last_ts, spans and services (how many reported one)."""
    sessions = merge_sessions(Parts(spark, f"{folder}/sessions", SESSIONS).read(), quiet_seconds)
    return sessions.withColumn("services", F.size("services").cast("long"))


def closed_sessions(sessions: DataFrame, as_of: Column, quiet_seconds: int = QUIET_SECONDS) -> DataFrame:
    """The sessions of trace_sessions that had been quiet for long enough at ``as_of``, a timestamp."""
    return sessions.where(F.unix_micros(as_of) - _micros("last_ts") >= quiet_seconds * 1_000_000)


def stream_trace_sessions(spark: SparkSession, data_dir: str, quiet_seconds: int = QUIET_SECONDS, folder: str | None = None) -> DataFrame:
    """Sessions of all traces, from the topic read as a stream."""
    folder = folder or run_dir(spark, "trace_sessions")
    run_to_end(run_trace_sessions(spark, stream_topic_table(spark, data_dir, "trace_messages.parquet"), folder, quiet_seconds))
    return trace_sessions(spark, folder, quiet_seconds)
