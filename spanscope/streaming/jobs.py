"""Streaming jobs over topic records and request-log lines.

Each job has a stream builder (``*_stream``: streaming DataFrame in, streaming
DataFrame out, the same operators as the batch jobs) and a runner taking
``(spark, data_dir)`` that streams the table's files from the earliest one, drains
them with an ``availableNow`` trigger into a sink with a checkpoint, and returns the
sink's final content as a batch DataFrame.  Against a broker, the same builders take
``sources.topic.stream_kafka(...)`` as input and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.operators import filters, reports
from spanscope.operators import requests as rq
from spanscope.operators.decode import decode_spans, parsed_spans, quarantine, span_count
from spanscope.schemas import REQUEST_LINE, SPAN_FIELDS
from spanscope.session import run_dir, table_path
from spanscope.sources.topic import read_topic_table, stream_files, stream_topic_table
from spanscope.streaming.sinks import (
    append_to_folder,
    epochs_to_folder,
    latest_rows,
    run_to_end,
    write_batch_once,
)

TOPIC_FILES = "trace_messages.parquet"
REQUEST_FILES = "request_log_lines.parquet"


# ---------------------------------------------------------------- builders


def named_spans_stream(messages: DataFrame) -> DataFrame:
    """Every decoded span whose name is present and neither get nor post; ten fields."""
    return filters.named(decode_spans(messages, keep=(), with_position=False)).select(*SPAN_FIELDS)


def ingest_stream(messages: DataFrame) -> DataFrame:
    """Every decoded span with its record's partition, offset and position."""
    return decode_spans(messages)


def hourly_counts_stream(messages: DataFrame) -> DataFrame:
    """Running span count per hour label; no watermark, so late rows always count."""
    s = decode_spans(messages, ("timestamp",), keep=(), with_position=False)
    return reports.count_by(reports.with_hour(s), "time")


def busiest_hours_stream(messages: DataFrame, service: str, as_of=None) -> DataFrame:
    """Hours by count of one service's recent POST spans with a real name, busiest first."""
    s = decode_spans(messages, ("name", "timestamp", "tags", "localEndpoint"), keep=(), with_position=False)
    s = (
        s.transform(filters.named, ("post", "get", "null"))
        .transform(filters.recent, as_of)
        .transform(filters.tag_equals, "http.method", "POST")
        .transform(filters.of_service, service)
    )
    return reports.busiest_hours(reports.count_by(reports.with_hour(s), "time"))


def slice_counts_stream(messages: DataFrame, slice_seconds: int = 5) -> DataFrame:
    """Messages and decoded spans per slice of the record (arrival) time, all records counted.

    Partitions and files do not arrive in order of time, so there is no watermark: a record
    counts however late it comes. State is one row for each slice that had records.
    """
    n = span_count(parsed_spans("value", ("id",)))
    return (
        messages.select("timestamp", n.alias("n"))
        .groupBy(F.window("timestamp", f"{slice_seconds} seconds"))
        .agg(F.count(F.lit(1)).alias("message_count"), F.sum("n").cast("bigint").alias("span_count"))
        .select(F.col("window.start").alias("batch_start"), "message_count", "span_count")
    )


def tail_stream(messages: DataFrame, start: dict | None) -> DataFrame:
    """Records at or after ``start[partition]``; partitions not in ``start`` give nothing.

    Output: partition, offset, key as text and the number of decoded spans.
    """
    start = start or {}
    first = F.lit(None).cast("bigint")
    for p, off in sorted(start.items()):
        first = F.when(F.col("partition") == int(p), F.lit(int(off))).otherwise(first)
    arrived = messages.where(F.col("offset") >= first)
    return arrived.select(
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        span_count(parsed_spans("value", ("id",))).alias("span_count"),
    )


def request_hourly_counts_stream(lines: DataFrame) -> DataFrame:
    """Running requests per (local hour start, method) as request-log lines arrive."""
    return rq.hourly_method_counts(rq.parse_requests(lines))


# ---------------------------------------------------------------- runners


def _topic(spark: SparkSession, folder: str, max_files: int | None = None) -> DataFrame:
    return stream_topic_table(spark, folder, TOPIC_FILES, max_files)


def _paths(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None):
    base = run_dir(spark, name)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def stream_named_spans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Feed of named spans appended to a folder; restarts emit only rows not yet emitted."""
    out, ckpt = _paths(spark, "named_spans", out_dir, checkpoint)
    run_to_end(append_to_folder(named_spans_stream(_topic(spark, data_dir)), out, ckpt))
    return spark.read.parquet(out).select(*SPAN_FIELDS)


def run_span_ingest(spark: SparkSession, source: str, out_dir: str, file_glob: str = TOPIC_FILES, max_files=None):
    """Drain ``source`` into ``out_dir/spans`` and ``out_dir/quarantine``, one checkpoint each."""
    stream = stream_topic_table(spark, source, file_glob, max_files)
    q1 = append_to_folder(ingest_stream(stream), f"{out_dir}/spans", f"{out_dir}/checkpoints/spans")
    q2 = append_to_folder(quarantine(stream), f"{out_dir}/quarantine", f"{out_dir}/checkpoints/quarantine")
    run_to_end(q1)
    run_to_end(q2)


def stream_span_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/spans").select("partition", "offset", "position", *SPAN_FIELDS)


def span_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land every decoded span in a span table (undecodable records go to quarantine)."""
    out = out_dir or run_dir(spark, "span_ingest")
    run_span_ingest(spark, data_dir, out)
    return stream_span_table(spark, out)


def run_bad_messages(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob=TOPIC_FILES, max_files=None):
    stream = stream_topic_table(spark, source, file_glob, max_files)
    run_to_end(append_to_folder(quarantine(stream), out, checkpoint))


def stream_bad_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Undecodable records, with their reason, appended to a quarantine folder."""
    out, ckpt = _paths(spark, "bad_messages", out_dir, checkpoint)
    run_bad_messages(spark, data_dir, out, ckpt)
    return spark.read.parquet(out)


def run_hourly_counts(spark: SparkSession, source: str, out: str, checkpoint: str, file_glob=TOPIC_FILES, max_files=None):
    """Drain ``source`` into the running hourly counts kept in ``checkpoint``'s state."""
    stream = stream_topic_table(spark, source, file_glob, max_files)
    run_to_end(epochs_to_folder(hourly_counts_stream(stream), out, checkpoint, ["time"]))


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_rows(spark, out, ["time"])


def stream_hourly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running span count per hour label over the topic read as a stream."""
    out, ckpt = _paths(spark, "hourly_counts", out_dir, checkpoint)
    run_hourly_counts(spark, data_dir, out, ckpt)
    return hourly_counts_result(spark, out)


def stream_hourly_counts_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None, runs: int = 2
) -> DataFrame:
    """Running hourly counts drained by several runs on one checkpoint; later runs resume."""
    out, ckpt = _paths(spark, "hourly_counts_restart", out_dir, checkpoint)
    for _ in range(runs):
        run_hourly_counts(spark, data_dir, out, ckpt)
    return hourly_counts_result(spark, out)


def stream_busiest_hours(
    spark: SparkSession,
    data_dir: str,
    service: str = "edge-gateway",
    as_of=None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Busiest recent hours of one service's POST spans, the complete sorted table per batch."""
    out, ckpt = _paths(spark, "busiest_hours", out_dir, checkpoint)
    q = epochs_to_folder(busiest_hours_stream(_topic(spark, data_dir), service, as_of), out, ckpt)
    run_to_end(q)
    return reports.busiest_hours(latest_rows(spark, out))


def _print_batch(batch: DataFrame, batch_id: int) -> None:
    batch.show(truncate=False)


def stream_batch_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checkpoint: str | None = None,
    show: bool = False,
) -> DataFrame:
    """Messages and spans per 5-second slice of arrival time, counts per slice only."""
    out, ckpt = _paths(spark, "batch_counts", out_dir, checkpoint)
    q = epochs_to_folder(
        slice_counts_stream(_topic(spark, data_dir)), out, ckpt, ["batch_start"], on_batch=_print_batch if show else None
    )
    run_to_end(q)
    return latest_rows(spark, out, ["batch_start"])


def stream_tail_spans(
    spark: SparkSession,
    data_dir: str,
    start: dict | None = None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Records arriving at or after the start offsets, with their keys and span counts."""
    out, ckpt = _paths(spark, "tail_spans", out_dir, checkpoint)
    run_to_end(append_to_folder(tail_stream(_topic(spark, data_dir), start), out, ckpt))
    return spark.read.schema("partition int, offset bigint, key string, span_count bigint").parquet(out)


def stream_request_hourly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Running request counts per local hour and method over the request-log lines."""
    out, ckpt = _paths(spark, "request_hourly_counts", out_dir, checkpoint)
    lines = stream_files(spark, data_dir, REQUEST_LINE, REQUEST_FILES)
    run_to_end(epochs_to_folder(request_hourly_counts_stream(lines), out, ckpt, ["hour_start_ms", "method"]))
    return latest_rows(spark, out, ["hour_start_ms", "method"])


# ---------------------------------------------------------------- record feeds and micro-batch jobs


def record_stream(messages: DataFrame) -> DataFrame:
    """The record columns of a topic stream: partition, offset, key as text, value, broker_ts."""
    from spanscope.sources.topic import topic_records

    return topic_records(messages)


def topic_scan_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The topic replayed from its earliest record and followed, landed as records."""
    out, ckpt = _paths(spark, "topic_records", out_dir, checkpoint)
    run_to_end(append_to_folder(record_stream(_topic(spark, data_dir)), out, ckpt))
    return spark.read.parquet(out)


def topic_tail_stream(
    spark: SparkSession,
    data_dir: str,
    start: dict | None = None,
    out_dir: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Only records at or after the start offsets; by default, the later half of every partition's offsets."""
    out, ckpt = _paths(spark, "topic_tail", out_dir, checkpoint)
    s = _topic(spark, data_dir)
    if start is None:
        ends = read_topic_table(spark, table_path(data_dir, "trace_messages")).groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("end"))
        start = {r["partition"]: (r["first"] + r["end"] + 1) // 2 for r in ends.collect()}
    first = F.lit(None).cast("bigint")
    for p, off in sorted((start or {}).items()):
        first = F.when(F.col("partition") == int(p), F.lit(int(off))).otherwise(first)
    run_to_end(append_to_folder(record_stream(s.where(F.col("offset") >= first)), out, ckpt))
    return spark.read.schema("partition int, offset bigint, key string, value binary, broker_ts timestamp").parquet(out)


def micro_batch_counts(batch: DataFrame) -> DataFrame:
    """Messages and decoded spans of one micro-batch (undecodable messages counted)."""
    n = span_count(parsed_spans("value", ("id",)))
    return batch.agg(F.count(F.lit(1)).alias("message_count"), F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("span_count"))


def run_micro_batches(
    spark: SparkSession,
    messages: DataFrame,
    out: str,
    checkpoint: str,
    processing_time: str | None = "5 seconds",
    show: bool = False,
):
    """Every trigger interval, count the new batch's messages and spans into ``out/epoch=<id>``.

    An idle interval runs no batch and writes no row.  With ``show`` each batch's
    decoded lists and counts are printed on the driver (for small feeds only).
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = micro_batch_counts(batch)
        write_batch_once(counts, f"{out}/epoch={batch_id}")
        if show:
            batch.select("partition", "offset", parsed_spans("value").alias("spans")).show(truncate=False)
            counts.show()

    w = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(per_batch)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=True)
    return w.start()


def micro_batch_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(
        F.col("epoch").cast("bigint").alias("batch_id"), "message_count", "span_count"
    )


def stream_micro_batch_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per micro-batch message and span counts, draining the table (never cumulative)."""
    out, ckpt = _paths(spark, "micro_batches", out_dir, checkpoint)
    run_to_end(run_micro_batches(spark, _topic(spark, data_dir), out, ckpt, processing_time=None))
    return micro_batch_result(spark, out)


def stream_timed_batches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The micro-batch job on a 5-second processing-time trigger, stopped once caught up."""
    out, ckpt = _paths(spark, "timed_batches", out_dir, checkpoint)
    q = run_micro_batches(spark, _topic(spark, data_dir), out, ckpt, processing_time="5 seconds")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return micro_batch_result(spark, out)
