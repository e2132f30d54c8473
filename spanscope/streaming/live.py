"""The tracing service as one run: a batch takes what the topic holds, a stream follows, and every record is accounted for.

At the handover each partition gets the offset at which following begins. The offsets are written down before any record is read,
so the two phases meet without a gap or an overlap however often the run is stopped. Each phase decodes a record once; one write
lands its spans and, if it has none, its entry in the quarantine.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from spanscope.functions.json import is_single_json_value, raw_text
from spanscope.operators import reports
from spanscope.operators.decode import parsed_spans, quarantine_reason, record_shape
from spanscope.operators.once import evaluate_once
from spanscope.schemas import SPAN, SPAN_FIELDS
from spanscope.session import run_dir
from spanscope.sources.parts import Parts
from spanscope.sources.topic import KafkaTopic, read_kafka, read_topic_table, stream_kafka, stream_topic_table
from spanscope.streaming.sinks import run_to_end, trigger_options

HANDOVER = "2025-06-09T00:00:00Z"
OFFSETS = "partition int, start_offset long, follow_from long"
#: A row for each span, and one for each record without spans. ``first`` marks one row of each record.
LANDED = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("followed", BooleanType()),
        StructField("first", BooleanType()),
        StructField("position", IntegerType()),
        *SPAN.fields,
        StructField("key", StringType()),
        StructField("reason", StringType()),
        StructField("value_bytes", LongType()),
        StructField("outcome", StringType()),
    ]
)
SPANS, QUARANTINE = "spans", "quarantine"


def handover_offsets(records: DataFrame, handover: str) -> DataFrame:
    """For each partition, the first offset at or after ``handover``, null if there is none, and the offset that following begins with."""
    later = F.min(F.when(F.col("timestamp") >= F.lit(handover).cast("timestamp"), F.col("offset")))
    offsets = records.groupBy("partition").agg(later.alias("start_offset"), (F.max("offset") + 1).alias("end"))
    return offsets.select("partition", "start_offset", F.coalesce("start_offset", "end").alias("follow_from"))


def landing_rows(records: DataFrame, followed: bool) -> DataFrame:
    """The rows that ``records`` give in the landing table; each record is decoded once."""
    kept = ("partition", "offset", "key", "value")
    checked = evaluate_once(records, kept, valid=is_single_json_value(raw_text("value")))
    parsed = evaluate_once(checked, kept, shape=record_shape("value", F.col("valid")), parsed=parsed_spans("value", None, F.col("valid")))
    found = F.filter(F.transform("parsed", lambda span, i: F.struct(i.alias("position"), span.alias("span"))), lambda x: x["span"].isNotNull())
    reason = quarantine_reason(F.col("shape"), F.col("parsed"))
    rows = parsed.select("partition", "offset", "key", "value", reason.alias("reason"), F.posexplode_outer(found).alias("nth", "found"))
    bad = F.col("reason").isNotNull()
    return rows.select(
        "partition",
        "offset",
        F.lit(followed).alias("followed"),
        (F.coalesce("nth", F.lit(0)) == 0).alias("first"),
        F.col("found.position").alias("position"),
        *[F.col("found.span")[name].alias(name) for name in SPAN_FIELDS],
        F.when(bad, F.make_valid_utf8(F.col("key").cast("string"))).alias("key"),
        "reason",
        F.when(bad, F.octet_length("value").cast("long")).alias("value_bytes"),
        F.when(bad, QUARANTINE).otherwise(SPANS).alias("outcome"),
    )


@dataclass(frozen=True)
class LiveRun:
    """One run over ``source``, a broker's topic or a folder with files of records, that keeps all its state below ``folder``.

    ``table`` names the table inside a folder source. Any step can be repeated, and does then only what is missing.
    """

    spark: SparkSession
    source: KafkaTopic | str
    folder: str
    handover: str = HANDOVER
    table: str = "trace_messages.parquet"

    def records(self) -> DataFrame:
        if isinstance(self.source, KafkaTopic):
            return read_kafka(self.spark, self.source)
        return read_topic_table(self.spark, f"{self.source}/{self.table}")

    def offsets(self) -> DataFrame:
        """Where each partition is handed over, fixed by the first call. One row for each partition."""
        ledger = Parts(self.spark, f"{self.folder}/handover", OFFSETS)
        if not ledger.holds(0):
            ledger.write(handover_offsets(self.records(), self.handover).coalesce(1), 0)
        return ledger.read()

    def _landed(self) -> Parts:
        return Parts(self.spark, f"{self.folder}/landed", LANDED)

    def _assigned(self, records: DataFrame) -> DataFrame:
        """``records`` with ``follows``: whether they belong to the stream. Partitions that are new since the handover do as a whole."""
        joined = records.join(F.broadcast(self.offsets().select("partition", "follow_from")), "partition", "left")
        return joined.withColumn("follows", F.coalesce(F.col("offset") >= F.col("follow_from"), F.lit(True)))

    def backfill(self) -> None:
        """Land all records below the handover."""
        if not self._landed().holds(0):
            self._landed().write(landing_rows(self._assigned(self.records()).where("not follows"), False), 0, partition_by=("outcome",))

    def _stream(self, max_files: int | None) -> DataFrame:
        if isinstance(self.source, KafkaTopic):
            start = {str(r["partition"]): r["follow_from"] for r in self.offsets().collect()}
            return stream_kafka(self.spark, self.source, json.dumps({self.source.topic: start}) if start else "earliest")
        return stream_topic_table(self.spark, self.source, self.table, max_files)

    def follow(self, processing_time: str | None = None, max_files: int | None = None) -> StreamingQuery:
        """Land the records from the handover on, those that are there or, with ``processing_time``, all until stopped."""

        def land(batch: DataFrame, number: int) -> None:
            self._landed().write(landing_rows(batch.where("follows"), True), number + 1, partition_by=("outcome",))

        stream = self._assigned(self._stream(max_files)).writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
        return stream.foreachBatch(land).trigger(**trigger_options(processing_time)).start()

    def spans(self) -> DataFrame:
        """All landed spans with partition, offset and position."""
        return self._landed().read().where(F.col("outcome") == SPANS).select("partition", "offset", "position", *SPAN_FIELDS)

    def quarantined(self) -> DataFrame:
        """All records without spans, with the reason."""
        return self._landed().read().where(F.col("outcome") == QUARANTINE).select("partition", "offset", "key", "reason", "value_bytes")

    def recent_operation_counts(self, as_of=None) -> DataFrame:
        """The hourly report of recent operations over the landed spans."""
        return reports.operation_hour_counts(reports.flagship_filter(self.spans(), as_of))

    def account(self) -> DataFrame:
        """What became of each partition's records: start_offset, backfilled, followed, spans and quarantined."""
        row, first = self._landed().read().groupBy("partition"), F.col("first")
        counts = row.agg(
            F.count_if(first & ~F.col("followed")).alias("backfilled"),
            F.count_if(first & F.col("followed")).alias("followed"),
            F.count_if(F.col("outcome") == SPANS).alias("spans"),
            F.count_if(F.col("outcome") == QUARANTINE).alias("quarantined"),
        )
        names = ("backfilled", "followed", "spans", "quarantined")
        joined = self.offsets().join(counts, "partition", "full")
        return joined.select("partition", "start_offset", *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in names))


def topic_live_run(spark: SparkSession, data_dir: str, handover: str = HANDOVER, folder: str | None = None) -> DataFrame:
    """Backfill the topic up to ``handover``, follow it to its present end, and account for every record."""
    run = LiveRun(spark, data_dir, folder or run_dir(spark, "live"), handover)
    run.backfill()
    run_to_end(run.follow())
    return run.account()
