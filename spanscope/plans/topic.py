"""Record-level jobs over the topic table: raw scans, payload shapes, quarantine and offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.functions.json import payload_text as _payload_text
from spanscope.operators.census import field_census
from spanscope.operators.decode import quarantine, shape_profile
from spanscope.operators.quality import duplicate_payloads, offset_ranges
from spanscope.plans.inputs import messages
from spanscope.session import run_dir
from spanscope.sources.topic import KafkaTopic, read_kafka, topic_records


# The record table in SQL (DuckDB dialect, table trace_messages); broker_ts as UTC wall-clock time.
TOPIC_RECORDS_SQL = """
SELECT "partition", "offset", decode("key") AS "key", value, make_timestamp(epoch_us("timestamp")) AS broker_ts
FROM trace_messages
"""


def topic_scan_batch(spark: SparkSession, data_dir: str, kafka: KafkaTopic | None = None) -> DataFrame:
    """Every record of the topic, read once from the earliest offset of each partition.

    With ``kafka`` the records come from the broker (brokers, topic and security
    settings are parameters); otherwise from the trace_messages table.
    """
    src = read_kafka(spark, kafka) if kafka is not None else messages(spark, data_dir)
    return topic_records(src)


def payload_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's payload as UTF-8 text; invalid bytes become U+FFFD."""
    return messages(spark, data_dir).select("partition", "offset", _payload_text("value").alias("text"))


def span_decode_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that yield no span, with the reason, written to their own folder and read back."""
    out = out_dir or run_dir(spark, "quarantine")
    quarantine(messages(spark, data_dir)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Payload shape of every record and the spans it yields (DuckDB dialect, table trace_messages).
RECORD_SHAPES_SQL = r"""
WITH texts AS (
    SELECT "partition", "offset", "key", value, TRY(decode(value)) AS t FROM trace_messages
), shaped AS (
    SELECT *,
           CASE WHEN value IS NULL THEN 'null'
                WHEN octet_length(value) = 0 OR (t IS NOT NULL AND regexp_matches(t, '^\s*$')) THEN 'empty'
                WHEN t IS NULL OR NOT json_valid(t) THEN 'malformed'
                WHEN json_type(t) = 'OBJECT' THEN 'object'
                WHEN json_type(t) = 'ARRAY' THEN 'array'
                ELSE 'scalar' END AS shape
    FROM texts
), counted AS (
    SELECT *,
           CASE WHEN shape = 'object' THEN 1
                WHEN shape = 'array' AND NOT list_contains(
                    list_transform(CAST(t AS JSON[]), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')), true)
                THEN len(list_filter(CAST(t AS JSON[]), lambda x: json_type(x) = 'OBJECT'))
                ELSE 0 END AS spans,
           CASE WHEN shape = 'array' THEN list_contains(
               list_transform(CAST(t AS JSON[]), lambda x: json_type(x) NOT IN ('OBJECT', 'NULL')), true)
                ELSE false END AS bad_element
    FROM shaped
)
"""

# Records and spans per payload shape.
MESSAGE_SHAPE_PROFILE_SQL = RECORD_SHAPES_SQL + """
SELECT shape, count(*) AS message_count, CAST(sum(spans) AS BIGINT) AS span_count FROM counted GROUP BY shape
"""

# Records that yield no span, with the reason.
QUARANTINE_SQL = RECORD_SHAPES_SQL + """
SELECT "partition", "offset", decode("key") AS "key",
       CASE WHEN shape IN ('null', 'empty', 'malformed') THEN shape
            WHEN bad_element THEN 'bad_element'
            ELSE 'no_spans' END AS reason,
       CAST(octet_length(value) AS BIGINT) AS value_bytes
FROM counted
WHERE spans = 0
"""


def message_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and spans per payload shape."""
    return shape_profile(messages(spark, data_dir))


# The same result in SQL (DuckDB dialect, table trace_messages); tests compare the job with it.
DUPLICATE_PAYLOADS_SQL = """
WITH positions AS (
    SELECT DISTINCT "partition", "offset", value
    FROM trace_messages
    WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT min({'p': "partition", 'o': "offset"}).p AS first_partition,
       min({'p': "partition", 'o': "offset"}).o AS first_offset,
       count(*) AS copies,
       octet_length(value) AS value_bytes
FROM positions
GROUP BY value
HAVING count(*) >= 2
"""


def duplicate_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads stored at several topic positions, byte for byte."""
    return duplicate_payloads(messages(spark, data_dir))


# The same result in SQL (DuckDB dialect, table trace_messages); tests compare the job with it.
OFFSET_RANGES_SQL = """
SELECT "partition",
       min("offset") AS first_offset,
       max("offset") AS last_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS repeated_rows,
       min("timestamp") AS first_ts,
       max("timestamp") AS last_ts
FROM trace_messages
GROUP BY "partition"
"""


def topic_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: offsets read, records held, offsets missing and repeated rows."""
    return offset_ranges(messages(spark, data_dir))


def latest_record_ms(spark: SparkSession, data_dir: str) -> int | None:
    """Epoch ms of the newest record's broker time: a report's as_of when replaying old data.

    One aggregate row comes back to the driver.
    """
    row = messages(spark, data_dir).agg(F.max(F.unix_millis("timestamp")).alias("ms")).first()
    return None if row is None else row["ms"]


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON field that the topic's payloads carry, with its types, and whether spans are decoded with it."""
    return field_census(messages(spark, data_dir))
