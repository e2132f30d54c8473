import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spanscope.operators.decode import conform_spans, decode_spans, quarantine, shape_profile
from tests.records import records

# Payloads cover every shape the decoder must tell apart; they are made up for the test.
PAYLOADS = [
    '{"traceId":"t1","id":"a","name":"one","timestamp":5}',  # object
    '[{"id":"b","name":"x"},{"id":"c","name":"y"}]',  # list of two
    "[]",  # empty list
    "[null]",  # list of a null
    '[null,{"id":"d"}]',  # null element counts for the position
    '{"name":"cut',  # truncated
    '[{"id":"e"},1]',  # list with a number
    '{"id":"f"} junk',  # trailing text
    "  ",  # white space only
    "",  # zero bytes
    None,  # null value
    '"text"',  # scalar
    "ping",  # plain text
    '{"Name":"upper","id":"g"}',  # case-sensitive field names
    '{"id":"h","name":5,"timestamp":"12","localEndpoint":{"port":8080,"ipv4Bytes":"CgAAAQ=="},"tags":{"n":1}}',
    '{"id":"i","localEndpoint":{"serviceName":"s","ipv4Bytes":[10,0,0,1]}}',
]


def test_decode_positions_and_skips(spark):
    df = decode_spans(records(spark, PAYLOADS))
    rows = {(r.offset, r.position): r for r in df.collect()}
    assert sorted(rows) == [(0, 0), (1, 0), (1, 1), (4, 1), (13, 0), (14, 0), (15, 0)]
    assert rows[(0, 0)].timestamp == 5 and rows[(0, 0)].traceId == "t1"
    assert rows[(13, 0)].name is None and rows[(13, 0)].id == "g"
    h = rows[(14, 0)]
    assert h.name == "5" and h.timestamp is None
    assert h.localEndpoint.port == "8080" and h.localEndpoint.ipv4Bytes == bytes([10, 0, 0, 1])
    assert h.tags == {"n": "1"}
    i = rows[(15, 0)]
    assert i.localEndpoint.ipv4Bytes is None and i.localEndpoint.serviceName == "s"


def test_decode_columns(spark):
    df = decode_spans(records(spark, PAYLOADS[:1]))
    assert df.columns == [
        "partition", "offset", "position", "traceId", "parentId", "id", "kind", "name",
        "timestamp", "duration", "tags", "localEndpoint", "remoteEndpoint",
    ]


def test_field_subset_keeps_row_set(spark):
    full = decode_spans(records(spark, PAYLOADS)).select("offset", "position").collect()
    slim = decode_spans(records(spark, PAYLOADS), ("name",)).select("offset", "position").collect()
    assert sorted(full) == sorted(slim)


def test_failfast(spark):
    with pytest.raises(Exception):
        decode_spans(records(spark, ['{"id":"a"}', '{"id":']), mode="FAILFAST").collect()
    ok = decode_spans(records(spark, ['{"id":"a"}', "[]"]), mode="FAILFAST").count()
    assert ok == 1


def test_quarantine_reasons(spark):
    q = quarantine(records(spark, PAYLOADS, keys=["k"] * len(PAYLOADS)))
    got = {r.offset: (r.reason, r.value_bytes, r.key) for r in q.collect()}
    assert got == {
        2: ("no_spans", 2, "k"),
        3: ("no_spans", 6, "k"),
        5: ("malformed", 12, "k"),
        6: ("bad_element", 14, "k"),
        7: ("malformed", 15, "k"),
        8: ("empty", 2, "k"),
        9: ("empty", 0, "k"),
        10: ("null", None, "k"),
        11: ("no_spans", 6, "k"),
        12: ("malformed", 4, "k"),
    }


def test_shape_profile(spark):
    got = {r.shape: (r.message_count, r.span_count) for r in shape_profile(records(spark, PAYLOADS)).collect()}
    assert got == {
        "object": (4, 4),
        "array": (5, 3),
        "malformed": (3, 0),
        "empty": (2, 0),
        "null": (1, 0),
        "scalar": (1, 0),
    }


def test_conform_checks_schema_first(spark):
    spans = decode_spans(records(spark, PAYLOADS))
    out = conform_spans(spans)
    assert out.columns[6] == "duration" and len(out.columns) == 10
    with pytest.raises(ValueError, match="'kind'"):
        conform_spans(spans.drop("kind"))
    with pytest.raises(ValueError, match="'timestamp'"):
        conform_spans(spans.withColumn("timestamp", F.col("timestamp").cast("string")))
    no_duration = conform_spans(spans.drop("duration"))
    assert no_duration.schema["duration"].dataType.simpleString() == "bigint"


def test_conform_rejects_missing_column_without_reading(spark):
    # A plan that would fail if any row were read: the schema check must fail first.
    bad = spark.range(1).select(F.raise_error(F.lit("read")).alias("traceId"))
    with pytest.raises(ValueError):
        conform_spans(bad)


def test_decode_error_is_pyspark(spark):
    with pytest.raises(PySparkException):
        decode_spans(records(spark, ["[1]"]), mode="FAILFAST").collect()


def test_counts_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = {r.shape: (r.message_count, r.span_count) for r in shape_profile(records(spark, PAYLOADS)).collect()}
        assert got["malformed"] == (3, 0) and got["array"] == (5, 3)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
