"""Record-level jobs: raw scan, payload text, quarantine, shapes, duplicates and offsets."""

import collections
import os

import duckdb
import pytest

from spanscope.plans import topic as plans
from spanscope.sources.topic import KafkaTopic, check_record_schema
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def d(request, data_root):
    return os.path.join(data_root, request.param)


def test_scan_and_text(spark, d):
    rows = brute.read_rows(d, "trace_messages")
    got = plans.topic_scan_batch(spark, d)
    assert got.columns == ["partition", "offset", "key", "value", "broker_ts"]
    assert got.count() == len(rows)
    want = collections.Counter(
        (r["partition"], r["offset"], None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        for r in rows
    )
    text = collections.Counter(tuple(r) for r in plans.payload_to_text(spark, d).collect())
    assert text == want


def test_quarantine_and_profile(spark, d, tmp_path):
    rows = brute.read_rows(d, "trace_messages")
    want_q = collections.Counter()
    prof = collections.Counter()
    nspans = collections.Counter()
    for r in rows:
        sh = brute.shape(r["value"])
        n = len(brute.record_spans(r["value"]))
        prof[sh] += 1
        nspans[sh] += n
        if n == 0:
            if sh in ("null", "empty", "malformed"):
                reason = sh
            elif sh == "array" and any(not isinstance(e, (dict, type(None))) for e in brute.strict_json(r["value"].decode("utf-8", "replace"))):
                reason = "bad_element"
            else:
                reason = "no_spans"
            key = None if r["key"] is None else r["key"].decode("utf-8", "replace")
            want_q[(r["partition"], r["offset"], key, reason, None if r["value"] is None else len(r["value"]))] += 1
    got_q = collections.Counter(tuple(x) for x in plans.span_decode_quarantine(spark, d, str(tmp_path / "q")).collect())
    assert got_q == want_q
    got_p = {r.shape: (r.message_count, r.span_count) for r in plans.message_shape_profile(spark, d).collect()}
    assert got_p == {k: (prof[k], nspans[k]) for k in prof}


def test_duplicates_and_offsets_match_sql(spark, d):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW trace_messages AS SELECT * FROM read_parquet('{d}/trace_messages.parquet')")
    want = {tuple(r) for r in con.execute(plans.DUPLICATE_PAYLOADS_SQL).fetchall()}
    got = {tuple(r) for r in plans.duplicate_message_report(spark, d).collect()}
    assert got == want and len(got) > 0
    want_o = {r[0]: tuple(r[1:6]) for r in con.execute(plans.OFFSET_RANGES_SQL).fetchall()}
    got_o = {r.partition: (r.first_offset, r.last_offset, r.records, r.missing, r.repeated_rows)
             for r in plans.topic_offset_ranges(spark, d).collect()}
    assert got_o == want_o


def test_kafka_options():
    t = KafkaTopic("broker:9092", "spans", security_protocol="SASL_PLAINTEXT", sasl_mechanism="PLAIN")
    batch = t.options("earliest")
    assert batch["startingOffsets"] == "earliest" and batch["endingOffsets"] == "latest"
    assert batch["kafka.security.protocol"] == "SASL_PLAINTEXT" and batch["subscribe"] == "spans"
    live = t.options("latest", streaming=True)
    assert live["startingOffsets"] == "latest" and "endingOffsets" not in live
    assert not any("auto.commit" in k for k in live)
    assert batch["failOnDataLoss"] == "false"
    sized = KafkaTopic("b:9092", "spans", min_partitions=64, max_offsets_per_trigger=1000)
    assert sized.options("earliest", streaming=True)["minPartitions"] == "64"
    assert sized.options("earliest", streaming=True)["maxOffsetsPerTrigger"] == "1000"
    assert "maxOffsetsPerTrigger" not in sized.options("earliest")


def test_record_schema_check(spark):
    from pyspark.sql.types import StructType

    no_offset = StructType.fromDDL("key binary, value binary, partition int, timestamp timestamp")
    with pytest.raises(ValueError, match="'offset'"):
        check_record_schema(no_offset)
    text_partition = StructType.fromDDL("key binary, value binary, partition string, offset bigint, timestamp timestamp")
    with pytest.raises(ValueError, match="'partition'"):
        check_record_schema(text_partition)
