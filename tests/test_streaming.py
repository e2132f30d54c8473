"""Streaming jobs: a stream over the table ends equal to the batch job, restarts lose nothing."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spanscope.plans import requests as request_plans
from spanscope.plans import spans as span_plans
from spanscope.plans import topic as topic_plans
from spanscope.streaming import jobs
from tests import brute
from tests.records import records

AS_OF = 1749945600000


def bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def staged(data_root, tmp_path_factory):
    """The odd table cut into three files by offset, to be fed to a stream one by one."""
    table = pq.read_table(os.path.join(data_root, "odd", "trace_messages.parquet"))
    n = table.num_rows
    folder = tmp_path_factory.mktemp("parts")
    paths = []
    for i, (lo, hi) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
        p = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(lo, hi - lo), p)
        paths.append(p)
    return table, paths


def test_named_spans_stream_equals_batch(spark, d, tmp_path):
    got = jobs.stream_named_spans(spark, d, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    want = span_plans.span_decode(spark, d).where(
        F.col("name").isNotNull() & ~F.col("name").isin("get", "post")
    ).drop("partition", "offset", "position")
    assert got.columns == want.columns
    assert bag(got.select("traceId", "id", "name", "duration")) == bag(want.select("traceId", "id", "name", "duration"))
    # A second run on the same checkpoint emits nothing new.
    again = jobs.stream_named_spans(spark, d, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert again.count() == got.count()


def test_hourly_counts_stream_equals_batch(spark, d, tmp_path):
    got = {r.time: r["count"] for r in jobs.stream_hourly_counts(spark, d, str(tmp_path / "o"), str(tmp_path / "c")).collect()}
    want = {r.time: r["count"] for r in span_plans.hours_by_count(spark, d).collect()}
    assert got == want and None in got


def test_restarts_on_one_checkpoint(spark, staged, tmp_path):
    table, paths = staged
    source = tmp_path / "source"
    source.mkdir()
    out, ckpt, ingest = str(tmp_path / "out"), str(tmp_path / "ckpt"), str(tmp_path / "ingest")
    for p in paths:
        os.link(p, source / p.name)  # a new file arrives while the streams are stopped
        jobs.run_hourly_counts(spark, str(source), out, ckpt, file_glob="*.parquet")
        jobs.run_span_ingest(spark, str(source), ingest, file_glob="*.parquet")
    want = collections.Counter()
    spans = []
    for r in table.to_pylist():
        for pos, e in brute.record_spans(r["value"]):
            s = brute.flat_span(e)
            want[brute.hour_label(s["timestamp"])] += 1
            spans.append((r["partition"], r["offset"], pos, s["id"]))
    got = {r.time: r["count"] for r in jobs.hourly_counts_result(spark, out).collect()}
    assert got == dict(want)
    landed = bag(jobs.stream_span_table(spark, ingest).select("partition", "offset", "position", "id"))
    assert landed == collections.Counter(spans)
    quarantined = spark.read.parquet(f"{ingest}/quarantine").count()
    assert quarantined == sum(1 for r in table.to_pylist() if not brute.record_spans(r["value"]))


def test_bad_messages_stream_equals_batch(spark, d, tmp_path):
    got = bag(jobs.stream_bad_messages(spark, d, str(tmp_path / "o"), str(tmp_path / "c")))
    want = bag(topic_plans.span_decode_quarantine(spark, d, str(tmp_path / "q")))
    assert got == want and len(got) > 0


def test_busiest_hours(spark, d, tmp_path):
    got = jobs.stream_busiest_hours(spark, d, "edge-gateway", AS_OF, str(tmp_path / "o"), str(tmp_path / "c")).collect()
    cut = (AS_OF - 82_800_000) * 1000
    want = collections.Counter()
    for s in brute.decoded(d):
        if (s["name"] is not None and s["name"] not in ("post", "get", "null") and s["timestamp"] is not None
                and s["timestamp"] >= cut and (s["tags"] or {}).get("http.method") == "POST"
                and s["service"] == "edge-gateway"):
            want[brute.hour_label(s["timestamp"])] += 1
    assert [(r.time, r["count"]) for r in got] == sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))


def test_batch_counts_per_slice(spark, d, tmp_path):
    got = {r.batch_start: (r.message_count, r.span_count)
           for r in jobs.stream_batch_counts(spark, d, str(tmp_path / "o"), str(tmp_path / "c")).collect()}
    want = {}
    for r in brute.read_rows(d, "trace_messages"):
        ts = r["timestamp"]
        slice_start = ts.replace(microsecond=0, second=ts.second - ts.second % 5, tzinfo=None)
        m, s = want.get(slice_start, (0, 0))
        want[slice_start] = (m + 1, s + len(brute.record_spans(r["value"])))
    assert got == want


def test_tail_from_start_offsets(spark, tmp_path):
    # Records made up for the test, in two partitions.
    recs = records(spark, ['{"id":"a"}', "[]", '[{"id":"b"},{"id":"c"}]', "bad"], keys=["k1", None, "k3", "k4"]).union(
        records(spark, ['{"id":"z"}'], partition=1)
    )
    folder = tmp_path / "topic"
    recs.write.parquet(str(folder))
    tail = jobs.tail_stream(spark.readStream.schema(recs.schema).parquet(str(folder)), {0: 1})
    q = tail.writeStream.format("memory").queryName("tail_test").trigger(availableNow=True).start()
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("tail_test").collect())
    assert got == [(0, 1, None, 0), (0, 2, "k3", 2), (0, 3, "k4", 0)]


def test_request_stream_equals_batch(spark, d, tmp_path):
    got = bag(jobs.stream_request_hourly_counts(spark, d, str(tmp_path / "o"), str(tmp_path / "c")))
    want = bag(request_plans.request_hourly_counts(spark, d))
    assert got == want


def test_batch_written_once(spark, tmp_path):
    from spanscope.streaming.sinks import write_batch_once

    folder = str(tmp_path / "epoch=3")
    rows = spark.range(5)
    write_batch_once(rows, folder)
    write_batch_once(rows, folder)  # a re-run of the same batch after a restart
    assert spark.read.parquet(folder).count() == 5


def test_state_partitions_leave_session_unchanged(spark, d, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    jobs.stream_hourly_counts(spark, d, str(tmp_path / "o"), str(tmp_path / "c"))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
