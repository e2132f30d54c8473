"""Live runs and trace sessions, stopped and resumed, compared with one pass over the same records."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from spanscope.plans import spans, topic
from spanscope.schemas import MESSAGE
from spanscope.streaming import live, sessions
from spanscope.streaming.sinks import run_to_end


def split(spark, data_dir, folder, count=5, seed=1):
    """The record table as ``count`` files with rows in random order."""
    records = spark.read.parquet(f"{data_dir}/trace_messages.parquet").orderBy(F.rand(seed))
    records.repartition(count).write.parquet(f"{folder}/trace_messages.parquet")
    return folder


@pytest.fixture(params=["sf0.001", "odd"])
def records_dir(request, data_root):
    return f"{data_root}/{request.param}"


def plain_account(spark, data_dir, handover):
    rows = spark.read.parquet(f"{data_dir}/trace_messages.parquet").select("partition", "offset", "timestamp").collect()
    start, held = {}, defaultdict(list)
    for r in rows:
        held[r.partition].append(r.offset)
        if r.timestamp >= handover:
            start[r.partition] = min(start.get(r.partition, r.offset), r.offset)
    landed = Counter(r.partition for r in spans.span_decode(spark, data_dir).select("partition").collect())
    bad = Counter(r.partition for r in topic.span_decode_quarantine(spark, data_dir).select("partition").collect())
    found = {}
    for p, offsets in held.items():
        before = sum(p not in start or o < start[p] for o in offsets)
        found[p] = (start.get(p), before, len(offsets) - before, landed[p], bad[p])
    return found


def test_every_record_is_accounted_for_across_stops(spark, records_dir, tmp_path):
    source = split(spark, records_dir, str(tmp_path / "in"))
    want = plain_account(spark, records_dir, datetime(2025, 6, 9))
    run = live.LiveRun(spark, source, str(tmp_path / "run"))
    run.backfill()
    for _ in range(2):
        query = run.follow(max_files=1)
        query.stop()
    # A new object on the same folder stands for a restarted driver.
    run = live.LiveRun(spark, source, str(tmp_path / "run"))
    run.backfill()
    for _ in range(2):
        run_to_end(run.follow(max_files=2))
    assert {r.partition: tuple(r)[1:] for r in run.account().collect()} == want
    assert {r.partition: tuple(r)[1:] for r in live.topic_live_run(spark, records_dir).collect()} == want

    fields = ("partition", "offset", "position", "traceId", "id", "name", "duration")
    assert Counter(run.spans().select(*fields).collect()) == Counter(spans.span_decode(spark, records_dir).select(*fields).collect())
    bad = ("partition", "offset", "key", "reason", "value_bytes")
    assert Counter(run.quarantined().select(*bad).collect()) == Counter(topic.span_decode_quarantine(spark, records_dir).select(*bad).collect())
    as_of = topic.latest_record_ms(spark, records_dir)
    assert Counter(run.recent_operation_counts(as_of).collect()) == Counter(spans.recent_operation_counts(spark, records_dir, as_of=as_of).collect())


@pytest.mark.parametrize("handover", ["1999-01-01T00:00:00Z", "2999-01-01T00:00:00Z"])
def test_all_or_nothing_is_followed(spark, data_root, handover):
    for r in live.topic_live_run(spark, f"{data_root}/sf0.001", handover).collect():
        assert (r.backfilled == 0, r.followed == 0, r.start_offset is None) == ((True, False, False) if handover < "2" else (False, True, True))


def plain_sessions(spark, data_dir, quiet):
    arrived = defaultdict(list)
    records = spark.read.parquet(f"{data_dir}/trace_messages.parquet")
    decoded = live.landing_rows(records.withColumn("offset", F.monotonically_increasing_id()), False).where("traceId is not null")
    times = {r.row: r.timestamp for r in records.select(F.monotonically_increasing_id().alias("row"), "timestamp").collect()}
    for r in decoded.select("offset", "traceId", "localEndpoint.serviceName").collect():
        arrived[r.traceId].append((times[r.offset], r.serviceName))
    found = Counter()
    for trace, rows in arrived.items():
        rows.sort(key=lambda row: row[0])
        current = []
        for row in [*rows, None]:
            if current and (row is None or row[0] - current[-1][0] >= quiet):
                found[trace, current[0][0], current[-1][0], len(current), len({s for _, s in current} - {None})] += 1
                current = []
            current.append(row)
    return found


def test_sessions_do_not_depend_on_order_or_stops(spark, records_dir, tmp_path):
    want = plain_sessions(spark, records_dir, timedelta(minutes=10))
    assert Counter(tuple(r) for r in sessions.stream_trace_sessions(spark, records_dir).collect()) == want
    source, folder = split(spark, records_dir, str(tmp_path / "in"), count=12, seed=4), str(tmp_path / "run")
    for _ in range(2):
        stream = live.stream_topic_table(spark, source, "trace_messages.parquet", 1)
        run_to_end(sessions.run_trace_sessions(spark, stream, folder))
        assert Counter(tuple(r) for r in sessions.trace_sessions(spark, folder).collect()) == want


def test_a_late_span_joins_the_sessions_on_both_sides(spark):
    start, schema = datetime(2025, 6, 3), "traceId string, first_ts timestamp, last_ts timestamp, spans long, services array<string>"

    def arrived(*minutes):
        return [("t", start + timedelta(minutes=m), start + timedelta(minutes=m), 1, ["s"]) for m in minutes]

    def merged(rows):
        return sorted((r.first_ts, r.last_ts, r.spans) for r in sessions.merge_sessions(spark.createDataFrame(rows, schema)).collect())

    assert len(merged(arrived(0, 10, 19))) == 2
    assert merged(arrived(0, 10, 19, 5)) == [(start, start + timedelta(minutes=19), 4)]
    rng = random.Random(3)
    times = arrived(*(rng.randrange(400) for _ in range(60)))
    parts = [merged(times[i::4]) for i in range(4)]
    assert merged([("t", *row, ["s"]) for part in parts for row in part]) == merged(times)


def test_empty_topic(spark, tmp_path):
    spark.createDataFrame([], MESSAGE).write.parquet(str(tmp_path / "trace_messages.parquet"))
    assert live.topic_live_run(spark, str(tmp_path)).count() == 0
    assert sessions.stream_trace_sessions(spark, str(tmp_path)).count() == 0
