"""Capacity, release, retention and failure reports compared with row-at-a-time versions."""

import collections
import os
import re
import statistics

import pytest
from pyspark.sql import functions as F

from spanscope.operators import capacity, failures, releases, retention
from spanscope.plans import traces
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute.decoded(d)


def single(rows):
    """The first copy of every span."""
    found = {}
    for s in sorted(rows, key=lambda s: (s["partition"], s["offset"], s["position"])):
        if s["traceId"] is not None and s["id"] is not None:
            found.setdefault((s["traceId"], s["id"], s["kind"]), s)
    return list(found.values())


def concurrency(intervals):
    """peak, its first moment and the usual peak of (start, end) pairs."""
    changes = collections.Counter()
    for start, end in intervals:
        changes[start] += 1
        changes[end] -= 1
    level, peak, lasting, last = 0, (0, None), collections.Counter(), None
    for at in sorted(changes):
        if level:
            lasting[level] += at - last
        level, last = level + changes[at], at
        if level > peak[0]:
            peak = level, at
    busy, usual = sum(lasting.values()), 0
    while sum(us for n, us in lasting.items() if n > usual) * 100 > busy:
        usual += 1
    return *peak, usual


def test_peak_concurrency(spark, case):
    d, rows = case
    served = collections.defaultdict(list)
    for s in single(rows):
        if s["kind"] == "SERVER" and s["timestamp"] is not None and (s["duration"] or 0) > 0:
            served[s["service"]].append((s["timestamp"], s["timestamp"] + s["duration"]))
    want = {service: (len(spans), *concurrency(spans)) for service, spans in served.items()}
    assert {r.service: tuple(r)[1:] for r in traces.service_peak_concurrency(spark, d).collect()} == want


def test_spans_that_meet_do_not_overlap(spark):
    rows = [("SERVER", 0, 10), ("SERVER", 10, 100), ("SERVER", 109, 1), ("SERVER", 2**63 - 1, 2**63 - 1), ("CLIENT", 0, 9), ("SERVER", 5, 0), ("SERVER", 5, None), ("SERVER", None, 5)]
    made = spark.createDataFrame(rows, "kind string, timestamp long, duration long").withColumn("localEndpoint", F.struct(F.lit("a").alias("serviceName")))
    assert [tuple(r) for r in capacity.peak_concurrency(made).collect()] == [("a", 4, 2, 109, 1)]
    assert capacity.peak_concurrency(made.limit(0)).count() == 0


def test_release_compare(spark, case):
    d, rows = case
    operations = collections.defaultdict(lambda: ([], []))
    for s in single(rows):
        if s["timestamp"] is not None:
            operations[s["service"], s["name"]][s["timestamp"] >= traces.RELEASE_US].append((s["duration"], "error" in (s["tags"] or {})))
    got = {(r.service, r["name"]): tuple(r)[2:] for r in traces.operation_release_compare(spark, d).collect()}
    assert got.keys() == operations.keys()
    for key, sides in operations.items():
        known = [[duration for duration, _ in side if duration is not None] for side in sides]
        medians = [statistics.median(side) if side else None for side in known]
        wins = sum((b > a) + (b == a) / 2 for a in known[0] for b in known[1])
        slower = wins / len(known[0]) / len(known[1]) if all(known) else None
        assert got[key][:4] == (len(sides[0]), len(sides[1]), *(sum(failed for _, failed in side) for side in sides))
        assert got[key][4:] == pytest.approx((*medians, slower))


def test_release_with_one_side_only(spark):
    made = spark.createDataFrame([("n", 1, 5), ("n", 1, 8), (None, 9, None)], "name string, timestamp long, duration long")
    made = made.withColumns({"tags": F.lit(None).cast("map<string,string>"), "localEndpoint": F.struct(F.lit(None).cast("string").alias("serviceName"))})
    found = {r["name"]: tuple(r)[2:] for r in releases.compare_release(made, 9).collect()}
    assert found == {"n": (2, 0, 0, 0, 6.5, None, None), None: (0, 1, 0, 0, None, None, None)}


def test_retention(spark, case, tmp_path):
    d, rows = case
    out = str(tmp_path / "kept")
    got = {r.traceId: (r.reason, r.kept, r.weight) for r in traces.trace_retention_sample(spark, d, 0.25, out).collect()}
    failed = {s["traceId"] for s in rows if "error" in (s["tags"] or {})}
    summary = traces.trace_summary(spark, d).collect()
    length = {r.traceId: r.end_us - r.start_us for r in summary if r.end_us is not None}
    alike = collections.defaultdict(list)
    for r in summary:
        if r.traceId in length:
            alike[r.root_name].append(length[r.traceId])
    assert got.keys() == {r.traceId for r in summary}
    for r in summary:
        shorter = sum(us < length[r.traceId] for us in alike[r.root_name]) if r.traceId in length else 0
        slow = r.traceId in length and shorter * 100 >= 99 * len(alike[r.root_name])
        reason, kept, weight = got[r.traceId]
        assert reason == ("error" if r.traceId in failed else "slow" if slow else "rest")
        assert weight == (0 if not kept else 4 if reason == "rest" else 1) and (kept or reason == "rest")
    rest = [kept for reason, kept, _ in got.values() if reason == "rest"]
    assert abs(sum(rest) - len(rest) / 4) <= 1 + 5 * (len(rest) * 3 / 16) ** 0.5
    written = {tuple(r) for r in spark.read.parquet(out).select("traceId", "id", "kind").collect()}
    assert written == {(s["traceId"], s["id"], s["kind"]) for s in single(rows) if got[s["traceId"]][1]}


def test_a_share_is_above_zero(spark):
    with pytest.raises(ValueError, match="share"):
        retention.choose_traces(None, 0)


def test_failure_patterns(spark, case):
    d, rows = case
    hosts = {}
    for r in brute.read_rows(d, "trace_messages"):
        for position, e in brute.record_spans(r["value"]):
            own = e.get("localEndpoint")
            hosts[r["partition"], r["offset"], position] = brute.field_text(own.get("ipv4")) if isinstance(own, dict) else None
    counts, spans = collections.defaultdict(lambda: [0, 0]), single(rows)
    n_failed = sum("error" in (s["tags"] or {}) for s in spans)
    for s in spans:
        tags = s["tags"] or {}
        held = {"service": s["service"], "host": hosts[s["partition"], s["offset"], s["position"]], "remote": s["remote_service"], "name": s["name"], "kind": s["kind"]}
        held |= {f"tag:{k}": v for k, v in tags.items() if k != "error"}
        held = sorted((k, v) for k, v in held.items() if v is not None)
        for i, one in enumerate(held):
            for other in [(None, None), *held[i + 1 :]]:
                counts[*one, *other][0] += "error" in tags
                counts[*one, *other][1] += 1
    want = {k: (f, n, f / n * len(spans) / n_failed) for k, (f, n) in counts.items() if f and f * 20 >= n_failed}
    got = {tuple(r)[:4]: tuple(r)[4:] for r in traces.failure_pattern_report(spark, d, 0.05).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_failure_patterns_do_not_regroup_spans(spark):
    """Pairs are counted where their span lies, so that only counts are shuffled, also for spans with null values and without properties."""
    endpoint = "struct<serviceName:string,ipv4:string>"
    rows = [
        ("t", "1", None, None, {"error": "", "a": "x", "b": None}, ("s", None), None),
        ("t", "2", "CLIENT", "", {"error": "true", "a": "x"}, ("s", "h"), ("r", None)),
        ("t", "3", "CLIENT", "", {"a": "x", "b": "y"}, ("s", "h"), None),
        ("t", "4", None, None, None, None, None),
    ]
    spans = spark.createDataFrame(rows, f"traceId string, id string, kind string, name string, tags map<string,string>, localEndpoint {endpoint}, remoteEndpoint {endpoint}")
    report = failures.failure_patterns(spans, 1)
    assert {tuple(r) for r in report.collect()} == {
        ("service", "s", None, None, 2, 3, 2 / 3 / 0.5), ("tag:a", "x", None, None, 2, 3, 2 / 3 / 0.5), ("service", "s", "tag:a", "x", 2, 3, 2 / 3 / 0.5),
    }
    planned = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert planned.count("Exchange hashpartitioning") == 1
