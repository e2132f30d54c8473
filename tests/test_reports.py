"""Span reports compared with brute-force versions over the real tables."""

import collections

import pytest
from pyspark.sql import functions as F

from spanscope.operators.reports import last_24_hours
from spanscope.plans import spans as plans
from spanscope.plans import traces as trace_plans
from tests import brute

AS_OF = 1749945600000  # 2025-06-15 00:00 UTC, inside the tables' span window


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    import os

    d = os.path.join(data_root, request.param)
    return d, brute.decoded(d)


def counter(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_span_decode_matches(spark, case):
    d, exp = case
    got = plans.span_decode(spark, d).select(
        "partition", "offset", "position", "traceId", "id", "kind", "name", "timestamp", "duration",
        F.col("localEndpoint.serviceName"),
    )
    want = [(s["partition"], s["offset"], s["position"], s["traceId"], s["id"], s["kind"], s["name"],
             s["timestamp"], s["duration"], s["service"]) for s in exp]
    assert counter(got.collect()) == counter(want)


def test_recent_operation_counts(spark, case):
    d, exp = case
    cut = (AS_OF - 82_800_000) * 1000
    want = collections.Counter(
        (s["name"], brute.hour_label(s["timestamp"]))
        for s in exp
        if s["timestamp"] is not None and s["timestamp"] >= cut and s["kind"] is not None
        and s["kind"] != "CLIENT" and s["name"] is not None and s["name"] != "get"
    )
    got = {(r.name, r.time): r["count"] for r in plans.recent_operation_counts(spark, d, as_of=AS_OF).collect()}
    assert got == dict(want)
    assert len(got) > 0
    preview = plans.recent_operation_preview(spark, d, as_of=AS_OF).collect()
    keys = sorted(want, key=lambda k: (k[0].encode("utf-8"), k[1]))[:20]
    assert [(r.name, r.time) for r in preview] == keys


def test_hours_by_count_order(spark, case):
    d, exp = case
    rows = plans.hours_by_count(spark, d).collect()
    want = collections.Counter(brute.hour_label(s["timestamp"]) for s in exp)
    assert {r.time: r["count"] for r in rows} == dict(want)
    keys = [(-r["count"], r.time is None, r.time or "") for r in rows]
    assert keys == sorted(keys)


def test_operation_duration_stats(spark, case):
    d, exp = case
    groups = collections.defaultdict(list)
    for s in exp:
        groups[(s["service"], s["name"])].append(s["duration"])
    got = {(r.service, r.name): r for r in plans.operation_duration_stats(spark, d).collect()}
    assert set(got) == set(groups)
    for k, ds in groups.items():
        timed = [x for x in ds if x is not None]
        r = got[k]
        assert (r.span_count, r.timed_count) == (len(ds), len(timed))
        assert r.min_duration == (min(timed) if timed else None)
        assert r.max_duration == (max(timed) if timed else None)
        if timed:
            assert r.avg_duration == pytest.approx(sum(timed) / len(timed))


def test_quantiles_within_rank_tolerance(spark, case):
    d, exp = case
    import math

    groups = collections.defaultdict(list)
    for s in exp:
        if s["duration"] is not None:
            groups[s["name"]].append(s["duration"])
    for r in plans.approx_duration_quantiles(spark, d).collect():
        vals = sorted(groups[r.name])
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= 0.01 * n for k in ranks)


def test_last_24_hours(spark, case):
    d, exp = case
    rows = plans.last_24_hours_counts(spark, d, as_of=AS_OF).collect()
    assert len(rows) == 24
    last = AS_OF - AS_OF % 3_600_000
    assert [r.hour_start_ms for r in rows if True] == sorted(r.hour_start_ms for r in rows)
    assert {r.hour_start_ms for r in rows} == {last - i * 3_600_000 for i in range(24)}
    want = collections.Counter()
    for s in exp:
        if s["timestamp"] is not None:
            ms = s["timestamp"] // 1000 if s["timestamp"] >= 0 else -((-s["timestamp"]) // 1000)
            want[ms - ms % 3_600_000] += 1
    assert {r.hour_start_ms: r["count"] for r in rows} == {h: want.get(h, 0) for h in (r.hour_start_ms for r in rows)}


def test_trace_summary(spark, case):
    d, exp = case
    by = collections.defaultdict(list)
    for s in exp:
        if s["traceId"] is not None:
            by[s["traceId"]].append(s)
    got = {r.traceId: r for r in trace_plans.trace_summary(spark, d).collect()}
    assert set(got) == set(by)
    for t, ss in by.items():
        r = got[t]
        ts = [s["timestamp"] for s in ss if s["timestamp"] is not None]
        ends = [s["timestamp"] + s["duration"] for s in ss if s["timestamp"] is not None and s["duration"] is not None]
        roots = sorted(
            (s for s in ss if s["parentId"] is None),
            key=lambda s: (s["timestamp"] is None, s["timestamp"] or 0, s["id"] or ""),
        )
        assert r.span_count == len(ss)
        assert r.service_count == len({s["service"] for s in ss if s["service"] is not None})
        assert r.start_us == (min(ts) if ts else None)
        assert r.end_us == (max(ends) if ends else None)
        assert r.root_name == (roots[0]["name"] if roots else None)


def test_error_traces(spark, case):
    d, exp = case
    by = collections.defaultdict(list)
    for s in exp:
        if s["traceId"] is not None and s["tags"] is not None and "error" in s["tags"]:
            by[s["traceId"]].append(s)
    got = {r.traceId: r for r in trace_plans.error_trace_report(spark, d).collect()}
    assert set(got) == set(by)
    for t, ss in by.items():
        assert got[t].error_spans == len(ss)
        assert got[t].services == sorted({s["service"] for s in ss if s["service"] is not None})


def test_dedup(spark, case, tmp_path):
    d, exp = case
    best = {}
    copies = collections.Counter()
    for s in exp:
        if s["traceId"] is None or s["id"] is None:
            continue
        k = (s["traceId"], s["id"], s["kind"])
        copies[k] += 1
        o = (s["partition"], s["offset"], s["position"])
        if k not in best or o < best[k][0]:
            best[k] = (o, s)
    got = trace_plans.span_dedup(spark, d, out_dir=str(tmp_path / "dedup")).collect()
    assert len(got) == len(best)
    for r in got:
        k = (r.traceId, r.id, r.kind)
        assert r.copies == copies[k]
        assert (r.name, r.timestamp, r.duration) == (best[k][1]["name"], best[k][1]["timestamp"], best[k][1]["duration"])


def brute_depth(exp):
    links = {}
    for s in exp:
        if s["traceId"] is None or s["id"] is None:
            continue
        k = (s["traceId"], s["id"])
        p = s["parentId"]
        cur = links.get(k, "<none>")
        if cur == "<none>":
            links[k] = p
        elif p is not None and (cur is None or p < cur):
            links[k] = p
    out = {}
    for (t, i) in links:
        seen, node, depth = set(), i, 0
        while True:
            p = links[(t, node)]
            if p is None or p == node:
                out[(t, i)] = (depth, node)
                break
            if (t, p) not in links or p in seen:
                out[(t, i)] = (None, None)
                break
            seen.add(node)
            node, depth = p, depth + 1
    return out


def test_trace_depth(spark, case):
    d, exp = case
    want = brute_depth(exp)
    got = {(r.traceId, r.id): (r.depth, r.root_id) for r in trace_plans.trace_depth(spark, d).collect()}
    assert got == want


def test_time_quality(spark, case):
    d, exp = case
    want = collections.Counter()
    for s in exp:
        ts = s["timestamp"]
        broker_us = int(s["broker_ts"].timestamp() * 1_000_000)
        if ts is None:
            q = "missing"
        elif ts <= 0:
            q = "zero"
        elif ts < 10**14:
            q = "millis"
        elif ts > broker_us + 86_400_000_000:
            q = "future"
        else:
            q = "ok"
        want[(s["service"], q)] += 1
    got = {(r.service, r.quality): r.spans for r in plans.span_time_quality(spark, d).collect()}
    assert got == dict(want)


def test_tag_key_counts(spark, case):
    d, exp = case
    want = {}
    for s in exp:
        for k, v in (s["tags"] or {}).items():
            n, m = want.get((s["service"], k), (0, None))
            if v is not None:
                m = len(v) if m is None else max(m, len(v))
            want[(s["service"], k)] = (n + 1, m)
    got = {(r.service, r.tag_key): (r.spans, r.max_value_chars) for r in plans.span_tag_key_counts(spark, d).collect()}
    assert got == want


def test_watched_lookup(spark, case):
    d, exp = case
    watched = {r["service_name"] for r in brute.read_rows(d, "watched_services")}
    want = collections.Counter((s["traceId"], s["id"], s["service"]) for s in exp if s["service"] in watched)
    got = counter(plans.broadcast_service_lookup(spark, d).select("traceId", "id", "service").collect())
    assert got == want
    plan = plans.broadcast_service_lookup(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_reports_over_landed_spans(spark, case, tmp_path):
    from spanscope.operators import reports

    d, _ = case
    path = str(tmp_path / "spans")
    plans.span_decode(spark, d).write.parquet(path)
    landed = reports.operation_hour_counts(reports.flagship_filter(spark.read.parquet(path), AS_OF))
    direct = plans.recent_operation_counts(spark, d, as_of=AS_OF)
    assert counter(landed.collect()) == counter(direct.collect())
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp)" in plan and "GreaterThanOrEqual(timestamp," in plan


def test_24_hours_across_a_clock_change(utc):
    utc.conf.set("spark.sql.session.timeZone", "America/New_York")
    as_of = 1730654100000  # 2024-11-03 12:15 in New York, hours after clocks went back
    spans = utc.createDataFrame([(1730611800000000,), (1730615400000000,)], "timestamp bigint")  # both at 01:30
    rows = last_24_hours(utc, spans, as_of).collect()
    assert len({r.hour_start_ms for r in rows}) == 24
    assert {r.hour_start_ms: r["count"] for r in rows if r["count"]} == {1730610000000: 2}
