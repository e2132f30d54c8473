"""More span jobs compared with brute-force versions over the real tables."""

import collections
import os

import pytest

from spanscope.operators.anomaly import flag_duration_anomalies
from spanscope.plans import spans as plans
from spanscope.plans import traces as trace_plans
from tests import brute

AS_OF = 1749945600000
CUT = (AS_OF - 82_800_000) * 1000


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute.decoded(d)


def avg(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * max(1.0, abs(b)))


def flagship(s):
    return (s["timestamp"] is not None and s["timestamp"] >= CUT and s["kind"] is not None and s["kind"] != "CLIENT"
            and s["name"] is not None and s["name"] != "get")


def test_hourly_and_flagship_variants(spark, case):
    d, exp = case
    allc = collections.Counter((s["name"], brute.hour_label(s["timestamp"])) for s in exp)
    assert {(r.name, r.time): r["count"] for r in plans.span_hourly_counts(spark, d).collect()} == dict(allc)
    durs, ids = collections.defaultdict(list), collections.Counter()
    for s in exp:
        if flagship(s):
            k = (s["name"], brute.hour_label(s["timestamp"]))
            durs[k].append(s["duration"])
            ids[k] += s["traceId"] is not None
    got = {(r.name, r.time): r.avg_duration for r in plans.span_mean_duration(spark, d, as_of=AS_OF).collect()}
    assert set(got) == set(durs) and all(close(got[k], avg(v)) for k, v in durs.items())
    got = {(r.name, r.time): r.trace_id_count for r in plans.span_trace_id_count(spark, d, as_of=AS_OF).collect()}
    assert got == {k: ids[k] for k in durs}


def test_service_reports(spark, case):
    d, exp = case
    want = collections.Counter()
    err = collections.Counter()
    for s in exp:
        k = (s["service"], brute.hour_label(s["timestamp"]))
        want[k] += 1
        err[k] += s["tags"] is not None and "error" in s["tags"]
    got = {(r.service, r.time): (r.span_count, r.error_count) for r in plans.service_hourly_counts(spark, d).collect()}
    assert got == {k: (n, err[k]) for k, n in want.items()}
    calls = collections.defaultdict(list)
    for s in exp:
        if s["kind"] == "CLIENT":
            calls[(s["service"], s["remote_service"])].append(s["duration"])
    got = {(r.caller, r.callee): (r.calls, r.avg_duration) for r in plans.remote_call_counts(spark, d).collect()}
    assert set(got) == set(calls)
    assert all(got[k][0] == len(v) and close(got[k][1], avg(v)) for k, v in calls.items())
    server = collections.defaultdict(list)
    for s in exp:
        if s["kind"] == "SERVER" and s["timestamp"] is not None and s["timestamp"] >= CUT:
            server[(s["service"], brute.hour_label(s["timestamp"]))].append(s["duration"])
    got = {(r.service, r.time): (r.spans, r.avg_duration) for r in plans.server_hourly_mean_duration(spark, d, as_of=AS_OF).collect()}
    assert set(got) == set(server)
    assert all(got[k][0] == len(v) and close(got[k][1], avg(v)) for k, v in server.items())


def test_row_filters(spark, case):
    d, exp = case
    def bag(rows):
        return collections.Counter(tuple(r) for r in rows)

    before = [(s["traceId"], s["id"], s["timestamp"]) for s in exp if (s["timestamp"] or 0) <= CUT]
    assert bag(plans.spans_before_cutoff(spark, d, as_of=AS_OF).select("traceId", "id", "timestamp").collect()) == bag(before)
    srv = [(s["traceId"], s["id"], s["service"], s["duration"]) for s in exp if s["kind"] == "SERVER"]
    assert bag(plans.server_spans(spark, d).select("traceId", "id", "service", "duration").collect()) == bag(srv)
    post = [(s["traceId"], s["id"]) for s in exp
            if (s["tags"] or {}).get("http.method") == "POST" and s["service"] == "edge-gateway"]
    assert bag(plans.service_post_spans(spark, d).select("traceId", "id").collect()) == bag(post)
    flags = [(s["traceId"], s["id"], None if s["timestamp"] is None else
              (s["timestamp"] // 1000 if s["timestamp"] >= 0 else -((-s["timestamp"]) // 1000)) >= AS_OF - 82_800_000)
             for s in exp]
    assert bag(plans.span_lookback_flag(spark, d, as_of=AS_OF).select("traceId", "id", "is_recent").collect()) == bag(flags)


def test_late_spans(spark, case):
    d, exp = case
    want = collections.Counter()
    for s in exp:
        if s["timestamp"] is None or s["duration"] is None:
            continue
        end = s["timestamp"] + s["duration"]
        broker = int(s["broker_ts"].timestamp()) * 1_000_000 + s["broker_ts"].microsecond
        if broker - end > 3_600_000_000:
            want[(s["partition"], s["offset"], s["traceId"], s["id"], end, broker - end)] += 1
    got = collections.Counter(
        tuple(r) for r in plans.late_span_report(spark, d).select(
            "partition", "offset", "traceId", "id", "span_end_us", "lateness_us").collect()
    )
    assert got == want


def test_watched_hourly(spark, case):
    d, exp = case
    watched = {r["service_name"] for r in brute.read_rows(d, "watched_services")}
    want = collections.Counter((s["service"], s["name"], brute.hour_label(s["timestamp"])) for s in exp if s["service"] in watched)
    got = {(r.service, r.name, r.time): r["count"] for r in plans.watched_service_hourly_counts(spark, d).collect()}
    assert got == dict(want)


def test_approx_traces(spark, case):
    d, exp = case
    sets = collections.defaultdict(set)
    for s in exp:
        t = brute.hour_label(s["timestamp"])
        if t is not None:
            sets[t]
            if s["traceId"] is not None:
                sets[t].add(s["traceId"])
    got = {r.time: r.distinct_traces for r in plans.approx_distinct_traces_per_hour(spark, d).collect()}
    assert set(got) == set(sets)
    assert all(abs(got[t] - len(v)) <= 0.05 * len(v) for t, v in sets.items())


def test_endpoint_tags(spark, case):
    d, exp = case
    got = collections.Counter(
        (r.traceId, r.id, None if r.localEndpoint is None else r.localEndpoint.serviceName,
         None if r.tags is None else tuple(sorted(r.tags.items())))
        for r in plans.span_endpoint_tags(spark, d).collect()
    )
    want = collections.Counter(
        (s["traceId"], s["id"], s["service"], None if s["tags"] is None else tuple(sorted(s["tags"].items())))
        for s in exp
    )
    assert got == want


def test_anomaly_flags_outlier(spark):
    rows = [("t", str(i), "svc", "get", 1, 1000 + i) for i in range(40)] + [("t", "x", "svc", "get", 1, 10_000_000)]
    df = spark.createDataFrame(rows, "traceId string, id string, svc string, name string, timestamp bigint, duration bigint")
    df = df.selectExpr("*", "named_struct('serviceName', svc) AS localEndpoint")
    flagged = {r.id for r in flag_duration_anomalies(df).where("is_anomaly").collect()}
    assert flagged == {"x"}


def test_span_with_hour_function(spark, case):
    d, exp = case
    got = collections.Counter((r.id, r.time) for r in plans.span_with_hour(spark, d).collect())
    assert got == collections.Counter((s["id"], brute.hour_label(s["timestamp"])) for s in exp)


def test_dedup_plan_is_partial(spark, case):
    d, _ = case
    plan = trace_plans.traces.dedup_spans(plans.decode_spans(plans.messages(spark, d)))._jdf.queryExecution().executedPlan().toString()
    assert "partial" in plan.lower()


def test_service_health(spark, case):
    d, exp = case
    rate = collections.Counter()
    errs = collections.Counter()
    hist = collections.Counter()
    for s in exp:
        if s["kind"] == "SERVER":
            k = (s["service"], brute.hour_label(s["timestamp"]))
            rate[k] += 1
            errs[k] += s["tags"] is not None and "error" in s["tags"]
        if s["duration"] is not None:
            b = -1 if s["duration"] <= 0 else s["duration"].bit_length() - 1
            hist[(s["service"], s["name"], b)] += 1
    got = {(r.service, r.time): (r.spans, r.error_spans, r.error_rate) for r in plans.service_error_rate_hourly(spark, d).collect()}
    assert got == {k: (n, errs[k], errs[k] / n) for k, n in rate.items()}
    got = {(r.service, r.name, r.bucket): r.spans for r in plans.operation_latency_histogram(spark, d).collect()}
    assert got == dict(hist)
