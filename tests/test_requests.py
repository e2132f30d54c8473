"""Request-log jobs compared with brute-force versions over the real tables."""

import collections
import datetime as dt
import os
import re

import pytest

from spanscope.plans import requests as plans
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute.read_rows(d, "request_log_lines")


def parse(value):
    try:
        j = brute.strict_json(value)
    except ValueError:
        return None
    return j if isinstance(j, dict) else None


def list_map(v):
    if not isinstance(v, dict):
        return None
    out = {}
    for k, xs in v.items():
        if xs is None:
            out[k] = None
        elif isinstance(xs, list):
            out[k] = [brute.text_value(x) for x in xs]
        else:
            return None
    return out


def hour_start(ms):
    return ms - ms % 3_600_000


def test_hourly_counts(spark, case):
    d, rows = case
    want = collections.Counter()
    for r in rows:
        j = parse(r["value"])
        if j is None:
            continue
        t = brute.long_value(j.get("time"))
        if t is not None:
            want[(hour_start(t), brute.field_text(j.get("method")))] += 1
    got = {(r.hour_start_ms, r.method): r.requests for r in plans.request_hourly_counts(spark, d).collect()}
    assert got == dict(want)


def test_path_counts(spark, case):
    d, rows = case
    req = collections.Counter()
    clients = collections.defaultdict(set)
    for r in rows:
        j = parse(r["value"])
        if j is None:
            continue
        k = (brute.field_text(j.get("method")), brute.field_text(j.get("path")))
        req[k] += 1
        a = brute.field_text(j.get("remoteAddress"))
        if a is not None:
            clients[k].add(a)
    got = {(r.method, r.request_path): (r.requests, r.clients) for r in plans.request_path_counts(spark, d).collect()}
    assert got == {k: (n, len(clients[k])) for k, n in req.items()}


def test_session_counts(spark, case):
    d, rows = case
    agg = {}
    for r in rows:
        j = parse(r["value"])
        if j is None:
            continue
        c = j.get("cookie")
        s = None
        if isinstance(c, dict) and isinstance(c.get("session"), list) and c["session"]:
            first = c["session"][0]
            if isinstance(first, dict):
                s = brute.text_value(first.get("value"))
        if s is None:
            continue
        n, addrs, times = agg.get(s, (0, set(), []))
        a = brute.field_text(j.get("remoteAddress"))
        if a is not None:
            addrs.add(a)
        t = brute.long_value(j.get("time"))
        if t is not None:
            times.append(t)
        agg[s] = (n + 1, addrs, times)
    got = {r.session: (r.requests, r.addresses, r.first_time, r.last_time)
           for r in plans.request_session_counts(spark, d).collect()}
    want = {s: (n, len(a), min(t) if t else None, max(t) if t else None) for s, (n, a, t) in agg.items()}
    assert got == want


def test_trace_join(spark, case):
    d, rows = case
    spans = collections.Counter()
    services = collections.defaultdict(set)
    for s in brute.decoded(d):
        if s["traceId"] is not None:
            spans[s["traceId"]] += 1
            if s["service"] is not None:
                services[s["traceId"]].add(s["service"])
    want = {}
    for r in rows:
        j = parse(r["value"])
        h = list_map(j.get("headers")) if j else None
        if not h:
            continue
        keys = sorted(k for k in h if k.lower() == "x-b3-traceid")
        if not keys or not h[keys[0]]:
            continue
        t = h[keys[0]][0]
        if t is None:
            continue
        want[(r["path"], r["line_no"])] = (t, spans.get(t, 0), len(services.get(t, ())))
    got = {(r.path, r.line_no): (r.trace_id, r.span_count, r.service_count)
           for r in plans.request_trace_join(spark, d).collect()}
    assert got == want


def kind(body):
    try:
        v = brute.strict_json(body)
    except ValueError:
        return None, None
    if isinstance(v, dict):
        k = v.get("k")
        return "object", k if isinstance(k, int) and not isinstance(k, bool) else None
    if isinstance(v, list):
        return "array", None
    if isinstance(v, str):
        return "string", None
    if isinstance(v, bool):
        return "boolean", None
    if v is None:
        return "null", None
    return "number", None


def test_body_kinds(spark, case):
    d, rows = case
    want = {}
    for r in rows:
        j = parse(r["value"])
        if j is None or (body := brute.field_text(j.get("body"))) is None:
            continue
        want[(r["path"], r["line_no"])] = kind(body)
    got = {(r.path, r.line_no): (r.body_kind, r.k) for r in plans.request_body_json_kinds(spark, d).collect()}
    assert got == want


def test_wallclock(spark, case):
    d, rows = case
    want = {}
    for r in rows:
        j = parse(r["value"])
        if j is None or not isinstance(j.get("time"), str):
            continue
        w = j["time"]
        ms = None
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", w):
            try:
                t = dt.datetime.strptime(w, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
                ms = int(t.timestamp()) * 1000
            except ValueError:
                ms = None
        want[(r["path"], r["line_no"])] = (w, ms)
    got = {(r.path, r.line_no): (r.wall_clock, r.epoch_ms) for r in plans.request_wallclock_millis(spark, d).collect()}
    assert got == want


def test_parse_fields(spark, case):
    d, rows = case
    got = {(r.path, r.line_no): r for r in plans.request_log_parse(spark, d).collect()}
    assert len(got) == len({(r["path"], r["line_no"]) for r in rows})
    for r in rows:
        g = got[(r["path"], r["line_no"])]
        j = parse(r["value"])
        if j is None:
            assert g.remoteAddress is None and g.time is None and g.param is None
            continue
        assert g.method == brute.field_text(j.get("method"))
        assert g.request_path == brute.field_text(j.get("path"))
        assert g.time == brute.long_value(j.get("time"))
        p = list_map(j.get("param"))
        assert g.param == p
        assert g.first_k == ((p.get("k") or [None])[0] if p and p.get("k") else None)


def test_trace_header_case(spark):
    from pyspark.sql import functions as F

    from spanscope.operators.requests import trace_header

    # Header maps made up for the test.
    df = spark.createDataFrame(
        [({"x-b3-traceid": ["b"], "X-B3-TraceId": ["a"]},), ({"X-B3-TRACEID": []},), ({"accept": ["x"]},), (None,)],
        "h map<string,array<string>>",
    )
    assert [r.t for r in df.select(trace_header(F.col("h")).alias("t")).collect()] == ["a", None, None, None]


def test_approx_clients(spark, case):
    d, rows = case
    sets = collections.defaultdict(set)
    for r in rows:
        j = parse(r["value"])
        if j is None:
            continue
        t = brute.long_value(j.get("time"))
        a = brute.field_text(j.get("remoteAddress"))
        if t is not None:
            sets[hour_start(t)]
            if a is not None:
                sets[hour_start(t)].add(a)
    got = {r.hour_start_ms: r.distinct_clients for r in plans.approx_distinct_clients_per_hour(spark, d).collect()}
    assert set(got) == set(sets)
    for h, s in sets.items():
        assert abs(got[h] - len(s)) <= 0.05 * len(s)


def test_local_time_and_clock(spark, case):
    d, rows = case
    times = {}
    for r in rows:
        j = parse(r["value"])
        t = brute.long_value(j.get("time")) if j else None
        if t is not None:
            times[(r["path"], r["line_no"])] = t
    lt = {(r.path, r.line_no): r for r in plans.request_local_time(spark, d).collect()}
    ck = {(r.path, r.line_no): r.clock for r in plans.request_clock_label(spark, d).collect()}
    fl = {(r.path, r.line_no): r.hour_start_ms for r in plans.request_hour_floor(spark, d).collect()}
    assert set(lt) == set(times) == set(ck) == set(fl)
    for k, t in times.items():
        want = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=t)
        assert lt[k].local_time == want
        assert ck[k] == want.strftime("%H:%M")
        assert fl[k] == hour_start(t)
