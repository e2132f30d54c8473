"""Call-tree, query, clock and health reports compared with row-at-a-time versions."""

import collections
import os
import statistics

import pytest

from spanscope.operators import calltree
from spanscope.plans import requests, spans, text, traces
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute.decoded(d)


def tree(rows):
    """Nodes by (traceId, id) with link, failed, services, names, service, start and end."""
    copies = collections.defaultdict(list)
    for s in rows:
        if s["traceId"] is not None and s["id"] is not None:
            copies[s["traceId"], s["id"]].append(s)
    nodes = {}
    for key, own in copies.items():
        link = min((s["parentId"] for s in own if s["parentId"] is not None), default=None)
        timed = [(s["duration"], -s["timestamp"]) for s in own if None not in (s["duration"], s["timestamp"])]
        length, start = max(timed, default=(None, None))
        server = [s["service"] for s in own if s["kind"] == "SERVER" and s["service"] is not None]
        known = [s["service"] for s in own if s["service"] is not None]
        nodes[key] = {
            "link": None if link == key[1] else link,
            "failed": any("error" in (s["tags"] or {}) for s in own),
            "services": sorted(set(known)),
            "names": sorted({s["name"] for s in own if s["name"] is not None}),
            "service": min(server or known, default=None),
            "start": None if start is None else -start,
            "end": None if start is None else length - start,
        }
    return nodes


def way_up(nodes, key):
    """The nodes from ``key`` up, and whether they end at a root."""
    passed = [key]
    while (link := nodes[passed[-1]]["link"]) is not None:
        above = (key[0], link)
        if above not in nodes or above in passed:
            return passed, False
        passed.append(above)
    return passed, True


def children_of(nodes):
    below = collections.defaultdict(list)
    for trace, id_ in nodes:
        below[trace, nodes[trace, id_]["link"]].append((trace, id_))
    return below


def origins(nodes):
    below = children_of(nodes)
    failed = {k for k, n in nodes.items() if n["failed"]}
    return sorted(
        (*k, nodes[k]["services"], sum(a in failed for a in way_up(nodes, k)[0][1:])) for k in failed if not failed & set(below[k])
    )


def critical(nodes):
    below = children_of(nodes)
    reach = {k: n["end"] for k, n in nodes.items()}
    for k, n in nodes.items():
        for above in way_up(nodes, k)[0] if n["end"] is not None else ():
            reach[above] = n["end"] if reach[above] is None else max(reach[above], n["end"])
    rows = []
    for trace in {t for t, _ in nodes}:
        path, some = [], below[trace, None]
        while some:
            path.append(min(some, key=lambda k: (reach[k] is None, -(reach[k] or 0), k[1])))
            some = below[path[-1]]
        for step, k in enumerate(path):
            n, own = nodes[k], None
            if n["end"] is not None:
                after = nodes[path[step + 1]] if step + 1 < len(path) else {"start": None}
                own = max(0, n["end"] - n["start"])
                if after["start"] is not None and after["end"] > after["start"]:
                    own -= max(0, min(n["end"], after["end"]) - max(n["start"], after["start"])) if own else 0
            rows.append((trace, step, k[1], n["services"], n["names"], n["start"], n["end"], own))
    return sorted(rows, key=repr)


def profile(nodes):
    below, found = children_of(nodes), collections.defaultdict(lambda: [set(), 0, 0])
    for k, n in nodes.items():
        passed, rooted = way_up(nodes, k)
        if not rooted:
            continue
        services = [s for a in reversed(passed) if (s := nodes[a]["service"]) is not None]
        path = " > ".join(s for i, s in enumerate(services) if i == 0 or services[i - 1] != s)
        own = 0
        if n["end"] is not None and n["end"] > n["start"]:
            own, last = n["end"] - n["start"], n["start"]
            timed = [(c["start"], c["end"]) for c in map(nodes.get, below[k]) if c["end"] is not None and c["end"] > c["start"]]
            for a, b in sorted(timed):
                a, b = max(a, last), min(b, n["end"])
                if b > a:
                    own, last = own - (b - a), b
        found[path][0].add(k[0])
        found[path][1] += 1
        found[path][2] += own
    return sorted((path, len(t), n, own) for path, (t, n, own) in found.items())


def plain(df):
    return [tuple(r) for r in df.collect()]


def test_trees_of_tables(spark, case):
    d, rows = case
    nodes = tree(rows)
    assert sorted(plain(traces.error_origins(spark, d))) == origins(nodes)
    assert sorted(plain(traces.trace_critical_path(spark, d)), key=repr) == critical(nodes)
    assert sorted(plain(traces.service_path_profile(spark, d))) == profile(nodes)


def test_circles_long_chains_and_missing_parents(spark):
    # Made-up traces: t has a circle a-b-c with a tail d-e, u a chain of 40, v a missing parent, w a lone node.
    links = [("t", "a", "b"), ("t", "b", "c"), ("t", "c", "a"), ("t", "d", "a"), ("t", "e", "d"), ("v", "x", "gone"), ("v", "y", "x"), ("w", "r", "r")]
    links += [("u", f"{i:02}", f"{i - 1:02}" if i else None) for i in range(40)]
    rows = [
        {"traceId": t, "id": i, "parentId": p, "kind": None, "name": i, "timestamp": n, "duration": 100 - 3 * n,
         "tags": {"error": ""} if n % 3 != 1 else None, "service": f"s{n // 4}" if n % 5 else None}
        for n, (t, i, p) in enumerate(links)
    ]
    table = spark.createDataFrame(
        [(*(r[c] for c in ("traceId", "id", "parentId", "kind", "name", "timestamp", "duration", "tags")), (r["service"],)) for r in rows],
        "traceId string, id string, parentId string, kind string, name string, timestamp long, duration long, tags map<string,string>, localEndpoint struct<serviceName:string>",
    )
    nodes = tree(rows)
    assert sorted(plain(calltree.error_origins(table))) == origins(nodes)
    assert sorted(plain(calltree.critical_paths(table)), key=repr) == critical(nodes)
    assert sorted(plain(calltree.path_profile(table))) == profile(nodes)
    assert not [r for job in (calltree.error_origins, calltree.critical_paths, calltree.path_profile) for r in plain(job(table.limit(0)))]


def first_copies(rows):
    kept = {}
    for s in sorted(rows, key=lambda s: (s["partition"], s["offset"], s["position"])):
        if s["traceId"] is not None and s["id"] is not None:
            kept.setdefault((s["traceId"], s["id"], s["kind"]), s)
    return kept


def test_repeated_queries_and_clock_offsets(spark, case):
    d, rows = case
    kept = first_copies(rows)
    runs = collections.defaultdict(list)
    for s in kept.values():
        if (query := (s["tags"] or {}).get("sql.query")) is not None:
            runs[s["traceId"], s["parentId"], query].append(s)
    want = []
    for key, own in runs.items():
        if len(own) > 1:
            times = [s["duration"] for s in own if s["duration"] is not None]
            want.append((*key, len(own), sorted({s["service"] for s in own} - {None}), sum(times) if times else None))
    assert sorted(plain(traces.repeated_query_report(spark, d)), key=repr) == sorted(want, key=repr)

    offsets = collections.defaultdict(list)
    for (trace, id_, kind), c in kept.items():
        s = kept.get((trace, id_, "SERVER"))
        if kind == "CLIENT" and s and None not in (c["timestamp"], c["duration"], s["timestamp"], s["duration"]):
            offsets[c["service"], s["service"]].append(s["timestamp"] - c["timestamp"] + (s["duration"] - c["duration"]) / 2)
    want = [(*pair, len(own), statistics.median(own)) for pair, own in offsets.items()]
    assert sorted(plain(traces.service_clock_offsets(spark, d)), key=repr) == sorted(want, key=repr)


def test_forecast_is_as_good_as_daily_means(spark, case):
    d, rows = case
    cutoff, hour = spans.FORECAST_FROM, 3_600_000_000
    counts = collections.Counter((s["service"], (s["timestamp"] - cutoff) // hour) for s in rows if s["service"] is not None and s["timestamp"] is not None)
    services = {s for s, h in counts if -24 * 13 <= h < 0}
    got = plain(spans.service_traffic_forecast(spark, d))
    assert sorted((s, int(at.timestamp() * 10**6 - cutoff) // hour, n) for s, at, n, _ in got) == sorted((s, h, counts[s, h]) for s in services for h in range(24))
    means = sum(abs(counts[s, h] - sum(counts[s, h - 24 * day] for day in range(1, 14)) / 13) for s in services for h in range(24))
    ours = sum(abs(n - p) for *_, n, p in got)
    assert all(p >= 0 for *_, p in got) and ours <= 1.1 * means


def test_health_counts_spans_and_log_entries(spark, case):
    d, rows = case
    want = collections.defaultdict(lambda: [0] * 4)
    for s in rows:
        counts = want[s["service"], brute.hour_label(s["timestamp"])]
        counts[0] += 1
        counts[1] += "error" in (s["tags"] or {})
    for r in plain(text.text_scan(spark, d)):
        head, _, rest = r[2].partition(" [")
        service, closed, _ = rest.partition("] ")
        if closed and len(head) > 24 and head[:4].isdigit() and head[23] == " ":
            counts = want[service, f"{head[:10]}T{head[11:13]}:00:00"]
            counts[2] += 1
            counts[3] += head[24:] == "WARN"
    got = {tuple(r[:2]): list(r[2:]) for r in plain(spans.service_health_hourly(spark, d))}
    assert got == dict(want)


def test_clean_requests(spark, case, tmp_path):
    d, _ = case
    parsed = {(r.path, r.line_no): r for r in requests.request_log_parse(spark, d).collect()}
    texts = {(r.path, r.line_no): r.epoch_ms for r in requests.request_wallclock_millis(spark, d).collect()}
    lines = {(r["path"], r["line_no"]): r["value"] for r in brute.read_rows(d, "request_log_lines")}
    want = []
    for (path, n), value in lines.items():
        try:
            is_object = isinstance(brute.strict_json(value), dict)
        except ValueError:
            is_object = False
        if not is_object or lines.get((path, n - 1)) == value:
            continue
        r = parsed[path, n]
        form = "ms" if r.time is not None and r.time >= 10**11 else "seconds" if r.time is not None else "text" if (path, n) in texts else "missing"
        time = {"ms": r.time, "seconds": (r.time or 0) * 1000}.get(form, texts.get((path, n)))
        want.append((path, n, r.remoteAddress, r.method and r.method.upper(), r.request_path, time, form))
    out = str(tmp_path / "requests")
    assert sorted(plain(requests.request_log_clean(spark, d, out)), key=repr) == sorted(want, key=repr)
    assert spark.read.parquet(out).where("not parsed").count() > 0


def test_people_of_all_files(spark, case):
    d, _ = case
    times = {r["path"]: r["modified_at"] for r in brute.read_rows(d, "text_files")}
    people = collections.defaultdict(list)
    for path, place, name, age in plain(text.json_file_scan(spark, d)) + plain(text.csv_file_scan(spark, d)):
        if name:
            people[name].append((times[path], path, place, age))
    want = []
    for name, own in people.items():
        known = [r for r in own if r[3] is not None]
        want.append((name, len(own), len({r[1] for r in own}), max(known)[3] if known else None))
    assert sorted(plain(text.people_file_merge(spark, d)), key=repr) == sorted(want, key=repr)
