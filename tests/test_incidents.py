"""Extraction of the traces of an incident."""

import datetime as dt
import json
import os

import pytest

from spanscope.operators.archive import SpanArchive
from spanscope.operators.incidents import IncidentIndex
from spanscope.plans import traces
from tests import brute
from tests.records import records
from tests.test_operations import single

DAY = 86_400_000_000
NOON = 1_749_470_400_000_000


def touches(s, window):
    return s["timestamp"] is not None and s["timestamp"] < window[1] and s["timestamp"] + max(s["duration"] or 0, 0) >= window[0]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_extract_matches_all_spans(spark, data_root, tmp_path, table):
    d = os.path.join(data_root, table)
    spans = single(brute.decoded(d))
    for window in (traces.INCIDENT_US, (NOON, NOON + 60_000_000)):
        affected = {s["traceId"] for s in spans if touches(s, window)}
        want = {(s["traceId"], s["id"], s["kind"], s["name"], s["service"], s["timestamp"], s["duration"], touches(s, window)) for s in spans if s["traceId"] in affected}
        got = [tuple(r) for r in traces.incident_trace_extract(spark, d, window, str(tmp_path)).collect()]
        assert set(got) == want and len(got) == len(want)


def span(trace, name, start, duration=None):
    return json.dumps({"traceId": trace, "id": name, "timestamp": start, "duration": duration})


def test_late_spans_and_long_ones(spark, tmp_path):
    archive = SpanArchive(spark, str(tmp_path / "archive"))
    index = IncidentIndex(archive, str(tmp_path / "index"))
    window = (NOON, NOON + 10)

    def load(day, *values):
        times = [dt.datetime(2025, 6, day, 12, tzinfo=dt.timezone.utc)] * len(values)
        archive.load(records(spark, values, start_offset=day * 100, times=times))
        index.refresh()
        return {(r.traceId, r.id, r.in_window) for r in index.extract(*window).collect()}

    # "pause" has spans before and after the window, but none in it.
    first = load(9, span("long", "a", NOON - 3 * DAY, 3 * DAY), span("long", "b", None), span("pause", "c", NOON - 5, 1), span("pause", "d", NOON + 20), span("end", "e", NOON + 10))
    assert first == {("long", "a", True), ("long", "b", False)}
    assert load(11, span("pause", "late", NOON + 3), span("long", "f", NOON + 2 * DAY, -5)) == first | {
        ("long", "f", False), ("pause", "c", False), ("pause", "d", False), ("pause", "late", True)
    }
    assert load(11) == load(9) != first
