"""Property tests: Spark results against Python on generated inputs (batched per example)."""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spanscope.functions.json import is_single_json_value, json_kind
from spanscope.operators.text import line_lengths

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

line_text = st.lists(st.sampled_from(["a", " ", "\t", "\r", "\n", "é", "中", "😀", "\r\n"]), max_size=30).map("".join)


def py_lines(content):
    pieces = re.split(r"\r\n|\r|\n", content)
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return pieces


@SETTINGS
@given(st.lists(line_text, min_size=1, max_size=12))
def test_line_lengths_match_python(spark, contents):
    t = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [(f"f{i}", "log", c, t) for i, c in enumerate(contents)],
        "path string, file_format string, content string, modified_at timestamp",
    )
    got = {(r.path, r.line_no): r.length for r in line_lengths(files).collect()}
    want = {
        (f"f{i}", n): len(line.encode("utf-16-le")) // 2
        for i, c in enumerate(contents)
        for n, line in enumerate(py_lines(c), 1)
    }
    assert got == want


json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-(10**6), 10**6) | st.text(max_size=5),
    lambda kids: st.lists(kids, max_size=3) | st.dictionaries(st.text(max_size=3), kids, max_size=3),
    max_leaves=8,
)
suffixes = st.sampled_from(["", " ", "\n", " x", "}", "]", ",1", "{}", "\t "])


def py_kind(text):
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    if isinstance(v, str):
        return "string"
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    return "number"


@SETTINGS
@given(st.lists(st.tuples(json_values, suffixes, st.booleans()), min_size=1, max_size=15))
def test_json_validity_matches_python(spark, cases):
    texts = []
    for value, suffix, cut in cases:
        s = json.dumps(value) + suffix
        texts.append(s[: max(len(s) - 1, 0)] if cut else s)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", is_single_json_value(F.col("t")).alias("ok"), json_kind(F.col("t")).alias("k")).collect()
    for r in rows:
        assert r.k == py_kind(r.t), r.t
        assert r.ok == (py_kind(r.t) is not None), r.t


field_values = st.none() | st.booleans() | st.integers(-(2**70), 2**70) | st.text(max_size=4) | st.lists(
    st.integers(0, 9), max_size=2
) | st.dictionaries(
    st.sampled_from(["serviceName", "port", "x"]),
    # Nested text stays plain: re-serialising escapes is formatting, not decoding.
    st.integers(0, 99) | st.text(alphabet="abc xyz", max_size=3),
    max_size=2,
)
span_objects = st.dictionaries(
    st.sampled_from(["traceId", "id", "name", "Name", "kind", "timestamp", "duration", "tags", "localEndpoint", "extra"]),
    field_values,
    max_size=6,
)
payloads = st.one_of(
    span_objects,
    st.lists(st.one_of(st.none(), span_objects), max_size=4),
    st.lists(st.one_of(span_objects, st.integers(0, 3)), min_size=1, max_size=3),
    st.integers(0, 5),
)


@SETTINGS
@given(st.lists(payloads, min_size=1, max_size=12))
def test_decode_matches_brute_force(spark, values):
    from spanscope.operators.decode import decode_spans
    from tests import brute
    from tests.records import records

    texts = [json.dumps(v) for v in values]
    got = sorted(
        (r.offset, r.position, r.id, r.name, r.timestamp, r.duration,
         None if r.localEndpoint is None else r.localEndpoint.serviceName)
        for r in decode_spans(records(spark, texts)).collect()
    )
    want = []
    for offset, t in enumerate(texts):
        for pos, e in brute.record_spans(t.encode("utf-8")):
            s = brute.flat_span(e)
            le = e.get("localEndpoint")
            want.append((offset, pos, s["id"], s["name"], s["timestamp"], s["duration"],
                         s["service"] if isinstance(le, dict) else None))
    assert got == sorted(want)


def test_only_strict_json_is_a_single_value(spark):
    texts = {'{"a":1}': True, '{"a":1},{"b":2}]': False, "{'a':1}": False, '{"a":"x\ty"}': False, "null]": False, '{"a":"it\'s"}': True, '[1,\n2]': True}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", is_single_json_value(F.col("t")).alias("ok")).collect()} == texts
