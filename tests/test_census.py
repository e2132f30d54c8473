"""The census of payload fields compared with a plain walk over each payload."""

from collections import defaultdict

import pytest

from spanscope.operators import census
from spanscope.plans import topic
from tests import brute
from tests.records import records
from tests.workers import run_elsewhere

SPAN_PATHS = {f"/{name}" for name in census.SPAN_FIELDS}


def walk(value, path=""):
    kinds = ((bool, "boolean"), (dict, "object"), (list, "array"), (str, "string"), ((int, float), "number"))
    yield path, next((name for kind, name in kinds if isinstance(value, kind)), "null")
    for name, inner in value.items() if isinstance(value, dict) else ():
        yield from walk(inner, path + "/" + name.replace("~", "~0").replace("/", "~1"))
    for inner in value if isinstance(value, list) else ():
        yield from walk(inner, path)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_census_equals_a_plain_walk(spark, data_root, name):
    want = defaultdict(lambda: [0, 0, None, None])
    for row in brute.read_rows(f"{data_root}/{name}", "trace_messages"):
        try:
            found = list(walk(brute.strict_json((row["value"] or b"").decode("utf-8", "replace"))))
        except ValueError:
            continue
        at = row["timestamp"].replace(tzinfo=None)
        for key in set(found):
            n, m, first, last = want[key]
            want[key] = [n + found.count(key), m + 1, min(first or at, at), max(last or at, at)]
    rows = topic.payload_field_census(spark, f"{data_root}/{name}").collect()
    assert {(r.path, r.type): [r.occurrences, r.messages, r.first_seen, r.last_seen] for r in rows} == dict(want)
    assert {r.path for r in rows if r.in_schema and r.path.count("/") == 1} <= SPAN_PATHS


def test_paths_of_odd_names(spark, monkeypatch):
    monkeypatch.setattr(census, "GATHERED", 2)
    values = ['{"a/b~": [1, [2.5, null]], "a": 1, "a": true, "": {}}', '{"tags": {"x/y": "", "z": {"w": 1}}, "localEndpoint": {"port": 1, "Port": 2}}', "[[]]", "7", "{", None, "[" * 900 + "]" * 900]
    values.append('{"\\ud800": "\\ud800"}')
    found = {(r.path, r.type): (r.occurrences, r.messages, r.in_schema) for r in census.field_census(records(spark, values)).collect()}
    assert found == {
        ("", "object"): (3, 3, False), ("", "array"): (902, 2, False), ("", "number"): (1, 1, False),
        ("/a~1b~0", "array"): (2, 1, False), ("/a~1b~0", "number"): (2, 1, False), ("/a~1b~0", "null"): (1, 1, False),
        ("/a", "boolean"): (1, 1, False), ("/", "object"): (1, 1, False), ("/?", "string"): (1, 1, False),
        ("/tags", "object"): (1, 1, True), ("/tags/x~1y", "string"): (1, 1, True), ("/tags/z", "object"): (1, 1, True), ("/tags/z/w", "number"): (1, 1, False),
        ("/localEndpoint", "object"): (1, 1, True), ("/localEndpoint/port", "number"): (1, 1, True), ("/localEndpoint/Port", "number"): (1, 1, False),
    }


def test_census_travels_with_the_job(tmp_path):
    run_elsewhere(
        tmp_path,
        """
from spanscope.operators.census import field_census
assert field_census(spark.range(3).selectExpr("encode('{}', 'utf-8') as value", "now() as timestamp")).first()["messages"] == 3
""",
    )
