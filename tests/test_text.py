"""Text-file jobs: line splitting rules and brute-force comparisons."""

import csv
import datetime as dt
import os
import re

import pytest

from spanscope.operators import text
from spanscope.plans import text as plans
from tests import brute


def files(spark, contents, fmt="log"):
    t = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [(f"f{i}", fmt, c, t) for i, c in enumerate(contents)],
        "path string, file_format string, content string, modified_at timestamp",
    )


def py_lines(content, breaks=r"\r\n|\r|\n"):
    pieces = re.split(breaks, content)
    if pieces and pieces[-1] == "":
        pieces = pieces[:-1]
    return pieces


def u16(s):
    return len(s.encode("utf-16-le")) // 2


def test_line_rules(spark):
    contents = ["a\r\nbb\rccc\n", "", "\n", "x", "a😀中\n\n  \t", "a\n\r\n"]
    got = {(r.path, r.line_no): r.length for r in text.line_lengths(files(spark, contents)).collect()}
    assert got == {
        ("f0", 1): 1, ("f0", 2): 2, ("f0", 3): 3,
        ("f2", 1): 0,
        ("f3", 1): 1,
        ("f4", 1): 4, ("f4", 2): 0, ("f4", 3): 3,
        ("f5", 1): 1, ("f5", 2): 0,
    }
    total = text.total_length(files(spark, contents)).first().total_length
    assert total == sum(got.values())
    assert text.total_length(files(spark, [])).first().total_length == 0


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_log_files_match(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    rows = [r for r in brute.read_rows(d, "text_files") if r["file_format"] == "log"]
    want = {}
    for r in rows:
        for i, line in enumerate(py_lines(r["content"]), 1):
            want[(r["path"], i)] = u16(line)
    got = {(r.path, r.line_no): r.length for r in plans.text_line_lengths(spark, d).collect()}
    assert got == want
    assert plans.text_total_length(spark, d).first().total_length == sum(want.values())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_csv_people(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want = {}
    for r in brute.read_rows(d, "text_files"):
        if r["file_format"] != "csv":
            continue
        for i, line in enumerate(py_lines(r["content"], r"\r?\n"), 1):
            if i == 1 or line == "":
                continue
            fields = next(csv.reader([line]))
            name = fields[0] if fields else None
            age = fields[1] if len(fields) > 1 else None
            a = None
            if age is not None and re.fullmatch(r"\s*[+-]?[0-9]+\s*", age):
                a = int(age)
                a = a if -(2**31) <= a < 2**31 else None
            want[(r["path"], i)] = (name, a)
    got = {(r.path, r.line_no): (r.name, r.age) for r in plans.csv_file_scan(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_json_people(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    want = {}
    for r in brute.read_rows(d, "text_files"):
        if r["file_format"] != "json":
            continue
        try:
            arr = brute.strict_json(r["content"])
        except ValueError:
            continue
        if not isinstance(arr, list) or any(not isinstance(e, (dict, type(None))) for e in arr):
            continue
        for i, e in enumerate(arr):
            e = e or {}
            want[(r["path"], i)] = (brute.field_text(e.get("name")), brute.long_value(e.get("age")))
    got = {(r.path, r.position): (r.name, r.age) for r in plans.json_file_scan(spark, d).collect()}
    assert got == want


def test_quoted_csv_and_crlf(spark):
    # A CSV file made up for the test: quoted comma, CRLF ends, bad ages.
    content = 'name,age\r\n"Smith, Jo",41\r\nAnn,\r\nBob,x1\r\n\r\n Cy ,7\nDee\rEm,3\r\n,5\r\n'
    got = [(r.line_no, r.name, r.age) for r in text.people_from_csv(files(spark, [content], "csv")).orderBy("line_no").collect()]
    assert got == [(2, "Smith, Jo", 41), (3, "Ann", None), (4, "Bob", None), (6, " Cy ", 7), (7, "Dee\rEm", 3), (8, "", 5)]
