"""Physical plan checks: one parse per payload, pruned scans, no Python evaluation."""

import inspect
import os

import pytest

from spanscope.plans import requests, spans, text, topic, traces

# Jobs that parse two different inputs (lines and bodies, or lines and spans).
TWO_PARSES = {"request_body_json_kinds", "request_trace_join", "json_dynamic_parse"}
# Jobs that act while they are built (writes, checkpoints); their plans are read-backs.
EAGER = {"span_decode_quarantine", "span_dedup", "trace_depth", "service_dependency_links", "operation_duration_anomaly"}
# Token scans that make up one test for a single valid JSON value.
SCANS = 2
HELPERS = {"lines", "parsed", "latest_record_ms"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def jobs():
    for m in (spans, topic, traces, requests, text):
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ == m.__name__ and not name.startswith("_") and name not in HELPERS | EAGER:
                yield name, fn


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flagship_plan(spark, d):
    from spanscope.operators import reports
    from spanscope.operators.decode import spans as decode
    from spanscope.plans.inputs import messages

    # Scan, decode, one shuffle.
    core = reports.operation_hour_counts(
        reports.flagship_filter(decode(messages(spark, d), ("kind", "name", "timestamp")), 1749945600000)
    )
    plan = plan_of(core)
    assert plan.count("from_json") == 1 and plan.count("lengthOfJsonArray") == SCANS
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<value:binary>" in plan
    assert "EvalPython" not in plan
    assert "EvalPython" not in plan_of(spans.recent_operation_counts(spark, d, as_of=1749945600000))


@pytest.mark.parametrize("name,fn", list(jobs()), ids=[n for n, _ in jobs()])
def test_each_payload_parsed_once(spark, d, name, fn):
    plan = plan_of(fn(spark, d))
    limit = 2 if name in TWO_PARSES else 1
    assert plan.count("from_json") <= limit
    assert plan.count("lengthOfJsonArray") <= SCANS * limit
    assert "EvalPython" not in plan
