"""Brute-force, row-at-a-time versions of the decoding and reports, for comparison in tests.

They read the Parquet tables with pyarrow and follow the written rules directly, with
Python's strict JSON parser, independent of the Spark code under test.
"""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq


def _reject(constant):
    raise ValueError(constant)


def strict_json(text: str):
    """Exactly one JSON value, or ValueError (NaN and Infinity rejected)."""
    return json.loads(text, parse_constant=_reject)


def text_value(v):
    """A JSON value read into a map of texts: strings as is, everything else as its text."""
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def field_text(v):
    """A JSON value read into a text field: a boolean, an object or a list is of the wrong type, and gives None."""
    return None if isinstance(v, (bool, dict, list)) else text_value(v)


def long_value(v):
    if isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63:
        return v
    return None


def read_rows(data_dir: str, table: str):
    return pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()


def record_spans(value: bytes | None):
    """[(position, span dict)] of one record, following the decoding rules."""
    if value is None:
        return []
    text = value.decode("utf-8", "replace")
    try:
        j = strict_json(text)
    except ValueError:
        return []
    if isinstance(j, dict):
        return [(0, j)]
    if isinstance(j, list):
        if any(not isinstance(e, (dict, type(None))) for e in j):
            return []
        return [(i, e) for i, e in enumerate(j) if e is not None]
    return []


def shape(value: bytes | None) -> str:
    if value is None:
        return "null"
    text = value.decode("utf-8", "replace")
    if text.strip(" \t\r\n\x0b\x0c") == "":
        return "empty"
    try:
        j = strict_json(text)
    except ValueError:
        return "malformed"
    if isinstance(j, dict):
        return "object"
    if isinstance(j, list):
        return "array"
    return "scalar"


def flat_span(e: dict) -> dict:
    le = e.get("localEndpoint")
    re_ = e.get("remoteEndpoint")
    tags = e.get("tags")
    return {
        "traceId": field_text(e.get("traceId")),
        "parentId": field_text(e.get("parentId")),
        "id": field_text(e.get("id")),
        "kind": field_text(e.get("kind")),
        "name": field_text(e.get("name")),
        "timestamp": long_value(e.get("timestamp")),
        "duration": long_value(e.get("duration")),
        "tags": {k: text_value(v) for k, v in tags.items()} if isinstance(tags, dict) else None,
        "service": field_text(le.get("serviceName")) if isinstance(le, dict) else None,
        "remote_service": field_text(re_.get("serviceName")) if isinstance(re_, dict) else None,
    }


def decoded(data_dir: str):
    """All decoded spans with partition, offset, position and broker_ts."""
    out = []
    for r in read_rows(data_dir, "trace_messages"):
        for pos, e in record_spans(r["value"]):
            s = flat_span(e)
            s.update(partition=r["partition"], offset=r["offset"], position=pos, broker_ts=r["timestamp"])
            out.append(s)
    return out


def hour_label(us):
    """'yyyy-MM-ddTHH:00:00' in UTC of µs cut toward zero to ms."""
    if us is None:
        return None
    import datetime as dt

    ms = us // 1000 if us >= 0 else -((-us) // 1000)
    t = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
    return t.strftime("%Y-%m-%dT%H:00:00")
