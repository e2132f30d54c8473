"""A census of the JSON fields that payloads really carry, with their types.

It shows what the span schema ignores or expects to be of another type. Payloads have no common schema, so each is parsed in
the tasks, which hand on one row for each field and type that they have met.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.functions.json import is_single_json_value, payload_text, raw_text
from spanscope.operators.once import evaluate_once
from spanscope.schemas import ENDPOINT, SPAN_FIELDS

#: Fields and types that a task gathers before it hands on rows.
GATHERED = 100_000
#: JSON texts may be nested this deep.
DEPTH = 1000
_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}
KNOWN = [f"/{name}" for name in SPAN_FIELDS] + [f"/{end}/{name}" for end in ("localEndpoint", "remoteEndpoint") for name in ENDPOINT.names]

# What runs in the tasks travels with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fields_of(payload: object) -> Iterator[tuple[str, str]]:
    """Path and type of every value in a parsed payload, from the outermost down. Lists add nothing to the path of what they hold."""
    left = [("", payload)]
    while left:
        path, value = left.pop()
        yield path, _TYPES[type(value)]
        if isinstance(value, dict):
            left += [(f"{path}/{name.replace('~', '~0').replace('/', '~1')}", inner) for name, inner in value.items()]
        elif isinstance(value, list):
            left += [(path, inner) for inner in value]


def field_census(messages: DataFrame) -> DataFrame:
    """For each path and type in the valid payloads: occurrences, messages, first_seen, last_seen and in_schema.

    A path is the names that lead to a value, each after a slash, with ``~`` written ``~0`` and a slash ``~1``. Of a name that an object repeats, the last
    counts. first_seen and last_seen are record times; in_schema tells whether spans are decoded with that field.
    """
    names = ["path", "type", "occurrences", "messages", "first_seen", "last_seen"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The parser goes one call deeper with each level.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * DEPTH))
        found: dict[tuple[str, str], list[int]] = {}

        def done() -> pa.RecordBatch:
            columns = zip(*((*key, *counts) for key, counts in found.items()), strict=True)
            kinds = [pa.string(), pa.string(), *[pa.int64()] * 4]
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            for text, at in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own: dict[tuple[str, str], int] = {}
                for field in fields_of(json.loads(text)):
                    own[field] = own.get(field, 0) + 1
                for (path, kind), n in own.items():
                    # A lone half of a surrogate pair has no UTF-8 form.
                    counts = found.setdefault((path.encode("utf-8", "replace").decode(), kind), [0, 0, at, at])
                    counts[:] = counts[0] + n, counts[1] + 1, min(counts[2], at), max(counts[3], at)
                if len(found) >= GATHERED:
                    yield done()
                    found.clear()
        if found:
            yield done()

    checked = evaluate_once(messages, ("value", "timestamp"), valid=is_single_json_value(raw_text("value")))
    valid = checked.where("valid").select(payload_text("value").alias("text"), F.unix_micros("timestamp").alias("at"))
    partial = valid.mapInArrow(count, "path string, type string, occurrences long, messages long, first_seen long, last_seen long")
    return partial.groupBy("path", "type").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("messages").alias("messages"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
        F.timestamp_micros(F.max("last_seen")).alias("last_seen"),
    ).withColumn("in_schema", F.col("path").isin(KNOWN) | F.col("path").rlike("^/tags/[^/]*\\z"))
