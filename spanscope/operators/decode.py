"""Decoding topic records into spans, and accounting for the records that give none.

A record's value is UTF-8 JSON: one span object, or a list of spans.  Both shapes
are decoded with one ``from_json`` against ``array<span>`` (an object decodes as a
list of one), then exploded with the element's position.  Null elements are
skipped; a list holding a non-object, a malformed text, an empty or a null value
gives no span.  Field names are case-sensitive, unknown fields are ignored, a
wrongly typed field becomes null and a number in a text field becomes its text.
Tags are free-form: a tag keeps the text of whatever it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from spanscope.functions.json import is_blank, is_single_json_value, parse_objects, raw_text
from spanscope.operators.once import evaluate_once
from spanscope.schemas import SPAN, SPAN_REQUIRED, span_struct

MODES = ("PERMISSIVE", "FAILFAST")
REASONS = ("null", "empty", "malformed", "bad_element", "no_spans")


def parsed_spans(value: Column | str = "value", fields=None, valid: Column | None = None) -> Column:
    """``array<span>`` of one record's value, or null when the value gives no list.

    Only ``fields`` are materialised; the validity of the record does not depend on them.
    ``valid`` may pass an already computed :func:`is_single_json_value` column.
    """
    text = raw_text(value)
    parsed = parse_objects(text, span_struct(fields))
    return F.when(is_single_json_value(text) if valid is None else valid, parsed)


def record_shape(value: Column | str = "value", valid: Column | None = None) -> Column:
    """Shape of a record's value: null, empty, malformed, object, array or scalar."""
    text = raw_text(value)
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    return (
        F.when(text.isNull(), "null")
        .when(is_blank(text), "empty")
        .when(~(is_single_json_value(text) if valid is None else valid), "malformed")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .otherwise("scalar")
    )


def span_count(parsed: Column) -> Column:
    """Number of spans a parsed record yields (null elements do not count)."""
    # size(null) is -1 outside ANSI mode, so a missing list is tested explicitly.
    return F.when(parsed.isNull(), F.lit(0)).otherwise(F.size(F.array_compact(parsed))).cast("bigint")


def quarantine_reason(shape: Column, parsed: Column) -> Column:
    """Why a record yields no span, or null when it yields at least one."""
    n = span_count(parsed)
    return (
        F.when(shape.isin("null", "empty", "malformed"), shape)
        .when((shape == "array") & parsed.isNull(), "bad_element")
        .when(n == 0, "no_spans")
    )


def _shaped(messages: DataFrame, keep) -> DataFrame:
    """Records with their shape and a minimal parse, each evaluated once per record.

    The validity scan is a column of its own; shape and parse come out of a one-row
    generator, so later filters on them cannot be pushed below it and re-run the parse.
    """
    checked = evaluate_once(messages, (*keep, "value"), _valid=is_single_json_value(raw_text("value")))
    return evaluate_once(
        checked,
        (*keep, "value"),
        shape=record_shape("value", F.col("_valid")),
        parsed=parsed_spans("value", ("id",), F.col("_valid")),
    )


def decode_spans(
    messages: DataFrame,
    fields=None,
    keep=("partition", "offset"),
    with_position: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """One row per decoded span: the ``keep`` record columns, position, then the span fields.

    ``position`` is the 0-based index in the message's list, counting null elements
    (0 for an object).  In PERMISSIVE mode bad records are skipped; in FAILFAST mode a
    malformed record or a list holding a non-object fails the job.
    """
    mode = mode.upper()
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    struct = span_struct(fields)
    parsed = parsed_spans("value", fields)
    if mode == "FAILFAST":
        shape = record_shape("value")
        bad = shape.isin("malformed") | ((shape == "array") & parsed.isNull())
        parsed = F.when(bad, F.raise_error(F.concat(F.lit("undecodable span record: "), shape))).otherwise(parsed)
    exploded = messages.select(*keep, F.posexplode(parsed).alias("position", "span"))
    out = exploded.where(F.col("span").isNotNull()).select(
        *keep, *(["position"] if with_position else []), *[F.col("span")[f.name].alias(f.name) for f in struct.fields]
    )
    return out


def spans(messages: DataFrame, fields=None) -> DataFrame:
    """Just the span fields of every decoded span (no record columns)."""
    return decode_spans(messages, fields, keep=(), with_position=False)


def quarantine(messages: DataFrame) -> DataFrame:
    """Records that yield no span, with the reason and the value's byte length."""
    shaped = _shaped(messages, ("partition", "offset", "key"))
    return shaped.select(
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        quarantine_reason(F.col("shape"), F.col("parsed")).alias("reason"),
        F.octet_length("value").cast("bigint").alias("value_bytes"),
    ).where(F.col("reason").isNotNull())


def shape_profile(messages: DataFrame) -> DataFrame:
    """Records and spans per payload shape (null, empty, malformed, object, array, scalar)."""
    return (
        _shaped(messages, ())
        .select("shape", span_count(F.col("parsed")).alias("n"))
        .groupBy("shape")
        .agg(F.count(F.lit(1)).alias("message_count"), F.sum("n").cast("bigint").alias("span_count"))
    )


def _compatible(actual: DataType, expected: DataType) -> bool:
    if isinstance(expected, StructType):
        if not isinstance(actual, StructType):
            return False
        have = {f.name: f.dataType for f in actual.fields}
        return all(n.name in have and _compatible(have[n.name], n.dataType) for n in expected.fields)
    if isinstance(expected, MapType):
        return (
            isinstance(actual, MapType)
            and _compatible(actual.keyType, expected.keyType)
            and _compatible(actual.valueType, expected.valueType)
        )
    if isinstance(expected, ArrayType):
        return isinstance(actual, ArrayType) and _compatible(actual.elementType, expected.elementType)
    return actual == expected


def conform_spans(df: DataFrame) -> DataFrame:
    """View a table as spans: exactly the ten span columns, in order, duration kept.

    The check reads only the schema, so it fails before any row is read, naming the
    first required column that is missing or of an incompatible type.  A table
    without ``duration`` gets a null one; extra columns are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in SPAN.fields}
    for name in SPAN_REQUIRED:
        if name not in have:
            raise ValueError(f"span table lacks required column {name!r}")
        if not _compatible(have[name], expected[name]):
            raise ValueError(
                f"span column {name!r} has type {have[name].simpleString()}, "
                f"expected {expected[name].simpleString()}"
            )
    if "duration" in have and not _compatible(have["duration"], expected["duration"]):
        raise ValueError(f"span column 'duration' has type {have['duration'].simpleString()}, expected bigint")
    if "duration" not in have:
        df = df.withColumn("duration", F.lit(None).cast("bigint"))
    # DataFrame.to matches columns and nested fields by name, drops the extra ones
    # and orders them as the span schema does.
    return df.to(SPAN)
