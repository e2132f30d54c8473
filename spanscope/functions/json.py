"""JSON text helpers built from native Spark expressions.

Spark's JSON readers (``from_json``, ``try_parse_json``) stop after the first
value and ignore what follows it, so ``{"a": 1} junk`` would decode.  The jobs
here treat a payload as valid only when it is exactly one JSON value.  The test
builds ``[`` text ``,0]`` and asks ``json_array_length`` (a streaming token scan
that builds nothing) for the element count: it is 2 only when the text is one
complete value that the scan left right before the appended ``,0]``.  Trailing
text, a second value or a stray closing bracket (``null]``) all change the count
or make the scan fail.  ``[`` text ``]`` must hold one element as well, or several values
before a closing bracket (``1,2]``) would pass.  The scan also takes single quotes and raw
control characters; texts that hold such characters are tested without their double-quoted
strings, which must leave none behind.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, VariantType


def raw_text(col) -> Column:
    """Binary payload viewed as a string, byte for byte (for parsing)."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def payload_text(col) -> Column:
    """Binary payload decoded as UTF-8; each invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(raw_text(col))


def is_blank(text: Column) -> Column:
    """True for the empty string or white space only; null for null."""
    return text.rlike(r"^\s*$")


#: Characters that the token scan may have let pass outside the JSON standard.
LENIENT = r"['\x00-\x1f]"
ESCAPE, STRING = r"\\[^\x00-\x1f]", r'"[^"\x00-\x1f]*+"'
#: What proper JSON doesn't have outside its strings. A string with a line feed inside leaves its first quote.
OUTSIDE = r"""["'\x00-\x08\x0b\x0c\x0e-\x1f]"""


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one valid JSON value, surrounding white space allowed."""

    def length(end: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(end)))

    rest = F.regexp_replace(F.regexp_replace(text, ESCAPE, ""), STRING, "")
    strict = ~text.rlike(LENIENT) | ~rest.rlike(OUTSIDE)
    return F.coalesce((length(",0]") == 2) & (length("]") == 1) & strict, F.lit(False))


def json_kind(text: Column) -> Column:
    """Type of the top-level JSON value: object, array, string, number, boolean or null.

    Null when the text is null, empty or not exactly one valid JSON value.
    """
    first = F.regexp_extract(text, r"^\s*(\S)", 1)
    return F.when(
        is_single_json_value(text),
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .when(first == "n", "null")
        .otherwise("number"),
    )


def _text_fields(struct: StructType) -> list[StructField]:
    """The fields of ``struct`` that are texts, or objects with texts in them, as fields of unparsed values."""
    found = []
    for field in struct.fields:
        if isinstance(field.dataType, StringType):
            found.append(StructField(field.name, VariantType()))
        elif isinstance(field.dataType, StructType) and (inner := _text_fields(field.dataType)):
            found.append(StructField(field.name, StructType(inner)))
    return found


def _names(fields: list[StructField]) -> set[str]:
    return {name for f in fields for name in ([f.name] if isinstance(f.dataType, VariantType) else _names(f.dataType.fields))}


def _only_texts(value: Column, written: Column, struct: StructType) -> Column:
    """``value`` with null in the text fields for which ``written`` holds a boolean, an object or a list."""
    fields = []
    for field in struct.fields:
        own, source = value[field.name], written[field.name]
        if isinstance(field.dataType, StringType):
            own = F.when(~F.coalesce(F.schema_of_variant(source).rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False)), own)
        elif isinstance(field.dataType, StructType) and _text_fields(field.dataType):
            own = F.when(own.isNotNull(), F.when(source.isNull(), own).otherwise(_only_texts(own, source, field.dataType)))
        fields.append(own.alias(field.name))
    return F.struct(*fields)


def parse_objects(text: Column, struct: StructType) -> Column:
    """``array<struct>`` of a JSON list of objects, or of one object; null for a list that holds anything else.

    A field of the wrong type is null, and a number in a text field gives its text.  ``from_json`` alone would also turn
    booleans, objects and lists into texts.  The few inputs that seem to have one of those in a text field, with at most
    nine blanks on each side of the colon, are parsed again without a schema, to see what was written.  Values
    inside maps are taken as their text, whatever they are.
    """
    parsed, texts = F.from_json(text, ArrayType(struct)), _text_fields(struct)
    if not texts:
        return parsed
    # Looking back from the few values that begin like this is faster than looking for each name.
    suspect = text.rlike(rf':\s*+[\[{{tf](?<="(?:{"|".join(sorted(_names(texts)))})"\s{{0,9}}:\s{{0,9}}.)')
    listed = F.when(text.rlike(r"^\s*\["), text).otherwise(F.concat(F.lit("["), text, F.lit("]")))
    kind = ArrayType(StructType(texts))
    written = F.when(suspect, F.try_variant_get(F.try_parse_json(listed), "$", kind.simpleString()))
    return F.zip_with(
        parsed,
        F.coalesce(written, F.array().cast(kind)),
        lambda value, source: F.when(value.isNull() | source.isNull(), value).otherwise(_only_texts(value, source, struct)),
    )
