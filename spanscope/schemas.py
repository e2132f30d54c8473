"""Schemas of the inputs the jobs read: topic records, spans and request logs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ENDPOINT = StructType(
    [
        StructField("serviceName", StringType()),
        StructField("ipv4", StringType()),
        StructField("ipv4Bytes", BinaryType()),
        StructField("ipv6", StringType()),
        StructField("ipv6Bytes", BinaryType()),
        StructField("port", StringType()),
    ]
)

# The ten span fields in their canonical order.  timestamp and duration are epoch microseconds.
SPAN = StructType(
    [
        StructField("traceId", StringType()),
        StructField("parentId", StringType()),
        StructField("id", StringType()),
        StructField("kind", StringType()),
        StructField("name", StringType()),
        StructField("timestamp", LongType()),
        StructField("duration", LongType()),
        StructField("tags", MapType(StringType(), StringType())),
        StructField("localEndpoint", ENDPOINT),
        StructField("remoteEndpoint", ENDPOINT),
    ]
)
SPAN_FIELDS = tuple(f.name for f in SPAN.fields)

# Columns a table must carry to be viewed as spans; duration is optional.
SPAN_REQUIRED = tuple(n for n in SPAN_FIELDS if n != "duration")

# One record of a message topic, as a topic source returns it.
MESSAGE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

STRING_LIST_MAP = MapType(StringType(), ArrayType(StringType()))

# One HTTP request as written to the access log; time is epoch milliseconds.
REQUEST_LOG = StructType(
    [
        StructField("remoteAddress", StringType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("param", STRING_LIST_MAP),
        StructField("headers", STRING_LIST_MAP),
        StructField("cookie", MapType(StringType(), ArrayType(MapType(StringType(), StringType())))),
        StructField("body", StringType()),
        StructField("time", LongType()),
    ]
)

REQUEST_LINE = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
    ]
)

TEXT_FILE = StructType(
    [
        StructField("path", StringType()),
        StructField("file_format", StringType()),
        StructField("content", StringType()),
        StructField("modified_at", TimestampType()),
    ]
)

WATCHED_SERVICE = StructType(
    [
        StructField("service_id", LongType()),
        StructField("service_name", StringType()),
        StructField("team", StringType()),
        StructField("tier", StringType()),
        StructField("watched_since", TimestampType()),
    ]
)


def span_struct(fields=None) -> StructType:
    """The span struct limited to ``fields`` (all ten when None), in canonical order.

    Decoding only the fields a job needs lets the JSON parser skip building large
    values such as tag maps holding stack traces.
    """
    if fields is None:
        return SPAN
    wanted = set(fields)
    unknown = wanted - set(SPAN_FIELDS)
    if unknown:
        raise ValueError(f"unknown span fields: {sorted(unknown)}")
    return StructType([f for f in SPAN.fields if f.name in wanted])
