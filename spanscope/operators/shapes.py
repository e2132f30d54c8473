"""Call patterns of traces: which services call which, whatever the order and number of calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.operators.calltree import KEY, call_nodes
from spanscope.operators.traces import trace_depth

SHAPE = ("shape1", "shape2")


def _set_hashes() -> list[Column]:
    """Two hashes of a set of shapes, for rows that hold each shape once."""
    return [F.bit_xor(F.xxhash64(F.lit(part), *SHAPE)).alias(name) for part, name in enumerate(("set1", "set2"))]


def trace_shapes(spans: DataFrame, seen: DataFrame, cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """One row for each call pattern: an example, its traces, services and levels, and when it was first seen.

    Two nodes are alike if they have the same service and the same set of different nodes below them, and two traces if their roots are. A node's shape is a
    128-bit hash of its service and of the shapes below it, made level by level from the deepest one up; each step writes one level only. Traces with a missing
    parent or a circle of links are left out. ``seen`` has traceId and first_seen.
    """
    nodes = cut_lineage(call_nodes(spans).select(*KEY, "link", "service"))
    depths = trace_depth(nodes.select(*KEY, F.col("link").alias("parentId")), cut_lineage).select(*KEY, "depth")
    nodes = nodes.join(depths, list(KEY))
    broken = nodes.where(F.col("depth").isNull()).select("traceId").distinct()
    nodes = cut_lineage(nodes.join(broken, "traceId", "left_anti"))

    shaped = nodes.where("false").select(*KEY, "link", *(F.lit(0).cast("long").alias(s) for s in SHAPE))
    own = [F.xxhash64(F.lit(part), F.col("service").isNull(), "service", F.coalesce("set1", F.lit(0)), F.coalesce("set2", F.lit(0))).alias(s) for part, s in enumerate(SHAPE)]
    for depth in range(nodes.agg(F.max("depth")).first()[0] or 0, -1, -1):
        below = shaped.select("traceId", F.col("link").alias("id"), *SHAPE).distinct().groupBy(*KEY).agg(*_set_hashes())
        shaped = cut_lineage(nodes.where(F.col("depth") == depth).join(below, list(KEY), "left").select(*KEY, "link", *own))

    patterns = shaped.select("traceId", *SHAPE).distinct().groupBy("traceId").agg(*_set_hashes())
    sizes = nodes.groupBy("traceId").agg(F.count_distinct("service").alias("services"), (F.max("depth") + 1).alias("levels"))
    # Traces of one pattern have the same services and levels.
    return patterns.join(sizes, "traceId").join(seen, "traceId").groupBy("set1", "set2").agg(
        F.min("traceId").alias("example"),
        F.count(F.lit(1)).alias("traces"),
        F.max("services").alias("services"),
        F.max("levels").alias("levels"),
        F.min("first_seen").alias("first_seen"),
    ).drop("set1", "set2")
