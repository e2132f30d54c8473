"""Reports on call trees: where failures begin, which chain of calls ends a trace last, and which routes cost time.

A tree's nodes are the distinct (traceId, id) pairs, linked by parent ids.  Values are folded along the
links by pointer jumping: each round doubles the distance covered, so a chain of length L takes about log2(L)
shuffled joins, and no trace is ever gathered in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscope.operators.filters import has_tag, service_col

KEY = ("traceId", "id")


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint()


def call_nodes(spans: DataFrame) -> DataFrame:
    """One row for each non-null (traceId, id), made of all its copies.

    link is the smallest parentId other than the node's own id, as in the depth report; services and names are
    sorted; service is the smallest of the SERVER copies, or of all copies if those name none.
    start_us and end_us come from the longest timed copy, the earliest of several.
    """
    service, timed = service_col(), F.col("timestamp").isNotNull() & F.col("duration").isNotNull()
    interval = F.struct("duration", (-F.col("timestamp")).alias("earlier"), "timestamp")
    nodes = spans.where(F.col("traceId").isNotNull() & F.col("id").isNotNull()).groupBy(*KEY).agg(
        F.min("parentId").alias("link"),
        F.max(has_tag("error")).alias("failed"),
        F.array_sort(F.collect_set(service)).alias("services"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.coalesce(F.min(F.when(F.col("kind") == "SERVER", service)), F.min(service)).alias("service"),
        F.max(F.when(timed, interval)).alias("longest"),
    )
    return nodes.select(
        *KEY,
        F.when(F.col("link") != F.col("id"), F.col("link")).alias("link"),
        "failed", "services", "names", "service",
        F.col("longest.timestamp").alias("start_us"),
        F.try_add("longest.timestamp", "longest.duration").alias("end_us"),
    )


def _most_nodes(nodes: DataFrame) -> int:
    """Nodes of the largest trace: a longer chain of links goes round in a circle."""
    return nodes.groupBy("traceId").count().agg(F.max("count")).first()[0] or 0


def fold_ancestors(
    nodes: DataFrame, value: Column, combine: Callable[[Column, Column], Column], cut_lineage=_checkpoint
) -> DataFrame:
    """traceId, id, folded (``value`` of the node and all above it), top (link of the highest one) and next.

    ``combine(above, below)`` joins the folds of two neighbouring stretches of a chain.  next is null but for nodes
    whose chain runs into a circle: it then names a node of the circle, every one of them for some node.
    """
    state = nodes.select(*KEY, value.alias("folded"), F.col("link").alias("top"), F.col("link").alias("next"))
    state, reached, limit = cut_lineage(state), 1, _most_nodes(nodes)
    while not (pending := state.where(F.col("next").isNotNull())).isEmpty() and reached <= limit:
        above = state.select("traceId", F.col("id").alias("next"), F.col("folded").alias("more"), F.col("top").alias("higher"), F.col("next").alias("further"))
        found = F.col("more").isNotNull()
        stepped = pending.join(above, ["traceId", "next"], "left").select(
            *KEY,
            F.when(found, combine(F.col("more"), F.col("folded"))).otherwise(F.col("folded")).alias("folded"),
            F.when(found, F.col("higher")).otherwise(F.col("top")).alias("top"),
            F.col("further").alias("next"),
        )
        state = cut_lineage(state.where(F.col("next").isNull()).unionByName(stepped))
        reached *= 2
    return state


def largest_below(nodes: DataFrame, value: str, cut_lineage=_checkpoint) -> DataFrame:
    """traceId, id and the largest ``value`` among the node and all nodes below it."""
    state = cut_lineage(nodes.select(*KEY, F.col(value).alias("largest"), F.col("link").alias("next")))
    reached, limit = 1, _most_nodes(nodes)
    while not (pending := state.where(F.col("next").isNotNull())).isEmpty() and reached <= limit:
        given = pending.groupBy("traceId", F.col("next").alias("id")).agg(F.max("largest").alias("given"))
        above = state.select("traceId", F.col("id").alias("next"), F.col("next").alias("further"))
        jumped = pending.join(above, ["traceId", "next"], "left").select(*KEY, "largest", F.col("further").alias("next"))
        both = state.where(F.col("next").isNull()).unionByName(jumped).join(given, list(KEY), "left")
        state = cut_lineage(both.select(*KEY, F.greatest("largest", "given").alias("largest"), "next"))
        reached *= 2
    return state.select(*KEY, "largest")


def error_origins(spans: DataFrame, cut_lineage=_checkpoint) -> DataFrame:
    """Failed nodes without a failed child, with their services and the number of failed nodes above them.

    In a circle of links every node lies above every other, and counts once.
    """
    nodes = cut_lineage(call_nodes(spans).select(*KEY, "link", "failed", "services"))
    own = F.col("failed").cast("bigint")

    def both(above: Column, below: Column) -> Column:
        return F.struct((above["n"] + below["n"]).alias("n"), F.least(above["low"], below["low"]).alias("low"))

    folded = fold_ancestors(nodes, F.struct(own.alias("n"), F.col("id").alias("low")), both, cut_lineage)
    endless = folded.where(F.col("next").isNotNull())
    if not endless.isEmpty():
        # A circle is named by its smallest id.  Its nodes become tops that carry the whole circle's count.
        circle = endless.select("traceId", F.col("next").alias("id")).distinct().join(folded, list(KEY)).select(*KEY, F.col("folded.low").alias("low"))
        circle = cut_lineage(circle.join(nodes, list(KEY)).select(*KEY, "low", own.alias("n")))
        whole = circle.groupBy("traceId", "low").agg(F.sum("n").alias("whole"))
        tops = circle.join(whole, ["traceId", "low"]).select(*KEY, "whole")
        cut = nodes.join(tops, list(KEY), "left").withColumn("link", F.when(F.col("whole").isNull(), F.col("link")))
        value = F.struct(F.coalesce("whole", own).alias("n"), F.col("id").alias("low"))
        folded = fold_ancestors(cut_lineage(cut), value, both, cut_lineage)
    failed = nodes.where("failed")
    above_failed = failed.where(F.col("link").isNotNull()).select("traceId", F.col("link").alias("id")).distinct()
    origins = failed.join(above_failed, list(KEY), "left_anti").join(folded, list(KEY))
    return origins.select(*KEY, "services", (F.col("folded.n") - 1).alias("failed_above"))


def _rooted(folded: DataFrame) -> DataFrame:
    """Nodes whose chain ends at a root, not at a missing node or in a circle."""
    return folded.where(F.col("top").isNull() & F.col("next").isNull())


def _length(start: Column, end: Column) -> Column:
    # The difference is taken only inside an interval, so that wrong times far apart do not overflow.
    return F.when(end > start, end - start).otherwise(0)


def critical_paths(spans: DataFrame, cut_lineage=_checkpoint) -> DataFrame:
    """For each trace the chain of nodes, from a root down, that leads to the latest end.

    At every step the path takes the node under which something ends last; unknown ends come last and ties go
    to the smallest id.  self_us is the part of a node's interval outside that of the next node.
    """
    nodes = cut_lineage(call_nodes(spans).select(*KEY, "link", "services", "names", "start_us", "end_us"))
    reach = largest_below(nodes, "end_us", cut_lineage)
    # The best of each parent's children, and of each trace's roots (link null).
    order = F.struct(F.col("largest").isNull(), -F.col("largest"), "id")
    best = nodes.join(reach, list(KEY)).groupBy("traceId", "link").agg(F.min_by("id", order).alias("id"))
    taken = nodes.join(best.select(*KEY, F.lit(0).alias("off")), list(KEY), "left").select(*KEY, "link", F.coalesce("off", F.lit(1)).alias("off"))

    def both(above: Column, below: Column) -> Column:
        return F.struct((above["off"] + below["off"]).alias("off"), (above["n"] + below["n"]).alias("n"))

    folded = fold_ancestors(cut_lineage(taken), F.struct(F.col("off").cast("bigint").alias("off"), F.lit(1).cast("bigint").alias("n")), both, cut_lineage)
    path = _rooted(folded).where(F.col("folded.off") == 0).select(*KEY, (F.col("folded.n") - 1).cast("int").alias("step"))
    path = cut_lineage(path.join(nodes, list(KEY)))
    below = path.select("traceId", (F.col("step") - 1).alias("step"), F.col("start_us").alias("next_start"), F.col("end_us").alias("next_end"))
    shared = _length(F.greatest("start_us", "next_start"), F.least("end_us", "next_end"))
    shared = F.when(F.col("next_end") > F.col("next_start"), shared).otherwise(0)
    own = F.greatest(_length(F.col("start_us"), F.col("end_us")) - shared, F.lit(0))
    return path.join(below, ["traceId", "step"], "left").select(
        "traceId", "step", "id", "services", "names", "start_us", "end_us", F.when(F.col("end_us").isNotNull(), own).alias("self_us")
    )


def path_profile(spans: DataFrame, cut_lineage=_checkpoint) -> DataFrame:
    """For each route through the services, from the root down: traces, nodes, and time not spent in further calls."""
    nodes = cut_lineage(call_nodes(spans).select(*KEY, "link", "service", "start_us", "end_us"))

    def joined(above: Column, below: Column) -> Column:
        repeats = F.get(above, F.size(above) - 1) == F.get(below, F.lit(0))
        return F.concat(above, F.when(repeats, F.slice(below, F.lit(2), F.size(below))).otherwise(below))

    routes = _rooted(fold_ancestors(nodes, F.array_compact(F.array("service")), joined, cut_lineage))
    # What children cover of their parent: sorted by start, each adds what lies past the ends before it.
    parents = nodes.where(F.col("end_us") > F.col("start_us")).select("traceId", F.col("id").alias("link"), F.col("start_us").alias("from"), F.col("end_us").alias("to"))
    children = nodes.where(F.col("end_us") > F.col("start_us")).select("traceId", "link", "start_us", "end_us").join(parents, ["traceId", "link"])
    children = children.select("traceId", "link", F.greatest("start_us", "from").alias("a"), F.least("end_us", "to").alias("b")).where("b > a")
    children = children.groupBy("traceId", "link", "a").agg(F.max("b").alias("b"))
    before = F.max("b").over(Window.partitionBy("traceId", "link").orderBy("a").rowsBetween(Window.unboundedPreceding, -1))
    covered = children.select("traceId", F.col("link").alias("id"), _length(F.greatest("a", before), F.col("b")).alias("us"))
    covered = covered.groupBy(*KEY).agg(F.sum("us").alias("covered"))
    own = F.coalesce(_length(F.col("start_us"), F.col("end_us")), F.lit(0)) - F.coalesce("covered", F.lit(0))
    return (
        routes.select(*KEY, F.array_join("folded", " > ").alias("path"))
        .join(nodes, list(KEY)).join(covered, list(KEY), "left")
        .groupBy("path")
        .agg(F.count_distinct("traceId").alias("traces"), F.count(F.lit(1)).alias("nodes"), F.sum(own).alias("self_us"))
    )
