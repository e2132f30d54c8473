"""Choosing documents so that domains, languages and sources reach their target shares of the tokens.

The budget runs down a tree, for example from domains to languages to sources. The children of a node get
shares by weight, but none gets more than its documents hold when each is used as often as allowed.
What one child cannot take goes to its siblings; only what none of them can take is left to the levels
above. A source's documents are then taken in a seeded order, epoch after epoch, until its budget is
met. All of it is DataFrame work, and no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.store import stored

#: Bits of a document's place in the order that pick its slice. Only the slice in which a budget ends is sorted.
SLICE_BITS = 12
#: Sources up to this number are broadcast to the documents.
BROADCAST_SOURCES = 100_000
#: Share of all tokens that is used even if some weights cannot be met with it.
LEAST_SHARE = 0.5
Tree = Mapping[str, tuple[str, Mapping[str, float]]]


def _weight(node: str, weights: Mapping[str, float]) -> Column:
    """The weight of the node named in a column; names that are not listed weigh 1."""
    weight = F.lit(1.0)
    for name, value in weights.items():
        weight = F.when(F.col(node) == name, float(value)).otherwise(weight)
    return weight


def largest_total(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]]) -> float:
    """The most tokens that ``leaves``, as in budgets, can give with every listed weight met.

    Levels below the last one with listed weights only share out what their parents get and do not bound it.
    """
    last = max((i for i, listed in enumerate(weights.values()) if listed), default=len(weights) - 1)
    for level, listed in weights.items():
        leaves = leaves.where(_weight(level, listed) > 0)
    leaves = leaves.where("room > 0").withColumn("part", F.lit(1.0))
    path: list[str] = []
    totals = []
    for level, listed in list(weights.items())[: last + 1]:
        parent, path = list(path), [*path, level]
        nodes = leaves.groupBy(*path).agg(F.sum("room").alias("r"), F.max("part").alias("above")).withColumn("w", _weight(level, listed))
        nodes = nodes.withColumn("part", F.col("above") * F.col("w") / F.sum("w").over(Window.partitionBy(*parent)))
        totals.append(nodes.agg(F.min(F.col("r") / F.col("part"))).first()[0] or 0.0)
        leaves = leaves.drop("part").join(nodes.select(*path, "part"), path)
    return min(totals, default=0.0)


def budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float) -> DataFrame:
    """``leaves`` with budget, the tokens each shall give, out of ``total``.

    ``leaves`` has a column for each level, named as in ``weights`` from the top, and room, the tokens it can give.
    """
    path: list[str] = []
    for level, listed in weights.items():
        leaves = leaves.withColumn("room", F.when(_weight(level, listed) > 0, F.col("room")).otherwise(0))
    leaves = leaves.withColumn("budget", F.lit(float(total)))
    for level, listed in weights.items():
        parent, path = list(path), [*path, level]
        nodes = leaves.groupBy(*path).agg(F.sum("room").cast("double").alias("r"), F.max("budget").alias("above")).withColumn("w", _weight(level, listed))
        # Water rises in joined vessels: with siblings in the order in which they fill up, the first that does not
        # fill shows the level at which it stays.
        nodes = nodes.withColumn("rim", F.when(F.col("w") > 0, F.col("r") / F.col("w")))
        order = Window.partitionBy(*parent).orderBy(F.asc_nulls_last("rim"), level)
        full = F.coalesce(F.sum("r").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("water", F.when(F.col("w") > 0, (F.col("above") - full) / rest))
        first_open = F.min(F.when(F.col("water") < F.col("rim"), F.struct("rim", level, "water"))).over(Window.partitionBy(*parent))
        nodes = nodes.withColumn("share", F.when(F.col("w") > 0, F.least("r", F.coalesce(first_open["water"] * F.col("w"), "r"))).otherwise(0.0))
        leaves = leaves.join(nodes.select(*path, "share"), path).withColumn("budget", F.col("share")).drop("share")
    return leaves


def mix(docs: DataFrame, tree: Tree, share: float | None = None, epochs: int = 2, seed: int = 0) -> DataFrame:
    """``docs`` chosen so that their tokens meet the weights of ``tree`` as nearly as the documents allow.

    ``tree`` gives the levels from the top: a name, the SQL expression that finds a row's node, and the weights of nodes
    among their siblings. Nodes that are not listed weigh 1, those with weight 0 give nothing, and null is the node "unknown". The budget
    is ``share`` of all tokens, which are words between blanks; by default it is as large as the listed weights allow, and
    at least LEAST_SHARE of all, so that a node with few documents does not keep the others out. A document is used ``epochs`` times at most.

    Returns the columns of ``docs``, tokens and epoch (from 0), one row for each use; columns of these names
    are replaced. Within a source and epoch, documents are taken in an order that ``seed`` sets, until the budget is met to within
    half a document. Texts without words, null ones among them, cost nothing and are taken if their place comes up. Rows that are
    equal in doc_id and text have the same place in the order and are taken together.
    """
    levels = [f"_{i}" for i in range(len(tree))]
    nodes = [F.coalesce(F.expr(node).cast("string"), F.lit("unknown")).alias(level) for level, (node, _) in zip(levels, tree.values(), strict=True)]
    weights = {level: listed for level, (_, listed) in zip(levels, tree.values(), strict=True)}
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("_tokens")
    names = [c for c in docs.columns if c not in ("tokens", "epoch")]
    keyed = docs.select(*(F.col(f"`{c}`") for c in names), *nodes, tokens, F.xxhash64("doc_id", "text").alias("_key"))

    def place(epoch: Column) -> Column:
        return F.xxhash64(F.lit(seed), epoch.cast("int"), "_key")

    measured = stored(keyed.select(*levels, "_tokens", "_key"), "measured")
    leaves = stored(measured.groupBy(*levels).agg(F.sum("_tokens").alias("held")), "sources")
    total = leaves.agg(F.sum("held")).first()[0] or 0
    leaves = leaves.withColumn("room", F.col("held") * epochs)
    budget = max(total * LEAST_SHARE, largest_total(leaves, weights)) if share is None else total * share
    leaves = budgets(leaves, weights, budget)
    # Rounded up, so that a budget that is met but for a rounding error needs no document more.
    leaves = leaves.withColumn("whole", F.when(F.col("held") > 0, F.floor((F.col("budget") + 1e-6) / F.col("held"))).otherwise(0).cast("int"))
    leaves = stored(leaves.select(*levels, "whole", F.greatest(F.col("budget") - F.col("whole") * F.col("held"), F.lit(0.0)).alias("rest")), "budgets")

    partial = leaves.where("rest > 0.5")
    placed = measured.join(partial, levels).withColumn("place", place(F.col("whole"))).withColumn("slice", F.shiftright("place", 64 - SLICE_BITS))
    slices = placed.groupBy(*levels, "slice").agg(F.sum("_tokens").alias("n"), F.max("rest").alias("rest"))
    upto = F.sum("n").over(Window.partitionBy(*levels).orderBy("slice"))
    last = slices.withColumn("upto", upto).where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("n") < F.col("rest")))
    last = last.select(*levels, "slice", (F.col("upto") - F.col("n")).alias("before"))
    within = placed.join(last, [*levels, "slice"])
    # The document in which the budget ends is taken if at least half of it fits.
    half = F.col("before") + F.sum("_tokens").over(Window.partitionBy(*levels).orderBy("place")) - F.col("_tokens") / 2
    fits = within.withColumn("fits", F.when(half <= F.col("rest"), F.col("place")))
    lower = F.when(F.col("slice") > -(1 << SLICE_BITS - 1), F.shiftleft("slice", 64 - SLICE_BITS) - 1)
    cuts = fits.groupBy(*levels, "slice").agg(F.max("fits").alias("fits")).select(*levels, F.coalesce("fits", lower).alias("cut"))

    plan = stored(leaves.select(*levels, "whole").join(cuts, levels, "left"), "cuts")
    plan = F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan
    once_more = F.when(place(F.col("whole")) <= F.col("cut"), F.array("whole")).otherwise(F.array().cast("array<int>"))
    whole = F.when(F.col("whole") > 0, F.sequence(F.lit(0), F.col("whole") - 1)).otherwise(F.array().cast("array<int>"))
    return keyed.join(plan, levels).select(
        *(F.col(f"`{c}`") for c in names), F.col("_tokens").alias("tokens"), F.explode(F.concat(whole, once_more)).alias("epoch")
    )
