"""What failed spans have in common."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscope.operators.filters import has_tag, service_col

PROPERTIES = "array<struct<key:string,value:string>>"


def properties() -> Column:
    """Key and value of everything known about a span but its error tag; null values are left out."""
    own = {"service": service_col(), "host": F.col("localEndpoint.ipv4"), "remote": F.col("remoteEndpoint.serviceName"), "name": F.col("name"), "kind": F.col("kind")}
    fixed = F.array(*(F.struct(F.lit(key).alias("key"), value.alias("value")) for key, value in own.items()))
    tags = F.transform(F.map_entries(F.map_filter("tags", lambda k, v: k != "error")), lambda t: F.struct(F.concat(F.lit("tag:"), t["key"]).alias("key"), t["value"].alias("value")))
    return F.filter(F.concat(fixed, F.coalesce(tags, F.array().cast(PROPERTIES))), lambda p: p["value"].isNotNull())


def failure_patterns(spans: DataFrame, support: float = 0.01, cut_lineage=lambda df: df.checkpoint()) -> DataFrame:
    """Properties, alone and in pairs, that at least ``support`` of the failed spans have, with their lift.

    ``spans`` are free of copies.  lift is the share of failures among the spans with the property or pair, divided by that among all spans.
    A pair can only be frequent if both of its properties are, so pairs are made of frequent properties alone.  There are
    at most 1 / ``support`` times as many of those as a failed span has properties on average, which bounds what is broadcast.
    """
    if not 0 < support <= 1:
        raise ValueError(f"support must be above 0 and at most 1, got {support}")
    rows = cut_lineage(spans.select(has_tag("error").alias("failed"), properties().alias("properties")))
    n_failed, n = rows.agg(F.count(F.when(F.col("failed"), 1)), F.count(F.lit(1))).first()
    least = max(1, math.ceil(Decimal(str(support)) * n_failed))
    frequent = rows.where("failed").select(F.explode("properties").alias("property")).groupBy("property").count().where(F.col("count") >= least)
    frequent = cut_lineage(frequent.select("property", F.row_number().over(Window.orderBy("property")).alias("place")))

    first, second = (frequent.select(F.col("place").alias(at), F.col("property").alias(f"{at}_property")) for at in ("first", "second"))
    # Each frequent property with itself, for the property alone, and with the frequent ones that follow in the same span.
    held = rows.select("failed", "properties", F.posexplode("properties").alias("i", "first_property")).join(F.broadcast(first), "first_property")
    following = F.explode(F.slice("properties", F.col("i") + 1, F.size("properties")))
    pairs = held.select("failed", "first", following.alias("second_property")).join(F.broadcast(second), "second_property")
    counts = pairs.groupBy(F.least("first", "second").alias("first"), F.greatest("first", "second").alias("second")).agg(
        F.count(F.when(F.col("failed"), 1)).alias("failed"), F.count(F.lit(1)).alias("spans")
    )
    named = counts.where(F.col("failed") >= least).join(F.broadcast(first), "first").join(F.broadcast(second), "second")
    other = F.when(F.col("first") != F.col("second"), F.col("second_property"))
    return named.select(
        F.col("first_property.key").alias("key1"), F.col("first_property.value").alias("value1"), other["key"].alias("key2"), other["value"].alias("value2"),
        "failed", "spans", (F.col("failed") / F.col("spans") / F.lit(n_failed / n if n_failed else 1.0)).alias("lift"),
    )
