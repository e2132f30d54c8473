"""Span filters.  Comparisons are exact and case-sensitive.

Negative filters use SQL inequality, so they also drop nulls: a span without a kind
is not "not CLIENT".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanscope.functions.time import LOOKBACK_MS, cutoff_micros


def recent(df: DataFrame, as_of=None, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Spans at or after the lookback cutoff; no upper bound; null times dropped."""
    return df.where(F.col("timestamp") >= F.lit(cutoff_micros(as_of, lookback_ms)))


def older(df: DataFrame, as_of=None, lookback_ms: int = LOOKBACK_MS) -> DataFrame:
    """Spans at or before the cutoff; a null time counts as 0 (the epoch) and is kept."""
    return df.where(F.coalesce(F.col("timestamp"), F.lit(0)) <= F.lit(cutoff_micros(as_of, lookback_ms)))


def not_kind(df: DataFrame, kind: str = "CLIENT") -> DataFrame:
    """Drop spans of ``kind``; spans without a kind are dropped too."""
    return df.where(F.col("kind") != kind)


def not_name(df: DataFrame, name: str = "get") -> DataFrame:
    """Drop spans named ``name``; spans without a name are dropped too."""
    return df.where(F.col("name") != name)


def named(df: DataFrame, excluded=("get", "post")) -> DataFrame:
    """Spans whose name is present and none of ``excluded`` ('GET' or 'null' text stay)."""
    return df.where(F.col("name").isNotNull() & ~F.col("name").isin(*excluded))


def of_kind(df: DataFrame, kind: str = "SERVER") -> DataFrame:
    """Spans of exactly one kind."""
    return df.where(F.col("kind") == kind)


def tag_equals(df: DataFrame, key: str = "http.method", value: str = "POST") -> DataFrame:
    """Spans whose tag ``key`` equals ``value``; null tags or a missing key drop the span."""
    return df.where(F.col("tags")[key] == value)


def service_col() -> Column:
    return F.col("localEndpoint.serviceName")


def of_service(df: DataFrame, service: str) -> DataFrame:
    """Spans reported by ``service`` (local endpoint); a null endpoint drops the span."""
    return df.where(service_col() == service)


def has_tag(key: str = "error") -> Column:
    """True when the span's tags carry ``key`` (any value); false for null tags."""
    return F.coalesce(F.map_contains_key(F.col("tags"), F.lit(key)), F.lit(False))
