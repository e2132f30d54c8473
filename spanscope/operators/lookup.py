"""Broadcast lookups against small reference tables, with the size checked first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of keys shipped to every task; beyond it the lookup is a shuffled semi-join.
MAX_BROADCAST_KEYS = 1_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """``small`` with a broadcast hint when it holds at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap even when
    the table is unexpectedly large; then the join falls back to a shuffle.
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def keep_keys(df: DataFrame, key: Column, keys: DataFrame, key_col: str, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals some non-null ``keys[key_col]``; each row at most once."""
    distinct_keys = keys.select(F.col(key_col).alias("_lookup_key")).where(F.col("_lookup_key").isNotNull()).distinct()
    shipped = bounded_broadcast(distinct_keys, max_rows)
    return df.join(shipped, key == F.col("_lookup_key"), "left_semi")
