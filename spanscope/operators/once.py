"""Evaluate expensive per-row expressions exactly once.

Catalyst pushes a filter below the projection that defines the columns it tests by
substituting the defining expressions, so a filter on a parsed JSON field would parse
the JSON again in the filter.  A one-element generator (``inline(array(struct(...)))``)
is a boundary a filter on its output cannot cross: each expression inside it runs once
per row, whatever filters follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep, **columns: Column) -> DataFrame:
    """``df``'s ``keep`` columns plus the named ``columns``, each computed once per row."""
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
