"""Small histogram gradient-boosted trees for two classes, kept as flat arrays.

Fitted on a bounded sample on the driver, then sent with the job: scoring walks all trees for a whole
batch of rows with a few array operations for each level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a classifier is fitted on at most.
SAMPLE = 20_000


def labelled_sample(labels: DataFrame, label: str, rows: int = SAMPLE) -> DataFrame:
    """Up to ``rows`` of the rows with an id and a label of 0 or 1, chosen by a hash of the id: doc_id and label."""
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    return usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


@dataclass
class Trees:
    """Complete binary trees: for each tree its inner nodes' features and cuts, level by level, and its leaves' values."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    base: float

    def raw(self, rows: np.ndarray) -> np.ndarray:
        """Log-odds of class 1 for each row."""
        inner, total, each = self.feature.shape[1], np.full(len(rows), self.base), np.arange(len(rows))
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > cut[node])
            total += value[node - inner]
        return total

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(rows), -30, 30)))


def fit_trees(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64) -> Trees:
    """Logistic-loss boosting over feature histograms. Without rows of both classes the trees are constant."""
    n, width = rows.shape
    share = np.clip((labels.sum() + 0.5) / (n + 1), 1e-3, 1 - 1e-3)
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    flat = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    if len(np.unique(labels)) < 2:
        return flat
    # Cuts lie half-way between neighbouring values.
    edges = []
    for column in rows.T:
        values = np.unique(np.quantile(column, np.linspace(0, 1, bins), method="nearest"))
        edges.append(np.append((values[1:] + values[:-1]) / 2, np.full(bins - len(values), np.inf)))
    codes = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    edges = np.array([np.append(e, np.inf)[:bins] for e in edges])
    place = codes + np.arange(width) * bins
    raw = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-raw))
        slope, weight = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * width * bins + place).ravel()
            sums = [np.bincount(at, np.repeat(x, width), count * width * bins).reshape(count, width, bins) for x in (slope, weight)]
            (left, left_w), (all_, all_w) = (np.cumsum(s, axis=2) for s in sums), (s.sum(axis=2, keepdims=True) for s in sums)
            gain = left**2 / (left_w + 1) + (all_ - left) ** 2 / (all_w - left_w + 1) - all_**2 / (all_w + 1)
            gain[(left_w < 0.5) | (all_w - left_w < 0.5)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            feature, code = np.divmod(best, bins)
            useless = gain.reshape(count, -1).max(axis=1) <= 1e-9
            flat.feature[t, first : first + count] = feature
            flat.cut[t, first : first + count] = np.where(useless, np.inf, edges[feature, code])
            own = node - first
            node = 2 * node + 1 + (rows[np.arange(n), feature[own]] > flat.cut[t, node])
        leaf = node - inner
        flat.value[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        raw += flat.value[t, leaf]
    return flat


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scores and the non-decreasing share of class 1 at them that fits best, for interpolation between them."""
    pools: list[list[float]] = []
    for score, label in sorted(zip(scores.tolist(), labels.tolist(), strict=True)):
        pools.append([label, 1, score, score])
        while len(pools) > 1 and (pools[-2][3] == pools[-1][2] or pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            total, count, _, high = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2], high]
    at = [x for pool in pools for x in pool[2:]]
    return np.array(at), np.array([pool[0] / pool[1] for pool in pools for _ in range(2)])
