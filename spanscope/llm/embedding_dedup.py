"""Near-duplicate vectors by an exact range join in metric space.

Every vector's home is the cell of its nearest pivot. If two unit vectors are no further apart than the
range, each of them is no further than that from the plane between their pivots (triangle
inequality), so a vector also visits each cell whose plane is within the range. Cells then join
on their own: all neighbours of a cell's residents are in it, and no pair outside is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.components import components
from spanscope.llm.store import stored

#: Cells are meant to have this many residents; larger ones are split into blocks of that size.
RESIDENTS = 4096
#: Bounds on the number of pivots, which every task receives.
PIVOTS = (16, 4096)
#: Visitors that one group takes, and visitors compared at a time.
VISITORS, SLICE = 100_000, 512


def _matrix(column: pa.Array, size: int, kind: type = np.float64) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), size)


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares from over- or underflowing.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cells_in_range(unit: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Home cell of each vector, and for each vector and cell whether it has to be there."""
    square = np.maximum(0, 2 - 2 * unit @ pivots.T)
    home = square.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    past = square - square[np.arange(len(unit)), home][:, None]
    return home, past <= 2 * between * reach + 1e-9


def _places(counts: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each n of ``counts``, one after another."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class Cell:
    """Residents of a cell, which count their neighbours among visitors and gather links that keep them connected."""

    def __init__(self, ids: list[int], unit: np.ndarray, least: float):
        self.ids, self.unit, self.least = np.array(ids), unit, least
        self.narrow = unit.astype(np.float32)
        self.count = np.zeros(len(ids), np.int64)
        self.label = np.arange(len(ids))
        self.links: list[np.ndarray] = []

    def meet(self, ids: np.ndarray, unit: np.ndarray, weight: np.ndarray) -> None:
        # Single precision finds candidates with a margin; double precision decides.
        own, other = np.nonzero(self.narrow @ unit.astype(np.float32).T >= self.least - 1e-4)
        near = (self.ids[own] != ids[other]) & (np.einsum("ij,ij->i", self.unit[own], unit[other]) >= self.least)
        own, other = own[near], other[near]
        if not len(own):
            return
        np.add.at(self.count, own, weight[other])
        while True:
            low = np.full(len(ids), len(self.ids))
            np.minimum.at(low, other, self.label[own])
            label = self.label.copy()
            np.minimum.at(label, own, low[other])
            changed = np.flatnonzero(label != self.label)
            if not len(changed):
                break
            self.links.append(np.stack([self.ids[changed], self.ids[label[changed]]]))
            self.label = label
        met = np.unique(other)
        self.links.append(np.stack([ids[met], self.ids[low[met]]]))

    def result(self) -> pa.RecordBatch:
        """Rows (a, b, n): links a-b with n null, and neighbour counts n of a with b null."""
        a, b = np.unique(np.concatenate(self.links, axis=1), axis=1) if self.links else np.zeros((2, 0), np.int64)
        none = pa.nulls(len(self.ids), pa.int64())
        return pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([pa.array(a), pa.array(self.ids)]),
                pa.concat_arrays([pa.array(b), none]),
                pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(self.count)]),
            ],
            ["a", "b", "n"],
        )


def _range_join(joined: DataFrame, size: int, least: float) -> DataFrame:
    """Links and neighbour counts, as in Cell.result, of different vectors with ``size`` components: node, weight, embedding."""
    reach = math.sqrt(2 - 2 * least)
    total = joined.count()

    wanted = min(max(PIVOTS[0], math.ceil(total / RESIDENTS)), PIVOTS[1])
    sample = joined.orderBy(F.xxhash64("embedding")).limit(wanted).select("embedding").collect()
    pivots = _unit(np.array([row[0] for row in sample]).reshape(-1, size)) if sample else np.ones((1, size))

    def homes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, there = cells_in_range(_unit(_matrix(batch.column(0), size)), pivots, reach)
            counts = [np.bincount(home, minlength=len(pivots)), there.sum(axis=0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots)), pa.int32()), *map(pa.array, counts)], ["cell", "residents", "visitors"])

    met = joined.select("embedding").mapInArrow(homes, "cell int, residents long, visitors long").groupBy("cell").agg(F.sum("residents"), F.sum("visitors")).collect()
    blocks, turns = np.ones((2, len(pivots)), np.int64)
    for cell, residents, visitors in met:
        blocks[cell] = max(1, math.ceil(residents / RESIDENTS))
        turns[cell] = max(1, math.ceil(visitors / VISITORS))
    # Groups are numbered by cell, then by block, then by turn.
    groups = np.cumsum(blocks * turns) - blocks * turns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Residents go to every turn of their block, visitors to one turn of every block."""
        for batch in batches:
            home, there = cells_in_range(_unit(_matrix(batch.column("embedding"), size)), pivots, reach)
            spread = batch.column("spread").to_numpy()
            at, cell = np.nonzero(there)
            row = np.repeat(np.arange(len(home)), turns[home])
            own = groups[home[row]] + spread[row] % blocks[home[row]] * turns[home[row]] + _places(turns[home])
            visit, block = np.repeat(np.arange(len(at)), blocks[cell]), _places(blocks[cell])
            at, cell = at[visit], cell[visit]
            met = groups[cell] + block * turns[cell] + spread[at] // RESIDENTS % turns[cell]
            for visits, (row, group) in enumerate(((row, own), (at, met))):
                for part in range(0, len(row), 10_000):
                    some = slice(part, part + 10_000)
                    taken = batch.select(["node", "weight", "embedding"]).take(pa.array(row[some]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(group[some], pa.int64()), pa.array(np.full(len(taken), visits, np.int32)), *taken.columns],
                        ["cell", "visits", "node", "weight", "embedding"],
                    )

    spread = joined.select("node", "weight", "embedding", F.pmod(F.xxhash64("node"), F.lit(1 << 40)).alias("spread"))
    dealt = spread.mapInArrow(deal, "cell long, visits int, node long, weight long, embedding array<double>")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Groups come one after another, residents first."""
        current, ids, parts, cell = None, [], [], None
        for batch in batches:
            groups, visits = batch.column("cell").to_numpy(), batch.column("visits").to_numpy()
            nodes, weights = batch.column("node").to_numpy(), batch.column("weight").to_numpy()
            unit = _unit(_matrix(batch.column("embedding"), size)) if len(groups) else None
            cuts = np.flatnonzero((np.diff(groups) != 0) | (np.diff(visits) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(groups)], strict=True):
                if start == end:
                    continue
                if groups[start] != current:
                    if cell:
                        yield cell.result()
                    current, ids, parts, cell = groups[start], [], [], None
                if not visits[start]:
                    ids += nodes[start:end].tolist()
                    parts.append(unit[start:end])
                    continue
                if cell is None and ids:
                    cell = Cell(ids, np.concatenate(parts), least)
                for i in range(start, end if cell else start, SLICE):
                    some = slice(i, min(i + SLICE, end))
                    cell.meet(nodes[some], unit[some], weights[some])
        if cell:
            yield cell.result()

    return dealt.repartition("cell").sortWithinPartitions("cell", "visits").mapInArrow(join, "a long, b long, n long")


def near_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Links between vectors whose cosine, in double precision, is ``least`` or more.

    ``vectors`` has vec_id and embedding (an array of numbers). Returns vec_id (as long), n_links (other
    rows linked directly), component_id (smallest vec_id that links reach, its own included) and kept
    (vec_id is component_id), one row for each input row. Vectors link only with others of
    their length; those that are null, empty, zero, or hold a null or non-finite component link with nothing. Rows that repeat
    a vec_id are linked as any other rows. Rows without vec_id count as links of others, and
    have no component_id unless a linked row has one. Other columns are ignored.
    """
    if not 0 < least < 1:
        raise ValueError("least must lie between 0 and 1")
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = vectors.withColumn("embedding", F.when(usable, F.col("embedding")))
    # Equal vectors are joined as one, however many there are; node numbers them.
    distinct = vectors.where(F.col("embedding").isNotNull()).groupBy("embedding")
    distinct = distinct.agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("weight"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = [stored(_range_join(distinct.where(F.size("embedding") == size), size, least), "vector-links") for size, _ in sizes]
    found = reduce(DataFrame.union, found) if found else vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    counts = found.where(F.col("b").isNull()).groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    known = components(found.where(F.col("b").isNotNull()).select("a", "b"))

    nodes = distinct.join(counts, "node", "left").join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(smallest, "component").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"
    )
    own = F.coalesce("component_id", "vec_id")
    return vectors.join(nodes, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept")
    )
