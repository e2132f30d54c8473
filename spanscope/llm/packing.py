"""Packing tokenised documents into training sequences with as little padding as possible.

Pieces of equal length are interchangeable, so the plan is made on how many there are of each length:
at most one number for each length up to the sequence size, whatever the corpus. Each sequence is
filled greedily with the longest piece that fits; if a gap stays, its smallest piece gives way to two others that
fill the wider gap more tightly (best-two-fit). Spark then ranks the pieces of each length and looks up
the place of every rank in the plan.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.store import stored
from spanscope.llm.tokens import load_byte_tokenizer

SEQUENCE = 2048
#: The id that ends each document.
END = 0
#: Pieces of one length are ranked in this many groups.
RANK_GROUPS = 256


def plan_sequences(counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Sequences as (lengths of their pieces, number of such sequences).

    ``counts[n]`` is the number of pieces of length n; the last index is the size of a sequence.
    """
    left, size, plan = counts.astype(np.int64), len(counts) - 1, []
    lengths = np.arange(size + 1)

    def longest_up_to(limit: np.ndarray | int) -> np.ndarray | int:
        return np.maximum.accumulate(np.where(left > 0, lengths, 0))[limit]

    while longest := int(longest_up_to(size)):
        pieces, gap = [], size
        while fits := int(longest_up_to(gap)) if pieces else longest:
            pieces.append(fits)
            left[fits] -= 1
            gap -= fits
        if gap and len(pieces) > 1:
            room = gap + pieces[-1]
            first = lengths[: room + 1]
            second = longest_up_to(room - first)
            possible = (left[first] > 0) & (second > 0) & ((first != second) | (left[first] > 1))
            both = np.where(possible, first + second, 0)
            best = int(both.argmax())
            if both[best] > pieces[-1]:
                left[pieces.pop()] += 1
                pieces += [best, int(second[best])]
                np.subtract.at(left, pieces[-2:], 1)
        used, often = np.unique(pieces, return_counts=True)
        more = int((left[used] // often).min())
        left[used] -= more * often
        plan.append((pieces, 1 + more))
    return plan


def _places(plan: list[tuple[list[int], int]]) -> tuple[np.ndarray, ...]:
    """The plan by piece: length, first rank within that length, sequence of that rank, offset; sorted by the first two."""
    rows, used, sequence = [], {}, 0
    for pieces, times in plan:
        offset = 0
        for length in pieces:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), dtype=np.int64).reshape(-1, 4).T)


def tokenised(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Documents as token pieces of ``size`` at most: doc_id, piece, start, length, ids_crc32 and, if asked for, ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_byte_tokenizer(tokenizer_dir)
        names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
        for batch in batches:
            rows, ids = [], []
            for row, text in enumerate(batch.column("text")):
                tokens = np.array(array("I", encode(text.as_py() or "") + [END]), dtype="<u4")
                ends = np.arange(len(tokens), 0, -size)[::-1]
                for piece, end in enumerate(ends):
                    part = tokens[max(0, end - size) : end]
                    rows.append((row, piece, end - len(part), len(part), zlib.crc32(part.tobytes())))
                    if with_ids:
                        ids.append(part)
            row, *columns = np.array(rows, dtype=np.int64).reshape(-1, 5).T
            arrays = [batch.column("doc_id").take(pa.array(row)), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])]
            yield pa.RecordBatch.from_arrays(arrays + [pa.array(ids, pa.list_(pa.int32()))] * with_ids, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Every document's tokens, ended by id 0, placed in sequences of ``size`` tokens at most.

    Returns one row for each piece: doc_id, piece (from 0), start (tokens of the document before it),
    length, ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id, offset in the
    sequence, and with ``with_ids`` the ids. Only documents longer than a sequence are cut, and only their first piece may
    be shorter than ``size``. A null text is empty and gives one piece, the end id. Rows that repeat a
    doc_id are packed one by one. Other columns are ignored. ``tokenizer_dir`` holds the vocabulary
    and defaults to the environment variable TOKENIZER_DIR; executors read it at the same path.
    """
    pieces = tokenised(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"], size, with_ids)
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.pmod(F.xxhash64("row"), F.lit(RANK_GROUPS)))
    pieces = stored(pieces, "pieces")
    # A piece that fills a sequence has one of its own, with a negative number; only the others are ranked and placed.
    names = [c for c in pieces.columns if c not in ("row", "part")]
    full = pieces.where(F.col("length") == size).select(*names, (-F.col("row") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.where(F.col("length") < size)
    groups = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(size + 1, np.int64)
    for length, n in groups.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    length, first, sequence, offset = _places(plan_sequences(counts))
    keys = length * (1 << 48) + first

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    # There are no more than size * RANK_GROUPS groups.
    ranked = pieces.withColumn("rank", rank).join(F.broadcast(groups), ["length", "part"])
    ranked = ranked.select(*names, (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, batch.column("length").to_numpy() * (1 << 48) + rank, side="right") - 1
            columns = batch.select(batch.schema.names[:-1])
            yield pa.RecordBatch.from_arrays(
                [*columns.columns, pa.array(sequence[at] + rank - first[at]), pa.array(offset[at])],
                [*columns.schema.names, "sequence_id", "offset"],
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranked.schema if f.name != "rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long").union(full)
