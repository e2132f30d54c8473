"""Dropping lines that many documents share, with two Bloom filters ahead of the exact count.

Tasks build one filter of the line hashes they have seen once and one of those seen twice. Merged over
all tasks, the second holds every line of two or more documents, plus a few false hits. Only lines
that it holds are shuffled and counted exactly, so its size changes the work and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.store import stored

#: Bits of each Bloom filter, a power of two: 16 MB, which is what every executor gets.
FILTER_BITS = 1 << 27
PROBES = 4
#: Filters are merged in segments of this many bits, so that no task holds all of them.
SEGMENT = 1 << 16
#: Line hashes that a task gathers before it hands on a filter.
FLUSH = 2_000_000
#: A line with more than this share of all suspected repeats is joined by broadcast.
FREQUENT_SHARE = 0.001
BLANKS = " \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """For each line its key: stripped, A-Z lower-cased, in UTF-8; None if it is too short to be dropped."""
    # bytes.lower() changes A-Z only.
    stripped = (line.strip(BLANKS) for line in (text or "").split("\n"))
    return [key.encode().lower() if len(key) >= min_chars else None for key in stripped]


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Filter positions of 64-bit hashes, one row for each probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)])


def _distinct_keys(text: str | None, min_chars: int) -> set[bytes]:
    keys = set(line_keys(text, min_chars))
    keys.discard(None)
    return keys


def _seen_twice(docs: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The merged filter of line hashes that occur in two or more documents, one byte for eight bits."""

    def partial(hashes: list[int]) -> pa.RecordBatch:
        distinct, counts = np.unique(np.array(hashes, dtype=np.uint64), return_counts=True)
        parts = []
        for some in (distinct, distinct[counts > 1]):
            at = np.unique(_positions(some, bits))
            cuts = np.searchsorted(at, np.arange(0, bits + 1, SEGMENT, dtype=np.uint64))
            low = (at % np.uint64(SEGMENT)).astype("<u2")
            parts.append([low[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)])
        used = [i for i, once in enumerate(parts[0]) if once]
        return pa.RecordBatch.from_pydict(
            {"segment": pa.array(used, pa.int32()), "once": [parts[0][i] for i in used], "twice": [parts[1][i] for i in used]}
        )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes: list[int] = []
        for batch in batches:
            for text in batch.column(0):
                hashes += map(xxhash.xxh3_64_intdigest, _distinct_keys(text.as_py(), min_chars))
                if len(hashes) >= FLUSH:
                    yield partial(hashes)
                    hashes = []
        if hashes:
            yield partial(hashes)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by segment; one segment is held at a time."""
        current, once, twice = -1, np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()), "twice": [np.packbits(twice).tobytes()]})

        for batch in batches:
            for segment, seen, again in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if segment != current:
                    if current >= 0:
                        yield done()
                    current, once, twice = segment, np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)
                at = np.frombuffer(seen, "<u2")
                twice[at[once[at]]] = True
                once[at] = True
                twice[np.frombuffer(again, "<u2")] = True
        if current >= 0:
            yield done()

    parts = docs.select("text").mapInArrow(build, "segment int, once binary, twice binary")
    merged = parts.repartition("segment").sortWithinPartitions("segment").mapInArrow(merge, "segment int, twice binary")
    filter_ = np.zeros(bits // 8, np.uint8)
    # One row for each segment: bits / 8 bytes in all.
    for segment, twice in merged.collect():
        filter_[segment * SEGMENT // 8 : (segment + 1) * SEGMENT // 8] = np.frombuffer(twice, np.uint8)
    return filter_


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` without lines found in ``min_docs`` or more documents, except in the largest doc_id with the line.

    Lines are compared stripped of blanks and with A-Z in lower case; those under ``min_chars``
    characters always stay. Returns doc_id, text (the lines that stay, joined by line feeds), n_lines
    (before dropping) and n_dropped, one row for each input row. A null or empty text is one empty
    line. Every row counts as a document; rows that repeat the largest doc_id all keep the line, and a
    null doc_id ranks below all others. ``min_docs`` is 2 at least. Other columns are ignored.
    """
    if min_docs < 2 or filter_bits < SEGMENT or filter_bits & (filter_bits - 1):
        raise ValueError(f"min_docs must be 2 at least and filter_bits a power of two from {SEGMENT} on")
    docs = docs.select("doc_id", "text")
    shared = docs.sparkSession.sparkContext.broadcast(_seen_twice(docs, min_chars, filter_bits))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        twice = shared.value
        for batch in batches:
            keys, ends, lines = [], [], []
            for text in batch.column("text").to_pylist():
                keys += _distinct_keys(text, min_chars)
                ends.append(len(keys))
                lines.append((text or "").count("\n") + 1)
            at = _positions(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys)), filter_bits)
            hit = ((twice[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1).all(axis=0)
            suspects = [[keys[i] for i in np.flatnonzero(hit[a:b]) + a] for a, b in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lines, pa.int64()), pa.array(suspects, pa.list_(pa.binary()))],
                ["doc_id", "text", "n_lines", "suspects"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    probed = docs.mapInArrow(probe, f"doc_id {kind}, text string, n_lines long, suspects array<binary>")
    # The written row number tells repeated rows apart.
    probed = stored(probed.withColumn("row", F.monotonically_increasing_id()), "shared-lines")

    suspects = probed.select("row", "doc_id", F.explode("suspects").alias("key"))
    repeats = suspects.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keep")).where(F.col("n") >= min_docs)
    # Lines with more than a fixed share of all hits are few, so their digests are broadcast; the others are shuffled.
    is_frequent = F.col("n") > suspects.count() * FREQUENT_SHARE
    frequent = repeats.where(is_frequent).select(F.sha2("key", 256).alias("digest"), F.struct("keep").alias("known"))
    found = suspects.withColumn("digest", F.sha2("key", 256)).join(F.broadcast(frequent), "digest", "left")
    rare = found.where(F.col("known").isNull()).select("row", "doc_id", "key").join(repeats.where(~is_frequent), "key")
    drops = found.where(F.col("known").isNotNull()).select("row", "doc_id", "key", "known.keep").union(rare.select("row", "doc_id", "key", "keep"))
    drops = drops.where(~F.col("doc_id").eqNullSafe(F.col("keep")))
    drops = drops.groupBy("row").agg(F.collect_list("key").alias("drops"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, dropped = [], []
            for text, drops in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist(), strict=True):
                gone = set(drops or ())
                lines = (text or "").split("\n")
                kept = [line for line, key in zip(lines, line_keys(text, min_chars), strict=True) if key not in gone]
                texts.append("\n".join(kept))
                dropped.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), batch.column("n_lines"), pa.array(dropped, pa.int64())],
                ["doc_id", "text", "n_lines", "n_dropped"],
            )

    suspected = probed.where(F.size("suspects") > 0).join(drops, "row", "left").select("doc_id", "text", "n_lines", "drops")
    clean = probed.where(F.size("suspects") == 0)
    return suspected.mapInArrow(cut, f"doc_id {kind}, text string, n_lines long, n_dropped long").unionByName(
        clean.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "n_lines", F.lit(0).cast("long").alias("n_dropped"))
    )
