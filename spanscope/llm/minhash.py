"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets confirm them.

Each permutation of the shingle hashes gives two signature values, its minimum and its maximum. Six
values make a band, and documents that agree in a band share a bucket. Buckets are never expanded
into pairs. First every member is compared with its bucket's smallest document, which settles most
buckets. Buckets that still hold several components are compared in blocks of bounded size inside
tasks, which hand on only the links that join components.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.components import components
from spanscope.llm.store import stored
from spanscope.llm.words import MIX, word_hashes

BAND_ROWS = 6
#: Chance that a pair just at the threshold shares no band.
MISS = 1e-5
#: Documents of one bucket that a task compares at a time.
BLOCK = 512
SALTS = 32


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words, with A-Z in lower case.

    A text with fewer words is one shingle; one without words has none.
    """
    hashes, _ = word_hashes(text or "")
    if 0 < len(hashes) < words:
        # Starting from the number of words keeps short texts apart from runs in longer ones.
        return np.array([functools.reduce(lambda total, word: (total * int(MIX) + int(word)) % (1 << 64), hashes, len(hashes))], np.uint64)
    total = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        total = total * MIX + hashes[i : i + len(total)]
    return np.unique(total ^ (total >> np.uint64(31)))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least ``percent`` per cent of their union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def linked_in_block(sets: list[np.ndarray], known: list[int], percent: int) -> list[tuple[int, int]]:
    """Positions of pairs that are similar and join components; ``known`` numbers the components so far."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(sizes) - sizes
    component, found = np.array(known), []
    for i in range(len(sets) - 1):
        if (component[i + 1 :] == component[i]).all():
            continue
        mark = np.zeros(codes.max() + 1, np.int64)
        mark[codes[starts[i] : starts[i] + sizes[i]]] = 1
        both = np.add.reduceat(mark[codes], starts)
        for j in np.flatnonzero(100 * both >= percent * (sizes + sizes[i] - both)):
            if component[j] != component[i]:
                found.append((i, int(j)))
                component[component == component[j]] = component[i]
    return found


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, same (hash of the whole set, null if empty) and bands (one hash each)."""
    bands = math.ceil(math.log(MISS) / math.log(1 - (percent / 100) ** BAND_ROWS)) if percent < 100 else 1
    random = np.random.default_rng(7)
    permutations = bands * BAND_ROWS // 2
    factor = random.integers(0, 1 << 31, (permutations, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = random.integers(0, 1 << 32, (permutations, 1), dtype=np.uint32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, keys = [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), words)
                sizes.append(len(found))
                if not len(found):
                    same.append(None)
                    keys.append([])
                    continue
                same.append(xxhash.xxh3_128_digest(found.tobytes()))
                low, high = np.full(permutations, 2**32 - 1, np.uint32), np.zeros(permutations, np.uint32)
                narrow = (found >> np.uint64(32)).astype(np.uint32)
                for start in range(0, len(narrow), 1024):
                    values = narrow[start : start + 1024] * factor
                    values += shift
                    np.minimum(low, values.min(axis=1), out=low)
                    np.maximum(high, values.max(axis=1), out=high)
                signature = np.stack([low, high], axis=1).reshape(bands, BAND_ROWS)
                keys.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(signature)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "same", "bands"],
            )

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, same binary, bands array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ((shingles(t.as_py(), words) for t in batch.column(c)) for c in ("text_a", "text_b"))
            yield batch.select(["a", "b"]).filter(pa.array([similar(x, y, percent) for x, y in zip(left, right, strict=True)], pa.bool_()))

    both = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def _links_in_blocks(members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that join components inside buckets; ``members`` has key, doc_id, size of the bucket and component.

    A bucket's documents are dealt into parts of half a block, and every two parts meet in one group.
    """
    parts = F.ceil(F.col("size") * 2 / BLOCK).cast("int")
    members = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    dealt = members.select("*", F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))).alias("other"))
    # With several parts, a part also meets itself wherever it meets another.
    dealt = dealt.where((F.col("part") != F.col("other")) | (F.col("parts") == 1))
    dealt = dealt.select("key", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "doc_id", "component")
    dealt = dealt.join(texts, "doc_id").repartition("key", "x", "y").sortWithinPartitions("key", "x", "y")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets, known = None, [], [], []

        def links() -> pa.RecordBatch:
            found = linked_in_block(sets, known, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_pydict(
                {"a": pa.array([ids[i] for i, _ in found], pa.int64()), "b": pa.array([ids[j] for _, j in found], pa.int64())}
            )

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "x", "y", "doc_id", "component", "text")), strict=True):
                if row[:3] != group:
                    yield links()
                    group, ids, sets, known = row[:3], [], [], []
                ids.append(row[3])
                known.append(row[4])
                sets.append(shingles(row[5], words))
        yield links()

    return dealt.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by links between texts of which ``percent`` per cent of the shingles agree.

    Returns doc_id (as long), n_shingles, component_id (the smallest doc_id that links reach, its own
    included) and kept (doc_id is component_id), one row for each input row. Texts without words,
    null ones among them, link with nothing, and neither do rows without doc_id, which are kept and
    have no component_id. Texts with equal shingles are linked. A doc_id names one document: rows that
    repeat it share their links. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signed(docs, words, percent), "signatures")
    usable = signed.where(F.col("same").isNotNull() & F.col("doc_id").isNotNull())
    first = usable.groupBy("same").agg(F.min("doc_id").alias("first"), F.any_value("bands").alias("bands"))
    first = stored(first, "distinct-signatures")

    keyed = first.select(F.col("first").alias("doc_id"), F.explode("bands").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("doc_id").alias("pivot"), F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    members = stored(keyed.join(buckets, "key"), "buckets")
    # Candidates are a share of all documents, so no size of corpus makes them small enough to broadcast.
    candidates = members.select("doc_id").distinct().hint("merge")
    texts = stored(docs.join(candidates, "doc_id"), "candidate-texts")

    pairs = members.where(F.col("doc_id") != F.col("pivot")).select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct()
    links = stored(_confirmed(pairs, texts, words, percent), "links")
    known = components(links)

    open_ = members.where(F.col("size") > 2).join(known.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    open_ = open_.withColumn("component", F.coalesce("component", "doc_id"))
    several = open_.groupBy("key", "size").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(F.col("low") < F.col("high"))
    # The documents of large buckets are dealt to several tasks.
    salt = F.when(F.col("size") > BLOCK, F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).otherwise(0)
    salts = F.when(F.col("size") > BLOCK, F.sequence(F.lit(0), F.lit(SALTS - 1))).otherwise(F.array(F.lit(0)))
    open_ = open_.withColumn("salt", salt).join(several.select("key", F.explode(salts).alias("salt")), ["key", "salt"]).drop("salt")
    more = _links_in_blocks(open_, texts, words, percent)
    known = components(known.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    group = first.join(known.withColumnRenamed("node", "first"), "first", "left")
    group = group.select("same", F.coalesce("component", "first").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "same").join(group, "same", "left")
    component = F.coalesce("component_id", "doc_id")
    component = F.when(F.col("doc_id").isNotNull(), component)
    return rows.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
