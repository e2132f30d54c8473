"""Finding benchmark passages in training documents by winnowing.

Every run of GRAM words has a hash, and the smallest hash among the runs inside a window is the window's
fingerprint. Two texts that share a window share its fingerprint, so only documents' windows whose fingerprint some item has
can occur in one. These hits are then extended to the whole window, and compared with the items' windows in full.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.store import stored
from spanscope.llm.words import MIX, word_hashes

#: Words that have to occur in a row, and words of a run that is hashed.
WINDOW, GRAM = 10, 5
#: Bits of the table that says which fingerprints items have. If it fills up, more windows are compared in full.
TABLE_BITS = 1 << 25
#: Windows that a task gathers before it hands on rows.
FLUSH = 200_000
#: Turns all but digits, letters and characters beyond ASCII into blanks, in lower-cased UTF-8.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def fingerprints(words: np.ndarray, window: int, gram: int = GRAM) -> np.ndarray:
    """For each run of ``window`` words, given by their hashes, the smallest hash of the runs of ``gram`` words in it."""
    gram = min(gram, window)
    runs = np.zeros(max(0, len(words) - gram + 1), np.uint64)
    for i in range(gram):
        runs = runs * MIX + words[i : i + len(runs)]
    runs = (runs ^ (runs >> np.uint64(32))) * MIX
    runs ^= runs >> np.uint64(29)
    count = max(0, len(words) - window + 1)
    return functools.reduce(np.minimum, (runs[i : i + count] for i in range(window - gram + 1)))


def window_key(words: list[bytes]) -> bytes:
    """What stands for a window of words in comparisons: 128 bits of a hash of its text."""
    return xxhash.xxh3_128_digest(b" ".join(words))


def _split(text: str) -> list[bytes]:
    return text.encode().lower().translate(WORD_BYTES).split()


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The windows of all items: item_id, key, length in words and fingerprint, one row each. Items of fewer words are one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text")):
                text = text.as_py() or ""
                hashes, _ = word_hashes(text, WORD_BYTES)
                length = min(window, len(hashes))
                words = _split(text)
                found = fingerprints(hashes, length).view(np.int64) if length else np.zeros(0, np.int64)
                for start in range(0, len(found), FLUSH):
                    some = found[start : start + FLUSH]
                    keys = [window_key(words[i : i + length]) for i in range(start, start + len(some))]
                    ids = batch.column("item_id").take(pa.array(np.full(len(some), row)))
                    lengths = pa.array(np.full(len(some), length, np.int32))
                    yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()), lengths, pa.array(some)], ["item_id", "key", "length", "print"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(cut, f"item_id {kind}, key binary, length int, print long").distinct()


def _print_table(windows: DataFrame) -> np.ndarray:
    """A bit for each fingerprint, packed in 64-bit words."""
    at = F.pmod("print", F.lit(TABLE_BITS))
    words = windows.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (at % 64).cast("int"))).alias("bits"))
    table = np.zeros(TABLE_BITS // 64, np.int64)
    # TABLE_BITS / 64 rows at most.
    rows = words.toArrow()
    table[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return table


def _suspects(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """One row for each document (row, doc_id, n_words), and one for each window that may be an item's (row, key, start, length)."""
    lengths = sorted(r["length"] for r in windows.select("length").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(_print_table(windows))
    names = ["row", "doc_id", "n_words", "key", "start", "length"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value

        def hits(row: pa.Scalar, found: list[tuple[bytes, int, int]]) -> pa.RecordBatch:
            keys, starts, sizes = zip(*found, strict=True)
            count = len(found)
            rows = pa.array(np.full(count, row.as_py()))
            columns = [rows, pa.nulls(count, doc_id), pa.nulls(count, pa.int64()), pa.array(keys, pa.binary()), pa.array(starts, pa.int64()), pa.array(sizes, pa.int32())]
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            counts, doc_id = [], batch.column("doc_id").type
            for row, text in zip(batch.column("row"), batch.column("text"), strict=True):
                text = text.as_py() or ""
                hashes, _ = word_hashes(text, WORD_BYTES)
                counts.append(len(hashes))
                words, found = None, []
                for length in lengths:
                    prints = fingerprints(hashes, length).view(np.int64) & (TABLE_BITS - 1)
                    for start in np.flatnonzero((table[prints >> 6] >> (prints & 63)) & 1).tolist():
                        words = words or _split(text)
                        found.append((window_key(words[start : start + length]), start, length))
                        if len(found) == FLUSH:
                            yield hits(row, found)
                            found = []
                if found:
                    yield hits(row, found)
            nothing = [pa.nulls(len(counts), kind) for kind in (pa.binary(), pa.int64(), pa.int32())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("doc_id"), pa.array(counts, pa.int64()), *nothing], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(search, f"row long, doc_id {kind}, n_words long, key binary, start long, length int")


def _covered() -> Column:
    """Words that a hit adds to those of the hits before it in its document."""
    end = F.col("start") + F.col("length")
    before = F.max(end).over(Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    return F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0))))


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document, the benchmark items of which ``window`` words in a row occur in it.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in lower case. ``items`` has item_id and text;
    of an item with fewer words, all have to occur in a row. Returns doc_id, n_words, n_hit (words inside such occurrences)
    and items (the distinct item_ids as strings, sorted), one row for each input row. Null or empty texts have no words. Items without
    item_id mark words, but are not listed; rows that repeat an item change nothing, and those that repeat a doc_id are searched one by one. Other
    columns are ignored.
    """
    windows = stored(item_windows(items, window), "item-windows")
    found = stored(_suspects(docs, windows), "suspected-passages")
    # Windows that the same items have stand for these items together, or a long passage would bring each of them once for every word.
    names = F.xxhash64("item_id")
    groups = windows.groupBy("key").agg(F.count("item_id").alias("n"), F.sum(names.cast("decimal(38,0)")).alias("sum"), F.bit_xor(names).alias("xor"))
    groups = stored(groups.withColumn("group", F.min("key").over(Window.partitionBy("n", "sum", "xor"))).select("key", "group"), "item-groups")
    hits = stored(found.where(F.col("key").isNotNull()).join(groups, "key").select("row", "start", "length", "group"), "passages")
    words = hits.select("row", _covered().alias("more")).groupBy("row").agg(F.sum("more").alias("n_hit"))
    members = windows.where(F.col("item_id").isNotNull()).select(F.col("key").alias("group"), F.col("item_id").cast("string").alias("item"))
    named = hits.select("row", "group").distinct().join(members, "group").groupBy("row").agg(F.array_sort(F.collect_set("item")).alias("items"))
    docs = found.where(F.col("key").isNull()).select("row", "doc_id", "n_words")
    return docs.join(words, "row", "left").join(named, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
