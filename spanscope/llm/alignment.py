"""Aligning the tokens that two tokenizers make of the same text.

Tokens are compared by the byte offsets at which they end. As long as both sequences cut a text at the same places, their tokens
match one to one at a fixed index shift. Such stretches are skipped by comparing 1, 2, 4 and more
ends at once; where the ends differ, the tokens up to the next common end form a group, and the shift changes.
How often two ids meet is then counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.store import stored
from spanscope.llm.tokens import byte_ranks, load_byte_tokenizer, load_piece_tokenizer

#: A pair with more than this share of all rows of pairs is looked up by broadcast, so there are at most 1 / share of them.
FREQUENT_SHARE = 4e-6
#: Pairs that a task gathers before it hands on rows.
FLUSH = 2_000_000


def align(a: list[int], b: list[int]) -> tuple[list[int], list[int], list[int], list[int]]:
    """Aligns two sequences of tokens, given by where their tokens end; both end at the same offset.

    Returns cuts of ``a`` and of ``b``, then the linked positions inside groups. Stretches and groups take turns between the cuts: tokens from the
    first to the second cut match one to one, those from the second to the third are a group, and so on. Stretches may be empty.
    """
    end = len(a)
    # These never match, so no comparison runs past the end.
    a, b = [*a, -1], [*b, -2]
    i = j = 0
    cuts_a, cuts_b, left, right = [0], [0], [], []
    while True:
        shift, step = j - i, 1
        while a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
            step *= 2
        while step > 1:
            step //= 2
            if a[i : i + step] == b[i + shift : i + shift + step]:
                i += step
        j = i + shift
        cuts_a.append(i)
        cuts_b.append(j)
        if i == end:
            return cuts_a, cuts_b, left, right
        x, y = a[i], b[j]
        while x != y:
            left.append(i)
            right.append(j)
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        left.append(i)
        right.append(j)
        i += 1
        j += 1
        cuts_a.append(i)
        cuts_b.append(j)


def matches(cuts_a: list[int], cuts_b: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The positions of all tokens in one-to-one stretches, from the cuts that align returns, and the number of the group that each pair is."""
    starts = np.array(cuts_a[::2])
    lengths = np.array(cuts_a[1::2]) - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum())
    left = place + np.repeat(starts - before, lengths)
    return left, left + np.repeat(np.array(cuts_b[::2]) - starts, lengths), place + np.repeat(np.arange(len(lengths)), lengths)


def groups_text(a: np.ndarray, b: np.ndarray, cuts_a: list[int], cuts_b: list[int]) -> str:
    """Groups of tokens as text: the ids of ``a``, then those of ``b``, such as ``1,2|7;3|8,9``. Ids are given as text in object arrays."""
    left, right, place = matches(cuts_a, cuts_b)
    groups = np.empty(len(place) + len(cuts_a) // 2 - 1, object)
    groups[place] = a[left] + "|" + b[right]
    larger = np.ones(len(groups), bool)
    larger[place] = False
    bounds = zip(cuts_a[1:-1:2], cuts_a[2::2], cuts_b[1:-1:2], cuts_b[2::2], strict=True)
    a, b = a.tolist(), b.tolist()
    groups[larger] = [f"{','.join(a[i:k])}|{','.join(b[j:m])}" for i, k, j, m in bounds]
    return ";".join(groups.tolist())


def _links(docs: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """For each document its counts, the digest of its groups and its distinct pairs of linked ids, with the factor that joins two ids."""
    factor = len(load_piece_tokenizer(folder)[1])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, (encode_b, pieces) = load_byte_tokenizer(folder, special=False), load_piece_tokenizer(folder)
        ranks = byte_ranks(folder)
        length_a, length_b = np.zeros(max(ranks.values()) + 1, np.int64), np.array(list(map(len, pieces)))
        for token, rank in ranks.items():
            length_a[rank] = len(token)
        names = np.array(list(map(str, range(max(len(length_a), factor)))), object)
        ids, rows, digests, pairs, times, held = [], [], [], [], [], 0

        def done() -> pa.RecordBatch:
            counts = [pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 4).T]
            lists = [pa.array(some, pa.list_(pa.int32())) for some in (pairs, times)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(ids), *counts, pa.array(digests, pa.string()), *lists], columns)

        for batch in batches:
            first = 0
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                b = encode_b(text) if text else []
                # Pieces can stand for another text than the one given, for instance if it holds their sign for a blank.
                if not text or b"".join([pieces[i] for i in b]) != f" {text}".encode():
                    rows.append((0, 0, 0, 0))
                    digests.append("")
                    pairs.append(nothing)
                    times.append(nothing)
                    continue
                a, b = np.array(encode_a(f" {text}")), np.array(b)
                cuts_a, cuts_b, left, right = align(np.cumsum(length_a[a]).tolist(), np.cumsum(length_b[b]).tolist())
                single_a, single_b, _ = matches(cuts_a, cuts_b)
                found = np.concatenate([a[single_a] * factor + b[single_b], a[left] * factor + b[right]])
                rows.append((len(a), len(b), len(single_a) + len(cuts_a) // 2 - 1, len(found)))
                digests.append(hashlib.sha256(groups_text(names[a], names[b], cuts_a, cuts_b).encode()).hexdigest())
                pair, often = np.unique(found.astype(np.int32), return_counts=True)
                pairs.append(pair)
                times.append(often.astype(np.int32))
                held += len(pair)
                if held >= FLUSH:
                    ids.append(batch.column("doc_id").slice(first, row + 1 - first))
                    yield done()
                    first, ids, rows, digests, pairs, times, held = row + 1, [], [], [], [], [], 0
            ids.append(batch.column("doc_id").slice(first))
        if ids:
            yield done()

    columns, nothing = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"], np.zeros(0, np.int32)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(link, schema), factor


def pair_counts(found: DataFrame, factor: int) -> DataFrame:
    """For each pair of ids linked in a document: pair, n (documents that link it) and best (no pair with the same first id has more)."""
    counts = stored(found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    counts = counts.withColumn("a", F.expr(f"pair div {factor}"))
    # One row for each id of the first vocabulary.
    most = F.broadcast(counts.groupBy("a").agg(F.max("n").alias("most")))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def align_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens of each text correspond.

    Both encode the text with a space before it; special tokens in it are plain text. Returns doc_id, n_a and n_b (tokens), n_groups (stretches
    between common ends), n_links (pairs of tokens that share bytes), n_best (links whose pair of ids is the most frequent one of its first
    id, ties included), count_sum (over the links, the number of documents that link the same ids) and groups_sha256 (of the groups as in groups_text),
    one row for each input row. Texts that are null or empty, or that the pieces do not give back unchanged, have no tokens:
    their numbers are 0 and the digest is empty. Rows that repeat a doc_id are documents of their own. Other columns are ignored.
    ``tokenizer_dir`` holds both vocabularies and defaults to the environment variable TOKENIZER_DIR; executors read it at the same path.
    """
    found, factor = _links(docs, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(pair_counts(found, factor), "best-pairs")
    is_frequent = F.col("n") > (counts.agg(F.sum("n")).first()[0] or 0) * FREQUENT_SHARE
    pairs = found.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    known = pairs.join(F.broadcast(counts.where(is_frequent)), "pair", "left")
    rare = known.where(F.col("n").isNull()).select("row", "pair", "times").join(counts.where(~is_frequent), "pair")
    sums = [
        some.groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
        for some in (known.where(F.col("n").isNotNull()), rare)
    ]
    sums = sums[0].union(sums[1]).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return found.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"
    )
