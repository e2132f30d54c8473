"""Grouping spelling variants: words that one typing error turns into each other.

The bigrams of all words are ordered from rare to frequent, and a word's prefix is its three rarest ones. Two of them that do not
overlap are its pivots. One error can touch only one of the two, so the other stands in both words, and it is in the prefix of the
word whose prefix reaches further in that order. An error before or inside the first pivot leaves all from the second one on as it is, and any other
error leaves all up to the first one's end. So pivots are joined with prefixes on the bigram, its place, and the text on one side of it. Of the other
side, which holds the error, one half is the same in both words, and that half is part of the join's key, too. Each pair found is then verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.store import stored

#: Runs of Latin letters, with A-Z already in lower case.
WORD = "[a-z" + chr(0xC0) + "-" + chr(0xFF) + "]+"
#: The frequencies of so many bigrams are sent to the tasks; all others count as the rarest, which costs time but no pairs.
BIGRAMS = 100_000


def count_words(docs: DataFrame, least_chars: int = 5, least_count: int = 3) -> DataFrame:
    """Words of all texts with A-Z in lower case, and how often they occur: word and n, for the long and frequent enough."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.select(F.explode(F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= least_chars).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count)


def pivots(grams: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of two bigrams that do not overlap and are rarest together; ``grams`` are (place, frequency), ordered by place.

    Going through the places, the best pair that ends at each of them takes the rarest bigram that ends before it.
    """
    best, pair = math.inf, (0, 0)
    rarest: tuple[float, int] = (math.inf, 0)
    behind = 0
    for place, frequency in grams:
        while grams[behind][0] <= place - 2:
            rarest = min(rarest, (grams[behind][1], grams[behind][0]))
            behind += 1
        if rarest[0] + frequency < best:
            best, pair = rarest[0] + frequency, (rarest[1], place)
    return pair


def _side_keys(side: str, same: str, rest: str) -> Iterator[int]:
    """Keys that a word has in common with every other that has ``same`` and, on the other side of it, ``rest`` with one error.

    Of two rests, the shorter one has ``size`` characters. An error in its first half leaves the second as it is, and the other way round.
    """
    for size in (len(rest), len(rest) - 1):
        if size >= 0:
            for half in (f"<{rest[: size // 2]}", f">{rest[len(rest) - size + size // 2 :]}"):
                yield xxhash.xxh3_64_intdigest(f"{side}{size}:{same}{half}") - (1 << 63)


def index_keys(word: str, frequency: Mapping[str, int]) -> tuple[list[int], list[int]]:
    """Keys of a word's pivots and of its prefix: hashes of the text up to a bigram's end, or from its beginning on, and of half the rest."""
    grams = sorted((frequency.get(word[i : i + 2], 0), word[i : i + 2], i) for i in range(len(word) - 1))
    last = grams[2][:2]
    # A bigram that stands in a word several times is in its prefix as a whole.
    prefix = sorted((i, n) for n, gram, i in grams if (n, gram) <= last)

    def start(i: int) -> Iterator[int]:
        return _side_keys("start", word[: i + 2], word[i + 2 :])

    def end(i: int) -> Iterator[int]:
        return _side_keys("end", word[i:], word[:i])

    first, second = pivots(prefix)
    return [*start(first), *end(second)], [key for i, _ in prefix for key in (*start(i), *end(i))]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, b), with a < b, of different words that differ by one inserted, deleted or replaced character."""
    bigrams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))")).alias("gram")).groupBy("gram").count()
    frequency = words.sparkSession.sparkContext.broadcast(dict(map(tuple, bigrams.orderBy(F.desc("count"), "gram").limit(BIGRAMS).collect())))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [index_keys(word, frequency.value) for word in batch.column("word").to_pylist()]
            lists = [pa.array(some, pa.list_(pa.int64())) for some in zip(*keys, strict=True)] if keys else [pa.nulls(0, pa.list_(pa.int64()))] * 2
            yield pa.RecordBatch.from_arrays([batch.column("word"), *lists], ["word", "pivots", "prefix"])

    indexed = stored(words.select("word").mapInArrow(index, "word string, pivots array<long>, prefix array<long>"), "word-index")
    own = indexed.select(F.col("word").alias("a"), F.length("word").alias("size"), F.explode("pivots").alias("key"))
    other = indexed.select(F.col("word").alias("b"), F.explode("prefix").alias("key"))
    near = (F.abs(F.col("size") - F.length("b")) <= 1) & (F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)
    return own.join(other, "key").where(near).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def spelling_groups(words: DataFrame, ratio: int = 2) -> DataFrame:
    """For each word, the more frequent word of which it may be a misspelling.

    ``words`` has word (distinct, of four characters at least) and n, its number of occurrences. Returns word, n, n_near (words that one inserted,
    deleted or replaced character away), form (the most frequent of these, if it occurs at least ``ratio`` times as often; of equally frequent ones the
    first in code-point order; else null), form_n (its n) and root (where forms lead in the end, or the word itself). Shorter words and nulls are left
    out. An empty table gives an empty one.
    """
    words = stored(words.where(F.length("word") >= 4).select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    both = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    form_n = -F.col("best.less")
    is_form = form_n >= F.col("n") * ratio
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, form_n).alias("form_n")
    )
    found = stored(found, "word-forms")
    # Each form is ``ratio`` times as frequent, which bounds the way to the root; each turn doubles how far a word sees.
    longest = math.log(max(2, words.agg(F.max("n")).first()[0] or 0), max(ratio, 1.01))
    roots = found.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return found.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
