"""Scoring abuse with boosted trees over a few dense features and isotonic calibration.

The lexicon is learned: words, and beginnings of words, that many toxic and hardly any other documents hold.
The trees are fitted on counts of entries learned from the other half of the labelled sample, so that
they see how a lexicon does on texts it was not made from; scoring uses the entries of both halves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.boosting import SAMPLE, fit_trees, isotonic, labelled_sample
from spanscope.llm.store import stored

#: Lengths of the word beginnings that may enter the lexicon.
STEMS = (4, 5, 6)
#: Toxic documents that a lexicon entry needs, and how much more frequent it must be in them.
LEAST, RATIO = 3, 12.0
#: Entries kept at most, those in most toxic documents first.
LEXICON = 20_000
#: Words that address the reader.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer sie tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros vuestro".split()
)
NEAR = 6
#: Signs written in place of letters.
DISGUISES = str.maketrans("013457@$!|+", "oieastasiit")
_EDGES = ".,;:!?\"'()[]{}<>«»„“”…-"
_INNER = re.compile(r"[^\W\d_][\d@$!|+*_.\-]+[^\W\d_]")
FEATURES = 11


def plain_word(word: str) -> str:
    """The lower-case word without marks at its ends, and with disguised letters put back."""
    word = word.lower().strip(_EDGES)
    return re.sub(r"[\W\d_]+", "", word.translate(DISGUISES)) if not word.isalpha() and _INNER.search(word) else word


def terms(word: str) -> list[str]:
    """What a plain word is looked up by: itself and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


class Lexicon(dict):
    """Words as they are written, with how strongly the lexicon marks them; filled as words come, in bounded memory."""

    def __init__(self, entries: dict[str, float]):
        super().__init__()
        self.entries = entries

    def __missing__(self, word: str) -> float:
        if len(self) > 500_000:
            self.clear()
        self[word] = strength = max(self.entries.get(term, 0.0) for term in terms(plain_word(word)))
        return strength


def features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Lexicon hits and densities, hits near words of address, capitals, punctuation and disguised words."""
    words = (text or "").split()
    if not words:
        return [0.0] * FEATURES
    marks = np.fromiter(map(lexicon.__getitem__, words), np.float64, len(words))
    hits = np.flatnonzero(marks)
    near = sum(any(plain_word(w) in SECOND_PERSON for w in words[max(0, i - NEAR) : i + NEAR + 1]) for i in hits.tolist())
    strong = int((marks > 1).sum())
    capitals = sum(map(str.isupper, words))
    disguised = len(_INNER.findall(text))
    return [
        len(hits), strong, marks.sum(), len(hits) / len(words), strong / len(words), near, near / len(words),
        capitals / len(words), text.count("!") / len(words), disguised / len(words), np.log(len(words)),
    ]


def _term_counts(texts: DataFrame) -> DataFrame:
    """For each term, in how many clean and toxic documents of each half it occurs: clean_0, toxic_0, clean_1, toxic_1."""
    names = ["clean_0", "toxic_0", "clean_1", "toxic_1"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [Counter() for _ in names]
            for text, label, half in zip(*(batch.column(c).to_pylist() for c in ("text", "label", "half")), strict=True):
                seen[2 * half + label].update({term for word in set((text or "").split()) for term in terms(plain_word(word))})
            found = [term for term in set().union(*seen) if len(term) > 2]
            yield pa.RecordBatch.from_pydict({"term": pa.array(found, pa.string())} | {c: pa.array([s[t] for t in found], pa.int64()) for c, s in zip(names, seen, strict=True)})

    counted = texts.select("text", "label", "half").mapInArrow(count, "term string, " + ", ".join(f"{c} long" for c in names))
    return counted.groupBy("term").agg(*(F.sum(c).alias(c) for c in names))


def _lexicon(counts: DataFrame, size: Counter, halves: tuple[int, ...]) -> dict[str, float]:
    """Entries learned from the given halves, with their strength; ``size`` has the documents by half and label."""
    clean, toxic = (sum((F.col(f"{name}_{h}") for h in halves), F.lit(0)) for name in ("clean", "toxic"))
    all_clean, all_toxic = (sum(size[h, label] for h in halves) for label in (0, 1))
    share = toxic / (all_toxic + 1)
    ratio = share / ((clean + 0.5) / (all_clean + 1))
    rows = counts.select("term", toxic.alias("toxic"), share.alias("share"), ratio.alias("ratio")).where((F.col("toxic") >= LEAST) & (F.col("ratio") >= RATIO))
    return {r["term"]: float(np.log10(1 + 1000 * r["share"])) for r in rows.orderBy(F.desc("toxic"), "term").limit(LEXICON).collect()}


def score_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """The calibrated chance that each document has label 1, learned from the rows of ``labels``.

    Returns ``docs`` with the column score, from 0 to 1. Only the text is scored; a null text counts as
    empty and gets a score like any other. Lexicon, trees and calibration are fitted on ``sample``
    labelled documents at most, whose ids are broadcast. Labels that are null or neither 0 nor 1,
    and those without a document, are left out; with no labels at all, every score is 0.5.
    """
    chosen = labelled_sample(labels, label, sample).withColumn("half", F.pmod(F.crc32(F.concat(F.lit("half"), F.col("doc_id").cast("string"))), F.lit(2)))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label", F.col("half").cast("int").alias("half"))
    size = Counter({(r["half"], r["label"]): r["count"] for r in texts.groupBy("half", "label").count().collect()})
    counts = stored(_term_counts(texts), "terms")
    entries, *others = (_lexicon(counts, size, halves) for halves in ((0, 1), (1,), (0,)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicons = [Lexicon(other) for other in others]
        for batch in batches:
            rows = [features(text.as_py(), lexicons[half.as_py()]) for text, half in zip(batch.column("text"), batch.column("half"), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "row"])

    known = texts.mapInArrow(measure, "label int, row array<double>").collect()
    rows, marks = np.array([r["row"] for r in known]).reshape(-1, FEATURES), np.array([r["label"] for r in known], float)
    trees = fit_trees(rows, marks)
    # Calibrated on scores of rows that the scoring trees did not see.
    fold, held = np.arange(len(rows)) % 2, np.zeros(len(rows))
    for part in (0, 1):
        held[fold == part] = fit_trees(rows[fold != part], marks[fold != part]).raw(rows[fold == part])
    at, share = isotonic(held, marks) if len(rows) else (np.zeros(1), np.full(1, 0.5))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(entries)
        for batch in batches:
            yield pd.Series(np.interp(trees.raw(np.array([features(t, lexicon) for t in batch]).reshape(-1, FEATURES)), at, share))

    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "score"), score("text").alias("score"))
