"""Telling prose from junk with boosted trees over statistics of the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.boosting import SAMPLE, fit_trees, labelled_sample
from spanscope.llm.words import word_hashes

#: Bytes by kind: 0 blank, 1 lower case, 2 upper case, 3 digit, 4 sentence mark, 5 symbol, 6 part of a character beyond ASCII.
_KINDS = np.array([0 if chr(i).isspace() else 1 if chr(i).islower() else 2 if chr(i).isupper() else 3 if chr(i).isdigit() else 4 if chr(i) in ".,;:?'" else 5 for i in range(128)] + [6] * 128)
FEATURES = 18


def statistics(text: str | None) -> list[float]:
    """Statistics of a whole text: lengths, repetition, and the shares of kinds of characters."""
    text = text or ""
    words, lengths = word_hashes(text)
    if not len(words):
        return [0.0] * FEATURES
    lines, count = text.split("\n"), len(words)
    # Every character of a kind counts by its bytes.
    found = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    kinds = np.bincount(_KINDS, found, 7) / found.sum()
    seen = np.unique(words, return_counts=True)[1]
    most, repeats = seen.max(), np.count_nonzero(words[1:] == words[:-1])
    return [
        np.log(count), lengths.mean(), lengths.std(), lengths.max(), len(seen) / count, most / count, repeats / count, np.log1p(repeats),
        count / len(lines), len(set(lines)) / len(lines), found[ord("|")] / count, found[ord("!")] / count, *kinds[1:].tolist(),
    ]


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """The chance that each document has label 1, learned from the rows of ``labels``.

    Returns ``docs`` with the column score, from 0 to 1. Only the text is scored; a null text counts as
    empty and gets a score like any other. The trees are fitted on ``sample`` labelled documents at
    most, whose ids are broadcast. Labels that are null or neither 0 nor 1, and those without a
    document, are left out; with no labels at all, every score is 0.5.
    """
    chosen = F.broadcast(labelled_sample(labels, label, sample))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [statistics(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "row"])

    known = docs.select("doc_id", "text").join(chosen, "doc_id").select("label", "text").mapInArrow(measure, "label int, row array<double>").collect()
    trees = fit_trees(np.array([r["row"] for r in known]).reshape(-1, FEATURES), np.array([r["label"] for r in known], float))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.probability(np.array([statistics(t) for t in texts]).reshape(-1, FEATURES)))

    return docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "score"), score("text").alias("score"))
