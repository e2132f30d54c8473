"""Language identification by the nearest of several centroids for each language.

A text is a vector of hashed character bigrams and trigrams, weighted by TF-IDF and scaled to length 1. Each language
has a few centroids, found by clustering its labelled texts, so that different kinds of text
in one language need not share an average. The nearest centroid by cosine gives the language. A text
further from it than nearly all labelled texts are from theirs is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.llm.store import stored

UNKNOWN = "und"
#: Labelled texts that each language's centroids are fitted on at most.
SAMPLE = 400
CENTROIDS = 3
#: Hash buckets of the n-grams, a power of two.
BUCKETS_BITS = 12
#: Share of labelled texts that are nearer to their centroid than the limit for rejection.
ACCEPTED = 0.999


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often the text's letter bigrams and trigrams fall into each bucket; None if it has no letter."""
    text = (text or "").lower()
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), "<u4")
    # ASCII signs, digits and blanks all count as one blank; other characters stand for themselves.
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    if not (codes != 32).any() or not (text.isascii() or any(map(str.isalpha, text))):
        return None
    two = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ (two[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS_BITS)
    counts = np.bincount((two ^ (two >> np.uint32(13))) * np.uint32(0x165667B1) >> shift, minlength=1 << BUCKETS_BITS)
    return counts + np.bincount((three ^ (three >> np.uint32(13))) * np.uint32(0x165667B1) >> shift, minlength=1 << BUCKETS_BITS)


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vectors of length 1 from rows of counts."""
    vectors = counts * idf
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` centroids of length 1, by k-means on cosines from starts that lie far apart."""
    centroids = vectors[:1]
    while len(centroids) < min(count, len(vectors)):
        centroids = np.append(centroids, vectors[[(vectors @ centroids.T).max(axis=1).argmin()]], axis=0)
    for _ in range(10):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[own == i].sum(axis=0) for i in np.unique(own)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


@dataclass
class Centroids:
    """Centroids with their languages, and the cosine below which a text is rejected."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: np.ndarray
    least: np.ndarray

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language, cosine, and whether the text is near enough, for rows of counts."""
        cosines = weighted(counts, self.idf).astype(np.float32) @ self.vectors.T
        best = cosines.argmax(axis=1)
        cosine = np.clip(cosines[np.arange(len(best)), best].astype(float), 0, 1)
        return self.languages[best], cosine, cosine >= self.least[best]


def fit_centroids(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, float]:
    """Centroids of one language, from rows of counts, and the cosine below which a text is rejected."""
    vectors = weighted(counts, idf)
    centroids = cluster(vectors, CENTROIDS)
    return centroids, float(np.quantile((vectors @ centroids.T).max(axis=1), 1 - ACCEPTED))


def learn(sample: DataFrame) -> Centroids | None:
    """Centroids for every language in ``sample`` (lang, counts, place), each fitted in a task of its own; None without rows."""

    def matrix(counts: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(counts), "<u2").reshape(-1, 1 << BUCKETS_BITS)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found = 0, np.zeros(1 << BUCKETS_BITS, np.int64)
        for batch in batches:
            texts += len(batch)
            found += (matrix(batch.column(0).to_pylist()) > 0).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"texts": [texts], "found": [found.tobytes()]})

    texts, found = 0, np.zeros(1 << BUCKETS_BITS, np.int64)
    for more, part in sample.select("counts").mapInArrow(spread, "texts long, found binary").toLocalIterator():
        texts, found = texts + more, found + np.frombuffer(part, np.int64)
    if not texts:
        return None
    idf = np.log((texts + 1) / (found + 1)) + 0.1

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        centroids, least = fit_centroids(matrix(rows.sort_values("place")["counts"].tolist()), idf)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "vector": [c.astype("<f4").tobytes() for c in centroids], "least": least})

    fitted = stored(sample.groupBy("lang").applyInPandas(fit, "lang string, vector binary, least double"), "language-centroids")
    languages, vectors, least = zip(*((lang, np.frombuffer(vector, "<f4"), limit) for lang, vector, limit in fitted.toLocalIterator()), strict=True)
    return Centroids(idf, np.array(vectors), np.array(languages, object), np.array(least))


def identify(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The language of each document's whole text, learned from the text and lang of ``labelled``.

    Returns ``docs`` with lang_pred (a learned language, or "und" for a null text and one without letters),
    score (cosine with the nearest centroid, 0 for "und") and accepted (false for "und" and for texts further
    from every centroid than labelled ones are). Centroids are fitted on up to ``sample`` texts of every
    language; rows without lang or letters teach nothing. With nothing learned, every text is "und". Existing columns of these names are replaced.
    """
    labelled = labelled.where(F.col("lang").isNotNull()).select("text", "lang")
    place = F.xxhash64("text")
    known = labelled.groupBy("lang").agg(F.approx_count_distinct(place).alias("texts")).collect()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, ngram_counts(text)) for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True)]
            rows = [(lang, np.minimum(counts, 65535).astype("<u2").tobytes()) for lang, counts in rows if counts is not None]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.binary()))], ["lang", "counts"])

    # About one and a half times the sample is drawn by hash and then cut, so no language is sorted as a whole. All copies
    # of a text are drawn or none, so the rate follows from the number of different texts.
    rates = {r["lang"]: min(1.0, (1.5 * sample + 50) / max(1, r["texts"])) for r in known}
    samples = []
    while rates:
        drawn_from = docs.sparkSession.createDataFrame(list(rates.items()), "lang string, rate double")
        drawn = labelled.join(F.broadcast(drawn_from), "lang").where(F.pmod(place, F.lit(1 << 30)) < F.col("rate") * (1 << 30))
        # Copies teach nothing new.
        drawn = stored(drawn.mapInArrow(count, "lang string, counts binary").distinct(), "language-sample")
        found = dict(drawn.groupBy("lang").count().toLocalIterator())
        # Texts without letters, or that differ in digits only, may leave too few: more are drawn until all have been.
        rates = {lang: min(1.0, 16 * rate) for lang, rate in rates.items() if rate < 1 and found.get(lang, 0) < sample}
        again = docs.sparkSession.createDataFrame([(lang,) for lang in rates], "lang string")
        samples.append(drawn.join(F.broadcast(again), "lang", "left_anti") if rates else drawn)
    model = None
    if samples:
        drawn = reduce(DataFrame.union, samples).withColumn("place", F.xxhash64("counts"))
        rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
        model = learn(stored(drawn.withColumn("rank", rank).where(F.col("rank") <= sample).drop("rank"), "language-texts"))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNKNOWN, "score": 0.0, "accepted": False}, index=range(len(texts)))
        for start in range(0, len(texts) if model else 0, 1000):
            counts = [ngram_counts(text) for text in texts[start : start + 1000]]
            known = [i for i, c in enumerate(counts) if c is not None]
            if known:
                for name, values in zip(out.columns, model.nearest(np.array([counts[i] for i in known])), strict=True):
                    out.loc[np.array(known) + start, name] = values
        return out

    plain = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "accepted")), predict("text").alias("_found"))
    return plain.select(*(F.col(f"`{c}`") for c in plain.columns[:-1]), "_found.*")
