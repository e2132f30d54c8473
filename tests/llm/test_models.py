import os

import numpy as np
import pytest

from spanscope.llm import queries
from spanscope.llm.boosting import fit_trees, isotonic
from spanscope.llm.language import identify
from spanscope.llm.quality import score_quality
from spanscope.llm.toxicity import plain_word, score_toxicity
from tests.llm.corpus import SCHEMA, rows


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    data = rng.random((2000, 3))
    labels = ((data[:, 0] > 0.5) != (data[:, 2] > 0.3)).astype(float)
    trees = fit_trees(data[:1500], labels[:1500])
    assert ((trees.probability(data[1500:]) > 0.5) == labels[1500:]).mean() > 0.95
    assert fit_trees(data[:5], np.ones(5)).probability(data).min() > 0.5


def test_isotonic_never_falls():
    at, share = isotonic(np.array([1.0, 2, 2, 3, 4]), np.array([0, 1, 0, 0, 1]))
    assert (np.diff(share) >= 0).all() and (np.diff(at) >= 0).all() and share[-1] == 1


def test_disguised_words():
    assert [plain_word(w) for w in ("Id10t!", "s.t-u*p", "plain,", "2025", "it's")] == ["idiot", "stup", "plain", "2025", "it's"]


@pytest.mark.parametrize(("job", "label", "least"), [(queries.quality_scores, "quality", 0.97), (queries.toxicity_scores, "toxic", 0.93)])
def test_held_out_accuracy(spark, sf001, job, label, least):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    held = job(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert len(held) > 50 and np.mean([a == b for a, b in held]) >= least


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    held = queries.languages(spark, sf001).where("held_out").join(docs, "doc_id").where("lang is not null").select("lang_pred", "lang").collect()
    assert len(held) > 100 and np.mean([a == b for a, b in held]) > 0.97


def test_odd_texts_get_a_score_and_keep_their_columns(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    labels = spark.createDataFrame([(row[0], i % 2 if i % 5 else None) for i, row in enumerate(rows())], "doc_id long, quality int").withColumnRenamed("quality", "mark")
    for score in (score_quality, score_toxicity):
        for known in (labels, labels.limit(0)):
            found = score(docs, known, "mark")
            assert sorted(found.columns) == sorted(docs.columns)
            assert found.where("score between 0 and 1").count() == docs.count()


def test_languages_of_odd_texts(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = {r.text: (r.lang_pred, r.accepted) for r in identify(docs, docs).collect()}
    assert found[None] == found[""] == found[" \n "] == ("und", False)
    assert {lang for text, (lang, _) in found.items() if text and text.strip()} == {"en"}
    assert {r.lang_pred for r in identify(docs, docs.limit(0)).collect()} == {"und"}


@pytest.mark.parametrize("copy", ["'1000'", "cast(1000 + id as string)"])
def test_languages_with_mostly_copies_are_learned(spark, copy):
    # Invented texts; those that differ in digits only are copies to the model.
    copies = spark.range(8000).selectExpr(f"concat('zzz qqq ', {copy}) as text", "'b' as lang")
    words = {"a": ["tomato", "lemon", "melon", "onion", "lentil", "almond"], "b": ["chuck", "brick", "shrug", "truck", "crush", "brush"]}
    texts = [(f"{x} {y} {z}", lang) for lang, own in words.items() for x in own for y in own for z in own[:2]]
    docs = spark.createDataFrame(texts, "text string, lang string")
    found = identify(docs, docs.union(copies), sample=20)
    assert found.where("lang_pred != lang").count() == 0


def test_every_language_is_learned(spark):
    # Invented languages, each with signs of its own.
    texts = [("".join(chr(0x4E00 + 5 * i + j) for j in (0, 1, 2, 3, 4, 2, 0)), f"l{i}") for i in range(230)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert identify(docs, docs).where("lang_pred != lang").count() == 0
