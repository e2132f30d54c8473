"""The corpus operators applied to whole tables: each job takes (spark, data_dir) and returns digests or decisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm import alignment, decontamination, embedding_dedup, exact_dedup, language, line_dedup, minhash, mixing, packing, personal_data, quality, toxicity
from spanscope.session import table_path

#: Target shares of the corpus: long and short documents alike, then languages, with those not listed as one, then every source alike.
MIXTURE = {
    "form": ("if(length(text) >= 2000, 'long', 'short')", {"long": 0.6, "short": 0.4}),
    "language": (
        "if(lang is null or lang in ('en', 'de', 'fr', 'es', 'unknown'), lang, 'other')",
        {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2, "unknown": 0.05, "other": 0.05},
    ),
    "source": ("source", {}),
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stays for its text, with the text's SHA-256."""
    groups = exact_dedup.copy_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines it shares with others and loses, and the SHA-256 of what stays."""
    cut = line_dedup.drop_shared_lines(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its group of near copies: three-word shingles that agree to 85 per cent."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), words=3, percent=85)


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every vector, how many others have a cosine of 0.95 or more with it, and their group."""
    return embedding_dedup.near_vectors(_table(spark, data_dir, "embeddings"), least=0.95)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048 tokens at most."""
    return packing.pack(_table(spark, data_dir, "documents"))


def _held_out(column: str, folds: int, fold: int) -> Column:
    """Whether the checksum of the id puts a row in the fold that nothing is learned from."""
    return F.crc32(F.col(column).cast("string")) % folds == fold


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id", 5, 0))
    scored = quality.score_quality(_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    labels = _table(spark, data_dir, "labels").where(~_held_out("doc_id", 5, 0))
    scored = toxicity.score_toxicity(_table(spark, data_dir, "documents").select("doc_id", "text"), labels)
    return scored.select("doc_id", _held_out("doc_id", 5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the documents that name theirs."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify(docs.select("doc_id", "text"), docs.where(~_held_out("doc_id", 4, 2)))
    return found.select("doc_id", _held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "accepted")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: spans in known formats, counted by kind, and all spans."""

    def joined(spans: Column) -> Column:
        kinds = F.array(*map(F.lit, personal_data.KINDS))
        named = F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"]))
        return F.array_join(named, ",")

    def count(number: int, kind: str) -> Column:
        return F.size(F.filter("formats", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    counts = [count(number, kind) for number, kind in enumerate(personal_data.KINDS)]
    spans = joined(F.concat("formats", "learned"))
    return found.select("doc_id", *counts, F.sha2(joined(F.col("formats")), 256).alias("base_sha256"), spans.alias("spans"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents to train on, and in which epochs, so that the mixture's target shares are met."""
    mixed = mixing.mix(_table(spark, data_dir, "documents"), MIXTURE)
    return mixed.select("doc_id", "lang", "source", "tokens", "epoch")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many words it shares with benchmark items in passages of ten words, and the digest of these items' ids."""
    found = decontamination.find_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how the tokens of two vocabularies correspond."""
    return alignment.align_tokens(_table(spark, data_dir, "documents"))
