"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written and read again
before the next one, so a lost executor never costs more than one stage. All but the last return the
columns of the documents, whatever their names. A null text counts as empty, every row is judged on its own if it repeats a doc_id,
and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm import exact_dedup, minhash, mixing, packing, quality
from spanscope.llm.queries import MIXTURE
from spanscope.llm.store import stored
from spanscope.session import table_path

#: Documents with a lower chance of being good prose are rejected.
LEAST_QUALITY = 0.3


def _carried(docs: DataFrame) -> DataFrame:
    """What the stages look at, with each whole row in one column, where no name can clash with those that a stage adds."""
    return docs.select("doc_id", "text", "lang", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))


def keep_good_prose(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. Empty texts are scored like any other."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return quality.score_quality(_carried(docs), labels).where(f"score >= {LEAST_QUALITY}").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each distinct text, that of the largest doc_id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document for each group of near copies, that of the smallest doc_id. Texts without words have no copies."""
    dropped = minhash.near_duplicates(docs).where("not kept").select("doc_id").distinct().hint("merge")
    return docs.join(dropped, "doc_id", "left_anti").select(*(F.col(f"`{c}`") for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target mixture; one that is used in several epochs comes as often. Equal rows are taken together."""
    return mixing.mix(_carried(docs), MIXTURE).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, placed in training sequences."""
    return packing.pack(docs, with_ids=True)


STAGES = [
    ("quality", keep_good_prose),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents in ``data_dir``."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
