"""Exact deduplication that stays even when one text makes up much of the corpus.

Copies are combined in three steps, each comparing whole texts and not only their digests: every
task merges the copies it reads, digests that are frequent are merged within salted groups, and the
salt winners are merged into one. A digest is frequent if it has more than a fixed share of all
rows, so there can be no more than 1 / share of them and their list may be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A digest with more than this share of all rows is salted.
FREQUENT_SHARE = 0.001
SALTS = 64


def sha256(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as binary."""
    return F.unhex(F.sha2(text, 256))


def _keyed(docs: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Adds _text (never null), _digest and _salt: 0, or 1 to SALTS for rows of a frequent digest."""
    keyed = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_digest", digest(F.col("_text")))
    least = max(1.0, docs.count() * FREQUENT_SHARE)
    frequent = keyed.groupBy("_digest").count().where(F.col("count") > least).select("_digest", F.lit(True).alias("_frequent"))
    salt = F.when(F.col("_frequent"), (F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)) + 1).cast("int")).otherwise(F.lit(0))
    return keyed.join(F.broadcast(frequent), "_digest", "left").withColumn("_salt", salt).drop("_frequent")


def _merged(keyed: DataFrame, *more: tuple[str, Column, Column]) -> DataFrame:
    """One row per distinct text: _digest, _text, _keep (largest doc_id), _size, and ``more``.

    ``more`` holds (name, aggregate over rows, aggregate over salt winners).
    """
    salted = keyed.groupBy("_digest", "_salt", "_text").agg(
        F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"), *(first.alias(name) for name, first, _ in more)
    )
    rare = salted.where(F.col("_salt") == 0).drop("_salt")
    frequent = salted.where(F.col("_salt") > 0).groupBy("_digest", "_text").agg(
        *(then.alias(name) for name, _, then in more), F.max("_keep").alias("_keep"), F.sum("_size").alias("_size")
    )
    salts = F.sequence(F.lit(1), F.lit(SALTS))
    return rare.withColumn("_salts", F.array(F.lit(0))).unionByName(frequent.withColumn("_salts", salts))


def copy_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row of ``docs``, which document stands for its text.

    Returns doc_id, keep_id (largest doc_id with the same text), group_size (rows with that text),
    kept (doc_id is keep_id) and digest. A null text counts as empty. A null doc_id ranks below all
    others. Rows that repeat a doc_id are counted one by one and get the same decision. Other columns
    are ignored; an empty table gives an empty one.
    """
    keyed = _keyed(docs.select("doc_id", "text"), digest)
    # A second hash of the text tells texts apart whose digests collide.
    groups = _merged(keyed).select(
        "_digest", F.xxhash64("_text").alias("_hash"), F.explode("_salts").alias("_salt"), "_keep", "_size"
    )
    rows = keyed.select("doc_id", "_digest", F.xxhash64("_text").alias("_hash"), "_salt")
    return rows.join(groups, ["_digest", "_hash", "_salt"]).select(
        "doc_id",
        F.col("_keep").alias("keep_id"),
        F.col("_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("_keep")).alias("kept"),
        F.col("_digest").alias("digest"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, that of the largest doc_id, and all its columns.

    A null text counts as a copy of the empty one. Of rows that repeat both doc_id and text, one stays.
    """
    plain = docs.select(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)), "doc_id", "text")
    names = [f"c{i}" for i, c in enumerate(docs.columns) if c != "text"]
    rank = F.struct(F.col("doc_id").isNotNull(), "doc_id")
    row = F.struct(*names, F.col("text").isNull().alias("no_text"), rank.alias("rank"))
    groups = _merged(_keyed(plain, sha256), ("_row", F.max_by(row, rank), F.max_by("_row", "_row.rank")))
    text = F.when(~F.col("_row.no_text"), F.col("_text"))
    return groups.select(*((text if c == "text" else F.col(f"_row.c{i}")).alias(c) for i, c in enumerate(docs.columns)))
