"""A span archive by day that daily loads keep free of copies.

A load brings the records that arrived on some dates. Their spans join the day on which they began, however late they come. Copies of a span
count once in the whole archive, and the copy from the smallest place in the topic is kept, so a load can also move a span to another day.

A load adds files to the days of its spans and leaves the files of earlier loads as they are, so what it writes depends on what it brings and not on
what is stored. An index with a few bytes for each span tells which spans are archived already. A load writes these again, merged with their new copies, and
lists their keys; rows with these keys in the files of earlier loads no longer count. Only a day of which a load brings a good part again is written anew.

What a load writes counts once the list of loads names it, so one that stops half-way changes nothing, and loading dates again does not either. Nothing
is deleted: ``stale_loads`` tells which folders no day is read from any more.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Iterable
from datetime import date

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from spanscope.functions.time import hour_label, micros_truncated_to_millis
from spanscope.operators.decode import decode_spans
from spanscope.schemas import SPAN, SPAN_FIELDS
from spanscope.sources.parts import Parts

#: ``days`` were written in full by the load, to the days in ``added`` it added rows; ``again`` counts the archived spans that it brought again.
#: ``brought`` has the number of keys that the load added to the index for each day.
LOADS = "number int, dates array<date>, load string, days array<string>, added array<string>, again long, brought array<struct<day: string, keys: long>>"
KEYS = "key long, load string, day string"
#: A day is written anew if a load brings at least this share of its spans again.
REWRITE_SHARE = 0.25
_PLACE = ("partition", "offset", "position")
ARCHIVED = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("position", IntegerType()),
        *SPAN.fields,
        StructField("copies", LongType()),
        StructField("late", BooleanType()),
        StructField("load", StringType()),
        StructField("day", StringType()),
    ]
)


def _day() -> Column:
    """The date in a span's hour label; null for spans without a time."""
    return F.substring_index(hour_label("timestamp"), "T", 1)


def _key() -> Column:
    return F.xxhash64("traceId", "id", "kind")


def _one_copy(spans: DataFrame) -> DataFrame:
    """One row for each (traceId, id, kind), from the smallest place in the topic, with the sum of copies."""
    kept = ("partition", "offset", "position", *SPAN_FIELDS, "late", "day")
    found = spans.groupBy("traceId", "id", "kind").agg(F.min_by(F.struct(*kept), F.struct(*_PLACE)).alias("kept"), F.sum("copies").alias("copies"))
    return found.select("kept.*", "copies")


def _by_day(keys: DataFrame) -> dict[str | None, int]:
    return {row["day"]: row["count"] for row in keys.groupBy("day").count().collect()}


class SpanArchive:
    """The archive below ``folder``. Only one load may run at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._loads = Parts(spark, f"{folder}/loads", LOADS)

    def _done(self) -> list[Row]:
        """The loads so far, one row each, in order."""
        return sorted(self._loads.read().collect(), key=lambda load: load["number"])

    def dates(self) -> set[date]:
        """The arrival dates that have been loaded."""
        return {d for load in self._done() for d in load["dates"]}

    def versions(self) -> set[tuple[str | None, str]]:
        """The days with the loads whose files hold their spans."""
        held: dict[str | None, list[str]] = {}
        for load in self._done():
            held |= {day: [load["load"]] for day in load["days"]}
            for day in load["added"] or ():
                held.setdefault(day, []).append(load["load"])
        return {(day, load) for day, loads in held.items() for load in loads}

    def _stored(self, done: Iterable[Row]) -> Counter[str | None]:
        """The number of keys in the index for each day, without reading the index."""
        # Lists written before these numbers were kept lack them.
        uncounted = [load["load"] for load in done if load["brought"] is None]
        stored = Counter(_by_day(self._keys("keys", uncounted)) if uncounted else {})
        for load in done:
            stored.update({day["day"]: day["keys"] for day in load["brought"] or ()})
        return stored

    def stale_loads(self) -> list[str]:
        return sorted({load["load"] for load in self._done()} - {load for _, load in self.versions()})

    def written(self, versions: Collection[tuple[str | None, str]]) -> DataFrame:
        """The rows that loads wrote for days, with the columns of ARCHIVED; also those that no longer count."""
        if not versions:
            return self.spark.createDataFrame([], ARCHIVED)
        # Both columns name folders, so only those of the wanted versions are read.
        version = F.concat_ws(" ", "load", F.coalesce("day", F.lit("")))
        rows = self.spark.read.schema(ARCHIVED).parquet(f"{self.folder}/spans")
        return rows.where(version.isin([f"{load} {day or ''}" for day, load in versions]))

    def spans(self, days: Collection[str | None] | None = None) -> DataFrame:
        """The archived spans, of all days or of ``days``: the columns of ARCHIVED without load."""
        rows = self.written([(day, load) for day, load in self.versions() if days is None or day in days])
        if again := [load["load"] for load in self._done() if load["again"]]:
            later = self._keys("again", again).select("key", F.col("load").alias("later"))
            rows = rows.join(later, (_key() == F.col("key")) & (F.col("load") < F.col("later")), "left_anti")
        return rows.drop("load")

    def _keys(self, table: str, loads: Collection[str]) -> DataFrame:
        """What ``loads`` wrote to an index: ``keys`` of all spans they brought, or those that were archived ``again``."""
        return self.spark.read.schema(KEYS).parquet(f"{self.folder}/{table}").where(F.col("load").isin(list(loads)))

    def _add_keys(self, table: str, keys: DataFrame, load: str) -> DataFrame:
        keys.select("key", F.lit(load).alias("load"), "day").write.partitionBy("load").mode("append").parquet(f"{self.folder}/{table}")
        return self._keys(table, [load])

    def load(self, records: DataFrame, dates: Iterable[date] | None = None) -> None:
        """Bring in the records that arrived on ``dates``, in the session's time zone; by default, on all dates that are not yet loaded."""
        arrived = F.to_date("timestamp")
        done = self._done()
        wanted = {r[0] for r in records.select(arrived).distinct().collect()} if dates is None else set(dates)
        new_dates = sorted(wanted - {d for load in done for d in load["dates"]})
        if not new_dates:
            return
        # The bounds on the record's time are what the scan can use to skip data.
        records = records.where((F.col("timestamp") >= F.lit(new_dates[0])) & (F.col("timestamp") < F.date_add(F.lit(new_dates[-1]), 1)) & arrived.isin(new_dates))
        spans = decode_spans(records.withColumnRenamed("timestamp", "arrived"), keep=("partition", "offset", "arrived"))
        named = F.col("traceId").isNotNull() & F.col("id").isNotNull()
        began = F.to_date(F.timestamp_micros(micros_truncated_to_millis("timestamp")))
        late = F.coalesce(began < F.to_date("arrived"), F.lit(False))
        spans = spans.where(named).withColumns({"copies": F.lit(1).cast("long"), "late": late, "day": _day()}).drop("arrived")
        # The index and the archive both need the decoded spans. They wait on disk, so a load of any size takes no memory for them.
        spans.persist(StorageLevel.DISK_ONLY)
        try:
            self._add(spans, new_dates, done)
        finally:
            spans.unpersist()

    def _add(self, spans: DataFrame, dates: list[date], done: list[Row]) -> None:
        """Archive the spans that arrived on ``dates``, after the loads in ``done``."""
        # Names sort in the order of the loads.
        load = f"load-{len(done):09d}-{uuid.uuid4().hex}"
        new = self._add_keys("keys", spans.select(_key().alias("key"), "day").distinct(), load)
        again, whole = {}, set()
        if done:
            before = self._keys("keys", [row["load"] for row in done])
            repeated = self._add_keys("again", before.join(new.select("key"), "key", "left_semi"), load)
            if again := _by_day(repeated):
                stored = self._stored(done)
                whole = {day for day, count in again.items() if count >= REWRITE_SHARE * stored[day]}
        brought = _by_day(new)
        added = (brought.keys() | again.keys()) - whole

        if again:
            archived = self.spans(again.keys() - whole).join(repeated.select("key"), _key() == F.col("key"), "left_semi")
            spans = spans.unionByName(archived).unionByName(self.spans(whole))
        merged = _one_copy(spans).withColumn("load", F.lit(load))
        merged.hint("rebalance", "day").write.partitionBy("load", "day").mode("append").parquet(f"{self.folder}/spans")
        row = (len(done), dates, load, list(whole), list(added), sum(again.values()), list(brought.items()))
        self._loads.write(self.spark.createDataFrame([row], LOADS).coalesce(1), len(done))

    def by_day(self) -> DataFrame:
        """For each day its spans, and those whose kept copy arrived on a later date."""
        return self.spans().groupBy("day").agg(F.count(F.lit(1)).alias("spans"), F.count_if("late").alias("late_spans"))
