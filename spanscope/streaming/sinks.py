"""Sinks for streaming jobs, each exactly-once across restarts on the same checkpoint.

* Row feeds use Spark's file sink: its metadata log lists only committed files, so a
  batch re-run after a crash never shows twice.
* Running aggregates use ``foreachBatch`` adding each batch's rows as a part of their own
  (see ``spanscope.sources.parts``).  A batch that is re-run after a restart adds nothing.
  Parts are merged as they gather, so that what is read stays as large as the result.
* Counts of single micro-batches go to a folder named after the batch id, which is not
  written again once it is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spanscope.sources.parts import Parts

EPOCH = "epoch"

# State partitions of the running aggregates.  Their state is one row per hour, slice
# or (hour, method), and the input is combined map-side before the state shuffle, so
# a few partitions suffice at any data size; the number is fixed in the checkpoint.
STATE_PARTITIONS = 16


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int | None):
    """Apply ``n`` shuffle partitions while a query starts (it copies the session then)."""
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def trigger_options(processing_time: str | None = None) -> dict:
    """``availableNow`` (drain what exists, then stop) unless a processing-time interval is given."""
    return {"processingTime": processing_time} if processing_time else {"availableNow": True}


def append_to_folder(
    df: DataFrame, out: str, checkpoint: str, processing_time: str | None = None, name: str | None = None
) -> StreamingQuery:
    """Append every row to Parquet files under ``out``."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    return w.trigger(**trigger_options(processing_time)).start(out)


def _newest(rows: DataFrame, keys: Sequence[str] | None) -> DataFrame:
    """The rows of each key's newest batch; without keys, those of the newest batch of all."""
    if keys is None:
        return rows.where(F.col(EPOCH) == rows.agg(F.max(EPOCH)).first()[0])
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(EPOCH)).alias("_newest"))
    return newest.select(*(F.col(c) if c in keys else F.col("_newest")[c].alias(c) for c in rows.columns))


def epochs_to_folder(
    df: DataFrame,
    out: str,
    checkpoint: str,
    keys: Sequence[str] | None = None,
    processing_time: str | None = None,
    on_batch=None,
    state_partitions: int | None = STATE_PARTITIONS,
) -> StreamingQuery:
    """Keep the newest row of each of an aggregate's ``keys`` in ``out``; without keys, the whole table of the newest batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parts = Parts(batch.sparkSession, out)
        parts.write(batch.withColumn(EPOCH, F.lit(batch_id).cast("long")), batch_id)
        parts.merge(lambda rows: _newest(rows, keys))
        if on_batch is not None:
            on_batch(batch, batch_id)

    w = (
        df.writeStream.outputMode("complete" if keys is None else "update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(**trigger_options(processing_time))
    )
    with _shuffle_partitions(df.sparkSession, state_partitions):
        return w.start()


def committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` completed (its _SUCCESS marker exists)."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch_once(batch: DataFrame, folder: str) -> None:
    """Write one micro-batch's rows to ``folder`` unless an earlier attempt committed them.

    Micro-batches are deterministic for a given batch id, so a committed folder already
    holds exactly these rows.  An attempt that died before committing left only
    ``_temporary`` files, which readers ignore.
    """
    if committed(batch.sparkSession, folder):
        return
    batch.write.mode("append").parquet(folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its input; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def latest_rows(spark: SparkSession, out: str, keys: Sequence[str] | None = None) -> DataFrame:
    """The present table of an aggregate that epochs_to_folder keeps in ``out``."""
    return _newest(Parts(spark, out).read(), keys).drop(EPOCH)
