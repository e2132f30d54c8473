"""Tables written between the steps of one job, so that lost executors cost no more than a re-read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spanscope.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared work folder as Parquet and read back."""
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
