"""Loading the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from spanscope.operators.decode import decode_spans, spans
from spanscope.session import table_path
from spanscope.sources.topic import read_topic_table


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records of trace_messages, schema checked on read."""
    return read_topic_table(spark, table_path(data_dir, "trace_messages"))


def span_table(spark: SparkSession, data_dir: str, fields=None) -> DataFrame:
    """Decoded spans (only ``fields``) of trace_messages, record columns dropped."""
    return spans(messages(spark, data_dir), fields)


def decoded(spark: SparkSession, data_dir: str, fields=None, keep=("partition", "offset"), with_position=True) -> DataFrame:
    """Decoded spans with the record columns ``keep`` and the position in the message."""
    return decode_spans(messages(spark, data_dir), fields, keep=keep, with_position=with_position)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request-log lines, one row for each."""
    return table(spark, data_dir, "request_log_lines")


def text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole text files, one row for each."""
    return table(spark, data_dir, "text_files")
