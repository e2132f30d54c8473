"""Topic records: bounded and streaming reads from Kafka or from a table of records.

A table in the record layout (key, value, topic, partition, offset, timestamp,
timestampType) stands in for the topic where no broker is reachable; the same
downstream operators serve both.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spanscope.schemas import MESSAGE


@dataclass(frozen=True)
class KafkaTopic:
    """Connection settings for a Kafka topic; nothing here has a built-in default broker.

    Progress is kept by Spark (in the streaming checkpoint), never by consumer commits,
    so no auto-commit setting is passed.
    """

    bootstrap_servers: str
    topic: str
    security_protocol: str | None = None
    sasl_mechanism: str | None = None
    sasl_jaas_config: str | None = None
    fail_on_data_loss: bool = False
    group_id_prefix: str | None = None
    # Split offset ranges so parsing uses at least this many tasks (topics with few partitions).
    min_partitions: int | None = None
    # Bound each micro-batch of a stream (backfills from the earliest offset).
    max_offsets_per_trigger: int | None = None
    extra: dict = field(default_factory=dict)

    def options(self, starting_offsets: str = "earliest", streaming: bool = False) -> dict:
        """Reader options for ``spark.read``/``spark.readStream`` with ``format("kafka")``."""
        opts = {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.topic,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
        }
        if not streaming:
            opts["endingOffsets"] = "latest"
        if self.security_protocol:
            opts["kafka.security.protocol"] = self.security_protocol
        if self.sasl_mechanism:
            opts["kafka.sasl.mechanism"] = self.sasl_mechanism
        if self.sasl_jaas_config:
            opts["kafka.sasl.jaas.config"] = self.sasl_jaas_config
        if self.group_id_prefix:
            opts["groupIdPrefix"] = self.group_id_prefix
        if self.min_partitions:
            opts["minPartitions"] = str(int(self.min_partitions))
        if streaming and self.max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(int(self.max_offsets_per_trigger))
        opts.update(self.extra)
        return opts


def read_kafka(spark: SparkSession, topic: KafkaTopic) -> DataFrame:
    """Bounded read of the whole topic, from the earliest offset of each partition."""
    return spark.read.format("kafka").options(**topic.options("earliest")).load()


def stream_kafka(spark: SparkSession, topic: KafkaTopic, starting_offsets: str = "earliest") -> DataFrame:
    """Unbounded read of the topic; ``latest`` follows only messages that arrive after start."""
    return spark.readStream.format("kafka").options(**topic.options(starting_offsets, streaming=True)).load()


_RECORD_COLUMNS = ("key", "value", "partition", "offset", "timestamp")


def check_record_schema(schema: StructType) -> None:
    """Fail, naming the column, unless ``schema`` has the topic record columns and types."""
    have = {f.name: f.dataType for f in schema.fields}
    expected = {f.name: f.dataType for f in MESSAGE.fields}
    for name in _RECORD_COLUMNS:
        if name not in have:
            raise ValueError(f"topic records lack column {name!r}")
        if have[name] != expected[name]:
            raise ValueError(
                f"topic record column {name!r} has type {have[name].simpleString()}, "
                f"expected {expected[name].simpleString()}"
            )


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """Bounded read of a Parquet table of topic records, schema checked on read."""
    df = spark.read.parquet(path)
    check_record_schema(df.schema)
    return df


def stream_files(
    spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of ``folder``, or of the table named ``file_glob`` in it.

    A table may be one file or a folder of part files. Files are taken in modification order,
    each at most once; the checkpoint of the writing query records which files were read.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file_glob and "*" not in file_glob:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_glob}")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path) and files.getFileStatus(path).isDirectory():
            return reader.parquet(f"{folder}/{file_glob}")
    return (reader.option("pathGlobFilter", file_glob) if file_glob else reader).parquet(folder)


def stream_topic_table(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the topic's record files, see :func:`stream_files`."""
    return stream_files(spark, folder, MESSAGE, file_glob, max_files_per_trigger)


def topic_records(messages: DataFrame) -> DataFrame:
    """The record table: partition, offset, key as UTF-8 text, value bytes unchanged, broker_ts."""
    check_record_schema(messages.schema)
    return messages.select(
        "partition",
        "offset",
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        "value",
        F.col("timestamp").alias("broker_ts"),
    )
