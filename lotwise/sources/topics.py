"""Kafka topics and their landed copies.

Both topics share Kafka's column layout (the *envelope*): ``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``.
Operators are written against that layout, so they run unchanged on a live
Kafka source, on a stream of landed files, or on a landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# File streams skip files older than this; a backlog may be of any age.
MAX_FILE_AGE = "36500d"
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, *, stream: bool = True,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               options: dict | None = None) -> DataFrame:
    """Subscribe to a Kafka topic from the earliest offset, tolerating lost offsets.

    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger and stream:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def read_topic_files(spark: SparkSession, path: str, *, stream: bool = True,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope rows landed as Parquet files in a folder, as a stream or a table.

    Used where no broker is reachable: the files carry the same columns as
    the Kafka source, in arrival order by file.
    """
    if not stream:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_topic(messages: DataFrame, bootstrap_servers: str, topic: str,
                options: dict | None = None) -> None:
    """Publish ``key``/``value`` rows to a Kafka topic (batch).

    Producer settings match a careful gate reader: acknowledgement by all
    replicas, three retries and one request in flight, so a retry can not
    reorder a plate's messages.
    """
    writer = (messages.select("key", "value").write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic)
              .option("kafka.acks", "all")
              .option("kafka.retries", "3")
              .option("kafka.max.in.flight.requests.per.connection", "1"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def distinct_messages(envelope: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per message: rows equal in (topic, partition, offset) are copies.

    ``dropDuplicates`` keeps an arbitrary copy, which is fine because copies
    are equal in every column.  The aggregation is partial before the shuffle.
    """
    out = envelope.dropDuplicates(["topic", "partition", "offset"])
    return out.select(*columns) if columns else out


__all__ = ["ENVELOPE_SCHEMA", "ENVELOPE_COLUMNS", "read_table", "read_topic", "read_topic_files",
           "write_topic", "distinct_messages"]
