"""Publishing camera events to the event topic.

Messages are keyed by plate, so a plate's events land in one topic
partition; each Spark task writes its plates in event order, and the
producer keeps one request in flight, so per-plate order survives retries.
Without a broker the same messages can be *landed* as Parquet files in the
topic's column layout, with the partition a hash of the key and offsets
increasing within each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_VALUE_FIELDS = ["timestamp", "timestamp_unix", "license_plate", "location", "status_code"]


def event_messages_from_feed(feed_events: DataFrame, *, partitions: int = 3) -> DataFrame:
    """``key``/``value`` messages for valid feed events, ordered per plate.

    ``topic_partition`` is the partition the key maps to.  Only a plate's own
    messages must stay in order, so rows are clustered by plate and sorted by
    (event_time, source_file, line_no) within each Spark partition: as many
    tasks write as there are shuffle partitions, whatever the topic has.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in EVENT_VALUE_FIELDS]), {"ignoreNullFields": "false"})
    key = F.encode(F.col("license_plate"), "UTF-8")
    msgs = feed_events.select(
        key.alias("key"), F.encode(value, "UTF-8").alias("value"),
        F.pmod(F.xxhash64(F.col("license_plate")), F.lit(partitions)).cast("int").alias("topic_partition"),
        "event_time", "source_file", "line_no")
    return msgs.repartition("key").sortWithinPartitions("event_time", "source_file", "line_no")


def land_messages(messages: DataFrame, path: str, *, topic: str, mode: str = "append", batch_id: int = 0) -> None:
    """Write messages as landed topic files (the envelope columns) under ``path``.

    A plate's rows sit in one Spark partition in send order, so an id that
    grows within each Spark partition is an offset that keeps this order; the
    batch id in the high bits keeps later batches after earlier ones.
    """
    offset = F.lit(batch_id).cast("long") * F.lit(1 << 42) + F.monotonically_increasing_id()
    landed = messages.select(
        "key", "value", F.lit(topic).alias("topic"), F.col("topic_partition").alias("partition"),
        offset.alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    landed.write.mode(mode).parquet(path)


def start_gate_feed(spark, feed_folder: str, *, checkpoint: str, sink_path: str | None = None,
                    bootstrap_servers: str | None = None, topic: str = "parking-events", partitions: int = 3,
                    available_now: bool = False, glob: str = "*.jsonl", max_files_per_trigger: int | None = None):
    """Publish gate feed files to the event topic as they land, each valid line once.

    New ``*.jsonl`` files are picked up by the file source, whose checkpoint
    records the files already processed.  Each micro-batch is published
    with its rows keyed and ordered per plate; landed output is written to a
    folder named by the batch id, so a replayed batch replaces its own files
    instead of adding copies.  (The Kafka sink is at-least-once: a replay
    after a failure can send a batch again.)
    """
    import os

    from lotwise.operators.events import feed_line_events
    from lotwise.sources.feeds import read_feed_files
    from lotwise.sources.topics import write_topic

    from lotwise.session import ship_package
    ship_package(spark)
    lines = read_feed_files(spark, feed_folder, stream=True, glob=glob, max_files_per_trigger=max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        msgs = event_messages_from_feed(feed_line_events(batch), partitions=partitions)
        if bootstrap_servers:
            write_topic(msgs, bootstrap_servers, topic)
        else:
            land_messages(msgs, os.path.join(sink_path, f"batch={batch_id}"), topic=topic, mode="overwrite",
                          batch_id=batch_id)

    w = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()
