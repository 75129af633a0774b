"""Result messages as the boards read them: decode, default, repair and order.

The results topic carries what the lifecycle job published, but recorded
feeds are dirty: stringified plates such as ``('30B-55555',)``, the text
``None``, ``nan`` and ``NaN`` in place of values, missing fields and several
timestamp shapes.  These operators turn it into typed rows with the boards'
defaults and a fixed *view order*: ``result_time``, vehicle events before
other rows at the same time, then ``offset``, then ``partition``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.config import TIMER_EVENT, VEHICLE_EVENT
from lotwise.functions.columns import (
    RESULT_FIELDS_SCHEMA, clean_plate, parse_result_timestamp, utf8_text, with_json_object,
)

RESULT_COLUMNS = ["partition", "offset", "timestamp", "timestamp_unix", "license_plate", "location",
                  "status", "action", "parked_duration_minutes", "parked_blocks", "total_cost", "event_type"]

# Text a producer wrote where a value was missing.
MISSING_TEXT = ("None", "nan", "NaN")
TEXT_FIELDS = ("license_plate", "location", "status", "action", "event_type")


def known_text(text: Column) -> Column:
    """Text with the producers' words for a missing value, and null, as empty text."""
    return F.when(text.isNull() | text.isin(*MISSING_TEXT), F.lit("")).otherwise(text)


def conformed_rows(envelope: DataFrame) -> DataFrame:
    """Decoded result rows plus ``raw_timestamp`` and ``message_time``.

    Messages that are not one JSON object are dropped.  The results topic
    holds each (topic, partition, offset) once, so no deduplication shuffle
    is needed here.
    """
    messages = envelope.select("partition", "offset", F.col("timestamp").alias("message_time"), "value")
    parsed = (with_json_object(messages, utf8_text(F.col("value")), RESULT_FIELDS_SCHEMA, "f")
              .filter(F.col("f").isNotNull()))
    texts = [known_text(F.col(f"f.{c}")).alias(c) for c in TEXT_FIELDS]
    minutes = F.coalesce(F.col("f.parked_duration_minutes"), F.lit(0.0))
    return parsed.select(
        "partition", "offset",
        parse_result_timestamp(F.col("f.timestamp")).alias("timestamp"),
        F.coalesce(F.col("f.timestamp_unix"), F.lit(0)).alias("timestamp_unix"),
        *texts,
        F.when(F.abs(minutes) < F.lit(float("inf")), minutes).otherwise(0.0).alias("parked_duration_minutes"),
        F.coalesce(F.col("f.parked_blocks").try_cast("int"), F.lit(0)).alias("parked_blocks"),
        F.coalesce(F.col("f.total_cost"), F.lit(0)).alias("total_cost"),
        F.col("f.timestamp").alias("raw_timestamp"),
        "message_time",
    )


def conform_results(envelope: DataFrame) -> DataFrame:
    """Result messages in the fixed result layout with the boards' defaults."""
    return conformed_rows(envelope).select(*RESULT_COLUMNS)


def clean_plates(conformed: DataFrame) -> DataFrame:
    """Stringified plates repaired to bare plate text."""
    return conformed.select("partition", "offset", F.col("license_plate").alias("raw_plate"),
                            clean_plate(F.col("license_plate")).alias("license_plate"))


def parse_result_time(conformed: DataFrame) -> DataFrame:
    """Each row's instant, falling back to the message's send time."""
    return conformed.select(
        "partition", "offset", "raw_timestamp",
        F.coalesce(F.col("timestamp"), F.col("message_time")).alias("result_time"),
        F.col("timestamp").isNull().alias("from_message"))


def valid_results(conformed: DataFrame) -> DataFrame:
    """Rows the boards may use: cleaned plate, resolved time, non-empty plate and location.

    ``applies`` marks rows whose event type may change a board; every row
    counts as processed.
    """
    event_type = F.when(F.col("event_type") == "", F.lit(VEHICLE_EVENT)).otherwise(F.col("event_type"))
    rows = conformed.select(
        "partition", "offset",
        F.coalesce(F.col("timestamp"), F.col("message_time")).alias("result_time"),
        clean_plate(F.col("license_plate")).alias("license_plate"),
        "location", "status", "action", "parked_duration_minutes", "parked_blocks", "total_cost",
        event_type.alias("event_type"))
    return (rows.filter((F.col("license_plate") != "") & (F.col("location") != ""))
            .withColumn("applies", F.col("event_type").isin(VEHICLE_EVENT, TIMER_EVENT)))
