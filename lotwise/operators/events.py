"""Camera events: decoding, validation and quarantine.

A *valid event* names a plate, a location and a status (any text, even
empty) and has a usable event time.  A plate's events are ordered by
``(event_time, offset, partition)``; ``ORDER_COLUMNS`` spells that out for
the operators that scan a plate's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.columns import EVENT_FIELDS_SCHEMA, event_time, utf8_text, with_json_object

ORDER_COLUMNS = ["event_time", "offset", "partition"]

DECODED_COLUMNS = ["partition", "offset", "timestamp", "timestamp_unix", "license_plate",
                   "location", "status_code"]
VALID_COLUMNS = ["partition", "offset", "event_time", "timestamp_unix", "license_plate",
                 "location", "status_code", "timestamp"]


def _decoded(messages: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    return with_json_object(messages, text, EVENT_FIELDS_SCHEMA, "f").select(
        *keep, "f.timestamp", "f.timestamp_unix", "f.license_plate", "f.location", "f.status_code")


def _once(decoded: DataFrame, dedupe: bool, with_topic: bool) -> DataFrame:
    """Drop copies of a message after decoding: copies decode alike, and the
    shuffle then moves narrow decoded rows instead of raw payloads."""
    if not dedupe:
        return decoded
    return decoded.dropDuplicates(["topic", "partition", "offset"] if with_topic else ["partition", "offset"])


def decode_events(envelope: DataFrame, *, dedupe: bool = True, keep: list[str] | None = None) -> DataFrame:
    """One row per message with the five event fields (all null for non-objects).

    ``keep`` carries extra envelope columns (such as ``timestamp`` renamed to
    ``arrival_time`` by the caller) through the decode.
    """
    extra = keep or []
    topic = [] if "topic" in extra else ["topic"]
    out = _decoded(envelope, utf8_text(F.col("value")), ["partition", "offset"] + topic + extra)
    return _once(out, dedupe, True).select(*DECODED_COLUMNS, *extra)


def validate(decoded: DataFrame, *, watermark_column: str | None = None) -> DataFrame:
    """Keep rows with plate, location and status present and a usable event time.

    In a stream whose watermark is on ``watermark_column``, the test is
    phrased as one expression over that column too, so the optimizer keeps it
    above the watermark: rejected messages still move the watermark forward.
    """
    t = event_time(F.col("timestamp_unix"), F.col("timestamp"))
    ok = (F.col("license_plate").isNotNull() & F.col("location").isNotNull() & F.col("status_code").isNotNull()
          & t.isNotNull())
    if watermark_column:
        ok = F.when(F.col(watermark_column).isNotNull(), ok).otherwise(F.lit(False))
    return (decoded.withColumn("event_time", t).filter(ok)
            .withColumn("timestamp_unix", F.unix_seconds(F.col("event_time"))))


def valid_events(envelope: DataFrame, *, dedupe: bool = True, with_arrival: bool = False,
                 streaming: bool = False) -> DataFrame:
    """Decoded events that can drive the state machine.

    With ``with_arrival`` the message's own send time is kept as
    ``arrival_time`` (and ``topic`` as well), for operators that reason about
    arrival order.  With ``dedupe=False`` copies of one message are kept; the
    lifecycle removes them itself after its plate shuffle, saving a shuffle.
    """
    messages = envelope
    extra = []
    if with_arrival:
        messages = messages.withColumnRenamed("timestamp", "arrival_time")
        extra = ["topic", "arrival_time"]
    decoded = _decoded(messages, utf8_text(F.col("value")), ["partition", "offset", "topic"] + extra[1:])
    guard = "arrival_time" if (streaming and with_arrival) else None
    valid = _once(validate(decoded, watermark_column=guard), dedupe, True)
    return valid.select(*VALID_COLUMNS, *extra)


def rejected_events(envelope: DataFrame) -> DataFrame:
    """Every message that is not a valid event, with the first reason that applies.

    Reasons, in order: ``null_value``, ``bad_json`` (empty, unparsable or not an
    object), ``missing_field`` (plate, location or status null), ``no_time``.
    """
    messages = envelope.select("topic", "partition", "offset", "value", utf8_text(F.col("value")).alias("raw"))
    decoded = with_json_object(messages, F.col("raw"), EVENT_FIELDS_SCHEMA, "f")
    t = event_time(F.col("f.timestamp_unix"), F.col("f.timestamp"))
    missing = (F.col("f.license_plate").isNull() | F.col("f.location").isNull()
               | F.col("f.status_code").isNull())
    # Exactly the complement of valid_events; the reason is only a label on it.
    rejected = _once(decoded.filter(missing | t.isNull()), True, True)
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("f").isNull(), "bad_json")
              .when(missing, "missing_field")
              .otherwise("no_time"))
    return rejected.select("partition", "offset", reason.alias("reason"), "raw")


def clean_feed_line(line: Column) -> Column:
    """Strip one leading byte order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def feed_line_events(feed_lines: DataFrame) -> DataFrame:
    """Gate feed lines decoded and validated exactly as topic messages are.

    Blank lines are skipped; an event printed twice gives two rows, each
    identified by (source_file, line_no).
    """
    lines = (feed_lines.select("source_file", "line_no", clean_feed_line(F.col("line")).alias("text"))
             .filter(~F.col("text").rlike(r"^\s*$")))
    decoded = _decoded(lines, F.col("text"), ["source_file", "line_no"])
    return validate(decoded).select("source_file", "line_no", *VALID_COLUMNS[2:])
