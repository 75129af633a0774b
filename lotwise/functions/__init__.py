"""Column functions: JSON decoding, time parsing, plate repair and labels."""

from lotwise.functions.columns import (
    EVENT_FIELDS_SCHEMA,
    RESULT_FIELDS_SCHEMA,
    utf8_text,
    with_json_object,
    event_time,
    parse_result_timestamp,
    clean_plate,
    local_date,
    ceil_blocks,
)
from lotwise.functions.labels import duration_label, grouped_digits, one_decimal

__all__ = [
    "EVENT_FIELDS_SCHEMA", "RESULT_FIELDS_SCHEMA", "utf8_text", "with_json_object",
    "event_time", "parse_result_timestamp", "clean_plate", "local_date",
    "ceil_blocks", "duration_label", "grouped_digits", "one_decimal",
]
