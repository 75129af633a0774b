"""Readers for the event and result topics, landed topic tables and gate feed files."""

from lotwise.sources.topics import (
    ENVELOPE_SCHEMA,
    read_table,
    read_topic,
    read_topic_files,
    write_topic,
)
from lotwise.sources.feeds import FEED_LINE_SCHEMA, read_feed_files, feed_lines_from_text

__all__ = [
    "ENVELOPE_SCHEMA", "read_table", "read_topic", "read_topic_files", "write_topic",
    "FEED_LINE_SCHEMA", "read_feed_files", "feed_lines_from_text",
]
