"""Readers of the order tables, the message bus and archived files."""

from ordertally.sources.tables import read_table
from ordertally.sources.messages import (
    distinct_messages,
    decoded_messages,
    kafka_source,
    replay_source,
    envelope_as_text,
)
from ordertally.sources.archive import decoded_archive_lines, read_archive_files

__all__ = [
    "read_table", "distinct_messages", "decoded_messages", "kafka_source",
    "replay_source", "envelope_as_text", "decoded_archive_lines", "read_archive_files",
]
