"""Readers for topic envelopes, line feeds and event tables, batch and stream."""

from eventide.sources.tables import (
    ENVELOPE_SCHEMA, LINE_SCHEMA, TEXT_LINE_SCHEMA,
    read_table, read_topic, read_lines, read_events, read_topic_stream, read_lines_stream,
    sequence, topic_reader_options, read_text, stream_text, from_offsets, kafka_topic_stream,
)

__all__ = [
    "ENVELOPE_SCHEMA", "LINE_SCHEMA", "TEXT_LINE_SCHEMA", "read_table", "read_topic", "read_lines",
    "read_events", "read_topic_stream", "read_lines_stream", "sequence", "topic_reader_options",
    "read_text", "stream_text", "from_offsets", "kafka_topic_stream",
]
