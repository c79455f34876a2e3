"""Text and delimited sinks, batch and streaming."""

from eventide.sinks.text import tuple_text, write_delimited, write_lines

__all__ = ["tuple_text", "write_delimited", "write_lines"]
