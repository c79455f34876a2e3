"""Column expressions shared by the operators: strict parsing and epoch time."""

from eventide.functions.parsing import (
    field, strict_int, utf8_text, is_int_text,
)
from eventide.functions.timefn import (
    epoch_ms, ntz_epoch_ms, floor_to, ms_to_timestamp, utc_date,
)

__all__ = ["field", "strict_int", "utf8_text", "is_int_text",
           "epoch_ms", "ntz_epoch_ms", "floor_to", "ms_to_timestamp", "utc_date"]
