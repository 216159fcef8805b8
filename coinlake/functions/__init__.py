"""Column expressions shared by the operators. All are built-in Spark functions."""

from coinlake.functions.columns import (
    batch_label,
    calendar_parts,
    first_or_null,
    from_epoch_ms,
    keyword_contains,
    missing_to_null,
    parse_double,
    parse_int,
    parse_timestamp,
    to_epoch_seconds,
)

__all__ = [
    "batch_label",
    "calendar_parts",
    "first_or_null",
    "from_epoch_ms",
    "keyword_contains",
    "missing_to_null",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "to_epoch_seconds",
]
