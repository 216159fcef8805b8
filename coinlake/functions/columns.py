"""Scalar column functions: parsing landed text, calendar parts and epoch arithmetic.

Everything here returns a ``Column`` built from Spark's own functions, so it runs inside
whole-stage code generation. Parsing is strict: text that does not have the expected form
becomes NULL instead of raising (Spark's ANSI mode would raise on a plain cast).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

# 'YYYY-MM-DD', optionally followed by ' HH:MM:SS' and a decimal fraction.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?$"
# A decimal number, optionally in exponent notation.
NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# The only non-numeric measure text that is kept, as a floating-point NaN.
NAN_TEXT = "NaN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Landed time text to a timestamp (read in the session zone, UTC for the lake)."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast(TimestampType()))


def parse_double(c: Column | str) -> Column:
    """Decimal or exponent text to a double; 'NaN' gives NaN; anything else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT) | (c == F.lit(NAN_TEXT)), c.try_cast(DoubleType()))


def parse_int(c: Column | str) -> Column:
    """Numeric text to a 32-bit int, truncating toward zero ('57.9' gives 57)."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast(DoubleType()).try_cast(IntegerType()))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday (Sunday = 1).

    The ISO week sits beside the calendar year, so 2022-01-02 is week 52 of 2022;
    never group by (year, week).
    """
    ts = _col(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": F.dayofweek(ts),
    }


def from_epoch_ms(c: Column | str) -> Column:
    """Epoch milliseconds (integral, possibly held as a double) to a timestamp."""
    return F.timestamp_millis(_col(c).try_cast(LongType()))


def to_epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC; fractions are dropped."""
    return F.unix_seconds(_col(ts))


def batch_label(coin_id: Column | str, keyword: Column | str, start: Column | str) -> Column:
    """'<coin>-<keyword without spaces>-<Y>-<M>-<D>', date parts without zero padding."""
    return F.concat(
        _col(coin_id),
        F.lit("-"),
        F.replace(_col(keyword), F.lit(" "), F.lit("")),
        F.lit("-"),
        F.date_format(_col(start), "y-M-d"),
    )


def missing_to_null(c: Column | str, tokens: Iterable[str] = ()) -> Column:
    """NULL where the whole value equals one of ``tokens`` exactly; otherwise unchanged."""
    c = _col(c)
    tokens = list(tokens)
    if not tokens:
        return c
    return F.when(~c.isin(tokens) | c.isNull(), c)


def first_or_null(arr: Column | str) -> Column:
    """First element of an array; NULL for an empty or missing array."""
    return F.get(_col(arr), 0)


def keyword_contains(c: Column | str, text: str) -> Column:
    """Case-sensitive substring test; NULL keywords never match."""
    return _col(c).contains(text)
