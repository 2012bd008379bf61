"""Strict parsing of numbers carried as text in log fields.

Spark's cast trims spaces and accepts forms a strict integer parser rejects,
so every parse first checks the exact shape: an optional sign followed by
ASCII digits, nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, one or more ASCII digits, no spaces; \z forbids a trailing newline.
DECIMAL_INTEGER = r"^[+-]?[0-9]+\z"

# 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def is_decimal_integer(text: Column) -> Column:
    """True when ``text`` is decimal integer text; null when ``text`` is null."""
    return text.rlike(DECIMAL_INTEGER)


def parse_int32(text: Column) -> Column:
    """Signed 32-bit value of decimal integer text, else null (``007`` is 7)."""
    return F.when(is_decimal_integer(text), text.try_cast("int"))


def parse_int64(text: Column) -> Column:
    """Signed 64-bit value of decimal integer text, else null."""
    return F.when(is_decimal_integer(text), text.try_cast("bigint"))


def parse_epoch_seconds(text: Column) -> Column:
    """Epoch seconds as decimal integer text within the years 1 to 9999, else null.

    Later values, such as times written in microseconds, fit no timestamp.
    """
    seconds = parse_int64(text)
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def seconds_to_millis(seconds: Column) -> Column:
    """Epoch seconds to epoch milliseconds, null on overflow."""
    return F.try_multiply(seconds, F.lit(1000).cast("bigint"))


def is_server_error(status: Column) -> Column:
    """A status of three ASCII digits starting with 5."""
    return F.coalesce(status.rlike(r"^5[0-9]{2}\z"), F.lit(False))
