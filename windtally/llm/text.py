"""Column expressions on text shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space separates words: space and the controls tab to return.
SPACES = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def utf8_bytes(text: Column) -> Column:
    """Length of ``text`` in UTF-8 bytes; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def in_share(code: Column, wanted: int, among: int) -> Column:
    """True for about ``2 * wanted`` of ``among`` rows: those with the smallest 64-bit hash ``code``.

    Filtered this way first, what arrives to draw ``wanted`` rows from does not
    grow with the number of partitions.
    """
    share = min(1.0, 2 * wanted / max(among, 1))
    return code <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))


def unit_interval(seed: int, *keys: Column) -> Column:
    """A repeatable pseudo-random number in [0, 1) from ``seed`` and the keys' values."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11)
    return bits / F.lit(float(1 << 53))
