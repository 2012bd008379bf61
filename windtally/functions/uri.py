"""Request-URI decoding as column expressions.

The rules follow a common servlet-style query-string decoder:

* path: the text before the first ``?`` or ``#``, percent-decoded as UTF-8;
  ``+`` stays ``+``; scheme and host are kept.
* query: the text after the first ``?`` (when it precedes any ``#``) up to the
  next ``#``, split on ``&`` and ``;``; pieces that are empty or only ``=`` are
  dropped. A piece's name is the text after its leading ``=`` signs up to the
  next ``=``; its value is the rest after that ``=`` (``""`` for a bare name).
  Names and values are percent-decoded with ``+`` read as a space.
* a ``%`` that is not followed by two hex digits anywhere in the path or the
  query makes the whole URI a bad escape; invalid UTF-8 is not an error (it
  decodes to replacement characters).

Everything is built from Spark's regular-expression and higher-order
functions, so decoding runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PATH_PART = r"^[^?#]*"
QUERY_PART = r"^[^?#]*[?]([^#]*)"
BEFORE_FRAGMENT = r"^[^#]*"
BAD_ESCAPE = r"%(?![0-9A-Fa-f]{2})"
PIECE_SEPARATORS = r"[&;]"
PIECE_NAME = r"^=*([^=]*)"
PIECE_VALUE = r"(?s)^=*[^=]*=?(.*)"


def raw_path(uri: Column) -> Column:
    """Undecoded path: the text before the first ``?`` or ``#``."""
    return F.regexp_extract(uri, PATH_PART, 0)


def raw_query(uri: Column) -> Column:
    """Undecoded query text ('' when there is none)."""
    return F.regexp_extract(uri, QUERY_PART, 1)


def has_bad_escape(uri: Column) -> Column:
    """A ``%`` without two hex digits in the path or query; null for a null URI."""
    return F.regexp_extract(uri, BEFORE_FRAGMENT, 0).rlike(BAD_ESCAPE)


def percent_decode_path(uri: Column) -> Column:
    """Decoded path with ``+`` kept, without the bad-escape check."""
    return F.try_url_decode(F.replace(raw_path(uri), F.lit("+"), F.lit("%2B")))


def decode_path(uri: Column) -> Column:
    """Decoded path, ``+`` kept; null for a null URI or a bad escape."""
    return F.when(~has_bad_escape(uri), percent_decode_path(uri))


def query_pieces(uri: Column) -> Column:
    """Undecoded ``name=value`` pieces of the query, in order."""
    pieces = F.split(raw_query(uri), PIECE_SEPARATORS)
    return F.filter(pieces, lambda p: p.rlike("[^=]"))


def piece_name(piece: Column) -> Column:
    """Decoded parameter name of one query piece."""
    return F.try_url_decode(F.regexp_extract(piece, PIECE_NAME, 1))


def piece_value(piece: Column) -> Column:
    """Decoded parameter value of one query piece ('' for a bare name)."""
    return F.try_url_decode(F.regexp_extract(piece, PIECE_VALUE, 1))


def decode_params(uri: Column) -> Column:
    """Ordered ``array<struct<name, value>>`` of decoded query parameters.

    Repeated names keep their order. Null for a null URI or a bad escape.
    """
    params = F.transform(
        query_pieces(uri),
        lambda p: F.struct(piece_name(p).alias("name"), piece_value(p).alias("value")),
    )
    return F.when(~has_bad_escape(uri), params)


def _name(name: str | Column) -> Column:
    return F.lit(name) if isinstance(name, str) else name


def matching_pieces(uri: Column, name: str | Column) -> Column:
    """Undecoded query pieces whose decoded name is exactly ``name``, in order."""
    return F.filter(query_pieces(uri), lambda p: piece_name(p) == _name(name))


def first_param_value(uri: Column, name: str | Column) -> Column:
    """Decoded first value of parameter ``name`` (case-sensitive), else null.

    Only the pieces whose decoded name matches are value-decoded.
    """
    matching = F.filter(query_pieces(uri), lambda p: piece_name(p) == _name(name))
    return F.when(~has_bad_escape(uri), piece_value(F.get(matching, 0)))


def has_param(uri: Column, name: str | Column) -> Column:
    """The decoded query carries a parameter called exactly ``name``."""
    return F.exists(query_pieces(uri), lambda p: piece_name(p) == _name(name))
