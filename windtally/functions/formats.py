"""Output renderings: topic messages, search documents, bulk lines, audit lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written as the document timestamp when a batch had no usable request time
# (the largest 64-bit integer, the "no minimum yet" sentinel).
NO_BATCH_MINIMUM = 9223372036854775807

# Name of the search index that receives hit documents.
DEFAULT_INDEX = "sls_analysis"


def edit_message(user: Column, byte_total: Column) -> Column:
    """``(user,total)`` with no spaces or quoting; a null user prints ``null``."""
    return F.concat(
        F.lit("("), F.coalesce(user, F.lit("null")), F.lit(","),
        byte_total.cast("string"), F.lit(")"),
    )


def hit_document(path: Column, key_value: Column, hits: Column,
                 first_batch_min_ms: Column) -> Column:
    """The search document: path, key, count and timestamp, all as strings."""
    return F.to_json(F.struct(
        path.alias("path"),
        key_value.cast("string").alias("key"),
        hits.cast("string").alias("count"),
        F.coalesce(first_batch_min_ms, F.lit(NO_BATCH_MINIMUM))
        .cast("string").alias("timestamp"),
    ))


def hit_doc_id(window_start: Column, path: Column, key_value: Column) -> Column:
    """Deterministic document id of one window, path and key.

    A retried or replayed window overwrites its document instead of adding a
    copy. The id hashes an unambiguous JSON encoding of the three parts.
    """
    return F.sha2(F.to_json(F.struct(
        F.unix_millis(window_start).alias("w"),
        path.alias("p"),
        key_value.alias("k"),
    )), 256)


def bulk_action(index: str, doc_id: Column) -> Column:
    """Bulk-index action line naming the index and the document id."""
    return F.to_json(F.struct(F.struct(
        F.lit(index).alias("_index"), doc_id.alias("_id"),
    ).alias("index")))


def audit_line(path: Column, hits: Column, first_request_ms: Column,
               record_ts_ms: Column) -> Column:
    """One log line per fired window, as the job's audit sink writes it."""
    return F.concat(
        F.lit("path:"), path,
        F.lit(" count:"), hits.cast("string"),
        F.lit(" timestamp"), first_request_ms.cast("string"),
        F.lit(" ctx.timestamp:"), record_ts_ms.cast("string"),
    )
