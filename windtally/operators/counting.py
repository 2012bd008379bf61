"""Windowed hit counting and the search documents built from the counts.

Counting is a ``groupBy`` on ``(window_start, path, key_value)``: Spark runs a
partial aggregation in every map task before the one shuffle, so a hot key
(one id taking a large share of all hits) is summed locally and ships one row
per task, not one row per hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.formats import hit_doc_id, hit_document
from windtally.functions.timing import HOUR_MS, MINUTE_MS, floor_ms, plus_ms

COUNT_KEY = ["window_start", "path", "key_value"]

# What each count needs from a hit besides its position.
COUNT_COLUMNS = COUNT_KEY
DOCUMENT_HIT_COLUMNS = [*COUNT_KEY, "request_ms", "batch_min_ms"]
DOCUMENT_COLUMNS = ["window_start", "window_end", "path", "key_value", "hits",
                    "first_request_ms", "first_batch_min_ms", "document", "doc_id"]


def count_hits(hits: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Hits per window, path spelling and key."""
    return hits.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("hits")).select(
        "window_start", plus_ms(F.col("window_start"), window_ms).alias("window_end"),
        "path", "key_value", "hits")


def count_hits_with_first(hits: DataFrame, window_ms: int = MINUTE_MS, **further: Column) -> DataFrame:
    """Hits per window with the request and batch times of the first hit.

    "First" is the smallest ``(cursor, shard_id, group_idx, log_idx)``, the
    order in which a single consumer would see the hits, so the result does not
    depend on how Spark partitions the input. ``further`` names more aggregates.
    """
    first = F.min(F.struct("cursor", "shard_id", "group_idx", "log_idx",
                           "request_ms", "batch_min_ms"))
    agg = hits.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("hits"), first.alias("first"),
                                      *[c.alias(name) for name, c in further.items()])
    return agg.select(
        "window_start", plus_ms(F.col("window_start"), window_ms).alias("window_end"),
        "path", "key_value", "hits",
        F.col("first")["request_ms"].alias("first_request_ms"),
        F.col("first")["batch_min_ms"].alias("first_batch_min_ms"),
        *further,
    )


def with_documents(counts: DataFrame) -> DataFrame:
    """Add the search document and its deterministic id to window counts."""
    return counts.select(
        *[c for c in counts.columns],
        hit_document(F.col("path"), F.col("key_value"), F.col("hits"),
                     F.col("first_batch_min_ms")).alias("document"),
        hit_doc_id(F.col("window_start"), F.col("path"), F.col("key_value")).alias("doc_id"),
    )


def hourly_rollup(counts: DataFrame) -> DataFrame:
    """Minute counts summed to UTC hours per path spelling and key."""
    hour = F.timestamp_millis(floor_ms(F.unix_millis("window_start"), HOUR_MS))
    return (counts.groupBy(hour.alias("hour_start"), "path", "key_value")
            .agg(F.sum("hits").cast("bigint").alias("hits")))
