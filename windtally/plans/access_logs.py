"""Access-log jobs over landed tables: hits, counts, documents and rejects.

Each function takes the session and the folder holding the tables and returns
a DataFrame; nothing is collected to the driver. The flagship,
:func:`access_log_hits`, counts hits per decoded path spelling, key and
60-second event-time window and renders each count as a search document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windtally.operators import counting, logs, requests
from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.session import ensure_utc
from windtally.sources.tables import log_batches


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return log_batches(spark, tables_dir)


def path_hits(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
              key: str = DEFAULT_KEY) -> DataFrame:
    """One row per request for the watched path carrying the watched parameter."""
    return requests.path_hits(_batches(spark, tables_dir), path, key).select(
        *requests.HIT_COLUMNS)


def hit_counts_per_minute(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                          key: str = DEFAULT_KEY) -> DataFrame:
    """How many times per minute each key was requested on the watched path."""
    return counting.count_hits(requests.path_hits(
        _batches(spark, tables_dir), path, key, columns=counting.COUNT_COLUMNS))


def access_log_hits(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                    key: str = DEFAULT_KEY) -> DataFrame:
    """Flagship: per-minute hit counts rendered as search documents.

    Every hit counts, late or not. ``first_request_ms`` and
    ``first_batch_min_ms`` come from the window's first hit in consumer order;
    the document's timestamp is that batch minimum.
    """
    hits = requests.path_hits(_batches(spark, tables_dir), path, key,
                              columns=counting.DOCUMENT_HIT_COLUMNS)
    return counting.with_documents(counting.count_hits_with_first(hits))


def hits_hourly_rollup(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                       key: str = DEFAULT_KEY) -> DataFrame:
    """Minute hit counts rolled up to hours per path spelling and key."""
    return counting.hourly_rollup(hit_counts_per_minute(spark, tables_dir, path, key))


def hits_against_last_hour(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                           key: str = DEFAULT_KEY) -> DataFrame:
    """Each key's hits per minute against its hits in the 60 minutes before."""
    hits = requests.path_hits(_batches(spark, tables_dir), path, key,
                              columns=["window_start", "key_value"])
    minutes = hits.groupBy("window_start", "key_value").agg(F.count(F.lit(1)).alias("hits"))
    # One row per minute with hits, so the window of a hot key stays small.
    hour_before = (Window.partitionBy("key_value").orderBy(F.unix_seconds("window_start"))
                   .rangeBetween(-3600, -1))
    prior = F.coalesce(F.sum("hits").over(hour_before), F.lit(0)).alias("prior_hour_hits")
    return minutes.select("window_start", "key_value", "hits", prior).withColumn(
        "ratio", F.try_divide(F.col("hits") * 60, F.col("prior_hour_hits")))


def batch_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched batches landed once per ``(shard_id, cursor)``."""
    return logs.dedup_batches(_batches(spark, tables_dir))


def batch_log_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: groups, logs before filtering, and the watermark minimum."""
    return logs.batch_log_stats(_batches(spark, tables_dir))


def batch_time_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: true request-time range against the group-head minimum."""
    return logs.batch_time_spread(_batches(spark, tables_dir))


def out_of_order_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log groups whose request times are not in time order."""
    return logs.out_of_order_groups(_batches(spark, tables_dir))


def flatten_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per log of each distinct batch, with position and named fields."""
    return logs.flatten_logs(_batches(spark, tables_dir))


def log_field_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which fields the logs carry, how often, and what kinds of values they hold."""
    return logs.field_catalog(_batches(spark, tables_dir))


def decode_uris(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log's URI split into decoded path and ordered decoded parameters."""
    flat = logs.distinct_logs(logs.explode_logs(
        _batches(spark, tables_dir), ("uri",), group_columns=(), with_log_time=False))
    return requests.decode_uris(flat)


def uri_query_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded query parameter occurrence of every log."""
    flat = logs.distinct_logs(logs.explode_logs(
        _batches(spark, tables_dir), ("uri",), group_columns=(), with_log_time=False))
    return requests.uri_query_params(flat)


def malformed_logs(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                   key: str = DEFAULT_KEY) -> DataFrame:
    """Logs the job would fail on, each with the first reason that applies."""
    return requests.malformed_logs(_batches(spark, tables_dir), path, key)


def hits_fail_fast(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                   key: str = DEFAULT_KEY) -> DataFrame:
    """Hits, raising an error at the first malformed log (strict mode)."""
    return requests.first_reject(_batches(spark, tables_dir), path, key)


def key_activity_summary(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                         key: str = DEFAULT_KEY) -> DataFrame:
    """Per key: hits, first and last minute, active minutes and spellings."""
    hits = requests.path_hits(_batches(spark, tables_dir), path, key,
                              columns=counting.COUNT_COLUMNS)
    return hits.groupBy("key_value").agg(
        F.count(F.lit(1)).alias("hits"),
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count_distinct("window_start").alias("active_minutes"),
        F.count_distinct("path").alias("spellings"),
    )
