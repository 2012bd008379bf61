"""Readers for the landed tables, with fixed schemas.

Schemas are declared, never inferred, so a stream and a table over the same
files see the same columns, and Parquet scans prune nested fields that a job
does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CONTENTS = T.MapType(T.StringType(), T.StringType())

LOG = T.StructType([
    T.StructField("time", T.IntegerType()),
    T.StructField("contents", CONTENTS),
])

LOG_GROUP = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("logs", T.ArrayType(LOG)),
])

LOG_BATCHES = T.StructType([
    T.StructField("shard_id", T.LongType()),
    T.StructField("cursor", T.LongType()),
    T.StructField("source_ts_ms", T.LongType()),
    T.StructField("groups", T.ArrayType(LOG_GROUP)),
])

EDIT_EVENTS = T.StructType([
    T.StructField("edit_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("user", T.StringType()),
    T.StructField("byte_diff", T.IntegerType()),
    T.StructField("summary", T.StringType()),
    T.StructField("diff_url", T.StringType()),
    T.StructField("is_minor", T.BooleanType()),
    T.StructField("is_new", T.BooleanType()),
    T.StructField("is_unpatrolled", T.BooleanType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("is_talk", T.BooleanType()),
])

CHECKPOINT_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType()),
    T.StructField("consumer_group", T.StringType()),
    T.StructField("shard_id", T.LongType()),
    T.StructField("cursor", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("worker", T.StringType()),
])

SHARDS = T.StructType([
    T.StructField("shard_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("begin_key", T.StringType()),
    T.StructField("end_key", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

TRACKED_PATHS = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("param_name", T.StringType()),
    T.StructField("window_seconds", T.IntegerType()),
    T.StructField("enabled", T.BooleanType()),
])

SCHEMAS = {
    "log_batches": LOG_BATCHES,
    "edit_events": EDIT_EVENTS,
    "checkpoint_commits": CHECKPOINT_COMMITS,
    "shards": SHARDS,
    "tracked_paths": TRACKED_PATHS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (local path or URI)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def log_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetched log batches, one row per fetch (copies included)."""
    return read_table(spark, tables_dir, "log_batches")


def edit_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wiki edits as received from the feed (copies included)."""
    return read_table(spark, tables_dir, "edit_events")


def checkpoint_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions committed by consumer groups (retried commits included)."""
    return read_table(spark, tables_dir, "checkpoint_commits")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog of the log store's shards."""
    return read_table(spark, tables_dir, "shards")


def tracked_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules naming the paths, parameters and window lengths to count."""
    return read_table(spark, tables_dir, "tracked_paths")
