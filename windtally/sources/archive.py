"""An archive of the log in segments, with a small index of what each one holds.

A segment is a folder with the distinct batches of one shard that were received
in one hour. The position index has one row per segment: its first and last
cursor and receipt time, and its number of batches. A replay finds its start
positions and the segments it needs in the index and opens no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from windtally.functions.timing import HOUR_MS, floor_ms
from windtally.operators.logs import once_each
from windtally.sources.tables import LOG_BATCHES

SEGMENT = ["shard_id", "hour_ms"]


def write_archive(batches: DataFrame, folder: str) -> None:
    """Write the distinct batches in segments, and the position index beside them.

    Batches are shuffled once, to their segments. Segments are written by rebalanced tasks, so a busy shard's hour gets several files.
    """
    spark = batches.sparkSession
    placed = once_each(batches).withColumn("hour_ms", floor_ms(F.col("source_ts_ms"), HOUR_MS))
    placed.hint("rebalance", *SEGMENT).write.partitionBy(*SEGMENT).parquet(f"{folder}/segments")
    segments = _segments(spark, folder)
    segments.groupBy(*SEGMENT).agg(
        F.min("cursor").alias("first_cursor"), F.max("cursor").alias("last_cursor"),
        F.min("source_ts_ms").alias("first_ts_ms"), F.max("source_ts_ms").alias("last_ts_ms"),
        F.count(F.lit(1)).alias("batches")).write.parquet(f"{folder}/positions")


def position_index(spark: SparkSession, folder: str) -> DataFrame:
    """One row per segment of the archive."""
    return spark.read.parquet(f"{folder}/positions")


def _segments(spark: SparkSession, folder: str, chosen: DataFrame | None = None) -> DataFrame:
    """Archived batches, of the ``chosen`` segments only if given.

    The folders are named by segment, so Spark opens none but those that the
    driver lists; an index has far fewer rows than the log has batches.
    """
    path, schema = f"{folder}/segments", StructType([*LOG_BATCHES.fields, StructField("hour_ms", LongType())])
    reader = spark.read.schema(schema).option("basePath", path)
    if chosen is None:
        return reader.parquet(path)
    folders = [f"{path}/shard_id={r.shard_id}/hour_ms={r.hour_ms}" for r in chosen.select(*SEGMENT).toLocalIterator()]
    return reader.parquet(*folders) if folders else spark.createDataFrame([], schema)


def start_cursors(spark: SparkSession, folder: str, t: int) -> DataFrame:
    """Per shard, the smallest cursor received at or after ``t`` (epoch ms).

    Only segments that hold receipt times on both sides of ``t`` are opened; of
    later ones the index knows the first cursor.
    """
    index = position_index(spark, folder)
    border = index.where((F.col("first_ts_ms") < t) & (F.col("last_ts_ms") >= t))
    opened = _segments(spark, folder, border).where(F.col("source_ts_ms") >= t).select("shard_id", "cursor")
    later = index.where(F.col("first_ts_ms") >= t).select("shard_id", F.col("first_cursor").alias("cursor"))
    return opened.union(later).groupBy("shard_id").agg(F.min("cursor").alias("start_cursor"))


def replay(spark: SparkSession, folder: str, t: int) -> DataFrame:
    """The distinct batches that a consumer reads when it goes back to ``t``."""
    starts = start_cursors(spark, folder, t)
    needed = position_index(spark, folder).join(starts, "shard_id").where(F.col("last_cursor") >= F.col("start_cursor"))
    return _segments(spark, folder, needed).join(starts, "shard_id").where(
        F.col("cursor") >= F.col("start_cursor")).select(*LOG_BATCHES.names)


def replayed_segments(spark: SparkSession, folder: str, t: int) -> DataFrame:
    """The position index with ``replayed``, how many batches of a segment a replay from ``t`` reads."""
    read = replay(spark, folder, t).groupBy(
        "shard_id", floor_ms(F.col("source_ts_ms"), HOUR_MS).alias("hour_ms")).agg(F.count(F.lit(1)).alias("replayed"))
    return position_index(spark, folder).join(read, SEGMENT, "left").select(
        "shard_id", F.timestamp_millis("hour_ms").alias("hour_start"), "first_cursor", "last_cursor",
        "first_ts_ms", "last_ts_ms", "batches", F.coalesce("replayed", F.lit(0)).cast("bigint").alias("replayed"))
