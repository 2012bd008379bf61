"""The edit-feed jobs as Structured Streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.formats import edit_message
from windtally.functions.timing import plus_ms, ts_floor
from windtally.operators.edits import EDIT_WINDOW_MS


def distinct_edit_stream(edits: DataFrame) -> DataFrame:
    """Each edit once, however far apart its copies arrive.

    The state holds one key per edit ever seen (RocksDB keeps it on disk).
    """
    return edits.dropDuplicates(["edit_id"])


def edit_total_changes(edits: DataFrame, time_column: str = "arrival_time",
                       window_ms: int = EDIT_WINDOW_MS) -> DataFrame:
    """Per-user 5-second byte totals, emitted as they change (update mode).

    No watermark: a late edit still updates its window, and copies are
    dropped first, so a redelivered edit never changes a total.
    """
    d = distinct_edit_stream(edits.select("edit_id", time_column, "user", "byte_diff"))
    totals = d.groupBy(ts_floor(F.col(time_column), window_ms).alias("window_start"),
                       "user").agg(F.sum(F.col("byte_diff").cast("bigint")).alias("byte_total"))
    return totals.select(
        "window_start", plus_ms(F.col("window_start"), window_ms).alias("window_end"),
        "user", "byte_total", edit_message(F.col("user"), F.col("byte_total")).alias("value"))


def clock_ticks(spark: SparkSession) -> DataFrame:
    """One row a second without any edit, so that the clock goes on on a silent feed."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
        F.lit(None).cast("string").alias("user"), F.lit(0).alias("byte_diff"), F.lit(0).alias("edits"))


def live_edit_volume(edits: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Net bytes per user per window of the clock at arrival (append mode).

    Each distinct edit is stamped with the processing time of its micro-batch.
    A window is emitted once a later micro-batch's clock passes its end; ticks
    see to it that there is one even if no edit follows.
    """
    arrived = distinct_edit_stream(edits.select("edit_id", "user", "byte_diff")).select(
        "user", "byte_diff", F.lit(1).alias("edits"))
    stamped = arrived.union(clock_ticks(edits.sparkSession)).withColumn(
        "arrival_clock", F.current_timestamp()).withWatermark("arrival_clock", "0 seconds")
    totals = stamped.groupBy(F.window("arrival_clock", window), "user").agg(
        F.sum(F.col("byte_diff").cast("bigint")).alias("byte_total"),
        F.sum("edits").alias("edits")).where(F.col("edits") > 0)
    return totals.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "user", "byte_total", edit_message(F.col("user"), F.col("byte_total")).alias("value"), "edits")


def recorded_edit_volume(edits: DataFrame, ends: DataFrame, window: str = "5 seconds") -> DataFrame:
    """Net bytes per user per window of a recording, with ``arrival_time`` as the clock.

    A window is emitted once, when a later edit has moved the recorded time past
    its end; a row of ``ends`` moves it past all of them. Copies of an edit have
    equal arrival times, so they are only remembered until the clock has passed.
    """
    columns = ["edit_id", "arrival_time", "user", "byte_diff"]
    timed = edits.select(*columns).union(ends.select(*columns)).withWatermark("arrival_time", "1 millisecond")
    distinct = timed.dropDuplicates(["edit_id", "arrival_time"])
    totals = distinct.groupBy(F.window("arrival_time", window), "user").agg(
        F.sum(F.col("byte_diff").cast("bigint")).alias("byte_total"),
        F.count("edit_id").alias("edits")).where(F.col("edits") > 0)
    return totals.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "user", "byte_total", edit_message(F.col("user"), F.col("byte_total")).alias("value"))
