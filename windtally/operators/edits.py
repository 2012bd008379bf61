"""Operators over the wiki edit feed.

Copies of an edit share its ``edit_id`` and are identical, so deduplication
keeps any one of them. It is an aggregation, so each map task combines its
own copies before the shuffle. Users compare exactly (case, spaces and
Unicode as stored); a null user is a group of its own where a job keeps it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.formats import edit_message
from windtally.functions.timing import HOUR_MS, plus_ms, ts_floor
from windtally.operators.scans import previous_value

EDIT_WINDOW_MS = 5_000


def distinct_edits(edits: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per ``edit_id``, keeping only ``columns`` (all by default).

    Copies of an edit are identical rows, so a ``distinct`` over the
    projected columns keeps one of each. It runs as a hash aggregation with a
    map-side combine (a first-row-per-key deduplication with string columns
    would sort instead). Row filters may run before it, since a filter treats
    all copies alike.
    """
    cols = list(columns) if columns is not None else edits.columns
    if "edit_id" not in cols:
        cols = ["edit_id", *cols]
    return edits.select(*cols).distinct()


def byte_totals(edits: DataFrame, time_column: str = "arrival_time",
                window_ms: int = EDIT_WINDOW_MS) -> DataFrame:
    """Net bytes per user per tumbling window of ``time_column``, as messages.

    Zero and negative totals are kept; sums are 64-bit.
    """
    d = distinct_edits(edits, [time_column, "user", "byte_diff"])
    start = ts_floor(F.col(time_column), window_ms)
    totals = d.groupBy(start.alias("window_start"), "user").agg(
        F.sum(F.col("byte_diff").cast("bigint")).alias("byte_total"))
    return totals.select(
        "window_start",
        plus_ms(F.col("window_start"), window_ms).alias("window_end"),
        "user", "byte_total",
        edit_message(F.col("user"), F.col("byte_total")).alias("value"),
    )


def _added(col: Column) -> Column:
    return F.sum(F.when(col > 0, col.cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def _removed(col: Column) -> Column:
    return F.sum(F.when(col < 0, -col.cast("bigint")).otherwise(F.lit(0).cast("bigint")))


def activity_per_channel_minute(edits: DataFrame) -> DataFrame:
    """Edits and bytes added, removed and net per channel and minute."""
    d = distinct_edits(edits, ["event_time", "channel", "byte_diff"])
    diff = F.col("byte_diff")
    return d.groupBy(ts_floor(F.col("event_time"), 60_000).alias("window_start"), "channel").agg(
        F.count(F.lit(1)).alias("edits"),
        _added(diff).alias("bytes_added"),
        _removed(diff).alias("bytes_removed"),
        F.sum(diff.cast("bigint")).alias("net_bytes"),
    )


def user_byte_totals(edits: DataFrame) -> DataFrame:
    """Whole-period edit count and bytes per user (null users form one row)."""
    d = distinct_edits(edits, ["user", "byte_diff", "event_time"])
    diff = F.col("byte_diff")
    return d.groupBy("user").agg(
        F.count(F.lit(1)).alias("edits"),
        _added(diff).alias("bytes_added"),
        _removed(diff).alias("bytes_removed"),
        F.sum(diff.cast("bigint")).alias("net_bytes"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def top_editors_per_hour(edits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most edits in each hour of edit time.

    Ties go to the smaller user name in code-point order. The filter on
    ``row_number`` lets Spark keep only ``k`` rows per hour in every map task
    before the window's shuffle.
    """
    d = distinct_edits(edits.where(F.col("user").isNotNull()),
                       ["event_time", "user", "byte_diff"])
    per_user = d.groupBy(ts_floor(F.col("event_time"), HOUR_MS).alias("hour_start"), "user").agg(
        F.count(F.lit(1)).alias("edits"),
        F.sum(F.col("byte_diff").cast("bigint")).alias("net_bytes"),
    )
    w = Window.partitionBy("hour_start").orderBy(F.desc("edits"), F.asc("user"))
    return (per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour_start", F.col("rank").cast("int").alias("rank"), "user",
                    "edits", "net_bytes"))


def most_edited_titles_per_hour(edits: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most edited titles per channel and hour, with distinct editors."""
    d = distinct_edits(edits, ["event_time", "channel", "title", "user"])
    per_title = d.groupBy(ts_floor(F.col("event_time"), HOUR_MS).alias("hour_start"),
                          "channel", "title").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count_distinct("user").alias("distinct_users"),
    )
    w = Window.partitionBy("hour_start", "channel").orderBy(F.desc("edits"), F.asc("title"))
    return (per_title.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour_start", "channel", F.col("rank").cast("int").alias("rank"),
                    "title", "edits", "distinct_users"))


def bot_share_per_channel_hour(edits: DataFrame) -> DataFrame:
    """Share of edits made by bots per channel and hour."""
    d = distinct_edits(edits, ["event_time", "channel", "is_bot"])
    agg = d.groupBy(ts_floor(F.col("event_time"), HOUR_MS).alias("hour_start"), "channel").agg(
        F.count(F.lit(1)).alias("edits"),
        F.count(F.when(F.col("is_bot"), F.lit(1))).alias("bot_edits"),
    )
    return agg.withColumn("bot_share", F.col("bot_edits") / F.col("edits"))


def late_arrivals(edits: DataFrame, threshold_seconds: int = 30) -> DataFrame:
    """Edits whose arrival trails their edit time by more than the threshold."""
    delay = F.unix_millis("arrival_time") - F.unix_millis("event_time")
    exact = F.unix_micros("arrival_time") - F.unix_micros("event_time")
    late = edits.where(exact > F.lit(threshold_seconds * 1_000_000))
    d = distinct_edits(late, ["channel", "user", "event_time", "arrival_time"])
    return d.select("edit_id", "channel", "user", "event_time", "arrival_time",
                    delay.alias("delay_ms"))


def new_pages_per_channel_hour(edits: DataFrame) -> DataFrame:
    """Page creations and their bytes per channel and hour."""
    d = distinct_edits(edits, ["event_time", "channel", "is_new", "byte_diff"])
    return d.groupBy(ts_floor(F.col("event_time"), HOUR_MS).alias("hour_start"), "channel").agg(
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new_pages"),
        F.coalesce(F.sum(F.when(F.col("is_new"), F.col("byte_diff").cast("bigint"))),
                   F.lit(0).cast("bigint")).alias("new_page_bytes"),
    )


def distinct_editors_approx(edits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per channel and hour.

    Copies cannot change a distinct count, so no deduplication is needed and
    the sketch merges map-side.
    """
    return edits.groupBy(ts_floor(F.col("event_time"), HOUR_MS).alias("hour_start"),
                         "channel").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("editors_estimate"))


def edit_size_quantiles(edits: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of byte change per channel.

    ``percentile_approx`` keeps a bounded sketch per channel (rank error
    1/``accuracy``) and returns values that occur in the data.
    """
    d = distinct_edits(edits, ["channel", "byte_diff"])
    q = F.percentile_approx("byte_diff", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("channel").agg(q.alias("q")).select(
        "channel",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def user_case_collisions(edits: DataFrame) -> DataFrame:
    """User names equal but for letter case, with each spelling's edits."""
    d = distinct_edits(edits.where(F.col("user").isNotNull()), ["user"])
    per_name = d.groupBy(F.lower("user").alias("user_lower"), "user").agg(
        F.count(F.lit(1)).alias("edits"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("user_lower"))
    return (per_name.withColumn("spellings", spellings).where(F.col("spellings") >= 2)
            .select("user_lower", "user", "edits"))


def page_reverts(edits: DataFrame) -> DataFrame:
    """Edits by which one user exactly cancels another's edit just before on a page.

    ``edits`` is read several times: pass staged rows.
    """
    timed = edits.withColumns({
        "_at": F.unix_micros("event_time"), "_own": F.struct("edit_id", "user", "byte_diff")})
    before = previous_value(timed, ["channel", "title"], "_at", "edit_id", "_own", "before")
    cancels = F.col("byte_diff").cast("bigint") + F.col("before.byte_diff") == 0
    return (before.where((F.col("byte_diff") != 0) & cancels & ~F.col("user").eqNullSafe(F.col("before.user")))
            .select("edit_id", F.col("before.edit_id").alias("reverted_edit_id"), "channel", "title", "user",
                    F.col("before.user").alias("reverted_user"), "event_time", "byte_diff"))
