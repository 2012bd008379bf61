"""Edit-feed jobs over landed tables.

:func:`edit_volume` is the feed's main job: net bytes added or removed per
user in 5-second tumbling windows of arrival time, rendered as ``(user,sum)``
messages. The other functions are the reports a team runs on the same feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.timing import HOUR_MS, ts_floor
from windtally.operators import edits as E
from windtally.session import ensure_utc, stage
from windtally.sources.tables import edit_events


def _edits(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return edit_events(spark, tables_dir)


def edit_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bytes per user per 5 s of arrival time, with the message text."""
    return E.byte_totals(_edits(spark, tables_dir), "arrival_time")


def edit_volume_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bytes per user per 5 s of the wiki's edit time (for replays)."""
    return E.byte_totals(_edits(spark, tables_dir), "event_time")


def edit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The edit feed with each edit once."""
    return E.distinct_edits(_edits(spark, tables_dir))


def edit_activity_per_channel_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits and bytes added, removed and net per channel and minute."""
    return E.activity_per_channel_minute(_edits(spark, tables_dir))


def top_editors_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The most active users in each hour of edit time."""
    return E.top_editors_per_hour(_edits(spark, tables_dir), k)


def most_edited_titles_per_hour(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The most edited titles per channel and hour."""
    return E.most_edited_titles_per_hour(_edits(spark, tables_dir), k)


def bot_share_per_channel_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of edits made by bots per channel and hour."""
    return E.bot_share_per_channel_hour(_edits(spark, tables_dir))


def late_edit_arrivals(spark: SparkSession, tables_dir: str,
                       threshold_seconds: int = 30) -> DataFrame:
    """Edits that reached us long after they were made."""
    return E.late_arrivals(_edits(spark, tables_dir), threshold_seconds)


def user_byte_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-period edits and bytes per user."""
    return E.user_byte_totals(_edits(spark, tables_dir))


def new_pages_per_channel_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page creations and their size per channel and hour."""
    return E.new_pages_per_channel_hour(_edits(spark, tables_dir))


def distinct_editors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct editors per channel and hour."""
    return E.distinct_editors_approx(_edits(spark, tables_dir))


def edit_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of byte change per channel."""
    return E.edit_size_quantiles(_edits(spark, tables_dir))


def edit_user_case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User names that differ only by letter case."""
    return E.user_case_collisions(_edits(spark, tables_dir))


def redelivered_edits_per_channel_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the feed delivered an edit more than once, per channel and hour.

    Hour of the edit time. ``edits`` counts distinct edits, ``deliveries``
    every received row, ``redelivered`` the edits received more than once.
    """
    # Copies are identical rows, so grouping on the copied columns too keeps
    # one group per edit and a hash aggregation.
    per_edit = _edits(spark, tables_dir).groupBy("edit_id", "channel", "event_time").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_edit.groupBy(ts_floor(F.col("event_time"), HOUR_MS).alias("hour_start"),
                            "channel").agg(
        F.count(F.lit(1)).alias("edits"),
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("redelivered"),
    )


def page_reverts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edits that exactly cancel another user's edit just before on the same page."""
    distinct = E.distinct_edits(_edits(spark, tables_dir), ["channel", "title", "user", "event_time", "byte_diff"])
    return E.page_reverts(stage(distinct, "edits"))
