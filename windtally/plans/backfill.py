"""Counting further paths on a running system.

New rules get their past from the log and their present from the stream. Both
sides meet at a handover time: batches received before it are backfilled, all
others are counted as they arrive. Either side may see batches of the other and
redelivered ones; the handover time and a list of counted batches keep each
from being counted twice. Backfill and stream may run at the same time, because
each keeps totals of its own in the table of counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windtally.operators import requests
from windtally.plans import incremental
from windtally.session import ensure_utc, fresh_dir
from windtally.sinks import changelog
from windtally.sources.tables import log_batches, tracked_paths
from windtally.streaming.sources import log_batch_stream, table_glob

ROW = ["rule_id", "window_start", "window_end", "path", "key_value"]
COUNTS = ("rule_id bigint, window_start timestamp, window_end timestamp, path string, key_value int, "
          "hits bigint, epoch bigint")


def _add(spark: SparkSession, side: str, batches: DataFrame, rules: DataFrame, run_id: int) -> None:
    """Add the hits of batches not counted before to the totals of one side."""
    fresh = incremental.uncounted_batches(spark, side, batches, run_id)
    new = requests.rule_hits(fresh, rules).groupBy(*ROW).agg(F.count(F.lit(1)).alias("new"))
    stored = changelog.latest(incremental.changes_before(spark, f"{side}/counts", COUNTS, run_id), ROW)
    changed = new.join(stored, ROW, "left").select(
        *ROW, (F.col("new") + F.coalesce("hits", F.lit(0).cast("bigint"))).alias("hits"))
    incremental.store_run(spark, side, run_id, fresh, changed, "counts", ROW)


def backfill(spark: SparkSession, state_dir: str, batches: DataFrame, rules: DataFrame, t: int,
             run_id: int = 0) -> None:
    """Count the batches received before ``t`` (epoch ms). A second backfill adds nothing."""
    _add(spark, f"{state_dir}/backfilled", batches.where(F.col("source_ts_ms") < t), rules, run_id)


def run_live(spark: SparkSession, source: str | DataFrame, checkpoint: str, state_dir: str, rules: DataFrame,
             t: int, trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count the batches received at or after ``t`` as they arrive.

    Without a ``trigger`` the job counts what is there and stops.
    """
    ensure_utc(spark)

    def count(micro: DataFrame, epoch: int) -> None:
        _add(micro.sparkSession, f"{state_dir}/live", micro, rules, epoch)

    arriving = log_batch_stream(spark, source, max_files_per_trigger).where(F.col("source_ts_ms") >= t)
    writer = arriving.writeStream.option("checkpointLocation", checkpoint).foreachBatch(count)
    if trigger is not None:
        return writer.trigger(processingTime=trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All counts, with the hits of past and of later batches."""
    sides = [changelog.read_latest(spark, f"{state_dir}/{side}/counts", ROW, COUNTS).select(
        *ROW, F.col("hits").alias(f"{side}_hits")) for side in ("backfilled", "live")]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*ROW).agg(*[
        F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in ("backfilled_hits", "live_hits")])
    return both.select(*ROW, (F.col("backfilled_hits") + F.col("live_hits")).alias("hits"),
                       "backfilled_hits", "live_hits")


def tracked_path_backfill(spark: SparkSession, tables_dir: str, t: int = 1772422230000,
                          rule_ids: Sequence[int] | None = None) -> DataFrame:
    """Start counting the rules that are switched off (or those listed), handing over at ``t``."""
    ensure_utc(spark)
    work = fresh_dir(spark, "backfill")
    rules = tracked_paths(spark, tables_dir)
    rules = rules.where(~F.col("enabled") if rule_ids is None else F.col("rule_id").isin(*rule_ids))
    run_live(spark, table_glob(tables_dir, "log_batches"), f"{work}/checkpoint", work, rules, t)
    backfill(spark, work, log_batches(spark, tables_dir), rules, t)
    return read_counts(spark, work)
