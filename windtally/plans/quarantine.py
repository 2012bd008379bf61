"""Releasing quarantined logs after a validity rule has been relaxed.

The relaxed rules ignore spaces around the key's value and the request time.
A release reads the quarantine, not the log: rejects that now pass go into a
ledger, and their hits are added to the counts. What the ledger lists has left
the quarantine, so no later release counts it again. Rejects that still fail
stay for the next relaxation.

Counting runs and releases share one sequence of run numbers (see
:mod:`windtally.plans.incremental`): a repeated run overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.timing import MINUTE_MS, plus_ms, window_start_ms
from windtally.operators import counting, requests
from windtally.operators.logs import LOG_KEY
from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.plans import incremental
from windtally.session import ensure_utc, fresh_dir
from windtally.sinks import changelog
from windtally.sources.tables import log_batches

POSITION = "shard_id bigint, cursor bigint, group_idx int, log_idx int"
REJECTS = f"{POSITION}, uri string, request_time string, reject_reason string, source_ts_ms bigint, epoch bigint"
RELEASED = f"{POSITION}, reject_reason string, window_start timestamp, path string, key_value int, epoch bigint"
ALL_RUNS = 1 << 50


def _released(spark: SparkSession, state_dir: str, run_id: int = ALL_RUNS) -> DataFrame:
    return changelog.latest(incremental.changes_before(spark, f"{state_dir}/released", RELEASED, run_id), LOG_KEY)


def quarantined(spark: SparkSession, state_dir: str, run_id: int = ALL_RUNS) -> DataFrame:
    """Rejected logs that no run before ``run_id`` has released."""
    rejects = incremental.changes_before(spark, f"{state_dir}/quarantine", REJECTS, run_id)
    return changelog.latest(rejects, LOG_KEY).join(
        _released(spark, state_dir, run_id).select(*LOG_KEY), LOG_KEY, "left_anti")


def release(spark: SparkSession, state_dir: str, run_id: int, path: str = DEFAULT_PATH,
            key: str = DEFAULT_KEY) -> None:
    """Release the quarantined logs that pass the relaxed rules and count their hits."""
    held = quarantined(spark, state_dir, run_id).withColumnRenamed("reject_reason", "held_for")
    passing = requests.annotate(held.withColumn("request_time", F.trim("request_time")), path, key, trim_key=True) \
        .where(F.col("reject_reason").isNull())
    event_ms = requests.event_millis(requests.request_millis(F.col("request_time")), F.col("source_ts_ms"))
    ledger = passing.select(
        *LOG_KEY, F.col("held_for").alias("reject_reason"),
        F.when(F.col("is_hit"), window_start_ms(event_ms, MINUTE_MS)).alias("window_start"),
        F.when(F.col("is_hit"), F.col("decoded_path")).alias("path"), "key_value")
    incremental.store_changes(spark, state_dir, run_id, ledger, "released", LOG_KEY)
    written = changelog.read_log(spark, f"{state_dir}/released", RELEASED).where(
        F.col(changelog.EPOCH) == incremental.epoch_of(run_id))
    delta = counting.count_hits(written.where(F.col("window_start").isNotNull()))
    changed = incremental.added_to_counts(spark, state_dir, delta, run_id)
    incremental.store_changes(spark, state_dir, run_id, changed, "counts", counting.COUNT_KEY)


def counts_with_released(spark: SparkSession, state_dir: str) -> DataFrame:
    """The counts, and how many hits of each come from released logs."""
    released = (_released(spark, state_dir).where(F.col("window_start").isNotNull())
                .groupBy(*counting.COUNT_KEY).agg(F.count(F.lit(1)).alias("released_hits")))
    return incremental.read_merged_counts(spark, state_dir).join(released, counting.COUNT_KEY, "left").select(
        "window_start", plus_ms(F.col("window_start"), MINUTE_MS).alias("window_end"), "path", "key_value", "hits",
        F.coalesce("released_hits", F.lit(0).cast("bigint")).alias("released_hits"))


def quarantine_release(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                       key: str = DEFAULT_KEY) -> DataFrame:
    """Count the landed batches strictly, then release what only spaces held back."""
    ensure_utc(spark)
    state = fresh_dir(spark, "quarantine")
    incremental.merge_hit_counts(spark, state, log_batches(spark, tables_dir), 1, path, key, keep_rejects=True)
    release(spark, state, 2, path, key)
    return counts_with_released(spark, state)
