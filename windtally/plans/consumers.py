"""Consumer-side jobs: positions, lag, rewinds, coverage, replay and rules.

These answer where each consumer group stands in each shard, how much it
still has to read, where a rewind to a given time would restart it, and
what the counting job would produce when replayed from there. They also run
the hit count for every configured path rule at once, and render the
flagship's documents as bulk-index lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.formats import DEFAULT_INDEX
from windtally.operators import counting, logs, requests
from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.operators.scans import totals_before
from windtally.session import ensure_utc, fresh_dir, stage
from windtally.sinks.files import bulk_lines
from windtally.sources import archive
from windtally.sources import positions as P
from windtally.sources.tables import checkpoint_commits, log_batches, shards, tracked_paths


def _tables(spark: SparkSession, tables_dir: str):
    ensure_utc(spark)
    return (log_batches(spark, tables_dir), shards(spark, tables_dir),
            checkpoint_commits(spark, tables_dir))


def shard_rewind_offsets(spark: SparkSession, tables_dir: str, t: int | Column | None = None,
                         shard_ids=None) -> DataFrame:
    """Each shard's position at instant ``t`` (default: the middle of the data)."""
    batches, shard_catalog, _ = _tables(spark, tables_dir)
    at = P.midpoint_instant(batches) if t is None else t
    return P.shard_rewind_offsets(batches, shard_catalog, at, shard_ids)


def consumer_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer group's saved position per shard."""
    _, _, commits = _tables(spark, tables_dir)
    return P.consumer_start_positions(commits)


def checkpoint_rewinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group's position backwards."""
    _, _, commits = _tables(spark, tables_dir)
    return P.checkpoint_rewinds(commits)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group and shard: batches and logs at or after the saved position.

    Saved positions and batches stand in one ordered set per shard. Running
    totals give what lies before each position; the shard's totals minus that
    are still to be read. A batch is therefore touched once, however many
    groups read its shard.
    """
    batches, _, commits = _tables(spark, tables_dir)
    pos = P.consumer_start_positions(commits).select("consumer_group", "shard_id", "cursor")
    stats = logs.batch_log_stats(batches).select("shard_id", "cursor", "source_ts_ms", "log_count")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    steps = stats.select("shard_id", "cursor", one.alias("batches"), F.col("log_count").alias("logs"),
                         F.lit(None).cast("string").alias("consumer_group"), F.lit(False).alias("saved"))
    steps = steps.union(pos.select("shard_id", "cursor", none, none, "consumer_group", F.lit(True)))
    before = totals_before(stage(steps, "positions"), ["shard_id"], "cursor", {
        "batches_before": "batches", "logs_before": "logs"}).where("saved")
    shard = stats.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("log_count").alias("logs"),
        F.max("cursor").alias("newest_cursor"),
        F.max_by("source_ts_ms", "cursor").alias("newest_ts"))
    at_saved = stats.select("shard_id", "cursor", F.col("source_ts_ms").alias("saved_ts"))

    def left(total: str) -> Column:
        return F.coalesce(F.col(total) - F.coalesce(f"{total}_before", none), none).alias(f"{total}_behind")

    return (before.drop("batches", "logs").join(shard, "shard_id", "left")
            .join(at_saved, ["shard_id", "cursor"], "left")
            .select("consumer_group", "shard_id", left("batches"), left("logs"), "newest_cursor",
                    (F.col("newest_ts") - F.col("saved_ts")).alias("lag_ms")))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each group was behind on each shard after every commit.

    Three ordered scans: the newest cursor received by the commit's time, and
    the running totals up to that cursor and before the committed one.
    """
    batches, _, commits = _tables(spark, tables_dir)
    commits = commits.distinct()
    stats = stage(logs.batch_log_stats(batches).select(
        "shard_id", "cursor", "source_ts_ms", "log_count"), "batch-stats")
    # Batches received at the instant of a commit count, so commits come just after it.
    received = stats.select("shard_id", (F.col("source_ts_ms") * 2000).alias("at"), F.col("cursor").alias("received"),
                            F.lit(None).cast("bigint").alias("commit_id"))
    asked = commits.select("shard_id", (F.unix_micros("committed_at") * 2 + 1).alias("at"),
                           F.lit(None).cast("bigint"), "commit_id")
    newest = totals_before(stage(received.union(asked), "receipts"), ["shard_id"], "at",
                           maxima={"newest_cursor": "received"}).where("commit_id is not null")
    known = stage(commits.join(newest.select("commit_id", "newest_cursor"), "commit_id"), "commits")

    one, none, no_id = F.lit(1).cast("bigint"), F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    steps = stats.select("shard_id", "cursor", one.alias("batches"), F.col("log_count").alias("logs"),
                         no_id.alias("commit_id"), F.lit(False).alias("upto"))
    for upto, at in ((False, F.col("cursor")), (True, F.col("newest_cursor") + 1)):
        steps = steps.union(known.select("shard_id", at, none, none, "commit_id", F.lit(upto)))
    totals = totals_before(stage(steps.where("cursor is not null"), "positions"), ["shard_id"], "cursor",
                           {"batches_before": "batches", "logs_before": "logs"}).where("commit_id is not null")

    def between(total: str) -> Column:
        signed = F.when(F.col("upto"), F.col(total)).otherwise(-F.col(total))
        return F.greatest(F.coalesce(F.sum(signed), none), none)

    spans = totals.groupBy("commit_id").agg(between("batches_before").alias("batches"),
                                            between("logs_before").alias("logs"))
    times = stats.select("shard_id", "cursor", "source_ts_ms")
    ahead = F.col("newest_cursor") >= F.col("cursor")
    return (known.join(spans, "commit_id", "left")
            .join(times.withColumnRenamed("source_ts_ms", "then"), ["shard_id", "cursor"], "left")
            .join(times.select("shard_id", F.col("cursor").alias("newest_cursor"), F.col("source_ts_ms").alias("now")),
                  ["shard_id", "newest_cursor"], "left")
            .select("commit_id", "consumer_group", "shard_id", "cursor", "committed_at", "newest_cursor",
                    *[F.when(ahead, F.coalesce(t, none)).otherwise(none).alias(f"{t}_behind") for t in ("batches", "logs")],
                    F.when(ahead, F.col("now") - F.col("then")).alias("lag_ms")))


def shard_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shard seen in the catalog, the batches or the commits, with its range."""
    batches, shard_catalog, commits = _tables(spark, tables_dir)
    b = batches.groupBy("shard_id").agg(
        F.count_distinct("cursor").alias("batches"),
        F.min("source_ts_ms").alias("first_ts_ms"),
        F.max("source_ts_ms").alias("last_ts_ms"))
    c = commits.groupBy("shard_id").agg(F.count_distinct("commit_id").alias("commits"))
    s = shard_catalog.select("shard_id", "status", F.lit(True).alias("in_catalog"))
    zero = F.lit(0).cast("bigint")
    return (s.join(b, "shard_id", "full").join(c, "shard_id", "full")
            .select("shard_id",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"),
                    "status",
                    F.coalesce("batches", zero).alias("batches"),
                    "first_ts_ms", "last_ts_ms",
                    F.coalesce("commits", zero).alias("commits")))


def start_position_batches(spark: SparkSession, tables_dir: str, mode: str = P.TIME,
                           t: int | Column | None = None,
                           group: str | None = None) -> DataFrame:
    """The batches a consumer reads from a start position (default: a time)."""
    batches, shard_catalog, commits = _tables(spark, tables_dir)
    return P.start_position_batches(batches, shard_catalog, commits, mode, t, group)


def replay_batches(spark: SparkSession, tables_dir: str,
                   t: int | Column | None = None) -> DataFrame:
    """Batches kept when every catalogued shard is rewound to ``t``."""
    batches, shard_catalog, _ = _tables(spark, tables_dir)
    at = P.midpoint_instant(batches) if t is None else t
    starts = P.shard_rewind_offsets(batches, shard_catalog, at)
    return P.batches_from(batches, starts)


def log_replay_from_time(spark: SparkSession, tables_dir: str, t: int | Column | None = None,
                         path: str = DEFAULT_PATH, key: str = DEFAULT_KEY) -> DataFrame:
    """The flagship job recomputed over the batches from the rewound positions."""
    kept = replay_batches(spark, tables_dir, t)
    hits = requests.path_hits(kept, path, key, columns=counting.DOCUMENT_HIT_COLUMNS)
    return counting.with_documents(counting.count_hits_with_first(hits))


def tracked_path_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hit counts for every enabled path rule, each with its parameter and window."""
    batches, _, _ = _tables(spark, tables_dir)
    hits = requests.rule_hits(batches, tracked_paths(spark, tables_dir).where("enabled"))
    return hits.groupBy("rule_id", "window_start", "window_end", "path", "key_value").agg(
        F.count(F.lit(1)).alias("hits"))


def search_bulk_file(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                     key: str = DEFAULT_KEY, index: str = DEFAULT_INDEX) -> DataFrame:
    """The flagship's documents as bulk-index action and document lines."""
    ensure_utc(spark)
    hits = requests.path_hits(log_batches(spark, tables_dir), path, key,
                              columns=counting.DOCUMENT_HIT_COLUMNS)
    docs = counting.with_documents(counting.count_hits_with_first(hits))
    return bulk_lines(docs, index)


def log_archive_replay(spark: SparkSession, tables_dir: str, t: int = 1772422230000) -> DataFrame:
    """Archive the log in segments of a shard and hour, and replay it from ``t`` (epoch ms):
    what each segment holds and how much of it the replay reads."""
    ensure_utc(spark)
    folder = fresh_dir(spark, "log-archive")
    archive.write_archive(log_batches(spark, tables_dir), folder)
    return archive.replayed_segments(spark, folder, t)
