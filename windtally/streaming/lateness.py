"""The flagship as a stream with one punctuated watermark per shard.

Spark's event-time watermark is one value per query, so a fast shard can
make a slow shard's hits late. This job keeps one watermark per shard
instead and applies the table rule of :mod:`windtally.operators.watermarks`
to every micro-batch: a shard's batches are taken in arrival order across
micro-batches and in cursor order within one, its watermark carries over
from the previous micro-batches, and hits behind it whose window has fired
are dropped. Counts of the remaining hits (with first-hit fields) are
merged into an upserted table. A window fires once the watermarks of all
shards have passed it; if a shard still adds to it afterwards, it is sent again.

Redelivered batches are dropped before each micro-batch by Spark's streaming
deduplication (RocksDB state keyed by batch). Each micro-batch then runs as
batch operators inside ``foreachBatch``: the per-shard scan is the blocked
scan (no task holds a whole shard), and the carried state lives in change
logs under ``state_dir`` (watermarks and changed counts, read back only for
the windows concerned, which Parquet statistics prune). A micro-batch reads
only the state written before its own epoch and overwrites its own output,
so a retried micro-batch gives the same result. What it stages on the way is
deleted at its end, and change logs are folded now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windtally.functions.formats import hit_doc_id, hit_document
from windtally.operators import counting, requests
from windtally.operators import watermarks as W
from windtally.operators.logs import BATCH_KEY
from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.session import discard, ensure_utc, fresh_dir
from windtally.sinks import changelog
from windtally.streaming.sources import distinct_narrow_batches, log_batch_stream, table_glob

FIRST = "struct<cursor:bigint,shard_id:bigint,group_idx:int,log_idx:int,request_ms:bigint," \
        "batch_min_ms:bigint>"
COUNTS_SCHEMA = ("window_start timestamp, window_end timestamp, path string, key_value int, "
                 "hits bigint, first " + FIRST + ", epoch bigint")
WATERMARKS_SCHEMA = "shard_id bigint, watermark_ms bigint, epoch bigint"


def _stage(df: DataFrame, target: str) -> DataFrame:
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.schema(df.schema).parquet(target)


class ShardLateness:
    """A ``foreachBatch`` function for micro-batches of distinct log batches.

    ``fired`` receives the counts of fired windows with the micro-batch's number.
    """

    def __init__(self, state_dir: str, path: str = DEFAULT_PATH, key: str = DEFAULT_KEY,
                 fired: Callable[[DataFrame, int], None] | None = None):
        self.state_dir, self.path, self.key, self.fired = state_dir, path, key, fired
        self.counts = changelog.ChangeWriter(f"{state_dir}/counts", None, counting.COUNT_KEY)
        self.watermarks = changelog.ChangeWriter(f"{state_dir}/watermarks", None, ["shard_id"])

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        spark, work = micro.sparkSession, f"{self.state_dir}/work-{epoch}"
        before = F.col(changelog.EPOCH) < changelog.BATCH_STEP * epoch
        fresh = _stage(micro, f"{work}/batches")
        hits = _stage(requests.path_hits(fresh, self.path, self.key), f"{work}/hits")

        carried = changelog.read_log(spark, self.watermarks.target, WATERMARKS_SCHEMA).where(before)
        carried = _stage(carried.groupBy("shard_id").agg(F.max("watermark_ms").alias("carried_ms")),
                         f"{work}/watermarks")
        scanned = W.shard_watermarks(hits, fresh.select(*BATCH_KEY)).join(carried, "shard_id", "left")
        scanned = scanned.withColumns({
            name: F.greatest(F.col(name), F.col("carried_ms"))
            for name in ("watermark_before", "watermark_ms")})
        marked = W.hits_with_watermark(hits, scanned)

        first = F.min(F.struct("cursor", "shard_id", "group_idx", "log_idx", "request_ms",
                               "batch_min_ms"))
        delta = _stage(marked.where(~F.col("is_late")).groupBy(*counting.COUNT_KEY, "window_end")
                       .agg(F.count(F.lit(1)).alias("new_hits"), first.alias("new_first")),
                       f"{work}/changes")
        earliest = delta.select(F.min("window_start")).scalar()
        log = changelog.read_log(spark, self.counts.target, COUNTS_SCHEMA)
        stored = changelog.latest(log.where(before & (F.col("window_start") >= earliest)), counting.COUNT_KEY)
        changed = delta.join(stored.drop("window_end"), counting.COUNT_KEY, "left").select(
            "window_start", "window_end", "path", "key_value",
            (F.col("new_hits") + F.coalesce(F.col("hits"), F.lit(0).cast("bigint"))).alias("hits"),
            F.least(F.col("new_first"), F.col("first")).alias("first"),
        )
        self.counts(changed, epoch)
        after = scanned.groupBy("shard_id").agg(F.max("watermark_ms").alias("watermark_ms"))
        self.watermarks(after.where(F.col("watermark_ms").isNotNull()), epoch)
        if self.fired is not None:
            self.fired(self._fired(spark, carried, epoch), epoch)
        discard(spark, work)

    def _fired(self, spark: SparkSession, carried: DataFrame, epoch: int) -> DataFrame:
        """Counts of windows that the lowest watermark has passed since the last
        micro-batch, or that it had passed and that have changed."""
        known = changelog.read_log(spark, self.watermarks.target, WATERMARKS_SCHEMA)
        low = known.groupBy("shard_id").agg(F.max("watermark_ms").alias("ms")).agg(F.min("ms")).first()[0]
        previous = carried.agg(F.min("carried_ms")).first()[0]
        last_ms = F.unix_millis("window_end") - 1
        due = F.col(changelog.EPOCH) == changelog.BATCH_STEP * epoch
        if previous is None or low is None:
            due = F.lit(low is not None)
        else:
            due = due | (last_ms > previous)
        log = changelog.read_log(spark, self.counts.target, COUNTS_SCHEMA)
        return with_first(changelog.latest(log.where(due & (last_ms <= F.lit(low))), counting.COUNT_KEY))


def with_first(counts: DataFrame) -> DataFrame:
    """Stored counts with the request and batch times of their first hit."""
    return counts.select(
        "window_start", "window_end", "path", "key_value", "hits",
        F.col("first.request_ms").alias("first_request_ms"),
        F.col("first.batch_min_ms").alias("first_batch_min_ms"))


def saved_open_windows(spark: SparkSession, state_dir: str) -> DataFrame:
    """Windows that a stopped job still holds open, with their counts so far.

    They would be lost with its state. Only the state is read, not the log, and
    looking changes nothing, so the job can go on from it.
    """
    highest = changelog.read_log(spark, f"{state_dir}/watermarks", WATERMARKS_SCHEMA).agg(F.max("watermark_ms")).first()[0]
    counts = changelog.read_latest(spark, f"{state_dir}/counts", counting.COUNT_KEY, COUNTS_SCHEMA)
    is_open = F.lit(True) if highest is None else F.unix_millis("window_end") - 1 > highest
    return counts.where(is_open).select("window_start", "window_end", "path", "key_value", "hits")


def run_drop_late_stream(spark: SparkSession, source: str | DataFrame, checkpoint: str,
                         state_dir: str, path: str = DEFAULT_PATH, key: str = DEFAULT_KEY,
                         max_files_per_trigger: int | None = None,
                         trigger: str | None = None, redelivery_horizon: str | None = None,
                         fired: Callable[[DataFrame, int], None] | None = None) -> StreamingQuery:
    """Start the per-shard lateness stream (see the module docstring)."""
    ensure_utc(spark)
    batches = distinct_narrow_batches(log_batch_stream(spark, source, max_files_per_trigger),
                                      redelivery_horizon=redelivery_horizon)
    writer = (batches.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(ShardLateness(state_dir, path, key, fired)))
    if trigger is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=trigger).start()


def read_drop_late_documents(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current counts with first-hit fields, documents and ids."""
    log = changelog.read_log(spark, f"{state_dir}/counts", COUNTS_SCHEMA)
    counts = with_first(changelog.latest(log, counting.COUNT_KEY))
    return counts.select(
        *counts.columns,
        hit_document(F.col("path"), F.col("key_value"), F.col("hits"),
                     F.col("first_batch_min_ms")).alias("document"),
        hit_doc_id(F.col("window_start"), F.col("path"), F.col("key_value")).alias("doc_id"))


def access_log_hits_drop_late_stream(spark: SparkSession, tables_dir: str,
                                     path: str = DEFAULT_PATH,
                                     key: str = DEFAULT_KEY) -> DataFrame:
    """The per-shard lateness stream over the landed batches, read back."""
    work = fresh_dir(spark, "drop-late-stream")
    run_drop_late_stream(spark, table_glob(tables_dir, "log_batches"), f"{work}/checkpoint",
                         f"{work}/state", path, key)
    return read_drop_late_documents(spark, f"{work}/state")
