"""Traffic and ingest reports over all access logs, and per-key hit reports.

These complement the counting job: what paths, statuses and clients the logs
carry, how late request times trail receipt, which keys dominate (and so
skew the counting job's shuffle), and what the job rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windtally.functions import uri as U
from windtally.functions.text import is_server_error, parse_epoch_seconds, parse_int64, seconds_to_millis
from windtally.functions.timing import HOUR_MS, MINUTE_MS, floor_ms, window_start_ms
from windtally.operators import logs, requests
from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.operators.scans import running_max, totals_before
from windtally.session import ensure_utc, stage
from windtally.sources.tables import log_batches

TRAFFIC_FIELDS = ("uri", "request_time", "status", "body_bytes_sent", "remote_addr",
                  "http_user_agent")


def _batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_utc(spark)
    return log_batches(spark, tables_dir)


def log_event_ms() -> Column:
    """Request time in ms when present, valid and positive; else receipt time."""
    ms = seconds_to_millis(parse_epoch_seconds(F.col("request_time")))
    return F.when(ms > 0, ms).otherwise(F.col("source_ts_ms"))


def traffic_logs(batches: DataFrame, fields=TRAFFIC_FIELDS) -> DataFrame:
    """Distinct logs with decoded path and event time."""
    flat = logs.distinct_logs(logs.explode_logs(batches, fields, group_columns=(),
                                                with_log_time=False))
    return flat.withColumn("path", U.decode_path(F.col("uri"))).withColumn(
        "event_ms", log_event_ms())


def _hour(ms: Column) -> Column:
    return F.timestamp_millis(floor_ms(ms, HOUR_MS))


def path_traffic_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, server errors and bytes sent per decoded path and minute."""
    t = traffic_logs(_batches(spark, tables_dir), ("uri", "request_time", "status",
                                                    "body_bytes_sent"))
    return t.where(F.col("path").isNotNull()).groupBy(
        window_start_ms(F.col("event_ms"), MINUTE_MS).alias("window_start"), "path").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_server_error(F.col("status")), F.lit(1))).alias("server_errors"),
        F.sum(parse_int64(F.col("body_bytes_sent")).cast("decimal(38,0)")).alias("bytes"),
    ).select("window_start", "path", "requests", "server_errors",
             # Null where the sum is too large for 64 bits.
             F.coalesce("bytes", F.lit(0)).try_cast("bigint").alias("bytes_sent"))


def status_counts_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per response status (exact text, absent as null) and hour."""
    flat = logs.distinct_logs(logs.explode_logs(
        _batches(spark, tables_dir), ("request_time", "status"), group_columns=(),
        with_log_time=False))
    return flat.groupBy(_hour(log_event_ms()).alias("hour_start"), "status").agg(
        F.count(F.lit(1)).alias("requests"))


def error_rate_per_path_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Server error rate per path (ignoring case) and hour."""
    t = traffic_logs(_batches(spark, tables_dir), ("uri", "request_time", "status"))
    agg = t.where(F.col("path").isNotNull()).groupBy(
        _hour(F.col("event_ms")).alias("hour_start"), F.lower("path").alias("path_lower")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_server_error(F.col("status")), F.lit(1))).alias("server_errors"),
    )
    return agg.withColumn("error_rate", F.col("server_errors") / F.col("requests"))


def path_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded paths seen in several spellings that differ only by case."""
    t = traffic_logs(_batches(spark, tables_dir), ("uri", "request_time"))
    per = t.where(F.col("path").isNotNull()).groupBy(
        F.lower("path").alias("path_lower"), "path").agg(F.count(F.lit(1)).alias("requests"))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("path_lower"))
    return per.withColumn("n", spellings).where(F.col("n") >= 2).drop("n")


def param_name_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parameter names per path (ignoring case): occurrences and logs using them.

    Each log contributes one row per distinct name carrying its occurrence
    count, so a single aggregation gives both measures.
    """
    flat = logs.distinct_logs(logs.explode_logs(
        _batches(spark, tables_dir), ("uri",), group_columns=(), with_log_time=False))
    decoded = requests.decode_uris(flat).where(~F.col("bad_escape"))
    names = F.transform(F.col("params"), lambda p: p["name"])
    per_log = decoded.select(
        F.lower("path").alias("path_lower"), names.alias("names"),
        F.explode(F.array_distinct(names)).alias("name"))
    per_log = per_log.withColumn(
        "occ", F.size(F.filter(F.col("names"), lambda n: n == F.col("name"))))
    return per_log.groupBy("path_lower", "name").agg(
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("logs"),
    )


def ingest_delay_per_shard_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far request times trail receipt, per shard and hour of receipt."""
    flat = logs.distinct_logs(logs.explode_logs(
        _batches(spark, tables_dir), ("request_time",), group_columns=(),
        with_log_time=False))
    rt = parse_int64(F.col("request_time"))
    delays = flat.where(rt.isNotNull()).select(
        "shard_id", _hour(F.col("source_ts_ms")).alias("hour_start"),
        (F.col("source_ts_ms") - seconds_to_millis(rt)).alias("delay_ms"))
    return delays.groupBy("shard_id", "hour_start").agg(
        F.count(F.lit(1)).alias("logs"),
        F.max("delay_ms").alias("max_delay_ms"),
        F.avg("delay_ms").alias("avg_delay_ms"),
        F.count(F.when(F.col("delay_ms") > 60000, F.lit(1))).alias("delayed_over_60s"),
    )


def shard_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches (empty ones too), groups and logs received per shard and minute."""
    stats = logs.batch_log_stats(_batches(spark, tables_dir))
    return stats.groupBy(
        "shard_id", window_start_ms(F.col("source_ts_ms"), MINUTE_MS).alias("window_start")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("log_count") == 0, F.lit(1))).alias("empty_batches"),
        F.sum("group_count").cast("bigint").alias("groups"),
        F.sum("log_count").cast("bigint").alias("logs"),
    )


def malformed_logs_per_hour(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                            key: str = DEFAULT_KEY) -> DataFrame:
    """Rejected logs per reason, shard and hour of receipt, with their share.

    All logs are counted per (hour, shard, reason) in one aggregation; the
    clean logs' row (reason null) supplies the denominator through a window
    over at most five rows per shard and hour.
    """
    flat = logs.explode_logs(_batches(spark, tables_dir), ("uri", "request_time"),
                             group_columns=(), with_log_time=False)
    annotated = logs.distinct_logs(requests.annotate(flat, path, key).select(
        *logs.LOG_KEY, "source_ts_ms", "reject_reason"))
    per = annotated.groupBy(_hour(F.col("source_ts_ms")).alias("hour_start"), "shard_id",
                            "reject_reason").agg(F.count(F.lit(1)).alias("rejects"))
    total = F.sum("rejects").over(Window.partitionBy("hour_start", "shard_id"))
    return (per.withColumn("share", F.col("rejects") / total)
            .where(F.col("reject_reason").isNotNull()))


def user_agent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and watched-path hits per user agent over the whole period."""
    flat = logs.explode_logs(_batches(spark, tables_dir),
                             ("uri", "request_time", "http_user_agent"),
                             group_columns=(), with_log_time=False)
    annotated = logs.distinct_logs(requests.annotate(flat).select(
        *logs.LOG_KEY, F.col("http_user_agent").alias("user_agent"), "is_hit"))
    return annotated.groupBy("user_agent").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("is_hit"), F.lit(1))).alias("hits"),
    )


def distinct_clients_per_path_hour_approx(spark: SparkSession, tables_dir: str,
                                          rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per path and hour.

    Copies from redelivered batches cannot change a distinct count, so the
    logs are not deduplicated and the sketches merge map-side.
    """
    flat = logs.explode_logs(_batches(spark, tables_dir), ("uri", "request_time",
                                                           "remote_addr"),
                             group_columns=(), with_log_time=False)
    t = flat.withColumn("path", U.decode_path(F.col("uri"))).where(F.col("path").isNotNull())
    return t.groupBy(_hour(log_event_ms()).alias("hour_start"),
                     F.lower("path").alias("path_lower")).agg(
        F.approx_count_distinct("remote_addr", rsd).cast("double").alias("clients_estimate"))


def response_bytes_quantiles_approx(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of response size per path."""
    t = traffic_logs(_batches(spark, tables_dir), ("uri", "request_time", "body_bytes_sent"))
    sizes = t.where(F.col("path").isNotNull()).select(
        F.lower("path").alias("path_lower"),
        parse_int64(F.col("body_bytes_sent")).alias("bytes")).where(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return sizes.groupBy("path_lower").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "path_lower", "n", F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p95"))


# ---- reports over hits -------------------------------------------------------

def _hits(spark: SparkSession, tables_dir: str, path: str, key: str,
          group_columns=()) -> DataFrame:
    return requests.path_hits(_batches(spark, tables_dir), path, key,
                              group_columns=group_columns)


def top_keys_per_hour(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                      key: str = DEFAULT_KEY, k: int = 10) -> DataFrame:
    """The ``k`` most requested keys per hour (ties: smaller key first).

    Filtering on ``row_number`` lets Spark cut each hour to ``k`` rows in
    every map task before the window's shuffle.
    """
    hits = _hits(spark, tables_dir, path, key)
    per_key = hits.groupBy(_hour(F.col("event_ms")).alias("hour_start"), "key_value").agg(
        F.count(F.lit(1)).alias("hits"))
    w = Window.partitionBy("hour_start").orderBy(F.desc("hits"), F.asc("key_value"))
    return (per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("hour_start", F.col("rank").cast("int").alias("rank"), "key_value", "hits"))


def hot_key_share(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                  key: str = DEFAULT_KEY, min_share: float = 0.01) -> DataFrame:
    """Keys taking at least ``min_share`` of all hits (the shuffle's hot keys)."""
    hits = _hits(spark, tables_dir, path, key)
    per_key = hits.groupBy("key_value").agg(F.count(F.lit(1)).alias("hits"))
    total = hits.select(F.count(F.lit(1))).scalar()
    return (per_key.withColumn("share", F.col("hits") / total)
            .where(F.col("share") >= F.lit(min_share)))


def hits_by_source_host(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                        key: str = DEFAULT_KEY) -> DataFrame:
    """Hits per sending host (the group's source) and hour."""
    hits = _hits(spark, tables_dir, path, key, group_columns=("source",))
    return hits.groupBy(_hour(F.col("event_ms")).alias("hour_start"), "source").agg(
        F.count(F.lit(1)).alias("hits"))


def distinct_keys_per_minute_approx(spark: SparkSession, tables_dir: str,
                                    path: str = DEFAULT_PATH, key: str = DEFAULT_KEY,
                                    rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per minute, over all spellings."""
    hits = requests.raw_hits(_batches(spark, tables_dir), path, key)
    return hits.groupBy("window_start").agg(
        F.approx_count_distinct("key_value", rsd).cast("double").alias("keys_estimate"))


def heavy_hitter_keys_approx(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                             key: str = DEFAULT_KEY, share: float = 0.005) -> DataFrame:
    """Per hour, keys with at least ``share`` of the hour's hits.

    Counts per (hour, key) are exact: a partial aggregation in every map task
    keeps the shuffle to one row per task, hour and key, which is smaller
    than any sketch with the required error, and it makes the estimates
    exact. The hour totals are joined back from a one-row-per-hour table.
    """
    hits = _hits(spark, tables_dir, path, key)
    hour = _hour(F.col("event_ms")).alias("hour_start")
    per_key = hits.groupBy(hour, "key_value").agg(F.count(F.lit(1)).alias("hits_estimate"))
    per_hour = per_key.groupBy("hour_start").agg(F.sum("hits_estimate").alias("n"))
    return (per_key.join(per_hour, "hour_start")
            .where(F.col("hits_estimate") >= F.col("n") * F.lit(share))
            .select("hour_start", "key_value", "hits_estimate"))


def redelivered_batches_per_shard_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the log service redelivered batches, per shard and hour of receipt.

    ``batches`` counts distinct batches, ``deliveries`` every fetched row, and
    ``redelivered`` the batches fetched more than once; ``extra_copies`` is
    what deduplication removes. Counting copies per batch is an aggregation
    with a map-side combine, so even a batch fetched very many times costs one
    row per map task.
    """
    per_batch = _batches(spark, tables_dir).groupBy("shard_id", "cursor", "source_ts_ms").agg(
        F.count(F.lit(1)).alias("copies"))
    return per_batch.groupBy("shard_id", _hour(F.col("source_ts_ms")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("copies").cast("bigint").alias("deliveries"),
        F.count(F.when(F.col("copies") > 1, F.lit(1))).alias("redelivered"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies"),
    )


def window_arrival_lag(spark: SparkSession, tables_dir: str, path: str = DEFAULT_PATH,
                       key: str = DEFAULT_KEY) -> DataFrame:
    """Per minute window, how long after its end its hits were still received.

    ``last_receipt_after_end_ms`` is the latest receipt time of the window's
    hits minus the window end; ``hits_after_end`` counts hits received after
    the end. This shows how long a window must stay open to be complete,
    which is what a watermark delay trades against latency.
    """
    hits = requests.path_hits(_batches(spark, tables_dir), path, key, carry=("source_ts_ms",))
    end_ms = F.unix_millis("window_end")
    return hits.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("hits"),
        (F.max("source_ts_ms") - F.max(end_ms)).alias("last_receipt_after_end_ms"),
        F.count(F.when(F.col("source_ts_ms") > end_ms, F.lit(1))).alias("hits_after_end"),
    )


def client_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Each client's requests as visits that more than ``gap`` idle seconds separate.

    Two ordered scans, so that one very busy client is not left to one task:
    the time of the previous request shows where a visit begins, and the
    latest beginning so far names the visit of every request.
    """
    order = ["event_ms", *logs.LOG_KEY]
    sent = stage(traffic_logs(_batches(spark, tables_dir), ("uri", "request_time", "remote_addr")).where(
        F.col("path").isNotNull() & F.col("remote_addr").isNotNull()).select("remote_addr", "path", *order), "requests")
    timed = totals_before(sent, ["remote_addr"], "event_ms", maxima={"previous": "event_ms"})
    begins = F.col("previous").isNull() | (F.col("event_ms") - F.col("previous") > gap * 1000)
    marked = stage(timed.withColumn("begin", F.when(begins, F.col("event_ms"))), "visits")
    visits = running_max(marked, ["remote_addr"], "event_ms", "begin", "open", "visit")
    at = F.struct(*order)
    return visits.groupBy("remote_addr", "visit").agg(
        F.max("event_ms").alias("last"), F.count(F.lit(1)).alias("requests"),
        F.min_by("path", at).alias("entry_path"), F.max_by("path", at).alias("exit_path")).select(
        "remote_addr", F.timestamp_millis("visit").alias("session_start"),
        F.timestamp_millis("last").alias("session_end"), "requests", "entry_path", "exit_path")
