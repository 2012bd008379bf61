"""From unnested logs to decoded requests, rejects and hits.

A *hit* is a request for the watched path (compared ignoring case, spelling
kept) carrying the watched parameter (case-sensitive), whose first value is
the key. Logs that a strict parser fails on are quarantined with the first
reason that applies, in this order:

``null_uri``   the log has no uri
``bad_escape`` a ``%`` not followed by two hex digits in path or query
``bad_key``    watched path and parameter, but the first value is not a
               signed 32-bit decimal integer
``bad_time``   request_time present but not integer text for a time in the
               years 1 to 9999, on a log that passes path and key or on the
               first log of any group
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions import uri as U
from windtally.functions.text import parse_epoch_seconds, parse_int32, seconds_to_millis
from windtally.functions.timing import MINUTE_MS, plus_ms, window_start_ms
from windtally.operators.logs import LOG_KEY, distinct_logs, explode_logs

DEFAULT_PATH = "/analysis/path"
DEFAULT_KEY = "id"

HIT_COLUMNS = ["shard_id", "cursor", "group_idx", "log_idx", "path", "key_value",
               "request_ms", "batch_min_ms", "event_ms", "window_start", "window_end"]

REJECT_COLUMNS = ["shard_id", "cursor", "group_idx", "log_idx", "uri",
                  "request_time", "reject_reason"]


def _lit(value: str | Column) -> Column:
    return F.lit(value) if isinstance(value, str) else value


def request_millis(request_time: Column) -> Column:
    """0 when request_time is absent, else its integer value times 1000."""
    return F.when(request_time.isNull(), F.lit(0).cast("bigint")).otherwise(
        seconds_to_millis(parse_epoch_seconds(request_time)))


def event_millis(request_ms: Column, source_ts_ms: Column) -> Column:
    """Request time when positive, otherwise the time the source stamped."""
    return F.when(request_ms > 0, request_ms).otherwise(source_ts_ms)


def annotate(logs: DataFrame, path: str | Column = DEFAULT_PATH,
             key: str | Column = DEFAULT_KEY, trim_key: bool = False) -> DataFrame:
    """Add ``decoded_path``, ``key_value``, ``reject_reason`` and ``is_hit``.

    Expects ``uri``, ``request_time`` and ``log_idx`` columns. ``path`` and
    ``key`` may be literals or columns (one rule per row). The query string
    is split and its names decoded only for logs on the watched path, once.
    ``trim_key`` ignores spaces around the key's value.
    """
    uri = F.col("uri")
    request_time = F.col("request_time")
    staged = (logs
              .withColumn("bad_escape", U.has_bad_escape(uri))
              .withColumn("decoded_path",
                          F.when(~F.col("bad_escape"), U.percent_decode_path(uri)))
              .withColumn("path_ok", F.coalesce(
                  F.lower(F.col("decoded_path")) == F.lower(_lit(path)), F.lit(False)))
              .withColumn("key_pieces", F.when(F.col("path_ok"), U.matching_pieces(uri, key))))
    candidate = F.coalesce(F.size("key_pieces") > 0, F.lit(False))
    key_text = U.piece_value(F.get(F.col("key_pieces"), 0))
    key_value = parse_int32(F.trim(key_text) if trim_key else key_text)
    time_bad = request_time.isNotNull() & parse_epoch_seconds(request_time).isNull()
    staged = (staged.withColumn("candidate", candidate)
              .withColumn("key_parsed", F.when(F.col("candidate"), key_value)))
    reason = (
        F.when(uri.isNull(), F.lit("null_uri"))
        .when(F.col("bad_escape"), F.lit("bad_escape"))
        .when(F.col("candidate") & F.col("key_parsed").isNull(), F.lit("bad_key"))
        .when(time_bad & (F.col("candidate") | (F.col("log_idx") == 0)), F.lit("bad_time"))
    )
    staged = staged.withColumn("reject_reason", reason)
    result = F.struct(
        F.col("decoded_path").alias("decoded_path"),
        F.col("reject_reason").alias("reject_reason"),
        (F.col("candidate") & F.col("reject_reason").isNull()).alias("is_hit"),
        F.when(F.col("candidate") & F.col("reject_reason").isNull(),
               F.col("key_parsed")).alias("key_value"),
    )
    # The annotation leaves through a generator: a later filter on ``is_hit``
    # cannot be pushed below it, so the URI is parsed once per log instead of
    # once in the filter and again in the projection.
    return staged.select(*logs.columns, F.inline(F.array(result)))


def to_hits(annotated: DataFrame, window_ms: int | Column = MINUTE_MS,
            extra=()) -> DataFrame:
    """Project annotated hit rows to the hit schema with their window.

    ``extra`` names further columns to carry (such as the group's source or
    the batch's receipt time).
    """
    request_ms = request_millis(F.col("request_time"))
    event_ms = event_millis(request_ms, F.col("source_ts_ms"))
    start = window_start_ms(event_ms, window_ms)
    return annotated.where("is_hit").select(
        "shard_id", "cursor", "group_idx", "log_idx",
        F.col("decoded_path").alias("path"),
        "key_value",
        request_ms.alias("request_ms"),
        "batch_min_ms",
        event_ms.alias("event_ms"),
        start.alias("window_start"),
        plus_ms(start, window_ms).alias("window_end"),
        *extra,
    )


def raw_hits(batches: DataFrame, path: str = DEFAULT_PATH, key: str = DEFAULT_KEY,
             window_ms: int = MINUTE_MS, group_columns=(), carry=()) -> DataFrame:
    """Hits of every fetched row, copies from redelivered batches included.

    Fully narrow: use it where copies cannot change the answer (distinct
    counts, maxima), and :func:`path_hits` elsewhere.
    """
    logs = explode_logs(batches, ("uri", "request_time"), with_batch_min=True,
                        group_columns=group_columns, with_log_time=False)
    return to_hits(annotate(logs, path, key), window_ms,
                   extra=[*group_columns, *carry])


def path_hits(batches: DataFrame, path: str = DEFAULT_PATH, key: str = DEFAULT_KEY,
              window_ms: int = MINUTE_MS, group_columns=(), carry=(),
              columns=None) -> DataFrame:
    """One row per distinct hit, with key, request/batch/event times and window.

    Everything up to the hit projection is narrow (per fetched row); the only
    shuffle removes copies from redelivered batches. ``columns`` names what a
    caller needs: only those and the log's position are then shuffled.
    """
    hits = raw_hits(batches, path, key, window_ms, group_columns, carry)
    return distinct_logs(hits if columns is None else hits.select(*LOG_KEY, *columns))


def rule_hits(batches: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct hits of every path rule, each with its own parameter and window length.

    Logs meet the rules through an equi-join on the lower-cased decoded path,
    so each log is paired only with the rules for its own path.
    """
    rules = rules.select("rule_id", F.col("path").alias("rule_path"), "param_name", "window_seconds",
                         F.lower("path").alias("path_lower"))
    logs = explode_logs(batches, ("uri", "request_time"), with_batch_min=True,
                        group_columns=(), with_log_time=False)
    paired = logs.withColumn("path_lower", F.lower(U.decode_path(F.col("uri")))).join(rules, "path_lower")
    window_ms = F.col("window_seconds").cast("bigint") * F.lit(1000)
    return distinct_logs(to_hits(annotate(paired, F.col("rule_path"), F.col("param_name")), window_ms, extra=["rule_id"]))


def malformed_logs(batches: DataFrame, path: str = DEFAULT_PATH,
                   key: str = DEFAULT_KEY, carry=()) -> DataFrame:
    """Logs a strict parser fails on, with the first reason that applies."""
    logs = explode_logs(batches, ("uri", "request_time"), group_columns=(),
                        with_log_time=False)
    rejects = annotate(logs, path, key).where(F.col("reject_reason").isNotNull())
    return distinct_logs(rejects.select(*REJECT_COLUMNS, *carry))


def first_reject(batches: DataFrame, path: str = DEFAULT_PATH,
                 key: str = DEFAULT_KEY) -> DataFrame:
    """Fail mode: raise on the first rejected log, as a strict job does.

    Returns the hit rows unchanged when nothing is rejected; the error names
    the position and reason of a rejected log.
    """
    logs = explode_logs(batches, ("uri", "request_time"), with_batch_min=True,
                        group_columns=(), with_log_time=False)
    annotated = annotate(logs, path, key)
    failure = F.raise_error(F.concat(
        F.lit("malformed log at shard "), F.col("shard_id").cast("string"),
        F.lit(" cursor "), F.col("cursor").cast("string"),
        F.lit(" group "), F.col("group_idx").cast("string"),
        F.lit(" log "), F.col("log_idx").cast("string"),
        F.lit(": "), F.col("reject_reason")))
    checked = annotated.where(
        F.when(F.col("reject_reason").isNotNull(), failure).isNull())
    return distinct_logs(to_hits(checked))


def decode_uris(logs: DataFrame) -> DataFrame:
    """Decoded path, ordered decoded parameters and the bad-escape flag."""
    uri = F.col("uri")
    return logs.select(
        *LOG_KEY,
        U.decode_path(uri).alias("path"),
        U.decode_params(uri).alias("params"),
        U.has_bad_escape(uri).alias("bad_escape"),
    )


def uri_query_params(logs: DataFrame) -> DataFrame:
    """One row per decoded parameter occurrence, in order, for clean URIs."""
    params = decode_uris(logs).where(~F.col("bad_escape"))
    return params.select(*LOG_KEY, F.posexplode("params").alias("param_idx", "p")).select(
        *LOG_KEY, "param_idx", F.col("p")["name"].alias("name"),
        F.col("p")["value"].alias("value"))
