"""Batch-level operators and the unnesting of batches into logs.

A fetched batch holds groups, and a group holds logs. Redelivered batches are
exact copies of the same ``(shard_id, cursor)``. Because every per-row step is
deterministic, copies produce identical derived rows, so deduplication is done
as late and as narrow as possible: on the few projected columns a job needs,
never on the full nested payload. Jobs that store whole batches use :func:`once_each`,
which moves only those that were delivered more than once.
Deduplication is an aggregation with a map-side combine, so even a batch
delivered millions of times costs one row per map task in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.text import is_decimal_integer, parse_epoch_seconds, seconds_to_millis
from windtally.operators.scans import join_keys
from windtally.session import stage

BATCH_KEY = ["shard_id", "cursor"]
LOG_KEY = ["shard_id", "cursor", "group_idx", "log_idx"]
FEW_BATCHES = 1 << 19  # whose keys are sent to every task

# Named contents fields exposed by ``flatten_logs``.
FLAT_FIELDS = ("request_time", "uri", "request_id")


def dedup_batches(batches: DataFrame) -> DataFrame:
    """One row per distinct ``(shard_id, cursor)``; empty batches are kept."""
    return batches.dropDuplicates(BATCH_KEY)


def _noted(keys: DataFrame) -> tuple[DataFrame, bool]:
    """Distinct batch keys, written once, and whether every task can hold them all."""
    noted = stage(keys.select(*BATCH_KEY).distinct(), "batch-keys")
    few = noted.count() <= FEW_BATCHES
    return (F.broadcast(noted) if few else noted), few


def without_batches(batches: DataFrame, keys: DataFrame) -> DataFrame:
    """The batches whose keys are not among ``keys``; if those are few, no batch is shuffled."""
    return join_keys(batches, _noted(keys)[0], BATCH_KEY, "left_anti")


def once_each(batches: DataFrame) -> DataFrame:
    """:func:`dedup_batches` for jobs that store whole batches.

    A first pass over the keys finds the batches that were delivered more than
    once. Only those are shuffled; all others stay in the task that reads them.
    ``batches`` is read several times: stage it if it may differ between reads.
    """
    again, few = _noted(batches.groupBy(*BATCH_KEY).agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    if not few:
        return dedup_batches(batches)
    return join_keys(batches, again, BATCH_KEY, "left_anti").unionByName(
        dedup_batches(join_keys(batches, again, BATCH_KEY, "left_semi")))


def group_head_seconds(group: Column) -> Column:
    """Request time of a group's first log, when that is valid."""
    head_time = F.get(group["logs"], 0)["contents"]["request_time"]
    return parse_epoch_seconds(head_time)


def batch_min_ms(groups: Column) -> Column:
    """Batch minimum request time in ms, taken over group heads only.

    Groups without logs and heads without a usable time are skipped; later
    logs are ignored even when earlier in time. Null when no head qualifies.
    """
    return seconds_to_millis(F.array_min(F.transform(groups, group_head_seconds)))


def batch_log_count(groups: Column) -> Column:
    """Number of logs over all groups of a batch, before any filtering."""
    return F.aggregate(
        groups, F.lit(0).cast("bigint"),
        lambda acc, g: acc + F.coalesce(F.size(g["logs"]), F.lit(0)).cast("bigint"),
    )


def batch_log_stats(batches: DataFrame) -> DataFrame:
    """Per distinct batch: group and log counts and the batch minimum.

    Computed on each fetched row with array functions (no explode), then
    deduplicated on the six narrow columns.
    """
    stats = batches.select(
        "shard_id", "cursor", "source_ts_ms",
        F.coalesce(F.size("groups"), F.lit(0)).cast("int").alias("group_count"),
        batch_log_count(F.col("groups")).alias("log_count"),
        batch_min_ms(F.col("groups")).alias("batch_min_ms"),
    )
    return stats.dropDuplicates(BATCH_KEY)


def explode_logs(batches: DataFrame, fields: Iterable[str] = FLAT_FIELDS,
                 with_batch_min: bool = False,
                 group_columns: Iterable[str] = ("topic", "source"),
                 with_log_time: bool = True) -> DataFrame:
    """One row per log of each fetched batch row (copies not removed).

    Columns: ``shard_id, cursor, source_ts_ms, group_idx, log_idx``, the
    chosen group columns, ``log_time``, one column per named contents field
    (null when the key is absent) and optionally ``batch_min_ms``.
    Batches without groups and groups without logs yield nothing.

    Only the nested fields asked for are selected before anything else, so
    the Parquet scan reads just those.
    """
    fields = list(fields)
    group_columns = list(group_columns)
    groups = F.col("groups")
    cols = [F.col("shard_id"), F.col("cursor"), F.col("source_ts_ms"),
            F.transform(groups["logs"], lambda ls: ls["contents"]).alias("_contents")]
    if with_batch_min:
        cols.append(batch_min_ms(groups).alias("batch_min_ms"))
    if with_log_time:
        cols.append(F.transform(groups["logs"], lambda ls: ls["time"]).alias("_times"))
    cols += [groups[c].alias(f"_g_{c}") for c in group_columns]
    narrow = batches.select(*cols)
    carried = ["shard_id", "cursor", "source_ts_ms"] + (["batch_min_ms"] if with_batch_min else [])
    per_group = narrow.select(
        *carried,
        F.posexplode("_contents").alias("group_idx", "_group"),
        *([F.col("_times")] if with_log_time else []),
        *[F.col(f"_g_{c}") for c in group_columns],
    )
    per_group = per_group.select(
        *carried, "group_idx",
        *[F.col(f"_g_{c}")[F.col("group_idx")].alias(c) for c in group_columns],
        *([F.col("_times")[F.col("group_idx")].alias("_times")] if with_log_time else []),
        F.posexplode("_group").alias("log_idx", "_m"),
    )
    extra = ([F.col("_times")[F.col("log_idx")].alias("log_time")] if with_log_time else [])
    return per_group.select(
        *carried, "group_idx", "log_idx", *group_columns, *extra,
        *[F.col("_m")[f].alias(f) for f in fields],
    )


def distinct_logs(logs: DataFrame) -> DataFrame:
    """Drop the copies that redelivered batches produce.

    Copies of a batch are identical, and every column here is a function of
    the batch row, so the copies of a log are identical rows: a plain
    ``distinct`` removes them. Unlike a first-row-per-key deduplication it
    runs as a hash aggregation (string columns are grouping keys, not
    buffers), with a map-side combine before the shuffle.
    """
    return logs.distinct()


def flatten_logs(batches: DataFrame, fields: Iterable[str] = FLAT_FIELDS) -> DataFrame:
    """One row per log of each distinct batch, with position and named fields."""
    logs = explode_logs(batches, fields)
    cols = ["shard_id", "cursor", "source_ts_ms", "group_idx", "log_idx",
            "topic", "source", "log_time", *fields]
    return distinct_logs(logs.select(*cols))


def batch_time_spread(batches: DataFrame) -> DataFrame:
    """Per batch with a usable request time: true min/max vs the batch minimum.

    ``head_gap_ms`` shows how far the group-head minimum (used as watermark)
    lies above the true minimum when groups are out of time order.
    """
    times = F.flatten(F.transform(
        F.col("groups"),
        lambda g: F.transform(g["logs"], lambda lg: parse_epoch_seconds(lg["contents"]["request_time"])),
    ))
    per_row = batches.select(
        "shard_id", "cursor",
        seconds_to_millis(F.array_min(times)).alias("min_time_ms"),
        seconds_to_millis(F.array_max(times)).alias("max_time_ms"),
        batch_min_ms(F.col("groups")).alias("batch_min_ms"),
    ).where(F.col("min_time_ms").isNotNull())
    return per_row.dropDuplicates(BATCH_KEY).withColumn(
        "head_gap_ms", F.col("batch_min_ms") - F.col("min_time_ms"))


def out_of_order_groups(batches: DataFrame) -> DataFrame:
    """Groups whose usable request times are not in non-decreasing order."""
    groups = batches.select(
        "shard_id", "cursor", F.posexplode("groups").alias("group_idx", "grp"))
    valid = F.filter(
        F.transform(F.col("grp")["logs"], lambda lg: parse_epoch_seconds(lg["contents"]["request_time"])),
        lambda t: t.isNotNull(),
    )
    with_times = groups.select(
        "shard_id", "cursor", "group_idx",
        parse_epoch_seconds(F.get(F.col("grp")["logs"], 0)["contents"]["request_time"]).alias("head_time"),
        valid.alias("times"),
    )
    # A drop exists when some value is below the running maximum before it.
    disorder = F.aggregate(
        F.col("times"),
        F.struct(F.lit(None).cast("bigint").alias("mx"), F.lit(False).alias("bad")),
        lambda acc, t: F.struct(
            F.greatest(acc["mx"], t).alias("mx"),
            (acc["bad"] | F.coalesce(t < acc["mx"], F.lit(False))).alias("bad"),
        ),
        lambda acc: acc["bad"],
    )
    return (with_times.where(disorder)
            .select("shard_id", "cursor", "group_idx", "head_time",
                    F.array_min("times").alias("min_time"))
            .dropDuplicates(["shard_id", "cursor", "group_idx"]))


def value_kind(value: Column) -> Column:
    """``null``, ``empty``, ``integer``, ``decimal`` or ``text``, by the exact characters."""
    return (F.when(value.isNull(), F.lit("null"))
            .when(value == "", F.lit("empty"))
            .when(is_decimal_integer(value), F.lit("integer"))
            .when(value.rlike(r"^[+-]?[0-9]+[.][0-9]+\z"), F.lit("decimal"))
            .otherwise(F.lit("text")))


def field_catalog(batches: DataFrame) -> DataFrame:
    """Per field of the logs and kind of value: logs, their share of all logs, and distinct values.

    Equal values are counted in the map tasks first, so frequent ones cost one
    row per task; the shuffle grows with the number of different values.
    """
    contents = F.transform("groups", lambda g: F.transform(g["logs"], lambda log: log["contents"]))
    entries = (dedup_batches(batches.select(*BATCH_KEY, contents.alias("contents")))
               .select(F.explode("contents").alias("contents")).select(F.explode("contents").alias("contents"))
               .select(F.explode("contents").alias("field", "value")))
    values = entries.groupBy("field", "value").agg(F.count(F.lit(1)).alias("logs"))
    total = (dedup_batches(batches.select(*BATCH_KEY, batch_log_count(F.col("groups")).alias("logs")))
             .select(F.sum("logs")).scalar())
    return values.groupBy("field", value_kind(F.col("value")).alias("kind")).agg(
        F.sum("logs").alias("logs"), F.count("value").alias("distinct_values")).select(
        "field", "kind", "logs", (F.col("logs") / total).alias("share"), "distinct_values")
