"""Erasing clients on request, from the stored batches and from the search index.

The stored batches are written anew without the clients' logs; groups and
batches that become empty stay, so that positions and read progress remain
valid and a redelivered batch is still known. Search documents that counted
such logs are corrected, or deleted when nothing else is left in them. Their
timestamps stay the minima of the batches as received.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.timing import MINUTE_MS, plus_ms
from windtally.operators import counting, requests
from windtally.operators.logs import BATCH_KEY, LOG_KEY, distinct_logs, explode_logs, once_each, without_batches
from windtally.operators.requests import DEFAULT_KEY, DEFAULT_PATH
from windtally.plans import access_logs
from windtally.session import ensure_utc, fresh_dir, stage
from windtally.sinks import changelog
from windtally.sources.tables import log_batches


def _of_clients(address: Column, clients: Sequence[str]) -> Column:
    return F.coalesce(address.isin(*clients), F.lit(False)) if clients else F.lit(False)


def without_clients(batches: DataFrame, clients: Sequence[str]) -> DataFrame:
    """The batches without the logs of these client addresses; all else stays in order."""
    return batches.withColumn("groups", F.transform("groups", lambda g: g.withField("logs", F.filter(
        g["logs"], lambda log: ~_of_clients(log["contents"]["remote_addr"], clients)))))


def corrected_documents(batches: DataFrame, clients: Sequence[str], path: str = DEFAULT_PATH,
                        key: str = DEFAULT_KEY) -> DataFrame:
    """Documents that counted logs of the clients, as they are without those logs.

    ``hits_before`` is the count with them. A document with no hits left has
    null in ``document``. One scan counts both.
    """
    logs = explode_logs(batches, ("uri", "request_time", "remote_addr"), with_batch_min=True,
                        group_columns=(), with_log_time=False)
    erased = logs.withColumn("erased", _of_clients(F.col("remote_addr"), clients))
    hits = distinct_logs(requests.to_hits(requests.annotate(erased, path, key), extra=["erased"]).select(
        *LOG_KEY, *counting.DOCUMENT_HIT_COLUMNS, "erased"))
    counts = hits.groupBy(*counting.COUNT_KEY).agg(
        F.count(F.lit(1)).alias("hits_before"), F.count_if(~F.col("erased")).alias("hits"),
        F.min(F.when(~F.col("erased"), F.struct("cursor", "shard_id", "group_idx", "log_idx", "request_ms",
                                                "batch_min_ms"))).alias("first"))
    counts = counts.where("hits < hits_before").select(
        "window_start", plus_ms(F.col("window_start"), MINUTE_MS).alias("window_end"), "path", "key_value", "hits",
        F.col("first.request_ms").alias("first_request_ms"), F.col("first.batch_min_ms").alias("first_batch_min_ms"),
        "hits_before")
    return counting.with_documents(counts).withColumn("document", F.when(F.col("hits") > 0, F.col("document")))


def erase_clients(batches: DataFrame, clients: Sequence[str], target: str, index: str, path: str = DEFAULT_PATH,
                  key: str = DEFAULT_KEY, deliver: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write the distinct batches without the clients' logs to ``target`` and correct the index.

    Returns the corrected documents; ``deliver`` gets them too, to update a
    search server. A second erasure, run on what the first has written, finds
    nothing to correct.
    """
    wrong = stage(corrected_documents(batches, clients, path, key), "erasure")
    without_clients(once_each(batches), clients).write.parquet(target)
    if not wrong.isEmpty():
        left = F.col("hits") > 0
        values = [F.when(left, F.col(c)).alias(c) for c in counting.DOCUMENT_COLUMNS if c != "doc_id"]
        changelog.amend(wrong.select(*values, "doc_id"), index)
        if deliver is not None:
            deliver(wrong)
    return wrong


def land_batches(new: DataFrame, stored: str) -> None:
    """Add fetched batches to the stored ones, but none that was stored before."""
    known = new.sparkSession.read.schema(new.schema).parquet(stored).select(*BATCH_KEY)
    landed = stage(new, "landing")
    again = landed.select(*BATCH_KEY).join(known, BATCH_KEY, "left_semi")
    once_each(without_batches(landed, again)).select(*new.columns).write.mode("append").parquet(stored)


def busiest_client(batches: DataFrame) -> list[str]:
    """The client address with the most logs; of equals, the smallest."""
    logs = distinct_logs(explode_logs(batches, ("remote_addr",), group_columns=(), with_log_time=False))
    top = logs.where(F.col("remote_addr").isNotNull()).groupBy("remote_addr").agg(F.count(F.lit(1)).alias("logs"))
    return [r["remote_addr"] for r in top.orderBy(F.desc("logs"), "remote_addr").limit(1).collect()]


def client_erasure(spark: SparkSession, tables_dir: str, clients: Sequence[str] | None = None,
                   path: str = DEFAULT_PATH, key: str = DEFAULT_KEY) -> DataFrame:
    """Index the landed batches, then erase the busiest client (or those listed): the corrected counts."""
    ensure_utc(spark)
    work = fresh_dir(spark, "erasure")
    batches = log_batches(spark, tables_dir)
    changelog.write_changes(access_logs.access_log_hits(spark, tables_dir, path, key), f"{work}/index", 0)
    wrong = erase_clients(batches, busiest_client(batches) if clients is None else clients, f"{work}/batches",
                          f"{work}/index", path, key)
    return wrong.select("window_start", "path", "key_value", "doc_id", "hits_before", F.col("hits").alias("hits_after"))
