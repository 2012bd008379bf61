"""Replays, repairs and retries: what is stored afterwards is what an undisturbed run gives."""

from __future__ import annotations

import os
import uuid
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from windtally.operators.logs import once_each
from windtally.sinks import delivery
from windtally.sources import archive
from windtally.sources.tables import log_batches


def _receipt_time(batches, share):
    return batches.select(F.percentile_approx("source_ts_ms", share, 10_000)).first()[0]


def test_replay_opens_only_the_segments_it_needs(spark, small, scratch):
    batches = log_batches(spark, small)
    archive.write_archive(batches, scratch)
    t = _receipt_time(batches, 0.7)
    held = {(r.shard_id, r.cursor): r.source_ts_ms for r in batches.select("shard_id", "cursor", "source_ts_ms").collect()}
    first = {}
    for (shard, cursor), ts in held.items():
        if ts >= t:
            first[shard] = min(cursor, first.get(shard, cursor))
    want = {(s, c) for s, c in held if s in first and c >= first[s]}
    needed = defaultdict(int)
    for s, c in want:
        needed[s, held[s, c] // 3_600_000 * 3_600_000] += 1
    # All other segments are spoiled for the test, so opening one would fail.
    spoiled = 0
    for folder, _, names in os.walk(f"{scratch}/segments"):
        for name in names:
            if name.endswith(".parquet"):
                shard, hour = (int(part.split("=")[1]) for part in folder.split("/")[-2:])
                if (shard, hour) not in needed:
                    os.truncate(f"{folder}/{name}", 10)
                    spoiled += 1
    assert spoiled
    replayed = archive.replay(spark, scratch, t)
    assert sorted((r.shard_id, r.cursor) for r in replayed.select("shard_id", "cursor").collect()) == sorted(want)
    assert replayed.columns == batches.columns
    found = {(r.shard_id, int(r.hour_start.timestamp()) * 1000): r.replayed
             for r in archive.replayed_segments(spark, scratch, t).collect() if r.replayed}
    assert found == dict(needed)
    assert archive.replay(spark, scratch, 1 << 50).count() == 0


def test_interrupted_delivery_sends_every_message_once(spark, scratch):
    users = [None, "null", "a", *[f"u{i}" for i in range(300)]]
    rows = spark.createDataFrame([(u, f"({u},1)") for u in users], "user string, value string")
    messages = rows.withColumn("message_id", delivery.total_message_id(F.timestamp_millis(F.lit(0)), F.col("user")))
    topic = f"{scratch}/topic"
    os.makedirs(topic)

    def send(batch):
        with open(f"{topic}/{uuid.uuid4().hex}", "w") as f:
            f.writelines(r["message_id"] + "\n" for r in batch)

    def sent():
        return sorted(line for name in os.listdir(topic) for line in open(f"{topic}/{name}").read().split())

    for broken_from in (2, 5):  # made-up faults, each one later
        fault = F.when(delivery.round_of(F.col("message_id"), 8) >= broken_from, F.raise_error(F.lit("gone")))
        before = len(sent())
        with pytest.raises(Exception, match="gone"):
            delivery.deliver_once(messages.withColumn("value", F.coalesce(fault, "value")), f"{scratch}/journal", send, 8)
        assert before < len(sent()) < len(users)
    delivery.deliver_once(messages, f"{scratch}/journal", send, 8)
    assert sent() == sorted(r.message_id for r in messages.collect()) and len(set(sent())) == len(users)
    files = len(os.listdir(topic))
    delivery.deliver_once(messages, f"{scratch}/journal", send, 8)
    assert len(os.listdir(topic)) == files


def _received(spark, n, distinct):
    """Batches that were read by four tasks; the first ones come again in another task."""
    return spark.range(0, n, 1, 4).select(
        F.lit(1).cast("bigint").alias("shard_id"), (F.col("id") % distinct).alias("cursor"),
        F.spark_partition_id().alias("task"))


def test_batches_delivered_once_stay_where_they_are_read(spark):
    kept = once_each(_received(spark, 40, 37)).withColumn("now", F.spark_partition_id()).collect()
    assert sorted(r.cursor for r in kept) == [*range(37)]
    assert all(r.now == r.task for r in kept if r.cursor > 2)


def test_a_batch_without_a_position_is_kept_once(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (None, 2), (None, 2), (1, 2)], "shard_id bigint, cursor bigint")
    assert sorted(map(str, once_each(rows).collect())) == sorted(map(str, rows.distinct().collect()))
