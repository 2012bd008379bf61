"""Streaming jobs: restarts, redelivered input, punctuated watermarks, sinks."""

from __future__ import annotations

import glob
import os
import time

from pyspark.sql import functions as F

import fixtures as FX
from compare import spark_rows
from windtally.operators import counting, requests
from windtally.sinks import files
from windtally.sources.tables import log_batches


def _land(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")
    time.sleep(0.05)


def _halves(df, key):
    cut = df.select(F.percentile_approx(key, 0.5)).first()[0]
    return df.where(F.col(key) <= cut), df.where(F.col(key) > cut)


def test_bulk_file_loads_once_per_id(spark, small, scratch):
    docs = counting.with_documents(counting.count_hits_with_first(
        requests.path_hits(log_batches(spark, small))))
    files.write_bulk_file(docs, f"{scratch}/bulk")
    lines = []
    for path in sorted(glob.glob(f"{scratch}/bulk/part-*")):
        with open(path) as fh:
            lines += fh.read().splitlines()
    actions, documents = lines[0::2], lines[1::2]
    assert all(a.startswith('{"index":{"_index":"sls_analysis","_id":"') for a in actions)
    assert all(d.startswith('{"path":') for d in documents)
    loaded = {}
    for _ in range(2):
        for a, d in zip(actions, documents):
            loaded[a] = d
    assert len(loaded) == docs.count()


def test_post_bulk_sends_every_document(spark, small, scratch):
    docs = counting.with_documents(counting.count_hits_with_first(
        requests.path_hits(log_batches(spark, small))))
    out = f"{scratch}/sent"
    os.makedirs(out)

    def send(body: str) -> None:
        import uuid
        with open(f"{out}/{uuid.uuid4().hex}", "w") as fh:
            fh.write(body)

    files.post_bulk(docs, send, chunk_size=50)
    n = 0
    for path in glob.glob(f"{out}/*"):
        with open(path) as fh:
            n += len(fh.read().splitlines()) // 2
    assert n == docs.count()


def test_fail_fast_mode(spark, small):
    import pytest
    from pyspark.errors import PySparkException
    from windtally.plans import access_logs as A

    # The landed tables hold malformed logs, so strict mode must stop.
    with pytest.raises(PySparkException, match="malformed log"):
        A.hits_fail_fast(spark, small).count()
    clean = requests.first_reject(FX.sequence_df(spark, FX.SEQUENCE[:3]))
    assert clean.count() == requests.path_hits(FX.sequence_df(spark, FX.SEQUENCE[:3])).count()


def _folders(target):
    return [f for f in os.listdir(target) if f.startswith("epoch=")]


def test_change_log_stays_small_and_replays_overwrite(spark, scratch, monkeypatch):
    from windtally.sinks import changelog

    monkeypatch.setattr(changelog, "FOLD_AFTER", 4)
    # Made-up upserts: key 1 changes in every micro-batch, each also adds a key, one is null.
    first = changelog.ChangeWriter(f"{scratch}/log", f"{scratch}/ck", ["k"])
    for epoch in [*range(15), 14]:
        rows = [(1, f"v{epoch}"), (100 + epoch if epoch else None, "once")]
        first(spark.createDataFrame(rows, "k int, v string"), epoch)
        assert len(_folders(f"{scratch}/log")) <= 5
    expected = {1: "v14", None: "once", **{100 + e: "once" for e in range(1, 15)}}

    def held():
        return {r["k"]: r["v"] for r in changelog.read_latest(spark, f"{scratch}/log", ["k"]).collect()}

    assert held() == expected
    # A job with a new checkpoint starts again at micro-batch 0.
    changelog.ChangeWriter(f"{scratch}/log", f"{scratch}/ck2", ["k"])(
        spark.createDataFrame([(1, "replayed")], "k int, v string"), 0)
    assert held() == {**expected, 1: "replayed"}
    # A restarted job goes on with the run of its checkpoint.
    changelog.ChangeWriter(f"{scratch}/log", f"{scratch}/ck2", ["k"])(
        spark.createDataFrame([(1, "resumed")], "k int, v string"), 1)
    assert held() == {**expected, 1: "resumed"}


def test_unreadable_state_is_an_error(spark, scratch):
    import pytest
    from windtally.session import read_or_empty

    assert read_or_empty(spark, f"{scratch}/none", "a int").count() == 0
    os.makedirs(f"{scratch}/bad")
    with open(f"{scratch}/bad/part-0.parquet", "w") as fh:
        fh.write("not a table")
    with pytest.raises(Exception, match="is not a Parquet file"):
        read_or_empty(spark, f"{scratch}/bad", "a int").count()


def test_short_runs_fold_too_and_corrections_stay_below_later_changes(spark, scratch, monkeypatch):
    from windtally.sinks import changelog

    monkeypatch.setattr(changelog, "FOLD_AFTER", 3)
    target = f"{scratch}/log"

    def run(epoch, rows):
        changelog.ChangeWriter(target, f"{scratch}/ck", ["k"])(spark.createDataFrame(rows, "k int, v string"), epoch)

    def held():
        return {r["k"]: r["v"] for r in changelog.read_latest(spark, target, ["k"]).collect()}

    for epoch in range(9):
        run(epoch, [(1, f"v{epoch}"), (100 + epoch, "once")])
    assert held() == {1: "v8", **{100 + e: "once" for e in range(9)}}
    log = changelog.read_log(spark, target, "k int, v string, epoch bigint")
    assert log.select("epoch").distinct().count() <= 4
    changelog.amend(spark.createDataFrame([(1, "amended"), (100, "amended")], "k int, v string"), target)
    assert (held()[1], held()[100]) == ("amended", "amended")
    run(9, [(1, "v9")])
    assert (held()[1], held()[100]) == ("v9", "amended")


def test_start_positions_are_kept_with_the_checkpoint(spark, scratch):
    from windtally.session import write_once

    first = write_once(spark.createDataFrame([(0, 5)], "shard_id bigint, start_cursor bigint"), f"{scratch}/starts")
    later = write_once(spark.createDataFrame([(0, 9)], "shard_id bigint, start_cursor bigint"), f"{scratch}/starts")
    assert [tuple(r) for r in first.collect()] == [tuple(r) for r in later.collect()] == [(0, 5)]


def test_tasks_that_read_a_table_do_not_grow_with_it(spark, scratch, monkeypatch):
    from windtally.sinks import changelog

    target = f"{scratch}/log"
    changelog.write_changes(spark.range(1000).selectExpr("id AS k", "'old' AS v"), target, 1)
    changelog.write_changes(spark.range(500).selectExpr("id AS k", "'new' AS v"), target, 2)
    monkeypatch.setattr(changelog, "SORTED_AT_ONCE", 100)
    read = changelog.read_latest(spark, target, ["k"])
    assert read.rdd.getNumPartitions() > 20
    assert {r["v"]: r["count"] for r in read.groupBy("v").count().collect()} == {"new": 500, "old": 500}
