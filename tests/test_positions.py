"""Start positions and rewinds against a brute force over the landed tables."""

from __future__ import annotations

import pyarrow.parquet as pq
from windtally.sources.tables import checkpoint_commits, log_batches


def _batches(folder):
    out = {}
    for b in pq.read_table(f"{folder}/log_batches.parquet",
                           columns=["shard_id", "cursor", "source_ts_ms"]).to_pylist():
        out[(b["shard_id"], b["cursor"])] = b["source_ts_ms"]
    return out


def _saved(folder, group):
    latest = {}
    for c in pq.read_table(f"{folder}/checkpoint_commits.parquet").to_pylist():
        if c["consumer_group"] != group:
            continue
        k = c["shard_id"]
        if k not in latest or (c["committed_at"], c["commit_id"]) > latest[k][0]:
            latest[k] = ((c["committed_at"], c["commit_id"]), c["cursor"])
    return {k: v[1] for k, v in latest.items()}


def _keys(df):
    return {(r["shard_id"], r["cursor"]) for r in df.collect()}


def test_ordered_scans_keep_null_keys(spark):
    from windtally.operators.scans import previous_value, running_max

    rows = [(k, i, 10 * i) for k in (None, "a") for i in range(40)]
    df = spark.createDataFrame(rows, "k string, at bigint, v bigint")
    for per_block in (8, 1000):
        found = previous_value(df, ["k"], "at", "v", "v", "before", rows_per_block=per_block).collect()
        assert {(r.k, r.at): r.before for r in found} == {(k, i): v - 10 if i else None for k, i, v in rows}
        found = running_max(df, ["k"], "at", "v", "before", "after", rows_per_block=per_block).collect()
        assert {(r.k, r.at): (r.before, r.after) for r in found} == {(k, i): (v - 10 if i else None, v) for k, i, v in rows}
