"""Physical-plan checks: no Python in the hot path, few shuffles, pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from windtally.plans import access_logs, consumers, edits, traffic

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    access_logs.access_log_hits, access_logs.malformed_logs, access_logs.flatten_logs,
    access_logs.decode_uris,
    edits.edit_volume, edits.top_editors_per_hour, traffic.path_traffic_per_minute,
    traffic.param_name_usage, traffic.hot_key_share, consumers.consumer_lag,
    consumers.tracked_path_hits, consumers.log_replay_from_time,
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_pair_joins(spark, small, query):
    plan = _plan(query(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert not any(node in plan for node in PAIR_NODES)


def test_flagship_shuffles_twice(spark, small):
    plan = _plan(access_logs.access_log_hits(spark, small))
    exchanges = [line for line in plan.splitlines() if line.startswith("(")
                 and " Exchange" in line]
    assert len(exchanges) <= 2, exchanges


def test_scans_read_only_needed_columns(spark, small):
    plan = _plan(edits.edit_volume(spark, small))
    schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schema and all("summary" not in s and "title" not in s for s in schema)


def test_top_k_limits_before_shuffle(spark, small):
    for query in (edits.top_editors_per_hour, traffic.top_keys_per_hour):
        plan = _plan(query(spark, small))
        assert "WindowGroupLimit" in plan and "Partial" in plan


def test_dedup_combines_map_side_at_volume(spark):
    import fixtures as FX
    from windtally.operators import requests

    plan = _plan(requests.path_hits(FX.sequence_df(spark)))
    ops = [line.split("(")[0].strip(" +-:") for line in plan.splitlines()
           if line.startswith(("+-", ":", " ")) and "(" in line]
    assert "SortAggregate" not in plan
    hashes = [i for i, op in enumerate(ops) if op == "HashAggregate"]
    exchanges = [i for i, op in enumerate(ops) if op == "Exchange"]
    assert len(hashes) >= 2 and any(hashes[0] < e < hashes[-1] for e in exchanges), ops


def test_counts_shuffle_only_what_they_need(spark, small):
    plan = _plan(access_logs.hit_counts_per_minute(spark, small))
    keys = next(line for line in plan.splitlines() if line.startswith("Keys [7]"))
    for column in ("shard_id", "cursor", "group_idx", "log_idx", "window_start", "path", "key_value"):
        assert column in keys


def test_building_a_query_runs_no_job(spark, small):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "plans only")
    for query in (access_logs.access_log_hits, consumers.log_replay_from_time,
                  consumers.tracked_path_hits, traffic.path_traffic_per_minute):
        query(spark, small)
    assert not tracker.getJobIdsForGroup("building")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_hot_copies_count_once(spark):
    import fixtures as FX
    from windtally.operators import counting, requests

    # One batch delivered 500 times must still count once.
    rows = FX.SEQUENCE + [FX.SEQUENCE[1]] * 500
    once = counting.count_hits(requests.path_hits(FX.sequence_df(spark)))
    many = counting.count_hits(requests.path_hits(FX.sequence_df(spark, rows).repartition(8)))
    assert sorted(once.collect()) == sorted(many.collect())
