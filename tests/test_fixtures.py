"""Hand-computed cases for the URI rules, the batch sequence and edit totals."""

from __future__ import annotations

from pyspark.sql import functions as F

import fixtures as FX
from windtally.operators import counting, edits, logs, requests


def test_uri_outcomes(spark):
    batches = FX.uri_cases_df(spark)
    flat = logs.explode_logs(batches, ("uri", "request_time"), with_batch_min=True)
    annotated = {
        r["group_idx"]: r for r in requests.annotate(flat).where("log_idx = 1").collect()}
    for i, (uri, outcome) in enumerate(FX.URI_CASES):
        row = annotated[i]
        if isinstance(outcome, int):
            assert row["is_hit"] and row["key_value"] == outcome, uri
        elif outcome == "filtered":
            assert not row["is_hit"] and row["reject_reason"] is None, uri
        else:
            assert row["reject_reason"] == outcome, uri


def test_uri_path_spelling_and_plus(spark):
    batches = FX.uri_cases_df(spark)
    flat = logs.explode_logs(batches, ("uri", "request_time"))
    decoded = {r["uri"]: r["path"] for r in requests.decode_uris(
        flat.where("log_idx = 1")).join(flat, logs.LOG_KEY).collect()}
    assert decoded["/a+b?id=1"] == "/a+b"
    assert decoded["/ANALYSIS/Path?id=1"] == "/ANALYSIS/Path"
    assert decoded["http://h/analysis/path?id=1"] == "http://h/analysis/path"
    assert decoded["/analysis/%70ath?%69d=%33"] == "/analysis/path"


def test_bad_time_on_group_head(spark):
    # Made-up batch: a non-numeric request time on a group's first log.
    rows = [FX.batch(0, 0, 5, {"topic": "t", "source": "s", "logs": [
        {"time": 0, "contents": {"uri": "/somewhere", "request_time": "abc"}},
        {"time": 0, "contents": {"uri": "/elsewhere", "request_time": "abc"}},
        {"time": 0, "contents": {"uri": FX.P + "?id=1", "request_time": " 12"}},
    ]})]
    rejects = requests.malformed_logs(spark.createDataFrame(rows, FX.LOG_BATCHES))
    got = {(r["log_idx"], r["reject_reason"]) for r in rejects.collect()}
    assert got == {(0, "bad_time"), (2, "bad_time")}


def _counts(df):
    return {(int(r["window_start"].timestamp()) - FX.T0, r["path"], r["key_value"]): r
            for r in df.collect()}


def test_documents(spark):
    batches = FX.sequence_df(spark)
    docs = _counts(counting.with_documents(counting.count_hits_with_first(
        requests.path_hits(batches))))
    assert docs[(60, FX.P, 2)]["document"] == (
        '{"path":"/analysis/path","key":"2","count":"4","timestamp":"1556415310000"}')
    assert docs[(60, FX.P, 3)]["document"].endswith('"timestamp":"9223372036854775807"}')
    ids = [r["doc_id"] for r in docs.values()]
    assert len(set(ids)) == len(ids)


def test_redelivered_batches_count_once(spark):
    rows = FX.SEQUENCE + [FX.SEQUENCE[0], FX.SEQUENCE[4]]
    once = counting.count_hits(requests.path_hits(FX.sequence_df(spark)))
    twice = counting.count_hits(requests.path_hits(FX.sequence_df(spark, rows)))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_edit_messages(spark):
    totals = edits.byte_totals(FX.edits_df(spark))
    got = {(int(r["window_start"].timestamp()) - FX.T0, r["value"]) for r in totals.collect()}
    assert got == FX.EXPECTED_MESSAGES


def test_previous_value_across_blocks(spark):
    from windtally.operators.scans import previous_value
    # Made-up commits: two keys, ties on time broken by id, blocks of one row.
    rows = [("g", 1, t, i, c) for i, (t, c) in enumerate(
        [(10, 5), (10, 3), (20, 9), (35, 1), (35, 2), (90, 7)])]
    rows += [("h", 1, 5, 100, 4), ("h", 1, 6, 101, 2)]
    df = spark.createDataFrame(rows, "grp string, shard bigint, t bigint, id bigint, c bigint")
    for block_rows in (1, 2, 100):
        got = {r["id"]: r["prev"] for r in previous_value(
            df, ["grp", "shard"], "t", "id", "c", "prev", block_rows).collect()}
        assert got == {0: None, 1: 5, 2: 3, 3: 9, 4: 1, 5: 2, 100: None, 101: 4}, block_rows
