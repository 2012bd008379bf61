"""Queries on small made-up rows with results worked out by hand."""

from __future__ import annotations

import fixtures as FX
from windtally.operators import edits, logs, requests
from windtally.operators.scans import totals_before
from windtally.plans import traffic
from windtally.sinks import files

HUGE = "1556415300000000"  # a request time in microseconds


def test_times_that_fit_no_timestamp_are_rejected(spark, monkeypatch):
    rows = [FX.batch(0, 0, 5, FX._group(FX._log(1, FX.P + "?id=1"), FX._log(None, FX.P + "?id=2", HUGE))),
            FX.batch(0, 1, 9, FX._group(FX._log(None, "/other", HUGE)), FX._group(FX._log(3, "/other")))]
    batches = FX.sequence_df(spark, rows)
    assert {(r.cursor, r.log_idx): r.reject_reason for r in requests.malformed_logs(batches).collect()} == {
        (0, 1): "bad_time", (1, 0): "bad_time"}
    assert [r.key_value for r in requests.path_hits(batches).collect()] == [1]
    assert {r.cursor: r.batch_min_ms for r in logs.batch_log_stats(batches).collect()} == {
        0: (FX.T0 + 1) * 1000, 1: (FX.T0 + 3) * 1000}


def test_byte_counts_beyond_64_bits(spark, monkeypatch):
    sizes = {"/a": [2 ** 63 - 1, 2 ** 63 - 1], "/b": [5, 6]}
    made = [FX._log(1, path) for path, own in sizes.items() for _ in own]
    for log, size in zip(made, [s for own in sizes.values() for s in own]):
        log["contents"]["body_bytes_sent"] = str(size)
    monkeypatch.setattr(traffic, "log_batches", lambda *_: FX.sequence_df(spark, [FX.batch(0, 0, 1, FX._group(*made))]))
    assert {r.path: (r.requests, r.bytes_sent) for r in traffic.path_traffic_per_minute(spark, "").collect()} == {
        "/a": (2, None), "/b": (2, 11)}


def test_batch_reports(spark):
    batches = FX.sequence_df(spark, FX.SEQUENCE + FX.SEQUENCE[:2])
    assert sorted(r.cursor for r in logs.dedup_batches(batches).collect()) == list(range(7))
    spread = {r.cursor: (r.min_time_ms, r.max_time_ms, r.head_gap_ms) for r in logs.batch_time_spread(batches).collect()}
    assert spread[0] == ((FX.T0 + 10) * 1000, (FX.T0 + 61) * 1000, 0) and 5 not in spread and len(spread) == 6
    late_head = FX.batch(3, 0, 9, FX._group(FX._log(8, "/a"), FX._log(2, "/a"), FX._log(9, "/a")), FX._group(FX._log(1, "/a")))
    found = logs.out_of_order_groups(FX.sequence_df(spark, [late_head, late_head])).collect()
    assert [tuple(r) for r in found] == [(3, 0, 0, FX.T0 + 8, FX.T0 + 2)]
    assert logs.batch_time_spread(FX.sequence_df(spark, [late_head])).first().head_gap_ms == 0


def test_query_parameters(spark):
    uri = "/a?x=1&y&x=%41+b;z="
    flat = logs.explode_logs(FX.sequence_df(spark, [FX.batch(0, 0, 1, FX._group(FX._log(1, uri)))]), ("uri",))
    found = requests.uri_query_params(flat).orderBy("param_idx").collect()
    assert [(r.param_idx, r.name, r.value) for r in found] == [(0, "x", "1"), (1, "y", ""), (2, "x", "A b"), (3, "z", "")]


def test_late_by_less_than_a_millisecond(spark):
    made = FX.edits_df(spark, copies=False).limit(1).selectExpr(
        "* except (arrival_time)", "event_time + interval 30.0004 seconds as arrival_time")
    assert edits.late_arrivals(made).count() == 1 and edits.late_arrivals(made, 31).count() == 0


def test_messages_are_written_as_text(spark, scratch):
    files.write_messages(spark.createDataFrame([("(ann,88)",), ("(b c,-14)",)], "value string"), f"{scratch}/out")
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["(ann,88)", "(b c,-14)"]


def test_running_totals_over_blocks(spark):
    """Two keys, one much larger than a block and with an outlier in its order."""
    rows = [(0, i // 2 if i < 999 else 10 ** 15, i % 7) for i in range(1000)] + [(1, 5, 1), (1, 6, None), (1, 9, 4)]
    found = totals_before(spark.createDataFrame(rows, "k int, at bigint, v int"), ["k"], "at",
                          {"total": "v"}, {"top": "v"}, rows_per_block=50).collect()
    assert len(found) == len(rows)
    for r in found:
        earlier = [v for k, at, v in rows if k == r.k and at < r.at and v is not None]
        assert (r.total, r.top) == ((sum(earlier), max(earlier)) if earlier else (None, None))


def test_visits_end_after_idle_time(spark, monkeypatch):
    """Two clients; one request comes exactly the gap later, one a second more."""
    made = [("a", 0, "/in"), ("a", 10, "/x"), ("a", 10, "/y"), ("b", 5, "/b"), ("a", 40, "/out"), ("a", 71, "/again")]
    sent = [FX._log(at, path) for _, at, path in made]
    for log, (client, _, _) in zip(sent, made):
        log["contents"]["remote_addr"] = client
    monkeypatch.setattr(traffic, "log_batches", lambda *_: FX.sequence_df(spark, [FX.batch(0, 0, 1, FX._group(*sent))]))
    found = traffic.client_sessions(spark, "", gap=30).collect()
    start = {(r.remote_addr, int(r.session_start.timestamp()) - FX.T0, int(r.session_end.timestamp()) - FX.T0,
              r.requests, r.entry_path, r.exit_path) for r in found}
    assert start == {("a", 0, 40, 4, "/in", "/out"), ("a", 71, 71, 1, "/again", "/again"), ("b", 5, 5, 1, "/b", "/b")}
