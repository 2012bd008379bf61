"""Reports keyed by decoded text, and approximate queries, against brute force."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

import brute as B
import rules_decoder as R
from windtally.plans import access_logs, edits, traffic


def _ms(ts):
    return round(ts.replace(tzinfo=ts.tzinfo or dt.timezone.utc).timestamp() * 1000)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _decoded_logs(folder):
    out = []
    for log in B.distinct_logs(folder):
        path, params, bad = R.decode(log.get("uri"))
        out.append({**log, "path": path, "params": params, "bad": bad})
    return out


def test_path_traffic_per_minute(spark, folder):
    want = defaultdict(lambda: [0, 0, 0])
    for log in _decoded_logs(folder):
        if log["path"] is None:
            continue
        k = (B.floor(B.event_ms(log), 60000), log["path"])
        want[k][0] += 1
        st = log.get("status")
        want[k][1] += int(st is not None and len(st) == 3 and st[0] == "5" and st.isascii()
                          and st.isdigit())
        want[k][2] += B.int64(log.get("body_bytes_sent")) or 0
    got = {(_ms(r["window_start"]), r["path"]): [r["requests"], r["server_errors"],
                                                 r["bytes_sent"]]
           for r in traffic.path_traffic_per_minute(spark, folder).collect()}
    assert got == dict(want)


def test_path_case_variants_and_param_usage(spark, folder):
    logs = _decoded_logs(folder)
    spell = Counter((l["path"].lower(), l["path"]) for l in logs if l["path"] is not None)
    per_lower = Counter(lower for lower, _ in spell)
    want = {k: v for k, v in spell.items() if per_lower[k[0]] >= 2}
    got = {(r["path_lower"], r["path"]): r["requests"]
           for r in traffic.path_case_variants(spark, folder).collect()}
    assert got == want
    occ, uses = Counter(), Counter()
    for l in logs:
        if l["bad"] is False:
            names = [n for n, _ in l["params"]]
            for n in names:
                occ[(l["path"].lower(), n)] += 1
            for n in set(names):
                uses[(l["path"].lower(), n)] += 1
    got = {(r["path_lower"], r["name"]): (r["occurrences"], r["logs"])
           for r in traffic.param_name_usage(spark, folder).collect()}
    assert got == {k: (occ[k], uses[k]) for k in occ}


def test_decode_uris_and_params(spark, folder):
    logs = {(l["shard_id"], l["cursor"], l["group_idx"], l["log_idx"]): l
            for l in _decoded_logs(folder)}
    rows = access_logs.decode_uris(spark, folder).collect()
    assert len(rows) == len(logs)
    for r in rows:
        l = logs[(r["shard_id"], r["cursor"], r["group_idx"], r["log_idx"])]
        params = None if r["params"] is None else [(p["name"], p["value"]) for p in r["params"]]
        assert (r["path"], params, r["bad_escape"]) == (l["path"], l["params"], l["bad"])
    n_params = sum(len(l["params"]) for l in logs.values() if l["bad"] is False)
    assert access_logs.uri_query_params(spark, folder).count() == n_params


def test_error_rate_per_path_hour(spark, folder):
    want = defaultdict(lambda: [0, 0])
    for log in _decoded_logs(folder):
        if log["path"] is None:
            continue
        k = (B.floor(B.event_ms(log), 3600000), log["path"].lower())
        want[k][0] += 1
        st = log.get("status") or ""
        want[k][1] += int(len(st) == 3 and st[0] == "5" and st.isascii() and st.isdigit())
    got = {(_ms(r["hour_start"]), r["path_lower"]): [r["requests"], r["server_errors"]]
           for r in traffic.error_rate_per_path_hour(spark, folder).collect()}
    assert got == dict(want)


def _within(estimate, exact, tolerance):
    return abs(estimate - exact) <= tolerance * exact


def test_distinct_clients_within_bound(spark, folder):
    exact = defaultdict(set)
    for log in _decoded_logs(folder):
        if log["path"] is not None and log.get("remote_addr") is not None:
            exact[(B.floor(B.event_ms(log), 3600000), log["path"].lower())].add(
                log["remote_addr"])
    for r in traffic.distinct_clients_per_path_hour_approx(spark, folder).collect():
        n = len(exact.get((_ms(r["hour_start"]), r["path_lower"]), ()))
        assert _within(r["clients_estimate"], n, 0.05), (r, n)


def test_response_bytes_quantiles_within_rank_bound(spark, folder):
    sizes = defaultdict(list)
    for log in _decoded_logs(folder):
        v = B.int64(log.get("body_bytes_sent"))
        if log["path"] is not None and v is not None:
            sizes[log["path"].lower()].append(v)
    rows = traffic.response_bytes_quantiles_approx(spark, folder).collect()
    assert {r["path_lower"] for r in rows} == set(sizes)
    for r in rows:
        values = sorted(sizes[r["path_lower"]])
        n = len(values)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            v = r[col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r, col)


def test_edit_quantiles_and_distinct_editors(spark, folder):
    import pyarrow.parquet as pq
    rows = {r["edit_id"]: r for r in pq.read_table(f"{folder}/edit_events.parquet").to_pylist()}
    per_channel = defaultdict(list)
    editors = defaultdict(set)
    for r in rows.values():
        per_channel[r["channel"]].append(r["byte_diff"])
        if r["user"] is not None:
            hour = r["event_time"].replace(minute=0, second=0, microsecond=0)
            editors[(round(hour.timestamp() * 1000), r["channel"])].add(r["user"])
    for r in edits.edit_size_quantiles(spark, folder).collect():
        values = sorted(per_channel[r["channel"]])
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = r[col]
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r, col)
    for r in edits.distinct_editors_approx(spark, folder).collect():
        n = len(editors.get((_ms(r["hour_start"]), r["channel"]), ()))
        assert _within(r["editors_estimate"], n, 0.05), (r, n)


def test_distinct_keys_per_minute_within_bound(spark, folder):
    exact = defaultdict(set)
    for r in access_logs.path_hits(spark, folder).collect():
        exact[_ms(r["window_start"])].add(r["key_value"])
    got = traffic.distinct_keys_per_minute_approx(spark, folder).collect()
    assert {_ms(r["window_start"]) for r in got} == set(exact)
    for r in got:
        assert _within(r["keys_estimate"], len(exact[_ms(r["window_start"])]), 0.05)
