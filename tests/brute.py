"""Plain-Python brute force over the landed log batches (small scales only)."""

from __future__ import annotations

import re

import pyarrow.parquet as pq

import rules_decoder as R

INT_TEXT = re.compile(r"[+-]?[0-9]+")


def distinct_logs(folder: str):
    """Yield one dict per log of each distinct batch, with its position."""
    seen = set()
    for b in pq.read_table(f"{folder}/log_batches.parquet").to_pylist():
        key = (b["shard_id"], b["cursor"])
        if key in seen:
            continue
        seen.add(key)
        for gi, g in enumerate(b["groups"] or []):
            for li, log in enumerate(g["logs"] or []):
                contents = dict(log["contents"] or [])
                yield {"shard_id": key[0], "cursor": key[1], "group_idx": gi, "log_idx": li,
                       "source_ts_ms": b["source_ts_ms"], "source": g["source"], **contents}


def int64(text):
    if text is None or not INT_TEXT.fullmatch(text):
        return None
    v = int(text)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def event_ms(log):
    rt = int64(log.get("request_time"))
    if rt is not None and rt * 1000 > 0:
        return rt * 1000
    return log["source_ts_ms"]


def floor(ms, width):
    return ms - ms % width
