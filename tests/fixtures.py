"""Small hand-built inputs with hand-computed expectations.

All rows here are made up for the tests. Times are offsets in seconds from
T0, a minute boundary.
"""

from __future__ import annotations

import datetime as dt

from windtally.sources.tables import EDIT_EVENTS, LOG_BATCHES

T0 = 1556415300
P = "/analysis/path"


def _log(offset, uri, request_time=None):
    contents = {}
    if uri is not None:
        contents["uri"] = uri
    if request_time is not None:
        contents["request_time"] = request_time
    elif offset is not None:
        contents["request_time"] = str(T0 + offset)
    return {"time": T0 + (offset or 0), "contents": contents}


def _group(*logs):
    return {"topic": "nginx-access", "source": "10.0.0.1", "logs": list(logs)}


def batch(shard, cursor, source_offset, *groups):
    return (shard, cursor, (T0 + source_offset) * 1000, list(groups))


# One shard fetched in seven batches: late rows, a batch without hits, a
# batch minimum from a filtered-out row, and a missing request time.
SEQUENCE = [
    batch(0, 0, 61,
          _group(_log(29, P + "?id=1"), _log(40, P + "?id=1&id=9"), _log(61, P + "?id=2")),
          _group(_log(10, "/other?id=1"), _log(50, "/ANALYSIS/path?id=1")),
          _group()),
    batch(0, 1, 71, _group(_log(55, P + "?id=1"), _log(70, P + "?id=2"), _log(71, P + "?x=1"))),
    batch(0, 2, 72, _group(_log(65, P + "?id=2"))),
    batch(0, 3, 200, _group(_log(200, "/other"))),
    batch(0, 4, 201, _group(_log(59, P + "?id=1"), _log(62, P + "?id=2"))),
    batch(0, 5, 100, _group({"time": T0 + 100, "contents": {"uri": P + "?id=3"}})),
    batch(0, 6, 202, _group(_log(130, P + "?id=1"))),
]

# (window start offset, path, key) -> (hits kept, hits after dropping late,
# first row's batch minimum offset or None)
EXPECTED_COUNTS = {
    (0, "/ANALYSIS/path", 1): (1, 1, 10),
    (0, P, 1): (4, 3, 10),
    (60, P, 2): (4, 4, 10),
    (60, P, 3): (1, 1, None),
    (120, P, 1): (1, 1, 130),
}

# Watermark (offset) after each cursor of the sequence.
EXPECTED_WATERMARKS = [10, 55, 65, 65, 65, 65, 130]


def sequence_df(spark, rows=SEQUENCE):
    return spark.createDataFrame(rows, LOG_BATCHES)


# URI cases: (uri, outcome) where outcome is a key, "filtered" or a reason.
URI_CASES = [
    (P + "?id=1", 1),
    ("/ANALYSIS/Path?id=1", 1),
    (P + "?id=1&id=9", 1),
    (P + "?x=1;id=2", 2),
    ("/analysis/%70ath?%69d=%33", 3),
    (P + "?id=4#f", 4),
    (P + "?=id=7", 7),
    (P + "?id=007", 7),
    (P + "?id=%2B8", 8),
    (P + "?id=-8", -8),
    (P + "?id=1&x=%FF", 1),
    (P + "#f?id=4", "filtered"),
    (P + "?ID=5", "filtered"),
    (P + "/?id=1", "filtered"),
    ("http://h/analysis/path?id=1", "filtered"),
    ("/a+b?id=1", "filtered"),
    (P + "?id=+8", "bad_key"),
    (P + "?id", "bad_key"),
    (P + "?id=", "bad_key"),
    (P + "?id=abc", "bad_key"),
    (P + "?id=2147483648", "bad_key"),
    ("/other?x=%zz", "bad_escape"),
    (None, "null_uri"),
]


def uri_cases_df(spark):
    """Every URI case as its own group's second log, after a clean head."""
    groups = [_group(_log(1, "/head"), _log(1, uri)) for uri, _ in URI_CASES]
    return spark.createDataFrame([batch(0, 0, 1, *groups)], LOG_BATCHES)


def _ts(ms):
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc)


# Edit events: (arrival ms after T0, user, byte_diff).
EDITS = [
    (0, "ann", 100),
    (1200, "b c", -14),
    (2000, "dee", 20),
    (3000, "dee", -20),
    (4999, "ann", -12),
    (5000, "ann", 44),
    (6000, "eve", 2147483647),
    (7000, "eve", 1),
]

EXPECTED_MESSAGES = {
    (0, "(ann,88)"), (0, "(b c,-14)"), (0, "(dee,0)"),
    (5, "(ann,44)"), (5, "(eve,2147483648)"),
}


def edits_df(spark, copies=True):
    rows = []
    for i, (ms, user, diff) in enumerate(EDITS):
        at = _ts(T0 * 1000 + ms)
        rows.append((i, at, at, "#en.example", f"Page {i}", user, diff, None, f"diff/{i}",
                     False, False, False, False, False))
    if copies:
        rows.append(rows[0])
        rows.append(rows[6])
    return spark.createDataFrame(rows, EDIT_EVENTS)
