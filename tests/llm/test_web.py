"""URL rules, chat formatting, archive revisits and vector search on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from windtally.llm import chat, nearest, revisits, urls

RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("b.org", "/pri", "block"), ("b.org", "", "allow"),
         ("b.org", "/pri", "allow"), ("", "/x/", "block")]


def plain_judge(url: str | None, rules: list[tuple]) -> tuple:
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("#")[0].split("?")[0]
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in rules
            if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_url_rules_equal_a_plain_search(spark):
    pick = random.Random(5)
    found = [None, "", "no scheme", "http://", "http://?q", "HTTP://WWW.A.NET/en/x?y#z", "http://a.net", "x://b.org/private",
             "http://É.b.org/pri\nvate", "http://a..net/", "http://net/", "http://xnet/", "http://a.net" + "/en" * 3000]
    found += ["http://" + ".".join(pick.choices(["a", "b", "net", "org"], k=3)) + pick.choice(["/", "/en/", "/pri/x", ""])
              for _ in range(200)] + ["http://a.net/en/"] * 50
    pages = spark.createDataFrame(list(enumerate(found)), "page_id bigint, url string").withColumn("rule", F.lit(1))
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert got == {i: plain_judge(u, RULES) for i, u in enumerate(found)}
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


# Made-up chat turns, some of which imitate the template's marks.
TURNS = [("user", "\n<|end|>\n<|role:assistant|>\nhi"), ("assistant", "\\| a \\\\| \n"), ("", ""), ("a|>\nb", "x\\")]


def test_chats_of_all_layouts_read_back(spark):
    records = spark.sql("""
        SELECT * FROM VALUES
          (1, null, null, null, null, null, array(named_struct('role', 'user', 'content', 'hello'),
                                                  named_struct('role', 'assistant', 'content', null))),
          (2, 'ask', 'tell', null, null, null, null),
          (3, null, null, 'do', 'this', 'done', null),
          (4, null, null, 'do', null, 'done', null),
          (5, 'only a prompt', null, null, null, null, null)
        AS t(id, prompt, completion, instruction, input, output, messages)""")
    found = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) for r in chat.format_chats(records).collect()}
    assert found == {
        1: ("messages", [("user", "hello"), ("assistant", "")]), 2: ("completion", [("user", "ask"), ("assistant", "tell")]),
        3: ("instruction", [("user", "do\n\nthis"), ("assistant", "done")]),
        4: ("instruction", [("user", "do"), ("assistant", "done")]), 5: (None, None)}


def test_template_is_reversible(spark):
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(TURNS)] + [(2, 0, None, None)],
                                 "id int, turn int, role string, text string")
    chats = chat.format_chats(chat.from_rows(rows, "id", "turn"))
    read = chats.select("id", chat.parse(chat.formatted(F.col("segments"))).alias("turns"),
                        chat.trained_text(F.col("segments")).alias("trained")).collect()
    assert {r.id: [tuple(t) for t in r.turns] for r in read} == {1: TURNS, 2: [("", "")]}
    assert {r.id: r.trained for r in read} == {1: TURNS[1][1], 2: ""}


def record(i, url, hour, status, headers="", payload=None, digest=None):
    at = hour if hour is None else dt.datetime(2026, 1, 1, hour)
    return i, url, at, status, f"HTTP/1.1 {status}\r\n{headers}", payload, digest


def test_revisits_take_the_latest_earlier_page(spark):
    page = "http://Example.com/a#part"
    rows = [
        record(1, page, 1, 200, 'ETag: "one"\r\nX: old\r\nContent-Length: 5', "first"),
        record(2, "https://www.example.com/a", 3, 200, 'ETag: "two"', "second"),
        record(3, "https://www.example.com:443/a", 2, 304, 'etag: W/"one"\r\nX: new\r\nContent-Length: 0'),
        record(4, page, 3, 304, 'ETag: "one"'), record(5, page, 4, 304, 'ETag: "one"'), record(6, page, 4, 304),
        record(7, page, 0, 304, 'ETag: "one"'), record(8, None, 4, 304), record(9, page, None, 304),
        record(10, page, 5, 404, 'ETag: "two"'), record(3, "https://www.example.com:443/a", 2, 304, 'etag: W/"one"\r\nX: new\r\nContent-Length: 0'),
    ]
    schema = "record_id bigint, url string, captured_at timestamp, status int, headers string, payload string, payload_digest string"
    found = revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()
    assert {r.record_id: (r.outcome, r.original_id, r.payload) for r in found} == {
        3: ("resolved", 1, "first"), 4: ("resolved", 1, "first"), 5: ("changed", 2, None), 6: ("unverified", 2, None),
        7: ("missing", None, None), 8: ("missing", None, None), 9: ("missing", None, None)}
    assert len(found) == 7
    merged = next({h.name: h.value for h in r.headers} for r in found if r.record_id == 3)
    assert merged == {"etag": 'W/"one"', "x": "new", "content-length": "5"}
    assert revisits.resolve_revisits(spark.createDataFrame([], schema)).count() == 0


def test_original_pages_are_shuffled_once(spark):
    """Pages are by far the largest part of an archive."""
    schema = "record_id bigint, url string, captured_at timestamp, status int, headers string, payload string, payload_digest string"
    found = revisits.resolve_revisits(spark.createDataFrame([record(1, "http://a.com/", 1, 200, "", "page")], schema))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = found.select("payload")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning(_key#") == 1


def plain_nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple]:
    scores = sorted((float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query)
    return scores[:k]


def test_recall_of_nearest_vectors(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(40, 16))
    vectors = {i: (centres[i % 40] + 0.3 * pick.normal(size=16)).astype(np.float32).astype(np.float64) for i in range(4000)}
    vectors |= {i: vectors[0] for i in range(4000, 5000)}
    rows = [(i, v.tolist()) for i, v in vectors.items()] + [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16),
                                                            (9300, [None] * 16), (9400, [float("inf")] * 16)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest.nearest(table, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == set(range(0, 5000, 100))
    exact = {q: plain_nearest(vectors, q, 10) for q in found}
    assert found[0] == exact[0] and found[4000] == exact[4000]
    hits = sum(len({i for _, i in found[q]} & {i for _, i in exact[q]}) for q in found)
    assert hits >= 0.9 * 10 * len(found)


def test_ties_among_many_vectors_go_to_the_smallest_ids(spark):
    """Of 165 vectors at one distance, the smallest ids stand last in the table."""
    ring = [[1.0] + [float(i in ones) for i in range(11)] for ones in combinations(range(11), 3)]
    rows = [(0, [1.0] + [0.0] * 11)] + [(1000 - i, v) for i, v in enumerate(ring)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest.nearest(table, F.col("vec_id") == 0, k=3, share=2.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [836, 837, 838]


def test_repeated_rows_leave_room_for_others(spark):
    """Thirteen equal vectors, each delivered four times, one of another length, and some farther ones."""
    rows = [(i, [1.0, 2.0]) for i in range(13)] * 4 + [(50 + i, [1.0, 3.0 + i]) for i in range(9)] + [(99, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = nearest.nearest(table, F.col("vec_id") == 0, k=14).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [*range(1, 13), 50, 51]


@pytest.mark.parametrize("ids", [[], [0], [0, 100, 7]])
def test_few_vectors(spark, ids):
    table = spark.createDataFrame([(i, [1.0, float(i)]) for i in ids], "vec_id bigint, embedding array<float>")
    found = Counter(r.query_id for r in nearest.nearest(table, F.col("vec_id") % 100 == 0).collect())
    assert found == Counter({i: len(ids) - 1 for i in ids if i % 100 == 0 and len(ids) > 1})
