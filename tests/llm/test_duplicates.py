"""Near-duplicate groups and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, odd_documents, prose
from windtally.llm import components, repeats, simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int]) -> dict[int, int]:
    """Smallest key reachable from each key over links of at most two bits."""
    group = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b]
                    changed = True
    return group


def test_groups_equal_brute_force(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    groups = plain_groups(prints)
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % 2 ** 64, r.component_id) for r in found) == Counter(
        (r[0], prints[r[0]], groups[r[0]]) for r in rows)
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert set(kept) == {k for k, g in groups.items() if k == g} and len(kept) == len(set(kept))


def test_one_row_of_each_group_stays_whatever_its_key(spark):
    copied, own = prose(70, 40), prose(71, 40)
    rows = [(1, copied), (None, copied), (None, copied), (2, copied), (2, own), (3, own), (None, prose(72, 40))]
    docs = spark.createDataFrame([(k, t, "en", "a", len(t)) for k, t in rows], SCHEMA)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([rows[0], rows[4], rows[6]])


def test_two_bits_apart_always_share_a_key():
    pick = np.random.default_rng(1)
    words = pick.integers(0, 1 << 23, 500)
    for bits in (0, 1, 2):
        for word in words:
            other = word ^ sum(1 << int(b) for b in pick.choice(23, bits, replace=False))
            one, two = simhash.near_codewords(np.array([word, other]))
            assert set(one[one >= 0]) & set(two[two >= 0])


@pytest.mark.parametrize("size", [300, 1500])
def test_links_in_a_large_key(size):
    pick = np.random.default_rng(size)
    centre = int(pick.integers(0, 1 << 60))
    near = {centre ^ sum(1 << int(b) for b in pick.choice(64, int(n), replace=False)) for n in pick.integers(0, 5, size)}
    prints = np.sort(np.array([n - (1 << 64) if n >> 63 else n for n in near], dtype=np.int64))
    a, b = simhash._links(prints)
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    assert found == {frozenset((int(i), int(j))) for i, j in np.argwhere(np.triu(close, 1))}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"), "a", "b").collect()
    expected = {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def plain_removal(texts: dict[int, str | None]) -> dict[int, tuple]:
    seen, found = set(), {}
    for key in sorted(texts):
        data = (texts[key] or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(data[i:i + 100])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        found[key] = (sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest())
    return found


def test_repeated_passages_equal_brute_force(spark):
    rows = odd_documents()
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = plain_removal({r[0]: r[1] for r in rows})
    assert Counter((r.doc_id, r.repeats.n_removed, r.repeats.n_spans, hashlib.sha256(r.repeats.kept).hexdigest())
                   for r in found) == Counter((r[0], *expected[r[0]]) for r in rows)
    assert sum(e[0] > 0 for e in expected.values()) >= 6


def line_documents() -> list[tuple]:
    """Made-up texts; the last 300 of 2,400 hold one line, each amid its own words."""
    line = prose(9, 12)[:60]
    texts = [prose(1_000 + i, 6) for i in range(2_100)]
    texts += [f"{prose(5_000 + i, 30)} {line} {prose(9_000 + i, 30)}" for i in range(300)]
    return [(i, t, "en", "a", len(t)) for i, t in enumerate(texts + texts[-3:])]


def test_a_line_of_the_last_documents_is_common(spark, monkeypatch):
    monkeypatch.setattr(repeats, "COMMON_PLACES", 200)
    docs = spark.createDataFrame(line_documents(), SCHEMA)
    common = np.unpackbits(repeats._common_strings(docs.select("text"))).astype(bool)
    line = np.frombuffer(prose(9, 12)[:60].encode(), np.uint8)
    assert common[(repeats._grams(line) & np.uint64(repeats.COMMON_SLOTS - 1)).astype(np.int64)].all()
    assert common.sum() < 100


def test_no_name_gathers_more_than_a_block(spark, monkeypatch):
    """With a line not known as common, its name would hold a snippet of each document."""
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(repeats, "COMMON_PLACES", 1 << 40)
    rows = line_documents() + [(9_000 + r[0], *r[1:]) for r in odd_documents()]
    docs = spark.createDataFrame(rows, SCHEMA)
    gathered = repeats._named_snippets(repeats._keyed(docs, "doc_id", "text"), "text").groupBy("name")
    assert gathered.agg(F.sum(F.length("snippet")).alias("size")).agg(F.max("size")).first()[0] <= 5_000
    found = repeats.remove_repeats(docs).collect()
    expected = plain_removal({r[0]: r[1] for r in rows})
    assert sum(e[0] > 0 for e in expected.values()) >= 9
    assert {r.doc_id: (r.repeats.n_removed, r.repeats.n_spans, hashlib.sha256(r.repeats.kept).hexdigest())
            for r in found} == expected


def test_documents_without_a_key_are_told_apart(spark):
    """Many of them, each with a passage of its own twice, which one order or another cuts once."""
    passages = [prose(70_000 + i, 25) for i in range(400)]
    rows = [(None, f"{p}\n{prose(80_000 + i, 5)} {p}", "en", "a", 1) for i, p in enumerate(passages)]
    docs = spark.createDataFrame([*rows, (1, passages[0], "en", "a", 1)], SCHEMA).withColumn("repeats", F.lit("clash"))
    cleaned = {r.text for r in repeats.without_repeats(docs).collect()}
    expected = {f"{p}\n{prose(80_000 + i, 5)}" for i, p in enumerate(passages)} | {""}
    assert {t.rstrip() for t in cleaned} == expected
    found = repeats.remove_repeats(docs.drop("repeats")).collect()
    assert all(r.repeats.n_spans == 1 for r in found)


def test_exact_copies_go_as_a_whole(spark):
    """Of five equal texts the first stays, whichever row comes first; short ones all stay."""
    text = prose(31, 60)
    rows = [(i, text, "en", "a", 1) for i in (7, 3, 9, 3, None)] + [(20 + i, "short", "en", "a", 1) for i in range(3)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    gone = {(r.doc_id, r.repeats.n_removed, r.repeats.n_spans) for r in found if r.text == text}
    assert gone == {(None, 0, 0), *[(i, len(text), 1) for i in (3, 7, 9)]}
    assert all(r.repeats.kept == b"short" for r in found if r.text != text)


def test_texts_are_shuffled_once(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    for cleaned in (repeats.remove_repeats(docs), repeats.without_repeats(docs)):
        cleaned.collect()
        plan = cleaned._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        # Few copies are joined without a shuffle; the other two joins share one.
        assert plan.count("ReusedExchange") >= 1


def test_one_of_each_keeps_all_columns(spark):
    clash = {c: F.lit(c) for c in ("_row", "place", "document", "component_id")}
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumns(clash)
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("_row = '_row' and place = 'place'").count() == kept.count() > 20


def test_cleaned_texts_stay_readable(spark):
    text = {r.doc_id: r.text for r in repeats.without_repeats(spark.createDataFrame(odd_documents(), SCHEMA)).collect()}
    assert text[3] is None and text[1] == "" and "�" not in text[9] and len(text) == len({r[0] for r in odd_documents()})


@pytest.mark.parametrize("letters", [1, 2, 4, 30])
def test_repeated_windows_equal_brute_force(letters):
    """Snippets cut from one random text, some changed in a byte."""
    pick = random.Random(letters)
    base = bytes(pick.randrange(letters) for _ in range(400))
    for _ in range(15):
        snippets, windows = [], []
        for _ in range(pick.randint(1, 10)):
            start, n = pick.randrange(200), pick.randint(1, 90)
            piece = bytearray(base[start:start + n + 99])
            piece[pick.randrange(len(piece))] = pick.randrange(letters)
            snippets.append(bytes(piece))
            windows.append(n)
        seen, expected = set(), set()
        for j, (snippet, n) in enumerate(zip(snippets, windows)):
            for i in range(n):
                if snippet[i:i + 100] in seen:
                    expected.add((j, i))
                seen.add(snippet[i:i + 100])
        found = repeats.repeated_windows(snippets, np.array(windows))
        assert {(j, i + k) for j, i, n in found for k in range(n)} == expected


@pytest.mark.parametrize("operator", [simhash.near_duplicates, simhash.keep_one_of_each, repeats.remove_repeats])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
