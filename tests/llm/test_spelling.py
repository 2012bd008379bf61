"""Spelling variants against a comparison of all pairs, on made-up words."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from windtally.llm import spelling


def is_near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(counts: dict[str, int], dominance: int = 10) -> dict[str, tuple]:
    form, near = {}, {}
    for a, n in counts.items():
        found = [b for b in counts if is_near(a, b)]
        near[a] = len(found)
        best = min(found, key=lambda b: (-counts[b], b), default=None)
        form[a] = best if best and counts[best] >= dominance * n else None
    out = {}
    for a, n in counts.items():
        root = a
        while form[root]:
            root = form[root]
        out[a] = (form[a], root, n, near[a], counts[form[a]] if form[a] else None)
    return out


def made_up_words(seed: int, letters: str, n: int) -> dict[str, int]:
    """Words with chains of changes, so that many are near each other."""
    pick = random.Random(seed)
    words = {"".join(pick.choices(letters, k=pick.randint(7, 12))) for _ in range(n // 8)}
    while len(words) < n:
        w = pick.choice(sorted(words))
        at = pick.randint(0, len(w))
        w = pick.choice([w[:at] + pick.choice(letters) + w[at:], w[:at] + w[at + 1:], w[:at] + pick.choice(letters) + w[at + 1:]])
        if len(w) >= 7:
            words.add(w)
    return {w: 10 ** pick.randint(0, 4) * pick.randint(2, 9) for w in sorted(words)}


@pytest.mark.parametrize("seed, letters, n", [(1, "ab", 300), (2, "abcdéÿ", 500), (3, "a", 40)])
def test_variants_equal_all_pairs(spark, monkeypatch, seed, letters, n):
    monkeypatch.setattr(spelling, "BLOCK", 70)
    counts = (made_up_words(seed, letters, n) if len(letters) > 1 else {"a" * k: 10 ** (k % 5) * 2 for k in range(7, n)})
    counts |= {"x" * 3000: 2, "x" * 3001: 50, "x" * 1500 + "y" + "x" * 1499: 900}
    found = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert {r.word: tuple(r)[1:] for r in found.collect()} == expected(counts)


def test_blocks_do_not_change_the_result():
    counts = made_up_words(4, "abc", 400)
    words = sorted((w for w in counts if len(w) in (9, 10)), key=lambda w: (-counts[w], w))
    n = np.array([counts[w] for w in words])
    whole = spelling.near_words(pa.array(words), n, 9, 0, 10)
    small = spelling.near_words(pa.array(words), n, 9, 0, 10, block=13)
    for a, b in zip(whole, small):
        assert (a == b).all()
    for i, w in enumerate(words):
        near = [j for j, v in enumerate(words) if is_near(w, v) and min(len(w), len(v)) == 9]
        assert whole[0][i] == len(near) and whole[1][i] == min(near, default=-1)


def test_runs_and_counts(spark):
    texts = ["Straße STRASSEN1strassen", "café—Fenêtre\nfenêtre", None, "", "ΑΒΓ 123 ñandúes Ñandúes"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = docs.select(F.explode(spelling.letter_runs(F.col("text"))).alias("word"))
    assert Counter(r.word for r in words.collect()) == Counter(
        ["straße", "strassen", "strassen", "café", "fenêtre", "fenêtre", "ñandúes", "Ñandúes"])
    assert {tuple(r) for r in spelling.vocabulary(words).collect()} == {("strassen", 2), ("fenêtre", 2)}


def test_an_empty_table_has_no_variants(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n bigint")).count() == 0
