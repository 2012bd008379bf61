"""Quality statistics against a plain count, and the learned decision list on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, odd_documents, prose
from windtally.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated), failed)


def test_statistics_equal_a_plain_count(spark):
    rows = [*odd_documents(), (90, "a b c d e a b c d e\nx #1 |\n\nx #1 |", "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("n_words", F.lit("clash"))
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    judged = quality.judge_documents(docs, labels).select("doc_id", "quality.*").collect()
    assert Counter(tuple(r)[:-1] for r in judged) == Counter((r[0], *counted(r[1])) for r in rows)
    assert all(r.kept == (not r.base_failed) for r in judged)


def marked(seed: int) -> tuple[str, int]:
    """A made-up text and its label: low quality if its words carry symbols."""
    low = seed % 4 == 0
    text = prose(seed, 40)
    return (text.replace(" ", "%%% ") if low else text), int(not low)


def test_rules_are_right_on_held_out_documents(spark):
    docs = spark.createDataFrame([(i, marked(i)[0], "en", "a", 1) for i in range(400)], SCHEMA)
    labels = spark.createDataFrame([(i, marked(i)[1], 0) for i in range(0, 200)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good_documents(docs, labels).select("doc_id").collect()}
    assert kept == {i for i in range(400) if marked(i)[1]}


def test_random_labels_teach_nothing():
    examples = [({f: (i * 7919 % 101) / 101 for f in quality.FEATURES}, i * 31 % 5 == 0) for i in range(600)]
    assert quality.learn_rules(examples) == []


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([(1, 0, 0)], "doc_id bigint, quality int, toxic int")
    assert quality.keep_good_documents(docs, labels).count() == 0
