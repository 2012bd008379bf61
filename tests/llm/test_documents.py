"""Sharding, sampled pieces and source mixing on made-up documents."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.texts import SCHEMA, odd_documents, prose
from windtally.llm import mixing, pieces, sharding
from windtally.llm.queries import VOCABULARY_FILE, vocabulary
from windtally.llm.text import in_share


def sharded(docs, shards):
    return sharding.assign_shards(docs, shards, F.coalesce(F.octet_length("text"), F.lit(0)) + 8, F.col("text"))


def test_shards_are_whole_even_and_gapless(spark):
    rows = odd_documents()[:11] + [(1000 + i, prose(i // 3, 20), "en", "a", 1) for i in range(900)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("shard", F.lit("clash"))
    found = sharded(docs, 5).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += len((r.text or "").encode()) + 8
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert sorted(sizes) == list(range(5))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * min(sizes.values())
    # Groups are in order, so each of the four borders splits one group at most.
    assert sum(len(h) > 1 for h in homes.values()) <= 4


def test_one_hot_text_is_split(spark):
    docs = spark.createDataFrame([(1, "same text", "en", "a", 9)] * 3000, SCHEMA)
    counts = Counter(r.shard for r in sharded(docs, 6).collect())
    assert set(counts.values()) == {500}


def test_shards_of_an_empty_table(spark):
    assert sharded(spark.createDataFrame([], SCHEMA), 4).count() == 0


def test_pieces_decode_to_the_text_and_repeat(spark):
    words = vocabulary()
    docs = spark.createDataFrame(odd_documents(), SCHEMA)
    coded = docs.withColumn("pieces", pieces.encode(F.col("text"), F.col("doc_id"), words))
    read = coded.withColumn("read", pieces.decode(F.col("pieces"), words)).collect()
    assert all(r.read == r.text for r in read)
    again = docs.repartition(7).withColumn("pieces", pieces.encode(F.col("text"), F.col("doc_id"), words))
    assert {r.doc_id: r.pieces for r in again.collect()} == {r.doc_id: r.pieces for r in read}
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    assert all(model.decode(r.pieces) == r.text for r in read if r.text and "▁" not in r.text)


@pytest.mark.parametrize("breaks, word", [(True, r"\n| *[^ \n]+| +"), (False, r" *[^ ]+| +")])
def test_words_begin_at_spaces_and_line_breaks(breaks, word):
    texts = ["a  bc d", " ", "\n", "x \n\n  y\n", "  \u00e4\u20ac \U0001f600z ", "a\tb\r\nc", "same same", "   \n "]
    words, counts = pieces._words(pa.array(texts), breaks)
    expected = [re.findall(word, " " + text) for text in texts]
    assert words.to_pylist() == [w for own in expected for w in own]
    assert counts.tolist() == [*map(len, expected)]


def test_a_task_keeps_few_words_in_memory():
    """Words that all come again, more than a task keeps: it holds a bounded number of them at any time."""
    words, most = pieces.Lattices(vocabulary()), 0
    for lot in range(40):
        if words.nodes > pieces.MAX_NODES:
            words.forget()
        for _ in range(2):
            words.prepare({f" word{n}" for n in range(lot * 4000, lot * 4000 + 4000)})
            words.leave_passing()
        most = max(most, sum(a.itemsize * len(a) for a in (words.first, words.share, words.piece, words.before)))
    assert most < 32 << 20


def test_a_text_of_many_words_is_filtered_in_lots(spark, monkeypatch):
    """All its words are encoded, though the lattices of only some are in memory at any time."""
    held, draw = [], pieces._draw

    def watched(words, *drawn_for):
        held.append(sum(a.itemsize * len(a) for a in (words.first, words.share, words.piece, words.before)))
        return draw(words, *drawn_for)

    monkeypatch.setattr(pieces, "_draw", watched)
    monkeypatch.setattr(pieces.F, "arrow_udf", lambda function, kind: lambda *columns: function)
    words, text = vocabulary(), " ".join(f"word{n}" for n in range(150_000))
    coded = pieces.encode(F.lit(text), F.lit(1), words)(pa.array([text, None, ""]), pa.array([1, 2, 3]))
    read = pieces.decode(F.lit(None), words)(coded)
    assert read.to_pylist() == [text, None, ""]
    assert max(held) < 16 << 20


def test_segmentations_are_drawn_by_weight(spark):
    """The word "ab" as one piece of weight 3 or as two with weights 1 and 2."""
    known = {" ": (0, 1.0), "a": (1, 1.0), "b": (2, 2.0), "ab": (3, 3.0)}
    words = pieces.Vocabulary(known, tuple(range(4, 260)), (b" ", b"a", b"b", b"ab", *(bytes([b]) for b in range(256))), "two ways")
    drawn = spark.range(20_000).select(pieces.encode(F.lit("ab"), F.col("id"), words).alias("p")).groupBy("p").count()
    counts = {tuple(r.p): r["count"] for r in drawn.collect()}
    assert set(counts) == {(0, 3), (0, 1, 2)}
    assert abs(counts[0, 3] / 20_000 - 0.6) < 0.02


def test_sample_meets_all_targets(spark):
    rows = [(i, "x" * 400, ("en", "de")[i % 5 == 0], "big" if i % 3 else f"s{i % 2}", 400) for i in range(12_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    goals = {"source": {"big": 0.4, "s0": 0.3, "s1": 0.3}, "lang": {"en": 0.5, "de": 0.5}}
    kept = mixing.mix(docs, {"source": F.col("source"), "lang": F.col("lang")}, F.lit(100), targets=goals, keep_share=0.2)
    kept = kept.collect()
    for dimension, shares in goals.items():
        counts = Counter(r.mix[dimension] for r in kept)
        for value, share in shares.items():
            assert abs(counts[value] / len(kept) - share) < 0.04
    assert abs(len(kept) / len(rows) - 0.2) < 0.05


def test_raking_goes_on_until_targets_are_met(spark):
    """One stray combination has to vanish, which takes ever smaller steps."""
    cells = spark.createDataFrame([("a", "en", 1000), ("b", "de", 1000), ("a", "de", 1000)],
                                  "source string, lang string, tokens bigint")
    even = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    found = mixing.rake(cells, ["source", "lang"], 0.7, even, tolerance=0.02).collect()
    held = {s: sum(r.weight * r.tokens for r in found if r.source == s) for s in "ab"}
    assert max(held.values()) / min(held.values()) <= 1.02


def test_targets_that_contradict_each_other_are_reported(spark):
    cells = spark.createDataFrame([("a", "en", 1000), ("b", "de", 1000)], "source string, lang string, tokens bigint")
    targets = {"source": {"a": 0.5, "b": 0.5}, "lang": {"en": 0.8, "de": 0.2}}
    with pytest.warns(UserWarning, match="by up to 300.00%"):
        mixing.rake(cells, ["source", "lang"], 0.7, targets)


def test_one_tiny_combination_leaves_the_kept_share(spark):
    """A stray weighs a billion times as much as nearly all of the corpus."""
    cells = [("bulk", 10 ** 12, 1e-9), ("more", 10 ** 11, 3e-9), ("stray", 200, 1.0), ("unwanted", 10 ** 10, 0.0)]
    cells = spark.createDataFrame(cells, "source string, tokens bigint, weight double")
    for share in (0.1, 0.7, 0.95):
        found = {r.source: r for r in mixing.with_probability(cells, share).collect()}
        kept = sum(r.probability * r.tokens for r in found.values())
        assert abs(kept / sum(r.tokens for r in found.values()) - share) < 1e-4
        assert found["stray"].probability == 1 and found["unwanted"].probability == 0
    assert {r.source for r in mixing.with_probability(cells, 1.0).where("probability = 1").collect()} == {
        "bulk", "more", "stray"}


@pytest.mark.parametrize("rows", [[], odd_documents()])
def test_mixing_odd_rows(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = mixing.mix(docs, mixing.corpus_dimensions(), mixing.estimated_tokens(F.col("text"))).collect()
    assert bool(kept) == bool(rows) and {r.doc_id for r in kept} <= {r[0] for r in rows}
    assert sum(r.doc_id == 13 for r in kept) in (0, 2)


def test_mixing_keeps_columns_of_any_name(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumns({c: F.lit(c) for c in ("probability", "mix", "cell", "key")})
    kept = mixing.mix(docs, mixing.corpus_dimensions(), mixing.estimated_tokens(F.col("text")), out="share", keep_share=1.0)
    assert kept.columns == [*docs.columns, "share"]
    assert {(r.probability, r.mix, r.cell, r.key) for r in kept.collect()} == {("probability", "mix", "cell", "key")}


def test_samples_do_not_grow_with_partitions(spark):
    """What arrives to draw 100 rows from is about 200, whatever the table."""
    for rows, parts in ((20_000, 2), (20_000, 64), (150, 8)):
        table = spark.range(0, rows, 1, parts)
        arrived = table.where(in_share(F.xxhash64("id"), 100, rows)).count()
        assert min(rows, 100) <= arrived <= min(rows, 300)
