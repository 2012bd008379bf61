"""Packing made-up documents into sequences."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.texts import SCHEMA, odd_documents, prose
from windtally.llm import packing
from windtally.llm.queries import TOKENIZER_FILE


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def plain_best_fit(lengths, window):
    """Looks through all open sequences for every piece."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fits:
            rooms[min(fits)[1]] -= length
        else:
            rooms.append(window - length)
    return sorted(rooms)


@pytest.mark.parametrize("window", [1, 7, 64, 100])
def test_best_fit_equals_a_full_search(window):
    pick = random.Random(window)
    for n in (0, 1, 5, 400):
        lengths = np.array([pick.randint(1, window) for _ in range(n)], dtype=np.int64)
        sequence, offset = packing.best_fit(lengths, window)
        rooms = []
        for own in np.unique(sequence):
            rows = np.flatnonzero(sequence == own)
            rows = rows[np.argsort(offset[rows])]
            assert offset[rows].tolist() == (np.cumsum(lengths[rows]) - lengths[rows]).tolist()
            rooms.append(window - int(lengths[rows].sum()))
        assert sorted(rooms) == plain_best_fit(lengths.tolist(), window)


def test_sequences_hold_every_document_once(spark, monkeypatch):
    monkeypatch.setattr(packing, "LOT_WINDOWS", 4)
    rows = [*odd_documents(), *[(None, "no key", "en", "a", 6)] * 3, (90, " ".join(["a  b\n\n c"] * 20_000), "en", "a", 1)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("offset", F.lit("clash"))
    pieces = packing.pieces(docs, "text", tokenizer_file())
    packed = packing.pack(pieces).cache()
    found = {r.sequence_id: r for r in packing.sequences(packed).collect()}
    for s in found.values():
        assert len(s.ids) == (s.n_tokens if s.n_tokens & (s.n_tokens - 1) == 0 else packing.WINDOW)
    whole = Tokenizer.from_file(tokenizer_file())
    want = sorted(tuple(whole.encode(r[1] or "", add_special_tokens=False).ids) + (1,) for r in rows)
    read, parts = [], {}
    for p in packed.orderBy("doc_id", "start").collect():
        own = found[p.sequence_id].ids[p.offset:p.offset + p.length]
        assert own == p.ids and len(own) == p.length
        if p.length == p.doc_tokens:
            read.append(tuple(own))
        else:
            parts[p.doc_id] = parts.get(p.doc_id, ()) + tuple(own)
    assert sorted([*read, *parts.values()]) == want
    assert sum(s.n_tokens for s in found.values()) == sum(map(len, want))


def test_fast_ids_equal_the_plain_ones():
    with open(tokenizer_file(), "rb") as f:
        tokenizer = packing.ByteTokenizer(f.read())
    assert tokenizer.fast is not None
    # Odd texts made up for the test; the last one is too long for the fast way.
    for text in ("", "a<|endoftext|>b  c\n\n d's", "é𝄞\x00\x1c z\u3000  b", "x" * 5_000, "\n " * 5_000 + "y", " " * 1_000_000 + "x"):
        assert tokenizer.ids(text).tolist() == tokenizer.plain.encode(text, add_special_tokens=False).ids


def test_little_padding(spark):
    rows = [(i, prose(i, 5 + i * 7 % 900), "en", "a", 1) for i in range(1500)]
    docs = spark.createDataFrame(rows, SCHEMA)
    pieces = packing.pieces(docs, "text", tokenizer_file())
    filled = packing.pack(pieces.drop("ids")).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert filled.agg(F.sum("n") / F.count("n")).first()[0] > 0.99 * packing.WINDOW


def test_an_empty_table_has_no_pieces(spark):
    docs = spark.createDataFrame([], SCHEMA)
    pieces = packing.pieces(docs, "text", tokenizer_file())
    assert packing.pack(pieces).count() == 0
