"""Packing tokenised documents into sequences of one length with little padding.

A document longer than a sequence is first cut into full ones. What remains of
it, and every shorter document, is placed by best-fit decreasing: the longest
piece first, each into the open sequence with the least room that is enough. A
segment tree indexed by remaining room finds that sequence in a few steps,
however many are open.

Pieces are dealt at random into lots that are packed on their own. A lot is so
large that its last, half-filled sequences hardly count, and never larger, so
the work spreads over any number of tasks. Only lengths are packed; token ids
stay with their pieces and are gathered by sequence afterwards.

A null or empty text still has its end token. Repeated rows are packed each
on their own. An empty table has no pieces.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType
from tokenizers import Tokenizer

from windtally.session import stage

WINDOW = 2048
END_ID = 1
PAD_ID = 0
LOT_WINDOWS = 1024       # sequences that the pieces of a lot fill
LOT_PIECES = 1 << 16
TOGETHER = 1 << 18       # tokens held at a time, or those of one longer document

# How byte-level tokenisers split a text before merging: contractions, words, numbers, signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """A byte-level BPE tokeniser from its JSON definition.

    Where ids follow the order of merges, as they do in such vocabularies, a
    merge by rank gives the same ids several times as fast. The plain way
    remains for other vocabularies and for white space too long for the fast one.
    """

    def __init__(self, definition: bytes):
        self.plain = Tokenizer.from_buffer(definition)
        known = json.loads(definition)
        special = {t["content"]: t["id"] for t in known["added_tokens"]}
        vocabulary = {w: i for w, i in known["model"]["vocab"].items() if w not in special}
        merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in known["model"]["merges"]]
        self.fast = None
        if merged == sorted(merged) and known["normalizer"] is None and known["pre_tokenizer"] == {
                "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}:
            # Bytes that print stand for themselves; the others are numbered from 256.
            printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
            others = sorted(set(range(256)).difference(printed))
            letters = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
            ranks = {bytes(letters[c] for c in w): i for w, i in vocabulary.items()}
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        if self.fast is not None:
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").view(np.int32)
            except ValueError:  # white space longer than its pattern can go back over
                pass
        return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.int32)


_loaded: dict[bytes, ByteTokenizer] = {}


def _tokenizer(definition: bytes) -> ByteTokenizer:
    """The tokeniser of this worker process, which runs many tasks."""
    if definition not in _loaded:
        _loaded.clear()
        _loaded[definition] = ByteTokenizer(definition)
    return _loaded[definition]


def id_lists(ids: np.ndarray, borders: np.ndarray) -> pa.Array:
    """The ids of each piece."""
    return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))


def pieces(docs: DataFrame, text: str, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID,
           keep: Callable[[np.ndarray, np.ndarray], pa.Array] = id_lists, kept: str = "ids array<int>") -> DataFrame:
    """The documents as pieces of at most ``window`` tokens, ``end_id`` behind each document.

    The text gives way to ``start`` and ``length`` of the piece, ``doc_tokens`` of its
    whole document, and the piece's ``ids``, or what ``keep`` makes of all ids of some
    documents and the borders between their pieces. The file defines a byte-level
    tokeniser; it is read here and sent to the tasks.
    """
    with open(tokenizer_file, "rb") as f:
        definition = f.read()

    end = np.array([end_id], np.int32)

    def cut(texts: pa.Array) -> pa.Array:
        out, at = [], 0
        while at < len(texts):
            found, size = [], 0
            while at < len(texts) and size < TOGETHER:
                found.append(np.append(_tokenizer(definition).ids(texts[at].as_py() or ""), end))
                size += len(found[-1])
                at += 1
            ids, sizes = np.concatenate(found), np.array([len(f) for f in found])
            parts = -(-sizes // window)
            start = window * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
            length = np.minimum(np.repeat(sizes, parts) - start, window)
            own = pa.StructArray.from_arrays(
                [pa.array(start), pa.array(length), pa.array(np.repeat(sizes, parts)), keep(ids, np.cumsum(np.append(0, length)))],
                ["start", "length", "doc_tokens", kept.split()[0]])
            out.append(pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, parts)), pa.int32()), own))
        return pa.concat_arrays(out) if out else pa.array([], cut_type)

    fields = f"start bigint, length bigint, doc_tokens bigint, {kept}"
    cut_type = to_arrow_type(ArrayType(StructType.fromDDL(fields)))
    others = [c for c in docs.columns if c not in (text, "start", "length", "doc_tokens", kept.split()[0])]
    return docs.select(*others, F.inline(F.arrow_udf(cut, f"array<struct<{fields}>>")(text)))


class Rooms:
    """Open sequences by their remaining room, in a segment tree over 0 to ``window``.

    A node counts the open sequences of its range, so the least room that is
    enough is found by going up from a leaf to the first filled node beside the
    way, and down to its lowest filled leaf.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += by
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the tightest sequence with room for ``length``, and its room."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.filled[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.open[room].pop(), room


def best_fit(lengths: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Sequence (from 0) and offset of every piece, longest first and each in the
    tightest open sequence."""
    sequence, offset = np.empty((2, len(lengths)), dtype=np.int64)
    rooms, used = Rooms(window), 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = rooms.take(length)
        if found is None:
            found, used = (used, window), used + 1
        own, room = found
        sequence[piece], offset[piece] = own, window - room
        if room > length:
            rooms.put(room - length, own)
    return sequence, offset


def pack(cut: DataFrame, length: str = "length", window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, where a piece starts in its sequence.

    ``length`` holds 1 to ``window``. The pieces are staged, so pass the columns
    that are needed: lengths for a plan, ids to write the sequences out.
    """
    columns = [c for c in cut.columns if c not in ("sequence_id", "offset")]
    staged = stage(cut.select(F.struct(*columns).alias("_piece"), F.col(length).cast("int").alias("_length"),
                                 F.monotonically_increasing_id().alias("_row")), "pieces")
    size = staged.agg(F.sum("_length").alias("tokens"), F.count(F.lit(1)).alias("pieces")).first()
    lots = max(1, -(-(size["tokens"] or 0) // (window * LOT_WINDOWS)), -(-size["pieces"] // LOT_PIECES))

    def place(lot: pa.Table) -> pa.Table:
        lot = lot.sort_by("_row")
        sequence, offset = best_fit(lot["_length"].to_numpy(), window)
        own = lot["_lot"].to_numpy().astype(np.int64)
        return pa.table({"_row": lot["_row"], "sequence_id": sequence * lots + own, "offset": offset})

    lot = F.pmod(F.xxhash64("_row"), F.lit(lots)).alias("_lot")
    places = staged.select("_row", "_length", lot).groupBy("_lot").applyInArrow(
        place, "_row bigint, sequence_id bigint, offset bigint")
    return staged.join(places, "_row").select("_piece.*", "sequence_id", "offset")


def sequences(packed: DataFrame, ids: str = "ids", window: int = WINDOW, pad_id: int = PAD_ID) -> DataFrame:
    """One row per sequence with its token ``ids``, padded to ``window``, or not at
    all where their number is a power of two; ``n_tokens`` counts them without padding."""
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("offset", F.col(ids).alias("own")))), lambda p: p["own"])
    whole = packed.groupBy("sequence_id").agg(F.flatten(in_order).alias(ids)).withColumn("n_tokens", F.size(ids))
    power = F.col("n_tokens").bitwiseAND(F.col("n_tokens") - 1) == 0
    padding = F.when(power, F.lit(0)).otherwise(F.lit(window) - F.col("n_tokens"))
    return whole.withColumn(ids, F.concat(ids, F.array_repeat(F.lit(pad_id), padding)))
