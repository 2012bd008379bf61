"""Sampled SentencePiece encoding, and decoding that gives the text back.

A text can be cut into vocabulary pieces in many ways. Forward filtering adds
up, for every position, the weight of all ways to reach it; backward sampling
then walks from the end, taking each piece with its share of that weight. One
segmentation is drawn this way in proportion to its weight among all of them.
The draws depend on the row's key, the place in the text and a seed, so a rerun
gives the same pieces however the rows are spread over tasks.

Pieces hold spaces only at their start, so no piece crosses from one word into
the next, and the lattice falls apart into one small lattice per word. Each
task draws for all occurrences of a word together, and remembers the lattices of
words that it meets again. It filters the words of a text lot by lot and draws for
each lot at once, so only the lattices of one lot and of remembered words take memory.

The vocabulary file is read where the query is built and sent to the tasks.
Merge-based vocabularies carry ranks and not probabilities; a piece of rank r
gets the weight 1 / (r + 1), the usual law of word frequencies. Characters
without a piece become their UTF-8 bytes.

A null text has null pieces, an empty text has none. Repeated rows get equal pieces.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import compress, groupby
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from windtally.llm.workers import release_memory

MAX_NODES = 1 << 17     # positions of filtered words kept by a task
LOT_LETTERS = 1 << 18   # letters of words that are filtered before drawing for them
LOT_WORDS = 1 << 18     # occurrences of words drawn for at once
MET_SLOTS = 1 << 23     # marks of words met, by their hash
TEXT_BYTES = 1 << 23    # text whose equal words are drawn for together
CUT_BYTES = 1 << 20     # text cut into words at once
TOGETHER = 40           # length of words that are filtered in groups
GROUP = 1 << 10         # words in a group
TINY, RAISE = 1e-200, 1e200
STEPS = 1 << 28
SLOT_BITS = 20
HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with a leading space for a word start, and the ids of the 256 bytes."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    spellings: tuple[bytes, ...]
    name: str


def load_vocabulary(path: str, sharpness: float = 1.0) -> Vocabulary:
    """Read a merge-based SentencePiece model with byte fallback.

    ``sharpness`` over 1 favours frequent pieces more, 0 makes all ways equal.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces, byte_ids, spellings = {}, {}, []
    for i in range(model.vocab_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(name[1:-1], 16)] = i
            spellings.append(bytes([int(name[1:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spellings.append(b"")
        else:
            piece = name.replace("▁", " ")
            if " " in piece.lstrip(" "):
                raise ValueError(f"piece {name!r} goes on after a space")
            pieces[piece] = (i, (1 - model.get_score(i)) ** -sharpness)
            spellings.append(piece.encode())
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte fallback")
    return Vocabulary(pieces, tuple(byte_ids[b] for b in range(256)), tuple(spellings),
                      f"{path} {sharpness}")


class Lattices(dict):
    """The filtered lattice of every word met so far: word -> its last node.

    A node is a position in a word. Its edges are the pieces that end there;
    ``share`` holds the running share of their weights in steps of 1 / ``STEPS``,
    so the edge for a random number is the first of the node with a larger share.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.pieces))
        self.least = min(w for _, w in vocabulary.pieces.values())
        known = sorted((self._hash(p), i, w) for p, (i, w) in vocabulary.pieces.items())
        hashes, ids, weights = zip(*known)
        self.hashes = np.array([*hashes, 0], np.uint64)
        self.ids, self.weights = np.array([*ids, 0], np.int32), np.array([*weights, 0.0])
        # Pieces are sorted by slot; each slot knows its first one.
        slots = self._slot(self.hashes[:-1])
        order = np.argsort(slots, kind="stable")
        self.hashes[:-1], self.ids[:-1], self.weights[:-1] = (
            x[:-1][order] for x in (self.hashes, self.ids, self.weights))
        slots = slots[order]
        self.slots = np.full(1 << SLOT_BITS, len(slots), np.int32)
        self.slots[slots[::-1]] = np.arange(len(slots), dtype=np.int32)[::-1]
        self.taken = self.slots < len(slots)
        self.most_in_slot = int(np.unique(slots, return_counts=True)[1].max())
        self.breaks = not any("\n" in p for p in vocabulary.pieces)  # no piece crosses a line break
        self.plain = re.compile("[" + re.escape("".join(p for p in vocabulary.pieces if len(p) == 1)) + "]+")
        self.met = np.zeros(MET_SLOTS, bool)
        self.spans: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        self.forget()

    @staticmethod
    def _hash(piece: str) -> int:
        value = 0
        for c in piece:
            value = (value * HASH_BASE + ord(c) + 1) % (1 << 64)
        return value

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``hashes`` there are pieces, and the positions of those pieces."""
        slots = self._slot(hashes)
        # Most slots are empty, and so only few hashes need a closer look.
        places = np.flatnonzero(self.taken[slots])
        at, wanted = self.slots[slots[places]], hashes[places]
        for _ in range(self.most_in_slot - 1):
            at += (self.hashes[at] != wanted) & (at < len(self.hashes) - 1)
        found = self.hashes[at] == wanted
        found &= at < len(self.hashes) - 1
        return places[found], at[found]

    def forget(self) -> None:
        self.clear()
        self.nodes = 0
        self.first = array("i")
        self.share, self.piece, self.before = array("i"), array("i"), array("i")

    def prepare(self, words: Collection[str]) -> None:
        """Filter all ``words``, each given once, that are not known. Those met for the first time, mostly
        rare ones, are only known until :meth:`leave_passing`."""
        new = [word for word in words if word not in self]
        places = np.fromiter(map(hash, new), np.int64, len(new)) & (MET_SLOTS - 1)
        again = self.met[places].tolist()
        self.met[places] = True
        self._learn(compress(new, again))
        self.passing, self.passing_edges = self.nodes, len(self.share)
        self.passing_words = [w for w, known in zip(new, again) if not known]
        self._learn(self.passing_words)

    def leave_passing(self) -> None:
        for word in self.passing_words:
            del self[word]
        self.nodes = self.passing
        del self.first[self.nodes:]
        for edges in (self.share, self.piece, self.before):
            del edges[self.passing_edges:]

    def _learn(self, words: Iterable[str]) -> None:
        """Filter words: those of one length together."""
        for length, alike in groupby(sorted(words, key=len), len):
            group = list(alike)
            if length > TOGETHER:
                plain = []
            elif self.plain.fullmatch("".join(group)):
                plain = group
            else:
                plain = [*filter(self.plain.fullmatch, group)]
            if len(plain) < len(group):
                alone = set(group).difference(plain)
                self.update((word, self._filter(word)) for word in group if word in alone)
            for k in range(0, len(plain), GROUP):
                self._filter_group(plain[k:k + GROUP], length)

    def _spans(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash factor of all substrings that may be pieces, by end."""
        if length not in self.spans:
            start, end = np.array([(i, j) for j in range(1, length + 1)
                                   for i in range(max(0, j - self.longest), j)]).T
            factors = np.array([pow(HASH_BASE, k, 1 << 64) for k in range(length + 1)], np.uint64)
            self.spans[length] = start, end, factors[end - start][:, None]
        return self.spans[length]

    def _filter_group(self, group: list[str], length: int) -> None:
        """Forward filtering of words of one length: all their pieces at once, then position by position."""
        n, first = len(group), self.nodes
        letters = np.array(group).view(np.uint32).reshape(n, length).T.astype(np.uint64) + np.uint64(1)
        begun = np.zeros((length + 1, n), np.uint64)  # hash of each word up to a position
        for i in range(length):
            begun[i + 1] = begun[i] * np.uint64(HASH_BASE) + letters[i]
        start, end, factor = self._spans(length)
        places, at = self._find((begun[end] - begun[start] * factor).ravel())
        span, word = np.divmod(places, n)
        node = (end[span] - 1) * n + word
        order = np.argsort(node, kind="stable")
        at, node, word, start = at[order], node[order], word[order], start[span[order]]
        before = start * n + word
        edges = np.bincount(node, minlength=n * length)
        borders = np.append(0, np.cumsum(edges.reshape(length, n).sum(axis=1))).tolist()
        # Edges of a node are added up from left to right, in a row of their own.
        ends = np.cumsum(edges)
        column = np.arange(len(node)) - (ends - edges)[node]
        own, so_far, total = self.weights[at], np.empty(len(node)), np.empty(len(node))
        weight = np.ones((length + 1) * n)
        for i, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            ways = np.zeros((n, int(column[a:b].max()) + 1))
            ways[word[a:b], column[a:b]] = own[a:b] * weight[before[a:b]]
            sums = np.cumsum(ways, axis=1)
            weight[(i + 1) * n:(i + 2) * n] = sums[:, -1]
            so_far[a:b] = sums[word[a:b], column[a:b]]
            total[a:b] = sums[word[a:b], -1]
        self.first.frombytes((len(self.share) + ends - edges).astype(np.int32).tobytes())
        self.share.frombytes(np.ceil(so_far / total * STEPS).astype(np.int32).tobytes())
        self.piece.frombytes(self.ids[at].tobytes())
        self.before.frombytes(np.where(start > 0, first + before - n, -1).astype(np.int32).tobytes())
        self.nodes += n * length
        self.update(zip(group, range(self.nodes - n, self.nodes)))

    def _node(self, edges: list[tuple[float, int, int]]) -> int:
        total, so_far = sum(e[0] for e in edges), 0.0
        self.first.append(len(self.share))
        for weight, piece, before in edges:
            so_far += weight
            self.share.append(min(STEPS, ceil(so_far / total * STEPS)))
            self.piece.append(piece)
            self.before.append(before)
        self.share[-1] = STEPS
        self.nodes += 1
        return self.nodes - 1

    def _filter(self, word: str) -> int:
        """Forward filtering of a long word, or one with characters that have no piece."""
        known = self.vocabulary.pieces.get
        weight, node = [1.0], [-1]
        for end in range(1, len(word) + 1):
            edges = []
            for start in range(max(0, end - self.longest), end):
                if found := known(word[start:end]):
                    edges.append((weight[start] * found[1], found[0], node[start]))
            if word[end - 1] not in self.vocabulary.pieces:
                *head, last = word[end - 1].encode()
                before = node[end - 1]
                for b in head:
                    before = self._node([(1.0, self.vocabulary.byte_ids[b], before)])
                edges.append((weight[end - 1] * self.least, self.vocabulary.byte_ids[last], before))
            node.append(self._node(edges))
            weight.append(sum(e[0] for e in edges))
            if weight[end] < TINY:
                for i in range(max(0, end - self.longest), end + 1):
                    weight[i] *= RAISE
        return node[-1]


_kept: list[Lattices] = []


def _lattices(vocabulary: Vocabulary) -> Lattices:
    """The words filtered so far by this worker process, which runs many tasks."""
    if not _kept or _kept[0].vocabulary.name != vocabulary.name:
        _kept[:] = [Lattices(vocabulary)]
    return _kept[0]


def _random(keys: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to below ``STEPS``, a function of key and step."""
    x = keys + np.uint64(step * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(36)).astype(np.int32)


def _draw(lattices: Lattices, last: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of all words in a row, and how many each word has."""
    first, share, piece, before = (np.frombuffer(a, a.typecode) for a in (
        lattices.first, lattices.share, lattices.piece, lattices.before))
    counts = np.zeros(len(last), dtype=np.int64)
    word, node, drawn = np.arange(len(last)), last, []
    while len(word):
        point = _random(keys[word], len(drawn) + 1)
        edge = first[node]
        behind = np.flatnonzero(share[edge] <= point)
        while len(behind):
            edge[behind] += 1
            behind = behind[share[edge[behind]] <= point[behind]]
        drawn.append((word, piece[edge]))
        counts[word] += 1
        node = before[edge]
        word, node = word[node >= 0], node[node >= 0]
    ends = np.cumsum(counts)
    pieces = np.empty(counts.sum(), dtype=np.int32)
    for step, (word, ids) in enumerate(drawn):
        pieces[ends[word] - 1 - step] = ids
    return pieces, counts


def _words(texts: pa.Array, breaks: bool) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts in a row, and how many each text has. No text is null.

    A word begins where spaces begin; with ``breaks`` a line break is a word of its own.
    """
    spaced = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int32, len(spaced) + 1)
    letters = np.frombuffer(data, np.uint8, ends[-1])
    space = letters == ord(" ")
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    if breaks:
        line = letters == ord("\n")
        begins |= line
        begins[1:] |= line[:-1]
    begins[ends[:-1]] = True
    starts = np.append(np.flatnonzero(begins), len(letters)).astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts), data])
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, ends))


def _lots(sizes: np.ndarray, most: int) -> list[np.ndarray]:
    """Positions of ``sizes`` in a row, cut wherever they add up to another ``most``."""
    return np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // most)) + 1)


def _segment(lattices: Lattices, texts: list[pa.Array], keys: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Put the pieces of all texts in a row into ``room``; how many each text has. No text is null or empty."""
    cut = [_words(part, lattices.breaks) for part in texts]
    words = pa.chunked_array([part for part, _ in cut]).unify_dictionaries()
    indices = np.concatenate([part.indices.to_numpy() for part in words.chunks])
    ends = np.cumsum(np.concatenate([n for _, n in cut]))
    starts, known = np.append(0, ends[:-1]), words.chunk(0).dictionary
    del cut, words
    # Distinct words go into lots by length, as words of one length are filtered together.
    letters = pc.utf8_length(known).to_numpy()
    order = np.argsort(letters, kind="stable")
    lots = [order[lot] for lot in _lots(letters[order], LOT_LETTERS)]
    lot_of = np.empty(len(order), np.uint16)
    lot_of[order] = np.repeat(np.arange(len(lots)), [*map(len, lots)])
    lot_of = lot_of[indices]
    places = np.argsort(lot_of, kind="stable").astype(np.int32)
    borders = np.cumsum(np.bincount(lot_of))[:-1]
    last, counts, drawn = np.empty(len(order), np.int32), np.empty(len(indices), np.int32), []
    for lot, at in zip(lots, np.split(places, borders)):
        if lattices.nodes > MAX_NODES:
            lattices.forget()
        distinct = known.take(pa.array(lot)).to_pylist()
        lattices.prepare(distinct)
        last[lot] = np.fromiter(map(lattices.__getitem__, distinct), np.int32, len(distinct))
        for k in range(0, len(at), LOT_WORDS):
            some = at[k:k + LOT_WORDS]
            text = np.searchsorted(ends, some, "right")
            seeds = keys[text] + (some - starts[text]).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
            ids, counts[some] = _draw(lattices, last[indices[some]], seeds)
            drawn.append((some, ids))
        lattices.leave_passing()
    behind = np.cumsum(counts, dtype=np.int64)
    for some, ids in drawn:
        own = counts[some]
        room[np.repeat(behind[some] - np.cumsum(own), own) + np.arange(len(ids))] = ids
    return np.diff(behind[ends - 1], prepend=0)


def encode(text: Column, key: Column, vocabulary: Vocabulary, seed: int = 0) -> Column:
    """One sampled segmentation of each text as piece ids; ``key`` seeds the row."""
    def sample(texts: pa.Array, keys: pa.Array) -> pa.Array:
        lattices, seeds = _lattices(vocabulary), keys.to_numpy().view(np.uint64)
        sizes, lengths, end = pc.binary_length(texts).fill_null(0).to_numpy(), np.zeros(len(texts), np.int64), 0
        # A piece stands for a byte at least, or for the space before the text. Room that is not used takes no memory.
        pieces = np.empty(sizes.sum(dtype=np.int64) + len(texts), np.int32)
        filled = np.flatnonzero(sizes)
        for rows in (filled[lot] for lot in _lots(sizes[filled], TEXT_BYTES) if len(lot)):
            parts = [texts.take(pa.array(rows[part])) for part in _lots(sizes[rows], CUT_BYTES)]
            lengths[rows] = _segment(lattices, parts, seeds[rows], pieces[end:])
            end += lengths[rows].sum()
            release_memory()
        offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32(),
                           mask=np.append(np.asarray(texts.is_null()), False))
        return pa.ListArray.from_arrays(offsets, pa.array(pieces[:end]))

    return F.arrow_udf(sample, "array<int>")(text, F.xxhash64(F.lit(seed), key))


def decode(pieces: Column, vocabulary: Vocabulary) -> Column:
    """The text that piece ids stand for."""
    spellings = pa.array(vocabulary.spellings, pa.binary())

    def spell(rows: pa.Array) -> pa.Array:
        spelled = pa.ListArray.from_arrays(rows.offsets, spellings.take(rows.values))
        texts = pc.binary_replace_slice(pc.binary_join(spelled, b""), 0, 1, b"").cast(pa.string())
        return pc.if_else(rows.is_valid(), texts, None)

    return F.arrow_udf(spell, "string")(pieces)
