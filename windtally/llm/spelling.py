"""Grouping spelling variants: rare words one letter away from a far more frequent one.

Two words are near if one inserted, deleted or replaced letter turns one into
the other. The error leaves the rest of the word alone, so words are compared
only where all but a short stretch agrees: a word is filed once per stretch,
under a hash of what lies outside of it. The stretch of the first difference
decides where a pair is found, so each is found once.

The words filed together are compared with all others at once. For every
position and letter a bitset over the vocabulary holds the words with that
letter there. While a word is read letter by letter, one bitset tracks the words
that agree so far, and three track those one error away, which follow the
letters at the same position, one further on or one behind. Sixty-four words are
advanced by each machine operation, and no pair is ever written out: a word only
keeps how many near ones it has and the most frequent of them.

Case and accents count. A null word is none; an empty table has no variants.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.session import stage

MIN_LETTERS = 7
MIN_COUNT = 2
DOMINANCE = 10           # how many times as frequent a variant's form has to be
STRETCH = 2              # letters left out of a word's hash, more for long words
MOST_STRETCHES = 8
BLOCK = 2048             # words compared with as many at a time

LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The maximal runs of Latin letters in a text, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.regexp_extract_all(lowered, F.lit(LETTERS), F.lit(0))


def vocabulary(occurrences: DataFrame, word: str = "word", min_letters: int = MIN_LETTERS,
               min_count: int = MIN_COUNT) -> DataFrame:
    """(``word``, ``n``) for every long enough word with at least ``min_count`` occurrences."""
    long = occurrences.select(F.col(word).alias("word")).where(F.length("word") >= min_letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _filed(words: DataFrame) -> DataFrame:
    """Every word under each stretch that may hold its difference from another.

    ``size`` is the length of the shorter word of a pair, so a word is filed for
    its own length and, as the longer one, for the length below.
    """
    length = F.length("word")
    sized = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("size")).where("size > 0")
    parts = F.least(F.ceil(F.col("size") / STRETCH), F.lit(MOST_STRETCHES)).cast("int")
    placed = sized.select("*", parts.alias("parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    first = F.floor(F.col("part") * F.col("size") / F.col("parts")).cast("int")
    after = F.floor((F.col("part") + 1) * F.col("size") / F.col("parts")).cast("int")
    placed = placed.select("*", first.alias("low"), after.alias("high"))
    rest = F.col("high") + length - F.col("size") + 1
    key = F.xxhash64("size", "part", F.substring("word", F.lit(1), F.col("low")), F.substring("word", rest, length))
    # A letter may also be added behind the last one.
    high = F.when(F.col("high") == F.col("size"), F.col("high") + 1).otherwise(F.col("high"))
    return placed.select("size", "low", high.alias("high"), key.alias("key"), "word", "n")


class PositionIndex:
    """Bitsets over words of ``size`` and ``size + 1`` letters, by position and letter."""

    def __init__(self, letters: np.ndarray, alphabet: np.ndarray, size: int):
        self.size, self.n = size, len(letters)
        self.alphabet = alphabet
        # Position -1 and those behind the end hold no letter but the end mark, 0.
        padded = np.zeros((self.n, size + 4), letters.dtype)
        padded[:, 1:letters.shape[1] + 1] = letters
        self.bits = np.stack([self._bitset(padded[:, at] == alphabet[:, None]) for at in range(size + 4)])
        longer = letters[:, size] != 0
        self.longer, self.same = self._bitset(longer[None, :])[0], self._bitset(~longer[None, :])[0]

    def _bitset(self, rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, axis=1, bitorder="little")
        return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)

    def having(self, at: int, codes: np.ndarray) -> np.ndarray:
        """For each code, the words with this letter at position ``at``."""
        return self.bits[at + 1][codes]

    def near(self, letters: np.ndarray, low: int, high: int) -> np.ndarray:
        """For each word, the indexed ones that first differ from it at a position from
        ``low`` to ``high - 1`` and need just one change."""
        codes = np.searchsorted(self.alphabet, letters)
        agree = np.broadcast_to(self.same | self.longer, (len(letters), len(self.same)))
        replaced = added = missing = np.zeros_like(agree)
        for at in range(self.size + 1):
            here = self.having(at, codes[:, at])
            differ = agree & ~here if low <= at < high else np.uint64(0)
            replaced = (replaced & here) | differ
            added = (added | differ) & self.having(at + 1, codes[:, at])
            missing = (missing & self.having(at - 1, codes[:, at])) | differ
            agree = agree & here
        own_longer = (letters[:, self.size] != 0)[:, None]
        return np.where(own_longer, missing & self.same, (replaced & self.same) | (added & self.longer))


def _letters(words: pa.Array, width: int) -> np.ndarray:
    """Code points of words, filled up with 0."""
    return np.array(words.to_pylist(), dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def near_words(words: pa.Array, n: np.ndarray, size: int, low: int, high: int,
               block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """How many near words each word has, and the place of the most frequent, -1 for none.

    Words come sorted: the most frequent first, equals in code-point order.
    """
    letters = _letters(words, size + 1)
    alphabet = np.union1d(letters, [0])
    count, best = np.zeros(len(n), np.int64), np.full(len(n), -1)
    for first in range(0, len(n), block):
        index = PositionIndex(letters[first:first + block], alphabet, size)
        for at in range(0, len(n), block):
            found = index.near(letters[at:at + block], low, high)
            sums = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            cell = (found != 0).argmax(axis=1)
            bits = found[np.arange(len(found)), cell]
            lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
            new = (sums > 0) & (best[at:at + block] < 0)
            best[at:at + block][new] = (first + 64 * cell + lowest)[new]
            count[at:at + block] += sums
    return count, best


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of everything filed; rows arrive sorted by size, stretch and key."""
    def search(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        place = np.stack([rows[c].to_numpy().astype(np.int64) for c in ("size", "low", "key")])
        new = np.append(True, (np.diff(place) != 0).any(axis=0))
        company = np.diff(np.append(np.flatnonzero(new), len(new)))
        rows = rows.append_column("group", pa.array(np.cumsum(new))).filter(pa.array(np.repeat(company > 1, company)))
        size, low, group = (rows[c].to_numpy() for c in ("size", "low", "group"))
        # Small groups of one stretch share an index, where they cannot be near each other's words.
        start = 0
        while start < rows.num_rows:
            same = start + int(np.argmin(np.append((size[start:] == size[start]) & (low[start:] == low[start]), False)))
            stop = same
            if same - start > BLOCK:
                own_end = int(np.searchsorted(group, group[start], side="right"))
                stop = max(own_end, int(np.searchsorted(group, group[start + BLOCK])))
            part = rows.slice(start, stop - start).sort_by([("n", "descending"), ("word", "ascending")]).combine_chunks()
            words, n = part["word"].combine_chunks(), part["n"].to_numpy()
            count, best = near_words(words, n, int(size[start]), int(low[start]), int(part["high"][0].as_py()))
            hit = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(hit)), pa.array(count[hit]), pa.array(n[best[hit]]), words.take(pa.array(best[hit]))],
                ["word", "n_near", "form_n", "form"])
            start = stop

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        waiting.append(batch)
        keys = batch.column("key")
        if keys[0].equals(keys[-1]):
            continue
        rows = pa.Table.from_batches(waiting)
        own = pc.equal(rows["key"], keys[-1]).to_numpy()
        border = len(own) - int(np.argmin(np.append(own[::-1], False)))
        yield from search(rows.slice(0, border))
        waiting = rows.slice(border).combine_chunks().to_batches()
    if waiting:
        yield from search(pa.Table.from_batches(waiting))


def _roots(forms: DataFrame) -> DataFrame:
    """(``word``, ``root``) for every word with a form: the end of its chain of forms.

    Each round doubles the steps taken. A form is ``DOMINANCE`` times as frequent
    as its variant, so chains are short.
    """
    chains = stage(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = stage(chains.join(onward, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "word-roots")
        chains = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return chains


def variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """For each distinct ``word`` with its count ``n``: ``n_near``, how many words are near;
    ``form``, the most frequent of them (ties: first in code-point order) where it is at least
    ``dominance`` times as frequent, with its count ``form_n``; and ``root``, the last of
    the forms that follow from there, or the word itself."""
    words = stage(words.select("word", "n"), "vocabulary")
    near = (_filed(words).repartition("size", "low", "key").sortWithinPartitions("size", "low", "key")
            .mapInArrow(_compare, "word string, n_near bigint, form_n bigint, form string"))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    strong = -F.col("best.col1") >= dominance * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(strong, F.col("best.form")).alias("form"), F.when(strong, -F.col("best.col1")).alias("form_n")), "near-words")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
