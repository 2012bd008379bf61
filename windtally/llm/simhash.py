"""SimHash near-duplicate detection with Golay-code keys.

Each text gets a 64-bit SimHash fingerprint of its word shingles. To find
fingerprints that differ in at most two bits without comparing all of them,
the 64 bits are cut into three segments. By the pigeonhole principle one
segment is unchanged, and the next one differs in at most two bits. The
perfect binary Golay code of length 23 turns "at most two bits apart" into
equality: two such words always share a codeword within distance four, and a
word has at most six of those. A fingerprint therefore gets one key for each
choice of unchanged segment and codeword near the following one. Fingerprints
that meet under a key are compared exactly, and the verified links are joined
into groups.

Copies of one text share a fingerprint and are collapsed first. Inside a key,
only one link from each fingerprint to the smallest of its group leaves the
task, never all pairs. A large key is searched by flipping bits and looking
the result up, so its cost grows with its size and not with the square.

A null, empty or blank text has fingerprint zero and is linked like any other.
Rows that repeat a key are separate documents with the same key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.components import connected_components
from windtally.session import stage

HASH_SEED = 42
MAX_BITS = 2
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # lowest bit and width

# Generator polynomial of the binary Golay code, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
FLIP_FROM = 1024  # fingerprints under one key from which flipping bits is cheaper
SHINGLE_BLOCK = 1 << 16


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words modulo the generator polynomial."""
    rest = words.astype(np.int64)
    for shift in range(11, -1, -1):
        rest = np.where(rest >> (shift + 11) & 1, rest ^ (GOLAY << shift), rest)
    return rest


def _near_patterns() -> np.ndarray:
    """For each syndrome, the error patterns of at most four bits that have it; -1 fills up."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5)
                         for bits in combinations(range(23), n)], dtype=np.int64)
    syndromes = _syndrome(patterns)
    table = np.full((2048, 6), -1, dtype=np.int64)
    order = np.argsort(syndromes, kind="stable")
    ranked = syndromes[order]
    nth = np.arange(len(ranked)) - np.searchsorted(ranked, ranked)
    table[ranked, nth] = patterns[order]
    return table


NEAR = _near_patterns()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Indices (the 12 information bits) of the codewords within four bits; -1 fills up."""
    patterns = NEAR[_syndrome(words)]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased text's word shingles; repeated shingles count each time."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, dtype=np.int64)
    for start in range(0, n, SHINGLE_BLOCK):
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
             for i in range(start, min(n, start + SHINGLE_BLOCK))), dtype=np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = 3) -> DataFrame:
    """(``key``, ``fingerprint`` as a signed 64-bit number) for every row."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)),
                              pa.int64(), size=batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["key", "fingerprint"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text).mapInArrow(measure, f"key {kind}, fingerprint bigint")
            .withColumnRenamed("key", key))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every fingerprint under each of its keys."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        parts = [(prints >> low) & ((1 << width) - 1) for low, width in SEGMENTS]
        for i, same in enumerate(parts):
            near = near_codewords(parts[(i + 1) % len(parts)])
            row, col = np.nonzero(near >= 0)
            keys = (np.int64(i) << 34) | (same[row] << 12) | near[row, col]
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(prints[row])],
                                             ["bucket", "fingerprint"])


def _links(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct, sorted fingerprints within the bit distance."""
    if len(prints) < FLIP_FROM:
        a, b = np.triu_indices(len(prints), 1)
        near = np.bitwise_count(prints[a] ^ prints[b]) <= MAX_BITS
        return a[near], b[near]
    found_a, found_b = [], []
    free = [i for i in range(64) if np.ptp(prints >> i & 1)]
    for n in range(1, MAX_BITS + 1):
        for bits in combinations(free, n):
            flipped = prints ^ np.int64(np.uint64(sum(1 << b for b in bits)).view(np.int64))
            at = np.minimum(np.searchsorted(prints, flipped), len(prints) - 1)
            a = np.flatnonzero((prints[at] == flipped) & (flipped > prints))
            found_a.append(a)
            found_b.append(at[a])
    return np.concatenate(found_a or [[]]).astype(int), np.concatenate(found_b or [[]]).astype(int)


def _group(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has a link, with the smallest of its linked group."""
    a, b = _links(prints)
    root = np.arange(len(prints))
    while True:
        smaller = root.copy()
        np.minimum.at(smaller, a, root[b])
        np.minimum.at(smaller, b, root[a])
        smaller = smaller[smaller]
        if np.array_equal(smaller, root):
            break
        root = smaller
    linked = np.flatnonzero(root != np.arange(len(prints)))
    return prints[linked], prints[root[linked]]


def _grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each key; rows arrive sorted by key and fingerprint.

    Runs of two, by far the most common, are compared all at once. The last
    key of a batch is held back, as its rows may go on in the next batch.
    """
    def link(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.array([], int)
        sizes = np.diff(starts, append=len(keys))
        two = starts[sizes == 2]
        two = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= MAX_BITS]
        found = [(prints[two + 1], prints[two])]
        found += [_group(prints[s:s + n]) for s, n in zip(starts[sizes > 2], sizes[sizes > 2])]
        a, b = (np.concatenate(side) for side in zip(*found))
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    held = (np.array([], np.int64), np.array([], np.int64))
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        keys, prints = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if not len(keys):
            continue
        waiting.append((keys, prints))
        if keys[0] == keys[-1] and (len(waiting) == 1 or waiting[-2][0][-1] == keys[0]):
            continue
        keys, prints = (np.concatenate(x) for x in zip(*waiting))
        cut = np.searchsorted(keys, keys[-1])
        yield link(keys[:cut], prints[:cut])
        waiting = [(keys[cut:], prints[cut:])]
    if waiting:
        yield link(*(np.concatenate(x) for x in zip(*waiting)))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """(``key``, ``fingerprint``, ``component_id``) for every document: the smallest
    key reachable over links between fingerprints at most two bits apart."""
    prints = stage(with_fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("_first"))
    keyed = distinct.select("fingerprint").mapInArrow(_keys, "bucket bigint, fingerprint bigint")
    links = (keyed.repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
             .mapInArrow(_grouped, "a bigint, b bigint"))
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = labelled.groupBy("component").agg(F.min("_first").alias("component_id"))
    by_print = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     shingle_words: int = 3) -> DataFrame:
    """The documents without near duplicates: each group keeps one row, the one with
    the smallest key. Rows without a key come last, and of rows with equal keys one stays."""
    place = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"),
                     F.monotonically_increasing_id().alias("row"))
    # Written once, as row numbers may differ when the documents are read again.
    rows = stage(docs.select(F.struct(*docs.columns).alias("document"), place.alias("place")), "numbered-documents")
    groups = near_duplicates(rows.select("place", F.col(f"document.{text}").alias("text")), "place", "text", shingle_words)
    others = groups.where("place.row != component_id.row").select(F.col("place.row").alias("row"))
    return rows.join(others, F.col("place.row") == F.col("row"), "left_anti").select("document.*")
