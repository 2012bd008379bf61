"""Removal of passages that occur earlier in the corpus, byte for byte.

A byte goes when it lies in a string of ``MIN_BYTES`` bytes that also starts
earlier: in a document with a smaller key, or before in the same document.

Candidates. Every window of ``MIN_BYTES`` bytes is named after the smallest
hash of the shorter strings in it, so equal windows share a name. Neighbouring
windows mostly share one too and form a run. Only runs whose name occurs more
than once can hold repeats; their text is gathered by name.

Repeats. Each task joins the gathered snippets into one text and builds its
Burrows-Wheeler transform. Breadth-first backward extension of the intervals
of the transform finds the boundaries between suffixes with a common prefix
of 0 bytes, then 1, 2 and so on, and stops at the minimum length. Suffixes
without a boundary between them then agree in at least that many bytes; all
but the earliest of them are repeats.

A text of which an earlier document is an exact copy goes as a whole, without a
search. Copies of one snippet within a batch are decided before the shuffle, and
hashes that are common in the corpus name a window only if nothing rarer is
in it, so a passage or line shared by very many documents does not gather in
one task. Where a name still holds more text than one transform takes, each of
its windows is named after all of its bytes instead and goes on without text.

A null text is empty. Rows with the same key and text are one document and
get the same result; rows without a key come before all others, in an order
given by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.workers import release_memory
from windtally.session import stage

MIN_BYTES = 100
GRAM = 32
PIECE = 1 << 16          # windows hashed at a time
POSITION = np.uint64(2 * PIECE - 1)
BLOCK_BYTES = 3 << 19    # snippet text per Burrows-Wheeler transform
COMMON_PLACES = 1_000    # places from which a string counts as common
COMMON_SLOTS = 1 << 22
START_BITS = 40          # a place is a 23-bit tag of the text and a start in it
FIRST_KEY = -(1 << 63)   # rows without a key are numbered from here

_MULTIPLIERS = [pow(1099511628211, 1 << i, 1 << 64) for i in range(5)]


def _grams(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``GRAM`` bytes."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    for i, factor in enumerate(_MULTIPLIERS):
        hashes = hashes[:-(1 << i)] * np.uint64(factor) + hashes[1 << i:]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(32))


def _utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes in a row, and where each text starts and ends; null is empty."""
    _, offsets, data = text.buffers()
    return (np.frombuffer(data or b"", np.uint8),
            np.frombuffer(offsets, np.int32)[text.offset:text.offset + len(text) + 1].astype(np.int64))


def window_runs(data: np.ndarray, borders: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of windows with one name: (name, text, start in it, windows, times the
    name's string occurs in the run: 1, or 2 for more), in pieces of bounded size."""
    ends = np.maximum(borders[1:] - MIN_BYTES + 1, borders[:-1])
    edges = np.unique(np.concatenate([borders, ends]))
    for at in range(int(borders[0]), int(borders[-1]) - MIN_BYTES + 1, PIECE):
        hashes = _grams(data[at:min(at + PIECE + MIN_BYTES - 1, int(borders[-1]))])
        is_common = common[(hashes & np.uint64(COMMON_SLOTS - 1)).astype(np.int64)]
        # The lowest bits hold the position: of equal strings the first one counts,
        # and it moves on between two equal windows.
        smallest = (hashes >> np.uint64(1) | is_common.astype(np.uint64) << np.uint64(63)) & ~POSITION
        smallest |= np.arange(len(hashes), dtype=np.uint64)
        width, reach = 1, MIN_BYTES - GRAM + 1
        while width < reach:
            step = min(width, reach - width)
            smallest = np.minimum(smallest[:-step], smallest[step:])
            width += step
        names = smallest | POSITION
        inside = edges[np.searchsorted(edges, at):np.searchsorted(edges, at + len(names))] - at
        starts = np.union1d(np.flatnonzero(names[1:] != names[:-1]) + 1, np.append(0, inside))
        stops = np.append(starts[1:], len(names))
        moves = np.append(0, np.cumsum(smallest[1:] != smallest[:-1]))
        text = np.searchsorted(borders, starts + at, side="right") - 1
        kept = starts + at < ends[text]
        starts, stops, text = starts[kept], stops[kept], text[kept]
        name = (hashes[(smallest[starts] & POSITION).astype(np.int64)] >> np.uint64(1)).astype(np.int64)
        yield (name, text, starts + at - borders[text], stops - starts,
               1 + (moves[stops - 1] > moves[starts]).astype(np.int64))


def _common_strings(texts: DataFrame) -> np.ndarray:
    """Which hash slots hold strings found in more than ``COMMON_PLACES`` places.

    Each task counts all strings of its texts and passes on the slots that hold
    more than chance puts there. Any answer gives right results; it only
    decides how work is spread.
    """
    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.zeros(COMMON_SLOTS, dtype=np.int64)
        for batch in batches:
            data, borders = _utf8(batch.column(0))
            for at in range(int(borders[0]), int(borders[-1]) - GRAM + 1, PIECE):
                hashes = _grams(data[at:min(at + PIECE + GRAM - 1, int(borders[-1]))])
                np.add.at(places, (hashes & np.uint64(COMMON_SLOTS - 1)).astype(np.int64), 1)
        places -= 2 * int(places.sum()) // COMMON_SLOTS
        many = np.flatnonzero(places > 1)
        for at in range(0, len(many), PIECE):
            part = many[at:at + PIECE]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(places[part])], ["slot", "places"])

    found = (texts.mapInArrow(slots, "slot bigint, places bigint").groupBy("slot").agg(F.sum("places").alias("places"))
             .where(F.col("places") > COMMON_PLACES).select("slot").toPandas())
    common = np.zeros(COMMON_SLOTS, dtype=bool)
    common[found["slot"].to_numpy(dtype=np.int64)] = True
    return np.packbits(common)


def _runs(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Every run of windows of every (document, tag, text): name, document, place,
    number of windows, and how often its name's string occurs."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.unpackbits(common).astype(bool)
        for batch in batches:
            keys, tags = (batch.column(i).to_numpy() for i in (0, 1))
            for name, text, start, n, times in window_runs(*_utf8(batch.column(2)), slots):
                columns = name, keys[text], start | tags[text] << START_BITS, n, times
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 ["name", "_doc", "place", "n", "times"])

    return docs.mapInArrow(scan, "name bigint, _doc bigint, place bigint, n bigint, times bigint")


def _later_copies(keys: list[np.ndarray], doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with equal keys: the row that comes first, and which rows come after it."""
    order = np.lexsort((place, doc, *keys))
    new = np.zeros(len(order), dtype=bool)
    new[:1] = True
    for k in keys:
        new[1:] |= k[order][1:] != k[order][:-1]
    first = np.empty(len(order), dtype=np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return first, (doc != doc[first]) | (place != place[first])


def _single_windows(texts: list[memoryview], doc: np.ndarray, place: np.ndarray,
                    n: np.ndarray) -> Iterator[tuple[list[np.ndarray], bytes | None]]:
    """The windows of some runs one by one, named after all of their bytes: columns
    (name, document, place, windows, digest) of first copies, with an empty snippet,
    and of later copies, joined where they are neighbours, with none."""
    total = np.cumsum(n)
    for runs in np.split(np.arange(len(n)), np.flatnonzero(np.diff(total // (4 * PIECE))) + 1):
        owner = np.repeat(runs, n[runs])
        at = place[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(n[runs]) - n[runs], n[runs])
        hashes = b"".join(xxhash.xxh3_128_digest(texts[r][i:i + MIN_BYTES]) for r in runs.tolist() for i in range(n[r]))
        name, digest = (np.frombuffer(hashes, np.int64).reshape(-1, 2) & np.int64((1 << 63) - 1)).T
        of = doc[owner]
        _, later = _later_copies([digest, name], of, at)
        yield [c[~later] for c in (name, of, at, np.ones_like(at), digest)], b""
        copies = np.flatnonzero(later)
        if len(copies):
            begins = np.flatnonzero(np.append(True, (np.diff(copies) != 1) | (np.diff(owner[copies]) != 0)))
            first = copies[begins]
            yield [~np.abs(of[first]), of[first], at[first], np.diff(begins, append=len(copies)), digest[first]], None


def _snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each run that may repeat, to be gathered by name.

    Later copies of a snippet in the same batch are repeats already; they go
    on without text, spread by document. Runs of a name with too much text for
    one task are taken apart.
    """
    columns = ["name", "_doc", "place", "n", "digest", "snippet"]
    for batch in batches:
        data, borders = _utf8(batch.column(2))
        runs = batch.column(3)
        name, place, n, large = (c.to_numpy(zero_copy_only=False) for c in runs.flatten().flatten())
        text = np.repeat(np.arange(batch.num_rows), np.diff(runs.offsets.to_numpy()))
        mine = place >> START_BITS == batch.column(1).to_numpy()[text]
        name, place, n, large, text = name[mine], place[mine], n[mine], large[mine], text[mine]
        if not len(name):
            continue
        starts = borders[text] + (place & ((1 << START_BITS) - 1))
        stops = starts + n + MIN_BYTES - 1
        view = memoryview(data)
        texts = [view[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
        digest = np.fromiter((xxhash.xxh3_64_intdigest(t) >> 1 for t in texts), np.int64, len(texts))
        doc = batch.column(0).to_numpy()[text]
        _, later = _later_copies([digest, name], doc, place)
        spread = np.where(later, ~np.abs(doc), name)
        apart = np.flatnonzero(large & ~later)
        whole = np.flatnonzero(~large | later)
        snippets = pa.array([None if later[i] else texts[i].tobytes() for i in whole.tolist()], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[whole]) for c in (spread, doc, place, n, digest)] + [snippets], columns)
        if len(apart):
            for found, snippet in _single_windows([texts[i] for i in apart.tolist()], doc[apart], place[apart], n[apart]):
                snippets = pa.array([snippet] * len(found[0]), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found] + [snippets], columns)


def _sorted_positions(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in order of (high, low, position), and the rank of each position's pair."""
    n = len(high)
    bits = n.bit_length()
    if int(high.max()).bit_length() + int(low.max()).bit_length() + bits <= 63:
        width = int(low.max()).bit_length()
        packed = np.sort(((high << width | low) << bits) | np.arange(n))
        order, pairs = packed & ((1 << bits) - 1), packed >> bits
        new = np.diff(pairs, prepend=pairs[0]) != 0
    else:
        order = np.lexsort((low, high))
        new = np.zeros(n, dtype=bool)
        new[1:] = (np.diff(high[order]) != 0) | (np.diff(low[order]) != 0)
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.cumsum(new)
    return order, rank


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Start positions sorted by their first ``depth`` symbols, then by position."""
    rank, width = symbols, 1
    order = None
    while width < depth:
        step = min(width, depth - width)
        follows = np.zeros(len(rank), dtype=np.int64)
        follows[:-step] = rank[step:] + 1
        if width < 4:
            rank = rank * (int(follows.max()) + 1) + follows
        else:
            order, rank = _sorted_positions(rank, follows)
            if rank[order[-1]] == len(rank) - 1:
                break
        width += step
    return order


def prefix_boundaries(transform: np.ndarray, min_length: int) -> np.ndarray:
    """Rows of a Burrows-Wheeler transform that share less than ``min_length``
    symbols with the row before, found by common prefix length 0, 1, 2, ...

    An interval holds the rows that start with one string. Put each symbol
    that precedes it in front: the rows of the longer string form an interval
    again, and where no boundary was known behind it, one is found now.
    """
    n = len(transform)
    by_symbol = np.argsort(transform, kind="stable")
    to_row = np.empty(n, dtype=np.int64)
    to_row[by_symbol] = np.arange(n)
    same = transform[by_symbol][1:] == transform[by_symbol][:-1]
    following = np.full(n, n, dtype=np.int64)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    preceding = np.full(n, -1, dtype=np.int64)
    preceding[by_symbol[1:][same]] = by_symbol[:-1][same]

    boundary = np.zeros(n + 1, dtype=bool)
    boundary[[0, n]] = True
    low, high = np.array([0]), np.array([n - 1])
    for length in range(min_length):
        sizes = high - low + 1
        rows = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        first = to_row[rows[preceding[rows] < np.repeat(low, sizes)]]
        last = to_row[rows[following[rows] > np.repeat(high, sizes)]]
        first.sort()
        last.sort()
        new = ~boundary[last + 1] if length else np.ones(len(last), dtype=bool)
        low, high = first[new], last[new]
        boundary[high + 1] = True
        if not len(low):
            break
    return boundary[:n]


def repeated_windows(snippets: list[bytes], windows: np.ndarray) -> list[tuple[int, int, int]]:
    """Windows that equal an earlier one, as (snippet, first window, windows).

    Snippets come in corpus order; ``windows`` holds how many of each start in it.
    """
    text = np.frombuffer(b"".join(snippets), np.uint8)
    symbols = np.append(text.astype(np.int64) + 1, 0)
    order = suffix_order(symbols, MIN_BYTES)
    boundary = prefix_boundaries(symbols[order - 1].astype(np.uint16), MIN_BYTES)

    sizes = np.array([len(s) for s in snippets])
    begins = np.cumsum(sizes) - sizes
    is_window = np.zeros(len(symbols) + 1, dtype=np.int64)
    np.add.at(is_window, begins, 1)
    np.add.at(is_window, begins + windows, -1)
    is_window = np.cumsum(is_window)[:-1].astype(bool)

    position = np.where(is_window[order], order, len(symbols))
    earliest = np.minimum.reduceat(position, np.flatnonzero(boundary))
    repeated = np.zeros(len(symbols) + 1, dtype=np.int8)
    repeated[order] = is_window[order] & (order != earliest[np.cumsum(boundary) - 1])
    edges = np.diff(repeated, prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(begins, starts, side="right") - 1
    return list(zip(owner.tolist(), (starts - begins[owner]).tolist(), (ends - starts).tolist()))


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of the gathered snippets; rows arrive sorted by name."""
    def search(rows: pa.Table) -> pa.RecordBatch:
        decided = rows.filter(rows["snippet"].is_null())
        rows = rows.filter(rows["snippet"].is_valid())
        found = [[decided[c].to_numpy() for c in ("_doc", "place", "n")]]
        if rows.num_rows:
            name, doc, place, n, digest = (rows[c].to_numpy() for c in ("name", "_doc", "place", "n", "digest"))
            first, later = _later_copies([digest, name], doc, place)
            found.append([doc[later], place[later], n[later]])
            own = np.unique(first)
            own = own[pc.binary_length(rows["snippet"]).to_numpy()[own] > 0]
            own = own[np.lexsort((place[own], doc[own]))]
            spans = repeated_windows(rows["snippet"].take(pa.array(own)).to_pylist(), n[own]) if len(own) else []
            if spans:
                owner, start, length = np.array(spans, dtype=np.int64).T
                found.append([doc[own[owner]], place[own[owner]] + start, length])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                          ["_doc", "place", "n"])

    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            part = batch.slice(at, 4096)
            waiting.append(part)
            size += part.column("snippet").nbytes
            if size >= BLOCK_BYTES:
                rows = pa.Table.from_batches(waiting)
                cut = int(np.searchsorted(rows["name"].to_numpy(), part.column("name")[-1].as_py()))
                if cut:
                    yield search(rows.slice(0, cut))
                    waiting = rows.slice(cut).combine_chunks().to_batches()
                    size = sum(b.column("snippet").nbytes for b in waiting)
    if waiting:
        yield search(pa.Table.from_batches(waiting))


def _cut(text: pa.Array, tag: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text's bytes outside its repeated windows, with what was removed."""
    data, borders = _utf8(text)
    out = []
    for start, end, own, runs in zip(borders[:-1], borders[1:], tag, spans):
        mine = data[start:end]
        edges = np.zeros(len(mine) + 1, dtype=np.int32)
        if runs.is_valid:
            place, n = (runs.values.field(c).to_numpy() for c in ("place", "n"))
            right = place >> START_BITS == own.as_py()
            first = place[right] & ((1 << START_BITS) - 1)
            np.add.at(edges, first, 1)
            np.add.at(edges, first + n[right] + MIN_BYTES - 1, -1)
        removed = np.cumsum(edges)[:-1] > 0
        out.append({"kept": mine[~removed].tobytes(), "n_removed": int(removed.sum()),
                    "n_spans": int(np.count_nonzero(np.diff(removed.astype(np.int8), prepend=0) == 1))})
    cut = pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))
    out.clear()
    release_memory()
    return cut


def _readable(kept: pa.Array) -> pa.Array:
    """Bytes as text, without characters that a cut has split."""
    texts = pa.array([k.as_py() and k.as_py().decode(errors="ignore") for k in kept], pa.string())
    release_memory()
    return texts


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The documents with ``_doc``, their key, and ``_tag``, which tells texts of one key apart.

    Documents without a key are told apart by 62 bits of their text's hash.
    """
    code = F.xxhash64(F.coalesce(text, F.lit("")))
    return docs.withColumns({
        "_doc": F.coalesce(F.col(key).cast("bigint"), F.lit(FIRST_KEY) + F.shiftrightunsigned(code, 2)),
        "_tag": code.bitwiseAND(F.lit((1 << 23) - 1))})


def _several(runs: DataFrame) -> DataFrame:
    """The runs whose name occurs more than once, marked as ``large`` where all of them
    together hold too much text for one task."""
    same = Window.partitionBy("name")
    counted = runs.select("*", F.sum("times").over(same).alias("_all"),
                          (F.sum(F.col("n") + MIN_BYTES - 1).over(same) > BLOCK_BYTES).alias("large"))
    return counted.where("_all > 1").select("name", "_doc", "place", "n", "large")


def _by_document(found: DataFrame, *columns: str) -> DataFrame:
    """What was found, gathered by document: its key and the tag of its text."""
    return found.groupBy("_doc", F.shiftright("place", START_BITS).alias("_tag")).agg(
        F.collect_list(F.struct(*columns)).alias("_found"))


def _copies(keyed: DataFrame, text: str) -> DataFrame:
    """Documents whose text equals that of an earlier one, found by 128 bits of its hash,
    with ``n``, the number of windows in it."""
    windows = F.octet_length(text) - MIN_BYTES + 1
    codes = keyed.where(windows > 0).select(
        "_doc", "_tag", windows.cast("bigint").alias("n"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))
    first = codes.groupBy("a", "b").agg(F.min("_doc").alias("first"), F.max("_doc").alias("last")).where("last > first")
    return codes.join(first, ["a", "b"]).where("_doc > first").select("_doc", "_tag", "n").distinct()


def _named_snippets(keyed: DataFrame, text: str, copies: DataFrame | None = None) -> DataFrame:
    """The text around every string that may repeat, under the name to gather it by."""
    # All columns pass the joins, although few are used: the joins with the
    # documents then share one shuffle of them.
    others = [c for c in keyed.columns if c not in ("_doc", "_tag", text)]
    first = keyed if copies is None else keyed.join(copies, ["_doc", "_tag"], "left").where("_copied is null")
    first = first.select("_doc", "_tag", text, *others)
    runs = _runs(first, _common_strings(keyed.select(text)))
    return (keyed.join(_by_document(_several(runs), "name", "place", "n", "large"), ["_doc", "_tag"], "left")
            .select("_doc", "_tag", text, "_found", *others)
            .mapInArrow(_snippets, "name bigint, _doc bigint, place bigint, n bigint, "
                                   "digest bigint, snippet binary"))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", out: str = "repeats") -> DataFrame:
    """Add the column ``out``: ``kept`` (the remaining bytes), ``n_removed`` bytes and
    ``n_spans``, the number of maximal removed runs. ``key`` is an integer column.

    Texts are shuffled once if all columns of ``docs`` are used afterwards: leave
    out beforehand what is not.
    """
    keyed = _keyed(docs, key, text)
    copies = stage(_copies(keyed, text), "copies")
    whole = copies.select("_doc", F.shiftleft("_tag", START_BITS).alias("place"), "n")
    repeats = (_named_snippets(keyed, text, copies.withColumnRenamed("n", "_copied")).repartition("name")
               .sortWithinPartitions("name").mapInArrow(_repeats, "_doc bigint, place bigint, n bigint").union(whole))
    cut = F.arrow_udf(_cut, "kept binary, n_removed bigint, n_spans bigint")
    return (keyed.join(_by_document(repeats, "place", "n"), ["_doc", "_tag"], "left")
            .withColumn(out, cut(text, "_tag", "_found"))
            .drop("_doc", "_tag", "_found"))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts, all other columns
    unchanged. A character that a cut would split goes as a whole; a null text stays null."""
    readable = F.arrow_udf(_readable, "string")
    cleaned = remove_repeats(docs, key, text, "_repeats")
    return cleaned.withColumn(text, F.when(F.col(text).isNotNull(), F.when(
        F.col("_repeats.n_removed") > 0, readable("_repeats.kept")).otherwise(F.col(text)))).select(docs.columns)
