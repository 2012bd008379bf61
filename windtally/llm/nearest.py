"""Approximate nearest neighbours with learned partitions.

A bounded sample of vectors is linked to its nearest neighbours, and this graph
is cut into partitions of equal size with few links between them. A small
classifier then learns to tell from a vector in which partitions its neighbours
lie. Every vector of the table is filed under its most probable partition. A
query is compared exactly with the vectors of several partitions, from the most
probable down until together they are likely to hold ``PROBE_SHARE`` of its
neighbours.

Equal vectors are equally near, so only the ``k + 1`` smallest ids of each
distinct vector can ever be among the results; a vector that makes up a large
share of the table is searched and compared once. Partitions are compared in
blocks of bounded size.

Vectors that are null, all zero, or hold null or non-finite components take no
part, nor do those of another length than most have. Repeated rows count once. Ties go to the smaller id. With fewer than ``k`` candidates all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.text import in_share
from windtally.session import stage

SAMPLE_ROWS = 6_000       # bound of what the classifier is fitted on
GRAPH_NEIGHBOURS = 10
PARTITIONS = 16           # at least; a larger table gets one for every PARTITION_ROWS vectors
PARTITION_ROWS = 100_000
MOST_PARTITIONS = 128     # that the sample can teach to tell apart
PROBE_SHARE = 0.97
BLOCK_ROWS = 8_192        # vectors compared with a block of queries at a time
QUERY_ROWS = 1_024


@dataclass(frozen=True)
class Router:
    """Two-layer classifier from a vector to the partitions of its neighbours."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def probabilities(self, vectors: np.ndarray) -> np.ndarray:
        active = np.maximum(vectors @ self.hidden + self.hidden_bias, 0)
        scores = active @ self.out + self.out_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, neighbours: int) -> np.ndarray:
    """Positions of each vector's nearest others, found by comparing all of the sample."""
    squares = (vectors ** 2).sum(axis=1)
    found = []
    for at in range(0, len(vectors), 1_000):
        block = vectors[at:at + 1_000]
        distance = squares - 2 * block @ vectors.T
        distance[np.arange(len(block)), np.arange(at, at + len(block))] = np.inf
        found.append(np.argpartition(distance, neighbours, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_partitions(graph: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut the graph into parts of equal size with few links between them.

    Parts start as equal slices along the main directions of the vectors. In
    every round each vertex bids for the part most of its neighbours are in,
    and parts take the strongest bids up to their size.
    """
    n = len(vectors)
    part = np.zeros(n, dtype=np.int64)
    groups = [np.arange(n)]
    while len(groups) < parts:
        largest = max(range(len(groups)), key=lambda i: len(groups[i]))
        rows = groups.pop(largest)
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for i, rows in enumerate(groups):
        part[rows] = i
    room = -(-n // parts)
    for _ in range(rounds):
        links = np.zeros((n, parts))
        np.add.at(links, (np.repeat(np.arange(n), graph.shape[1]), part[graph].ravel()), 1)
        np.add.at(links, (graph.ravel(), np.repeat(part, graph.shape[1])), 1)
        gain = links - links[np.arange(n), part][:, None] + (np.arange(parts) == part[:, None]) * 0.5
        moved, free = np.full(n, -1), np.full(parts, room)
        for flat in np.argsort(-gain, axis=None, kind="stable"):
            vertex, to = divmod(int(flat), parts)
            if moved[vertex] < 0 and free[to]:
                moved[vertex] = to
                free[to] -= 1
        if np.array_equal(moved, part):
            break
        part = moved
    return part


def fit_router(vectors: np.ndarray, parts: int = PARTITIONS, width: int = 128, epochs: int = 40,
               seed: int = 0) -> Router:
    """Fit the classifier on a sample: its targets are the shares of each vector's
    neighbours per partition, so its output is an estimate of where to look."""
    neighbours = min(GRAPH_NEIGHBOURS, len(vectors) - 1)
    random = np.random.default_rng(seed)
    size = vectors.shape[1]
    w1, b1 = random.normal(0, np.sqrt(2 / size), (size, width)), np.zeros(width)
    w2, b2 = np.zeros((width, parts)), np.zeros(parts)
    if neighbours < 1:
        return Router(w1, b1, w2, b2)
    graph = neighbour_graph(vectors, neighbours)
    part = balanced_partitions(graph, vectors, parts)
    targets = np.zeros((len(vectors), parts))
    np.add.at(targets, (np.repeat(np.arange(len(vectors)), neighbours), part[graph].ravel()), 1 / neighbours)
    weights = [w1, b1, w2, b2]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(vectors))
        for at in range(0, len(order), 256):
            rows = order[at:at + 256]
            x = vectors[rows]
            active = np.maximum(x @ w1 + b1, 0)
            error = (Router(w1, b1, w2, b2).probabilities(x) - targets[rows]) / len(rows)
            back = (error @ w2.T) * (active > 0)
            step += 1
            for i, g in enumerate((x.T @ back, back.sum(axis=0), active.T @ error, error.sum(axis=0))):
                g = g + 1e-4 * weights[i]
                mean[i] += 0.1 * (g - mean[i])
                square[i] += 0.001 * (g * g - square[i])
                weights[i] -= 2e-3 * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return Router(w1, b1, w2, b2)


def _usable(vector: Column) -> Column:
    return (vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
            & F.exists(vector, lambda x: x != 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def _routed(vectors: DataFrame, router: Router, share: float, sizes: np.ndarray | None = None,
            least: int = 0) -> DataFrame:
    """Each row under its most probable partitions, up to ``share`` of the probability
    and until they hold ``least`` candidates; ``sizes`` has those of each partition."""
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chances = router.probabilities(_matrix(batch.column("vector")))
                order = np.argsort(-chances, axis=1, kind="stable")
                ranked = np.take_along_axis(chances, order, 1)
                wanted = np.cumsum(ranked, 1) - ranked < share
                if sizes is not None:
                    wanted |= np.cumsum(sizes[order], 1) - sizes[order] < least
                row, rank = np.nonzero(wanted)
                yield pa.RecordBatch.from_arrays(
                    [c.take(pa.array(row)) for c in batch.columns] + [pa.array(order[row, rank].astype(np.int32))],
                    batch.schema.names + ["part"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(route, f"{schema}, part int")


def nearest(vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
            parts: int | None = None, share: float = PROBE_SHARE) -> DataFrame:
    """The ``k`` nearest other rows found for every row that ``queries`` selects:
    ``query_id``, ``rank`` from 1, the neighbour's key and its Euclidean ``score``."""
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"),
                          queries.alias("asks")).where(_usable(F.col("vector")) & F.col("id").isNotNull())
    # The k + 1 smallest ids of a vector: one of them may be the query itself.
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("vector") == F.lit(lengths and lengths["size"]))
    same = Window.partitionBy("vector").orderBy("id")
    near_ids = (rows.select("id", "vector").distinct().withColumn("_n", F.row_number().over(same)).where(F.col("_n") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")))
    index = stage(near_ids.withColumn("code", F.xxhash64("vector")), "vectors")
    known = index.count()
    parts = parts or min(MOST_PARTITIONS, max(PARTITIONS, known // PARTITION_ROWS))
    sample = (index.where(in_share(F.col("code"), SAMPLE_ROWS, known)).orderBy("code").limit(SAMPLE_ROWS)
              .select("vector").toArrow())
    if not sample.num_rows:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias(key),
                           F.lit(0.0).alias("score")).limit(0)
    router = fit_router(_matrix(sample["vector"]), parts)

    filed = stage(_routed(index.select("vector", "ids", "code"), router, 1e-12), "filed-vectors")
    held = filed.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("ids")).alias("ids"))
    sizes = np.zeros(parts, dtype=np.int64)
    for row in held.collect():
        sizes[row["part"]] = row["ids"]
    # One row per partition.
    blocks = F.broadcast(held.select("part", F.ceil(F.col("rows") / BLOCK_ROWS).cast("int").alias("blocks")))
    filed = filed.join(blocks, "part").withColumn("block", F.pmod("code", "blocks").cast("int")).drop("blocks")
    asked = stage(rows.where("asks").groupBy("vector").agg(F.min("id").alias("question")), "questions")
    sought = (_routed(asked, router, share, sizes, k + 1).join(blocks, "part")
              .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks"))

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            stored = np.stack(right["vector"].to_numpy()).astype(np.float64)
            ids = right["ids"].to_numpy()
            first_ids = np.array([i[0] for i in ids])
            squares = (stored ** 2).sum(axis=1)
            take = min(k + 1, len(stored))
            for at in range(0, len(left), QUERY_ROWS):
                block = left.iloc[at:at + QUERY_ROWS]
                asked = np.stack(block["vector"].to_numpy()).astype(np.float64)
                rough = squares - 2 * asked @ stored.T
                # Rough values round differently: all that may be as near as the last one are ranked exactly.
                rounding = 8 * stored.shape[1] * np.finfo(float).eps * (squares.max() + (asked ** 2).sum(axis=1))
                reach = np.partition(rough, take - 1, axis=1)[:, take - 1] + rounding
                for question, vector, distances, limit in zip(block["question"], asked, rough, reach):
                    near = np.flatnonzero(distances <= limit)
                    scores = np.sqrt(((vector - stored[near]) ** 2).sum(axis=1))
                    best = np.lexsort((first_ids[near], scores))[:k + 1]
                    hits = sorted((s, i) for j, s in zip(near[best], scores[best]) for i in ids[j])[:k + 1]
                    found += [(question, i, s) for s, i in hits]
        return pd.DataFrame(found, columns=["question", "id", "score"])

    hits = (sought.groupBy("part", "block").cogroup(filed.groupBy("part", "block"))
            .applyInPandas(compare, "question bigint, id bigint, score double"))
    best = Window.partitionBy("question").orderBy("score", "id")
    hits = hits.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).groupBy("question").agg(
        F.sort_array(F.collect_list(F.struct("score", "id"))).alias("hits"))
    answers = hits.join(asked, "question").select("vector", "hits")
    own = F.slice(F.filter("hits", lambda h: h["id"] != F.col("query_id")), 1, k)
    return (rows.where("asks").select(F.col("id").alias("query_id"), "vector").distinct().join(answers, "vector")
            .select("query_id", F.posexplode(own).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), "hit.score"))
