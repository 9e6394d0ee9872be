"""Nearest neighbours by learned partitions.

The exact neighbour graph of a bounded sample is cut into balanced parts with few neighbours torn apart.
A small softmax network learns which parts hold the neighbours of a vector. Every vector is stored under
its most probable part; a query visits several of its most probable parts and is compared exactly, on the
original vectors, with all that is stored there.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linework.session import materialize

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column, size: int) -> Column:
    """Neither null nor zero, of the given size, all components finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return vector.isNotNull() & (F.size(vector) == size) & F.forall(vector, number) & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def neighbour_graph(points: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` nearest other points of each point."""
    squares = (points**2).sum(1)
    near = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), 512):
        rows = np.arange(start, min(start + 512, len(points)))
        distance = squares - 2 * points[rows] @ points.T
        distance[np.arange(len(rows)), rows] = np.inf
        near[rows] = np.argpartition(distance, k - 1, axis=1)[:, :k]
    return near


def balanced_parts(points: np.ndarray, near: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """A part for each point: halves are split again and again, first along the widest direction, then by
    swapping equally many points that have more neighbours on the other side."""
    part = np.zeros(len(points), np.int64)
    count = 1
    while count < parts:
        halved = part.copy()
        for p in range(count):
            mine = np.flatnonzero(part == p)
            spread = points[mine] - points[mine].mean(0)
            along = spread @ np.linalg.svd(spread, full_matrices=False)[2][0]
            side = np.zeros(len(points), np.int64)
            side[mine] = 1
            side[mine[np.argsort(along, kind="stable")[len(mine) // 2:]]] = -1
            for _ in range(rounds):
                pull = side[near[mine]].sum(1) + np.bincount(near[mine].ravel(), np.repeat(side[mine], near.shape[1]),
                                                             len(points))[mine]
                gain = -pull * side[mine]  # neighbours across minus neighbours beside it
                left, right = (mine[side[mine] == s][np.argsort(-gain[side[mine] == s], kind="stable")] for s in (1, -1))
                best = {m: g for m, g in zip(mine, gain, strict=True)}
                swap = sum(best[a] + best[b] > 2 for a, b in zip(left, right, strict=False))
                if not swap:
                    break
                swap = max(1, swap // 2)  # not all at once: neighbours would change places
                side[left[:swap]], side[right[:swap]] = -1, 1
            halved[mine[side[mine] == -1]] += count
        part, count = halved, count * 2
    return part


class Router:
    """A softmax network from vectors to the parts that hold their neighbours."""

    def __init__(self, points: np.ndarray, near: np.ndarray, part: np.ndarray, parts: int,
                 hidden: int = 128, steps: int = 300):
        random = np.random.default_rng(5)
        self.mean, self.scale = points.mean(0), points.std() + 1e-9
        target = np.zeros((len(points), parts))
        for column in (part, *part[near].T):
            target[np.arange(len(points)), column] += 1 / (1 + near.shape[1])
        size = points.shape[1]
        self.weights = [random.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden), np.zeros((hidden, parts)), np.zeros(parts)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        x = (points - self.mean) / self.scale
        for step in range(1, steps + 1):
            h = np.maximum(x @ self.weights[0] + self.weights[1], 0)
            error = (self.softmax(h @ self.weights[2] + self.weights[3]) - target) / len(x)
            back = error @ self.weights[2].T * (h > 0)
            for k, g in enumerate((x.T @ back, back.sum(0), h.T @ error, error.sum(0))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                self.weights[k] -= 0.01 * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-9)

    @staticmethod
    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def probabilities(self, points: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return self.softmax(np.maximum((points - self.mean) / self.scale @ w1 + b1, 0) @ w2 + b2)


def visits_needed(router: Router, points: np.ndarray, unseen: np.ndarray, k: int, recall: float) -> int:
    """How many parts queries must visit to find the share ``recall`` of their ``k`` nearest ``points``,
    measured on ``unseen`` vectors that the router was not trained on."""
    distance = (points**2).sum(1) - 2 * unseen @ points.T
    near = np.argpartition(distance, k - 1, axis=1)[:, :k]
    home = router.probabilities(points).argmax(1)
    order = np.argsort(-router.probabilities(unseen), axis=1, kind="stable")
    place = np.take_along_axis(np.argsort(order, axis=1), home[near], axis=1)
    found = np.cumsum(np.bincount(place.ravel(), minlength=order.shape[1])) / place.size
    return int(np.searchsorted(found, recall)) + 1


def nearest(ids: np.ndarray, points: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest ids with another id than the query's, and their distances; ties to smaller ids.

    ``ids`` ascend; an id that several points have counts once, with its nearest point."""
    distance = np.sqrt(((points - query)**2).sum(1))
    first = np.flatnonzero(np.diff(ids, prepend=ids[0] - 1))
    if len(first) < len(ids):
        ids, distance = ids[first], np.minimum.reduceat(distance, first)
    distance[ids == query_id] = np.inf
    if k < len(distance):
        rows = np.flatnonzero(distance <= np.partition(distance, k - 1)[k - 1])
    else:
        rows = np.arange(len(distance))
    rows = rows[np.isfinite(distance[rows])]
    rows = rows[np.lexsort((ids[rows], distance[rows]))][:k]
    return ids[rows], distance[rows]


def search(vectors: DataFrame, is_query: Column, k: int = 10, parts: int = 16, recall: float = 0.95,
           sample_rows: int = 4096, block: int = 20_000) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) that ``is_query``: its ``k`` nearest other rows found.

    Returns query_id, rank (from 1), vec_id, score (Euclidean distance in double precision), ties to the
    smaller vec_id. The parts are learned from up to ``sample_rows`` vectors; every vector is indexed. Each
    query visits its most probable parts: as many as unseen vectors of the sample need to find the share
    ``recall`` of their neighbours, and more while those hold too few candidates. Parts are compared in
    blocks of ``block`` vectors with at most about as many queries, so neither one very common vector nor many
    queries fill a task. An id in several rows counts once, with its nearest vector, as a query and as a neighbour.
    Vectors that are null, zero, not finite, or of another size than most take no part, and rows without an id neither.
    """
    sizes = vectors.where("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    schema = "vec_id long, embedding array<double>, asks boolean, parts array<int>"
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"), common["size"])).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").toArrow()
    points = np.unique(matrix(sample.column(0)), axis=0) if len(sample) else np.empty((0, 1))
    while parts > 1 and len(points) < 32 * parts:
        parts //= 2
    visits = parts
    if parts > 1:
        points = np.random.default_rng(3).permutation(points)
        unseen, points = np.split(points, [len(points) // 10])
        near = neighbour_graph(points, k)
        router = Router(points, near, balanced_parts(points, near, parts), parts)
        visits = visits_needed(router, points, unseen, k, recall)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chosen = (np.argsort(-router.probabilities(matrix(batch.column("embedding"))), axis=1, kind="stable")
                          if parts > 1 else np.zeros((batch.num_rows, 1), int))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(chosen.astype(np.int32)), pa.list_(pa.int32()))],
                                                 names=["vec_id", "embedding", "asks", "parts"])

    routed = materialize(rows.mapInArrow(route, schema))
    stored = routed.select("vec_id", "embedding", F.col("parts")[0].alias("part"))
    held = {r["part"]: r["count"] for r in stored.groupBy("part").count().collect()}  # one row per part
    if not held:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    blocks = F.create_map(*[F.lit(x) for p in range(parts) for x in (p, max(1, -(-held.get(p, 0) // block)))])
    counts = F.create_map(*[F.lit(x) for p in range(parts) for x in (p, held.get(p, 0))])
    # Parts before the last visited one hold fewer than k + 1 vectors, or are among the first visits.
    before = lambda i: F.aggregate(F.slice("parts", 1, i), F.lit(0).cast("long"), lambda n, p: n + counts[p])
    visited = F.filter(F.transform("parts", lambda p, i: F.when((i < visits) | (before(i) <= k), p)), lambda p: p.isNotNull())
    asking = routed.where("asks")
    groups = max(1, -(-asking.count() // block))
    asked = (asking.select(F.col("vec_id").alias("query_id"), "embedding", F.explode(visited).alias("part"))
             .select("query_id", "embedding", "part", F.explode(F.sequence(F.lit(0), blocks[F.col("part")] - 1)).alias("block"),
                     F.pmod(F.xxhash64("query_id"), F.lit(groups)).cast("int").alias("queries")))
    stored = stored.select("*", F.pmod(F.xxhash64("vec_id"), blocks[F.col("part")]).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("queries"))

    def compare(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(queries) and len(candidates):
            candidates = candidates.sort_by("vec_id")
            ids, held_here = candidates.column("vec_id").to_numpy(), matrix(candidates.column("embedding"))
            for query_id, query in zip(queries.column("query_id").to_pylist(), matrix(queries.column("embedding")), strict=True):
                found, distance = nearest(ids, held_here, query_id, query, k)
                out.append((np.full(len(found), query_id), found, distance))
        return pa.table([np.concatenate(c) for c in zip(*out, strict=True)], names=["query_id", "vec_id", "score"])

    keys = ["part", "block", "queries"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(compare, FOUND)
    # Both the grouping and the ranks need a query's rows together: one shuffle of at most k rows per query and block.
    found = found.repartition("query_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))
