"""Approximate nearest neighbours by learned partitions.

On a bounded sample, the neighbour graph is cut into parts of equal size with few edges between them,
and a small classifier learns to tell a vector's part. Every vector is filed under its most probable
part. A query searches its several most probable parts: as many as it takes to find the wanted share of
neighbours within the sample. All inner products there are exact.

Parts are searched in blocks of bounded size, of queries and of candidates, so no part is gathered in
one task. Equal vectors are filed once with their smallest ids, which is all that a result can hold of
them. Null and zero vectors, and those with null or non-finite components or another length than the
first sampled one, take no part. Repeated ids count as separate rows. Ties go to the smaller id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lineagebook.session import cut_lineage
from lineagebook.sources.tables import read_table

SAMPLE = 4000
PARTS = 16
FOUND = 0.95
CANDIDATE_BLOCK = 20_000
QUERY_BLOCK = 4_000


def usable(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` (vec_id, embedding) that can be compared."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def balanced_parts(graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.05) -> np.ndarray:
    """Parts of about equal size for the nodes of a neighbour ``graph`` (n x k), with few edges cut.

    Parts grow from far-apart nodes along the graph; then nodes move, most eager first, to the part
    that most of their neighbours are in, as long as it has room."""
    n = len(graph)
    room = math.ceil(slack * n / parts)
    rows = np.repeat(np.arange(n), graph.shape[1])
    rows, other = np.concatenate([rows, graph.ravel()]), np.concatenate([graph.ravel(), rows])
    part = np.arange(n) * parts // n
    for _ in range(rounds):
        pull = np.bincount(rows * parts + part[other], minlength=n * parts).reshape(n, parts).astype(float)
        pull[np.arange(n), part] += 0.5
        wishes, sizes = np.argsort(-pull, axis=1, kind="stable"), np.zeros(parts, int)
        for v in np.argsort(np.sort(pull, axis=1)[:, -2] - pull.max(1), kind="stable"):
            part[v] = next(p for p in wishes[v] if sizes[p] < room)
            sizes[part[v]] += 1
    return part


class Router:
    """A softmax over parts for unit vectors, and how many parts a query searches."""

    def __init__(self, sample: np.ndarray, parts: int = PARTS, found: float = FOUND, neighbours: int = 20):
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        near = unit @ unit.T
        np.fill_diagonal(near, -np.inf)
        k = min(neighbours, len(unit) - 1)
        self.dimensions, self.weights, self.probes = sample.shape[1], np.zeros((sample.shape[1] + 1, 1)), 1
        if k < 1 or len(unit) < 4 * parts:
            return
        graph = np.argpartition(-near, k - 1, axis=1)[:, :k]
        part = balanced_parts(graph, parts)
        x, y = np.column_stack([unit, np.ones(len(unit))]), np.eye(parts)[part]
        w, m, v = (np.zeros((x.shape[1], parts)) for _ in range(3))
        for step in range(1, 301):
            p = np.exp(x @ w - (x @ w).max(1, keepdims=True))
            g = x.T @ (p / p.sum(1, keepdims=True) - y) / len(x) + 1e-4 * w
            m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
            w -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        self.weights = w
        order = self.route(sample, parts)
        place = np.argsort(order, axis=1)  # at which probe a query reaches each part
        reached = np.take_along_axis(place, order[:, 0][graph], axis=1)
        share = np.array([(reached < probes).mean() for probes in range(1, parts + 1)])
        self.probes = int(np.argmax(share >= found)) + 1

    def route(self, vectors: np.ndarray, count: int | None = None) -> np.ndarray:
        """Each vector's most probable parts, best first."""
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scores = unit @ self.weights[:-1] + self.weights[-1]
        return np.argsort(-scores, axis=1, kind="stable")[:, :count or self.probes]


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def routed(vectors: DataFrame, router: Router, count: int) -> DataFrame:
    """``vectors`` with their ``count`` most probable parts as ``parts``."""
    def run(stream):
        for batch in stream:
            if batch.num_rows:
                parts = router.route(matrix(batch.column("embedding")), count)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(parts), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "parts"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{types}, parts array<int>")


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, sample: int = SAMPLE) -> DataFrame:
    """The ``k`` nearest of ``vectors`` for each of ``queries`` (both vec_id, embedding), without the
    query's own id: query_id, rank, vec_id and score, the inner product."""
    rows = usable(vectors)
    same = Window.partitionBy("embedding").orderBy("vec_id")
    filed = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).groupBy("embedding").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"))
    filed = cut_lineage(filed)
    chosen = filed.orderBy(F.xxhash64("embedding"), F.element_at("ids", 1)).limit(sample).toArrow()["embedding"].to_pylist()
    length = len(chosen[0]) if chosen else 0
    router = Router(np.array([v for v in chosen if len(v) == length], float).reshape(-1, max(length, 1)))
    right = F.size("embedding") == length
    filed = cut_lineage(routed(filed.where(right), router, 1).select("embedding", "ids", F.get("parts", F.lit(0)).alias("part")))
    asked = routed(usable(queries).where(right), router, router.probes).withColumn("part", F.explode("parts")).drop("parts")
    asked = cut_lineage(asked)

    # Blocks by the counts of each part: a grid of query blocks and candidate blocks.
    blocks = lambda df, size, name: df.groupBy("part").agg(F.ceil(F.count("*") / size).cast("int").alias(name))
    grid = blocks(filed, CANDIDATE_BLOCK, "c").join(blocks(asked, QUERY_BLOCK, "q"), "part")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(grid, "part").withColumn("qb", F.pmod(F.xxhash64("vec_id"), "q").cast("int")).withColumn("cb", each("c"))
    right_side = filed.join(grid, "part").withColumn("cb", F.pmod(F.xxhash64("ids"), "c").cast("int")).withColumn("qb", each("q"))

    def search(asked: pa.Table, known: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if asked.num_rows and known.num_rows:
            candidates, ids = matrix(known["embedding"]), known["ids"].combine_chunks()
            starts, flat = ids.offsets.to_numpy(), ids.values.to_numpy()
            first = flat[starts[:-1]]
            names, points = asked["vec_id"].to_numpy(), matrix(asked["embedding"])
            top = min(k + 1, len(candidates))
            for a in range(0, len(names), 256):
                scores = points[a:a + 256] @ candidates.T
                least = -np.partition(-scores, top - 1, axis=1)[:, top - 1]
                for name, s, low in zip(names[a:a + 256], scores, least):
                    at = np.flatnonzero(s >= low)
                    at = at[np.lexsort((first[at], -s[at]))[:top]]
                    own = np.concatenate([flat[starts[i]:starts[i + 1]] for i in at])
                    score = np.repeat(s[at], starts[at + 1] - starts[at])
                    other = own != name
                    own, score = own[other], score[other]
                    best = np.lexsort((own, -score))[:k]
                    found.append((np.full(len(best), name), own[best], score[best]))
        query, vec, score = map(np.concatenate, zip(*found))
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    keys = ["part", "qb", "cb"]
    found = left.select(*keys, "vec_id", "embedding").groupBy(*keys).cogroup(
        right_side.select(*keys, "ids", "embedding").groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors)
