"""Approximate nearest neighbours through low-dimensional stable projections.

Gaussian projections to a few dimensions keep distances in distribution: the
squared projected distance over the squared true one follows a chi-square law.
Vectors are dealt into blocks by their place in the projected space, and each block
is indexed by a kd-tree. A query visits the leaf nearest to it first and measures its
vectors exactly. Of the other leaves it visits those that the law does not rule out: in
the rest, anything nearer than its current k-th neighbour would, with the given
confidence, lie closer in the projected space. All queries that visit a leaf are measured
against it at once, as a product of matrices.

Each query is searched in its own block first. The distance of its k-th neighbour there
rules out, by the same law, all blocks that lie too far away, so a query visits the
blocks around it and not the whole table. Blocks that hold more rows than a task should,
as with many equal vectors, are split by hash, and so are the queries of a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize, materialize_counted

#: Projected dimensions (even, so that the chi-square law has a closed form), and vectors in a leaf.
PROJECTED, LEAF = 8, 512
#: Queries measured against a leaf at a time.
TILE = 256
#: Fewest sampled vectors in a block.
SAMPLED = 16


def chi_square_bound(confidence: float, dimensions: int = PROJECTED) -> float:
    """The value that a chi-square variable stays below with the given probability."""
    tail = lambda x: math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if tail(middle) > 1 - confidence else (low, middle)
    return high


def basis(length: int, seed: int = 7) -> np.ndarray:
    """The projection of vectors of a length, the same in every task."""
    return np.random.default_rng(seed).standard_normal((length, PROJECTED))


def halve(points: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and value at which each node of a full binary tree of ``depth`` levels splits ``points``."""
    axes, values, parts = np.zeros(2 ** depth, int), np.zeros(2 ** depth), {1: points}
    for node in range(1, 2 ** depth):
        part = parts.pop(node)
        if len(part):
            axes[node] = np.argmax(part.max(0) - part.min(0))
            values[node] = np.median(part[:, axes[node]])
        left = part[:, axes[node]] < values[node]
        parts[2 * node], parts[2 * node + 1] = part[left], part[~left]
    return axes, values


def block_of(points: np.ndarray, axes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The leaf, from 0, that each point comes to in a tree of :func:`halve`."""
    node = np.ones(len(points), int)
    for _ in range(len(axes).bit_length() - 1):
        node = 2 * node + (points[np.arange(len(points)), axes[node]] >= values[node])
    return node - len(axes)


class ProjectionTree:
    """kd-tree over projected vectors; leaves are runs of ``order``."""

    def __init__(self, vectors: np.ndarray):
        self.basis = basis(vectors.shape[1])
        points = vectors @ self.basis
        order, leaves, waiting = np.arange(len(points)), [], [(0, len(points))]
        while waiting:
            first, after = waiting.pop()
            part = points[order[first:after]]
            if after - first <= LEAF:
                leaves.append((first, after, part.min(0), part.max(0)))
                continue
            middle = (after - first) // 2
            axis = np.argmax(part.max(0) - part.min(0))
            order[first:after] = order[first:after][np.argpartition(part[:, axis], middle)]
            waiting += [(first, first + middle), (first + middle, after)]
        self.order = order
        self.first, self.after, self.low, self.high = (np.array(x) for x in zip(*leaves))

    def search(self, vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int,
               bound: float, within: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``queries``, distance and id of the k nearest found for each, without its ``own`` id.

        ``within``: per query, a distance at which k others are known already.
        """
        points, lengths, within = queries @ self.basis, (vectors ** 2).sum(1), within.copy()
        gap = [np.maximum(np.maximum(low - points, points - high), 0) for low, high in zip(self.low, self.high)]
        reach = np.stack([(g ** 2).sum(1) for g in gap], 1)
        # Equal vectors may be projected to places that differ by rounding.
        reach -= 1e-12 * (points ** 2).sum(1)[:, None]
        nearest = reach.argmin(1)
        who, far, names = np.zeros(0, int), np.zeros(0), np.zeros(0, np.int64)
        for home in (True, False):
            for leaf in range(len(self.first)):
                asked = np.flatnonzero(((nearest == leaf) == home) & ~(reach[:, leaf] > bound * within ** 2))
                if not len(asked):
                    continue
                rows = self.order[self.first[leaf]:self.after[leaf]]
                base, query = vectors[rows], queries[asked]
                # Squared distances up to rounding; only those that may be among the nearest are measured exactly.
                size = (query ** 2).sum(1)[:, None] + lengths[rows]
                square, most = size - 2 * query @ base.T, within[asked] ** 2
                if home and len(rows) > k + 1:
                    most = np.minimum(most, np.partition(square, k, axis=1)[:, k])
                i, j = np.nonzero(~(square - 1e-11 * size > most[:, None]))
                other = ids[rows[j]] != own[asked[i]]
                i, j = i[other], j[other]
                who, names = np.concatenate((who, asked[i])), np.concatenate((names, ids[rows[j]]))
                far = np.concatenate((far, np.sqrt(((base[j] - query[i]) ** 2).sum(1))))
                order = np.lexsort((names, far, who))
                who = who[order]
                rank = np.arange(len(who)) - np.searchsorted(who, who)
                who, order = who[rank < k], order[rank < k]
                far, names, last = far[order], names[order], rank[rank < k] == k - 1
                within[who[last]] = np.minimum(within[who[last]], far[last])
        return who, far, names


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, vector (floats or doubles): rows whose vector is whole, finite and not zero."""
    kind = "float" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "double"
    vector = F.col("embedding").cast(f"array<{kind}>")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)))


def index_vectors(vectors: DataFrame, block_rows: int, sample_rows: int) -> DataFrame:
    """Stored vec_id, vector, length, block and the projections p0, p1, ... of usable ``vectors``.

    Blocks are fitted on about ``sample_rows`` vectors and hold about ``block_rows`` each, or
    more where the sample is too small for that many blocks. Every vector is in one.
    """
    stored, rows = materialize_counted(
        usable(vectors).dropDuplicates(["vec_id"]).withColumn("length", F.size("vector")), "vectors")
    share = min(1.0, sample_rows / max(rows, 1))
    drawn = stored.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector")
    columns = [f"p{i}" for i in range(PROJECTED)]

    def project(batches: Iterator[pa.RecordBatch], trees: dict | None) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                points = part["vector"].flatten().to_numpy().reshape(-1, length) @ basis(length)
                out = dict(zip(columns, points.T)) | {"length": np.full(len(points), length, "int32")}
                if trees is not None:
                    block = block_of(points, *trees[length]) if length in trees else np.zeros(len(points), int)
                    out |= {"vec_id": part["vec_id"], "vector": part["vector"], "block": block.astype("int32")}
                yield pa.RecordBatch.from_pydict(out)

    shape = ", ".join(f"{c} double" for c in columns) + ", length int"
    sample = drawn.mapInArrow(lambda batches: project(batches, None), shape).toPandas()
    trees = {}
    for length, part in sample.groupby("length"):
        blocks = min(len(part) / share / block_rows, len(part) / SAMPLED)
        trees[length] = halve(part[columns].to_numpy(), max(0, math.ceil(math.log2(max(blocks, 1)))))
    kind = stored.schema["vector"].dataType.simpleString()
    return materialize(stored.select("vec_id", "vector").mapInArrow(
        lambda batches: project(batches, trees), f"{shape}, vec_id long, vector {kind}, block int"), "blocks")


def near_blocks(queries: DataFrame, indexed: DataFrame, bound: float) -> DataFrame:
    """``queries`` (rows of the index with ``within``) once per other block that may hold nearer vectors."""
    sides = [f(f"p{i}").alias(f"{name}{i}") for i in range(PROJECTED) for f, name in ((F.min, "low"), (F.max, "high"))]
    boxes = indexed.groupBy("length", F.col("block").alias("other")).agg(*sides)
    gaps = [F.greatest(F.col(f"low{i}") - F.col(f"p{i}"), F.col(f"p{i}") - F.col(f"high{i}"), F.lit(0.0))
            for i in range(PROJECTED)]
    reach = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0])
    return (queries.join(boxes, "length").where((F.col("other") != F.col("block")) & (reach <= bound * F.col("within") ** 2))
            .select("vec_id", "vector", "length", F.col("other").alias("block"), "within"))


def search_blocks(indexed: DataFrame, visits: DataFrame, k: int, bound: float, block_rows: int) -> DataFrame:
    """query_id, vec_id, score: up to ``k`` nearest of each part of the block that each visit names.

    Both tables are read several times, so pass stored ones.
    """
    keys = ["length", "block"]
    parts = lambda rows, name: rows.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias(name))
    plan = parts(indexed, "parts").join(parts(visits, "chunks"), keys)
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    data = indexed.join(plan, keys).select("vec_id", "vector", *keys, deal("parts", 1).alias("part"), each("chunks").alias("chunk"))
    asked = visits.join(plan, keys).select(
        "vec_id", "vector", "within", *keys, deal("chunks", 2).alias("chunk"), each("parts").alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1).astype(float)
            base, ids, queries = matrix(left), left["vec_id"].to_numpy(), matrix(right)
            own, within = right["vec_id"].to_numpy(), right["within"].to_numpy()
            with np.errstate(over="ignore", invalid="ignore"):
                tree = ProjectionTree(base)
                for first in range(0, len(own), TILE):
                    tile = slice(first, first + TILE)
                    who, far, names = tree.search(base, ids, queries[tile], own[tile], k, bound, within[tile])
                    found.append((own[tile][who], names, far))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys += ["part", "chunk"]
    return data.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, confidence: float = 0.99,
                       block_rows: int = 8192, sample_rows: int = 100_000) -> DataFrame:
    """query_id, rank, vec_id, score: the ``k`` nearest found for each query.

    Queries are the rows of ``vectors`` (vec_id, embedding) whose id is divisible
    by ``every``, candidates all rows with another id; ``score`` is the Euclidean
    distance in double precision, ties go to the smaller id. Null, zero or
    non-finite vectors and rows without an id take no part, and vectors are
    compared with those of their own length. Repeated rows count once.
    ``sample_rows`` bounds the sample on which blocks are fitted.
    """
    bound = chi_square_bound(confidence)
    indexed = index_vectors(vectors, block_rows, sample_rows)
    queries = materialize(indexed.where(F.col("vec_id") % every == 0), "queries")
    best = lambda rows: rows.withColumn("rank", F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id"))).where(F.col("rank") <= k)
    home = materialize(best(search_blocks(
        indexed, queries.withColumn("within", F.lit(math.inf)), k, bound, block_rows)), "home_neighbours")
    last = home.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("within"))
    known = queries.join(last, "vec_id", "left").withColumn("within", F.coalesce("within", F.lit(math.inf)))
    visits = materialize(near_blocks(known, indexed, bound), "visits")
    found = home.drop("rank").unionByName(search_blocks(indexed, visits, k, bound, block_rows))
    return best(found).select("query_id", "rank", "vec_id", "score")
