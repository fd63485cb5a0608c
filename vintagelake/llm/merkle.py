"""A Merkle manifest of a document collection: one digest per document, one root for all.

Documents of one language form a tree, in which every eight neighbours are hashed
together until one digest is left; the languages' digests form another tree on
top. Anyone who holds the root can check a single document with the few digests
beside its path.

Trees are cut into aligned blocks of three levels, so each task hashes at most 512
nodes at a time, and the roots of the blocks are the leaves of the next blocks. A
block keeps its nodes in van Emde Boas order: the tree is split at half its height,
the upper part is stored first and each lower part after it, and so on within the
parts. A path from leaf to root then touches few stretches of memory, whatever the
size of a cache line or page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ranges import in_order, running_sums

FANOUT = 8
#: Levels hashed within one block, unless told otherwise.
HEIGHT = 3
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
BLOCK = "tree string, block long, root string, height int, nodes binary, doc_ids array<long>, received array<string>"
PATHS = "tree string, block long, path array<string>"
RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


@cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where a full tree of ``levels`` levels keeps its nodes: an array for each level, root first."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = addresses(levels // 2), addresses(levels - levels // 2)
    firsts = sum(map(len, upper)) + sum(map(len, lower)) * np.arange(FANOUT ** len(upper))
    return [*upper, *[(firsts[:, None] + part).ravel() for part in lower]]


def build_nodes(leaves: list[bytes], height: int) -> np.ndarray:
    """All nodes over ``leaves`` (hex digests), in storage order; absent nodes are empty."""
    where = addresses(height + 1)
    nodes = np.zeros(sum(map(len, where)), "S64")
    nodes[where[height][:len(leaves)]] = leaves
    for level in range(height, 0, -1):
        runs = nodes[where[level]].reshape(-1, FANOUT)
        runs = runs[runs[:, 0] != b""].tolist()
        nodes[where[level - 1][:len(runs)]] = [sha256(b"".join(run)).hexdigest().encode() for run in runs]
    return nodes


def node_paths(nodes: np.ndarray, height: int) -> Iterator[list[bytes]]:
    """For each leaf of a block, what stands left and right of its path at each level, leaf first."""
    paths: list[list[bytes]] = [[]]
    for where in addresses(height + 1)[1:]:
        runs = nodes[where].reshape(-1, FANOUT).tolist()
        paths = [[b"".join(run[:i]), b"".join(run[i + 1:]), *path]
                 for run, path in zip(runs, paths) for i in range(FANOUT) if run[i]]
    yield from paths


def fold(digest: bytes, path: list[bytes]) -> bytes:
    """The root that ``digest`` leads to with the digests beside its path."""
    for left, right in zip(path[::2], path[1::2]):
        digest = sha256(left + digest + right).hexdigest().encode()
    return digest


def document_digest(columns: dict[str, Column]) -> Column:
    """Hex SHA-256 of a document's fields; each is ``-`` for null, else its bytes after their number."""
    texts = [columns[c].cast("string") for c in FIELDS]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _hash_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.take(np.argsort(rows["place"].to_numpy()))
        block, leaves = rows["block"][0].as_py(), [d.encode() for d in rows["digest"].to_pylist()]
        # Only a tree of a single block may be lower than a block.
        height = levels if block else next(h for h in range(levels + 1) if FANOUT ** h >= len(leaves))
        hashed = build_nodes(leaves, height)
        return pa.table({
            "tree": rows["tree"][:1], "block": pa.array([block], pa.int64()), "root": [hashed[0].decode()],
            "height": pa.array([height], pa.int32()), "nodes": pa.array([hashed.tobytes()], pa.binary()),
            "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
            "received": pa.array([rows["received"].to_pylist()], pa.list_(pa.string()))})

    return (nodes.withColumn("block", F.floor(F.col("place") / FANOUT ** levels))
            .groupBy("tree", "block").applyInArrow(run, BLOCK))


def build_blocks(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Blocks of every tree, lowest first, from (tree, place, digest, doc_id, received).

    Places count from 0 in each tree. The last table has one block per tree, whose
    root is the tree's.
    """
    stored = []
    while True:
        blocks = materialize(_hash_blocks(nodes, levels), "merkle_blocks")
        stored.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return stored
        nodes = _as_nodes(blocks, F.col("tree"), F.col("block"))


def _as_nodes(blocks: DataFrame, tree: Column, place: Column) -> DataFrame:
    return blocks.select(tree, place.alias("place"), F.col("root").alias("digest"),
                         F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("received"))


def _child_paths(blocks: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """(tree, block, path) of the blocks whose roots are the leaves of ``blocks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                upper = [x.encode() for x in b["path"]]
                paths = [p + upper for p in node_paths(np.frombuffer(b["nodes"], "S64"), b["height"])]
                first = b["block"] * FANOUT ** levels
                yield pa.RecordBatch.from_pydict({
                    "tree": pa.array([b["tree"]] * len(paths), pa.string()),
                    "block": np.arange(first, first + len(paths)),
                    "path": pa.array(paths, pa.list_(pa.binary())).cast(pa.list_(pa.string()))})

    return (blocks.join(above, ["tree", "block"]).select("tree", "block", "height", "nodes", "path")
            .mapInArrow(run, PATHS))


def _descend(stored: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """(tree, block, path) of the lowest blocks, from those of the highest."""
    for blocks in stored[:0:-1]:
        above = _child_paths(blocks, above, levels)
    return above


def _fold_leaves(blocks: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                nodes, upper = np.frombuffer(b["nodes"], "S64"), [x.encode() for x in b["path"]]
                leaves = nodes[addresses(b["height"] + 1)[-1]][:len(b["doc_ids"])].astype(str).tolist()
                proofs, roots = [], []
                for received, path in zip(b["received"], node_paths(nodes, b["height"])):
                    path += upper
                    proofs.append(sha256(b"".join(path)).hexdigest())
                    roots.append(fold(received.encode(), path).decode())
                same = [[b[c]] * len(leaves) for c in ("subroot", "top")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(b["doc_ids"], pa.int64()), *map(pa.array, (leaves, *same, proofs, roots))],
                    ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])

    return blocks.mapInArrow(run, RESULT)


def audit_copies(docs: DataFrame, received: dict[str, Column] | None = None,
                 levels: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check a received copy of each row against its root.

    ``received`` gives the copy's columns where they differ from the original's.
    Returns one row per row of ``docs``: doc_id, leaf (the row's digest), subroot (of
    its language), root, proof_sha256 (hash of the digests beside its path, leaf
    level first), folded_root (what the copy leads to with them) and verified.

    Rows ascend by doc_id within a language, null first; repeated doc_ids by digest.
    Null is a language of its own and comes first, and null fields differ from empty
    ones. Extra columns are ignored, and an empty table gives no rows. Texts of any
    length are hashed where they lie; only digests are shuffled.
    """
    own = {c: F.col(c) for c in FIELDS}
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("tree"),
        F.col("doc_id").cast("long"), document_digest(own).alias("digest"),
        document_digest(own | (received or {})).alias("received"))
    placed = in_order(leaves, ["tree", "doc_id", "digest"], *leaves.columns)
    one = F.lit(1).cast("long")
    trees = build_blocks(running_sums(placed, "tree", {"n": one}).withColumn("place", F.col("n") - 1)
                         .select("tree", "place", "digest", "doc_id", "received"), levels)
    subroots = in_order(trees[-1], ["tree"], "tree", "root", F.lit("").alias("all"))
    subroots = materialize(running_sums(subroots, "all", {"n": one}), "merkle_subroots")
    tops = build_blocks(_as_nodes(subroots, F.col("all").alias("tree"), F.col("n") - 1), levels)
    start = tops[-1].select("tree", "block", F.array().cast("array<string>").alias("path"))
    # The lowest blocks of the upper tree hold the languages' roots.
    above = (_child_paths(tops[0], _descend(tops, start, levels), levels).select(F.col("block").alias("n"), "path")
             .join(subroots.select(F.col("n") - 1, "tree").toDF("n", "tree"), "n")
             .select("tree", F.lit(0).cast("long").alias("block"), "path"))
    top = F.broadcast(tops[-1].select(F.col("tree").alias("all"), F.col("root").alias("top")))
    roots = subroots.select("tree", "all", F.col("root").alias("subroot")).join(top, "all").drop("all")
    blocks = trees[0].drop("root").join(_descend(trees, above, levels), ["tree", "block"]).join(roots, "tree")
    return _fold_leaves(blocks).withColumn("verified", F.col("folded_root") == F.col("root"))
