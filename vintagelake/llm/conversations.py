"""The prefix tree of a set of conversations, with totals of every subtree.

Conversations that begin alike share their first turns, so a tree whose nodes are
the distinct beginnings shows how much of a collection is said more than once.

A node is known by a fingerprint of its turns. It is a running sum over the
conversation, so a conversation may be cut into ranges that are summed apart.

Subtree totals roll up in bands of fixed height. Within a band each node's values
go to its ancestors of that band only; what the bands' top nodes then hold is a
tree of its own, many times flatter, which is rolled up the same way; and the
finished totals of the top nodes go to their ancestors in the band above. A node
is therefore copied at most ``band`` times per level, and the number of levels is
the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ranges import in_order, running_sums

#: Depths in a band.
BAND = 16
#: Conversation ids joined to one piece of text before they are hashed.
PIECE = 10_000
SUMS = ["leaves", "saved"]
PARTS = ["s0", "s1", "s2", "s3"]


def number_turns(turns: DataFrame, **values: Column) -> DataFrame:
    """conv_id, depth (from 1) and ``values`` of every turn.

    Turns are ordered by turn, then role, then text, null first, and null roles and
    texts are empty. Repeated rows count as turns of their own. Rows without a
    conv_id belong to no conversation and are left out; columns besides conv_id,
    turn, role and text are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    placed = in_order(rows, order, "conv_id", *[v.alias(n) for n, v in values.items()])
    return running_sums(placed, "conv_id", {"depth": F.lit(1).cast("long")})


def _prefixes(turns: DataFrame) -> DataFrame:
    """conv_id, depth, chars (of the turn's text), node and the parent node of every turn."""
    content = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    numbered = materialize(number_turns(turns, content=content, chars=F.char_length("text").cast("long")),
                           "numbered_turns")
    # Two 64-bit hashes of a turn and its place, as four numbers whose sums cannot overflow.
    hashes = [F.xxhash64(F.lit(seed), "depth", "content") for seed in (1, 2)]
    own = dict(zip(PARTS, [x for h in hashes for x in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]))
    return running_sums(numbered, "conv_id", own).select(
        "conv_id", "depth", "chars", _name(*[F.col(n) for n in PARTS]).alias("node"),
        _name(*[F.col(n) - v for n, v in own.items()]).alias("parent"))


def _name(*parts: Column) -> Column:
    return F.md5(F.concat_ws(",", *parts))


def _to_ancestors(values: DataFrame, paths: DataFrame, unit: int, band: int) -> DataFrame:
    """Sum ``values`` (conv_id, depth, sums) over the subtree of each node, within bands only.

    Counts nodes at each ``unit``-th depth; a band holds ``band`` of them.
    """
    height = unit * band
    steps = paths.where(F.col("depth") % unit == 0).select(
        "conv_id", F.floor(F.col("depth") / height).alias("band"), F.col("depth").alias("above"), "node")
    return (values.select("conv_id", "depth", *SUMS, F.floor(F.col("depth") / height).alias("band"))
            .join(steps, ["conv_id", "band"])
            .where("above <= depth").groupBy("node").agg(*[F.sum(c).alias(c) for c in SUMS]))


def _roll_up(nodes: DataFrame, paths: DataFrame, deepest: int, band: int, unit: int = 1) -> DataFrame:
    """node and its subtree's sums, for ``nodes`` (node, conv_id, depth, sums) at each ``unit``-th depth."""
    local = _to_ancestors(nodes, paths, unit, band)
    height = unit * band
    if deepest < height:
        return local
    local = materialize(local, "band_totals")
    tops = nodes.where(F.col("depth") % height == 0).select("node", "conv_id", "depth").join(local, "node")
    tops = materialize(tops, "band_tops")
    done = tops.select("node", "conv_id", "depth").join(_roll_up(tops, paths, deepest, band, height), "node")
    above = done.where("depth > 0").withColumn("depth", F.col("depth") - unit)
    return (local.unionByName(_to_ancestors(above, paths, unit, band))
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in SUMS]))


def _hash_members(ends: DataFrame) -> DataFrame:
    """node, ends_sha256: the hash of the ascending, comma-joined conv_ids of each node.

    Ids are joined to pieces in ranges, so that a node where very many conversations
    end reaches its task as few rows, and no task holds more than a piece at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces: list[tuple[str, int, list[str]]] = []
            for node, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if not pieces or pieces[-1][0] != node or len(pieces[-1][2]) >= PIECE:
                    pieces.append((node, conv, []))
                pieces[-1][2].append(str(conv))
            yield pa.RecordBatch.from_pydict({
                "node": pa.array([n for n, _, _ in pieces], pa.string()),
                "first": pa.array([c for _, c, _ in pieces], pa.int64()),
                "ids": pa.array([",".join(ids) for _, _, ids in pieces], pa.string())})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            names, digests = [], []
            for name, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if name == node:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    names.append(node)
                    digests.append(state.hexdigest())
                node, state = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array(names, pa.string()),
                                              "ends_sha256": pa.array(digests, pa.string())})
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    pieces = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id")
              .sortWithinPartitions("node", "conv_id").mapInArrow(join, "node string, first long, ids string"))
    return (pieces.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns``, the empty one included.

    A node is known by conv_id, the smallest id of its members (the conversations
    that begin so), and depth, its number of turns. Returns besides: parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (nodes without
    children in its subtree), saved_tokens (characters of shared turns that one copy
    each would save, over its subtree; a node's own subtree includes itself) and
    ends_sha256 (of the comma-joined ids of the members that end here).

    Turns are numbered as in :func:`number_turns`. ``conversations`` may name further
    conv_ids; those without turns are members of the root only. Without any
    conversation there is no row.
    """
    root = _name(*[F.lit(0)] * len(PARTS))
    told = _prefixes(turns)
    ids = told.where("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col("conv_id").isNotNull())
                              .select(F.col("conv_id").cast("long"))).distinct()
    starts = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars"),
                        root.alias("node"), F.lit(None).cast("string").alias("parent"))
    paths = materialize(told.unionByName(starts), "prefixes")
    members = materialize(paths.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("chars").alias("chars"), F.max("parent").alias("parent")), "prefix_nodes")
    children = members.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = materialize(members.join(children, "node", "left").na.fill(0, ["n_children"])
                        .withColumn("leaves", (F.col("n_children") == 0).cast("long"))
                        .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "prefix_values")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    totals = _roll_up(nodes.select("node", "conv_id", "depth", *SUMS), paths, deepest, band)
    # A conversation's own nodes follow each other, so only the first has a parent of another name.
    parents = members.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("end")).select("conv_id", "end.node")
    return (nodes.drop(*SUMS).join(totals, "node").join(parents, "parent", "left")
            .join(_hash_members(ends), "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
