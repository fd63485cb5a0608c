"""Near-duplicate groups from SimHash fingerprints and covering hash tables.

A fingerprint has one bit per position of the 64-bit shingle hashes: set where
more than half of the text's shingles set it. Texts that differ in few words
differ in few bits.

To find all fingerprints within ``radius`` bits, every bit position gets a
non-zero vector of ``radius + 1`` bits, and each of the ``2 ** (radius + 1) - 1``
tables masks out the positions whose vector is orthogonal to the table's own.
At most ``radius`` differing positions span too few dimensions to touch every
table, so at least one table leaves them all out and the pair shares a bucket
there: no pair within the radius is missed.

Equal fingerprints are collapsed first, so a large group of copies is one entry.
Within a bucket, groups grow from a seed by comparing it with what no group has
taken yet. Only the links of that search leave the task, at most one per entry,
never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import materialize
from .tables import map_batches

HASH_SEED = 42
BITS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Words hashed at a time, so that very long texts need little memory.
BLOCK = 50_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    ones, total = np.zeros(BITS, np.int64), len(words) - width + 1
    for first in range(0, total, BLOCK):
        part = words[first:first + BLOCK + width - 1]
        line = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))[:len(part) - width + 1]
        digests = b"".join([xxhash.xxh64_digest(line[s:e], HASH_SEED)
                            for s, e in zip(starts.tolist(), ends[width - 1:].tolist())])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, fingerprint (the 64 bits as a signed long) of every row."""
    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch["doc_id"],
                "fingerprint": pa.array([fingerprint(t, shingle_words)
                                         for t in batch["text"].to_pylist()], pa.int64())}

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                       run, "doc_id long, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Signed 64-bit masks; any two values within ``radius`` bits agree under one of them."""
    size = 2 ** (radius + 1)
    vectors = [1 + i % (size - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, v in enumerate(vectors) if (v & t).bit_count() % 2)
             for t in range(1, size)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def bucket_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links within ``radius`` that connect the same values as all such links would."""
    left = values
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count(left ^ queue[0]) <= radius
            source, found = queue.pop(0), left[near]
            left = left[~near]
            queue.extend(found)
            yield from ((int(source), int(x)) for x in found)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """a, b: links within ``radius`` bits that keep every group of ``fingerprint`` connected."""
    masks = F.array(*[F.lit(m).cast("long") for m in covering_masks(radius)])
    buckets = (distinct.select("fingerprint", F.posexplode(masks).alias("t", "mask"))
               .select(F.xxhash64("t", F.col("fingerprint").bitwiseAND(F.col("mask")))
                       .alias("bucket"), "fingerprint"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["bucket"].to_numpy(), b["fingerprint"].to_numpy()) for b in batches]
        if not parts:
            return
        keys, values = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((values, keys))
        keys, values = keys[order], values[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        ends = np.append(starts[1:], len(keys))
        links = [x for s, e in zip(starts[ends - starts > 1], ends[ends - starts > 1])
                 for x in bucket_links(values[s:e], radius)]
        yield pa.RecordBatch.from_pydict({"a": pa.array([x for x, _ in links], pa.int64()),
                                          "b": pa.array([x for _, x in links], pa.int64())})

    return buckets.repartition("bucket").mapInArrow(run, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits), component_id (smallest doc_id of the group).

    One row per row of ``docs``. Groups are taken transitively over fingerprints
    at most ``radius`` bits apart. Null and empty texts have fingerprint zero and
    are grouped like any other; rows without a doc_id keep a null one and never
    name a group unless no other row can. Repeated rows fall into one group, and
    columns besides doc_id and text are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words), "fingerprints")
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")),
                           "distinct_fingerprints")
    groups = connected_components(near_links(distinct, radius), "a", "b")
    rooted = (distinct.join(groups, distinct["fingerprint"] == groups["node"], "left")
              .select("fingerprint", "first",
                      F.coalesce("component", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return (marked.join(named, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` without the rows whose group has a smaller doc_id; rows without one stay."""
    groups = near_duplicate_groups(docs, shingle_words, radius)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
