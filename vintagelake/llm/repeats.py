"""Removal of long byte strings that occur more than once in a collection.

Every window of ``length`` bytes is judged by whether another place holds the
same bytes. Windows are grouped by an anchor inside them: the 8 bytes with the
smallest hash among their first ``span`` places. Equal windows have equal
anchors, so they are compared in blocks, the windows that share an anchor:

* blocks with the same bytes from their first window to their last settle at
  once: all their windows are repeated;
* blocks whose shared middle part occurs nowhere else settle too: none is;
* what is left, mostly at the ends of repeated passages, is cut into smaller
  blocks and compared again, down to single windows.

Only hashes of blocks are shuffled, and copies of a block are counted, never
paired, so groups of copies and shared passages may be of any size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

#: Windows in a block after the first pass.
SMALL_BLOCK = 16
#: Windows looked at together, so that very long texts need little memory.
CHUNK = 4_000_000
HASHED = "key long, x0 int, x1 int, a int, own boolean, inner long, outer long"


def anchor_span(length: int) -> int:
    """Places searched for a window's anchor: the largest power of two up to two thirds of it."""
    if length < 24:
        raise ValueError("length must be at least 24 bytes")
    return 1 << ((2 * length // 3).bit_length() - 1)


def anchored_blocks(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start, and anchor, of each run of windows with one anchor."""
    span, starts, anchors = anchor_span(length), [], []
    windows = len(data) - length + 1
    for first in range(0, max(windows, 0), CHUNK):
        n = min(CHUNK, windows - first)
        grams = np.ndarray((n + span - 1,), "<u8", data, first, (1,))
        low = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        # Hash above, place below: the minimum is the leftmost place of the smallest hash.
        low = (low & np.uint64(0xFFFFFFFF00000000)) | np.arange(first, first + len(low), dtype=np.uint64)
        reach = 1
        while reach < span:
            low = np.minimum(low[:-reach], low[reach:])
            reach *= 2
        place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.flatnonzero(np.diff(place, prepend=anchors[-1][-1] if anchors else -1))
        if len(new):
            starts.append(new + first)
            anchors.append(place[new])
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    starts, anchors = np.concatenate(starts), np.concatenate(anchors)
    return starts, np.append(starts[1:], windows) - 1, anchors


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def block_hashes(body: bytes, base: int, x0: int, x1: int, a: int, size: int,
                 length: int) -> Iterator[tuple[int, int, int, int]]:
    """(x0, x1, inner, outer) of each block of up to ``size`` windows from x0 to x1.

    Blocks are aligned to the anchor ``a``. ``inner`` hashes what all windows of a
    whole block share, ``outer`` all bytes of the windows at hand. ``body`` starts
    at ``base`` in the text.
    """
    for j in range((a - x1) // size, (a - x0) // size + 1):
        top = a - size * j
        low, high = max(x0, top - size + 1), min(x1, top)
        yield (low, high, _signed(xxhash.xxh3_64_intdigest(body[top - base:top - size + 1 + length - base])),
               _signed(xxhash.xxh3_64_intdigest(body[low - base:high + length - base], 1)))


def _hash_batch(rows: Iterator[tuple[int, int, bool, Iterator]]) -> pa.RecordBatch:
    flat = [(key, x0, x1, a, own, inner, outer) for key, a, own, blocks in rows
            for x0, x1, inner, outer in blocks]
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.int64(), pa.int64())
    columns = zip(*flat) if flat else [()] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      [f.split()[0] for f in HASHED.split(", ")])


def _first_blocks(texts: DataFrame, length: int) -> DataFrame:
    size = anchor_span(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, data in zip(batch["key"].to_pylist(), batch["data"]):
                data = data.as_py()
                blocks = zip(*(x.tolist() for x in anchored_blocks(data, length)))
                rows = [(key, a, True, block_hashes(data, 0, x0, x1, a, size, length)) for x0, x1, a in blocks]
                if rows:
                    yield _hash_batch(iter(rows))

    return texts.mapInArrow(run, HASHED)


def _smaller_blocks(contexts: DataFrame, size: int, length: int) -> DataFrame:
    """Blocks of ``size`` windows inside the ``parts`` (x0, x1, own) of each context."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _hash_batch((r["key"], r["a"], p["own"],
                               block_hashes(r["body"], r["base"], p["x0"], p["x1"], r["a"], size, length))
                              for r in batch.to_pylist() for p in r["parts"])

    return contexts.select("key", "a", "base", "body", "parts").mapInArrow(run, HASHED)


def _settle(hashed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, x0, x1) of the repeated blocks, and (key, x0, x1, a, own) of those to cut further.

    ``own`` marks blocks whose windows are still to be judged; the others only
    stand for places that such a block may repeat.
    """
    hashed = materialize(hashed, "blocks")
    again = hashed.groupBy("inner").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("inner")
    shared = materialize(hashed.join(again, "inner", "left_semi"), "shared_blocks")
    one = F.min(F.struct("key", "x0", "x1", "a")).alias("one")
    kinds = materialize(shared.groupBy("inner", "outer").agg(
        F.count(F.lit(1)).alias("n"), one, F.max("own").alias("own"))
        .withColumn("own", F.col("own") & (F.col("n") == 1)), "block_kinds")
    copied = kinds.where("n > 1").select("inner", "outer")
    settled = shared.where("own").join(copied, ["inner", "outer"], "left_semi").select("key", "x0", "x1")
    mixed = (kinds.groupBy("inner").agg(F.count(F.lit(1)).alias("n"), F.max("own").alias("open"))
             .where("n > 1 and open").select("inner"))
    return settled, kinds.join(mixed, "inner", "left_semi").select("one.*", "own")


def _cut(data: bytes, spans: np.ndarray, length: int) -> tuple[int, int, bytes]:
    """Bytes and runs removed, and what is left, for window starts from x0 to x1 of each span."""
    if not len(spans):
        return 0, 0, data
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    begin, end = spans[:, 0], np.maximum.accumulate(spans[:, 1] + length)
    new = np.concatenate(([True], begin[1:] > end[:-1]))
    firsts, ends = begin[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)]
    kept = [data[s:e] for s, e in zip([0, *ends.tolist()], [*firsts.tolist(), len(data)])]
    return int((ends - firsts).sum()), len(firsts), b"".join(kept)


RESULT = [T.StructField("n_bytes", T.LongType()), T.StructField("n_removed", T.LongType()),
          T.StructField("n_spans", T.LongType()), T.StructField("kept_sha256", T.StringType()),
          T.StructField("kept", T.BinaryType())]


def _result(data: bytes, spans: np.ndarray, length: int, keep: bool) -> dict:
    removed, runs, kept = _cut(data, spans, length)
    return {"n_bytes": len(data), "n_removed": removed, "n_spans": runs,
            "kept_sha256": hashlib.sha256(kept).hexdigest(),
            "kept": kept.decode(errors="ignore").encode() if keep else None}


def _pairs(marks: list[dict] | None) -> np.ndarray:
    return np.array([(m["x0"], m["x1"]) for m in marks or ()], np.int64).reshape(-1, 2)


def cut_repeats(docs: DataFrame, length: int = 400, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts elsewhere.

    All strings are judged on the input, whether the other place is in the same
    text or another one, and never cross texts. One row per row of ``docs``: its
    columns other than ``text`` as the struct ``row``, n_bytes, n_removed, n_spans
    (maximal removed runs), kept_sha256 and, if ``keep_text``, what is ``kept``
    without the halves of characters that a removed run cut through.
    Null texts are empty. Repeated rows are copies of each other like any others.
    """
    names = [c for c in docs.columns if c != "text"]
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(F.struct(*names).alias("row"), text.alias("data"))
    keyed = keyed.withColumn("key", F.xxhash64("row", "data"))
    settled, left = _settle(_first_blocks(keyed.select("key", "data"), length))
    none = F.lit(None)
    marks = (settled.select("key", "x0", "x1", none.cast("int").alias("a"), none.cast("boolean").alias("own"))
             .unionByName(left).groupBy("key").agg(F.collect_list(F.struct("x0", "x1", "a", "own")).alias("marks")))

    context = T.ArrayType(T.StructType([
        T.StructField("a", T.IntegerType()), T.StructField("base", T.IntegerType()),
        T.StructField("body", T.BinaryType()), T.StructField("parts", T.ArrayType(T.StructType([
            T.StructField("x0", T.IntegerType()), T.StructField("x1", T.IntegerType()),
            T.StructField("own", T.BooleanType())])))]))
    span = T.ArrayType(T.StructType([T.StructField("x0", T.IntegerType()), T.StructField("x1", T.IntegerType())]))
    joined = keyed.join(marks, "key", "left").select("row", "key", "data", "marks")
    schema = T.StructType([joined.schema["row"], T.StructField("key", T.LongType()), *RESULT,
                           T.StructField("data", T.BinaryType()), T.StructField("spans", span),
                           T.StructField("contexts", context)])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f.name, _arrow(f.dataType)) for f in schema.fields[2:]])
        for batch in batches:
            out = []
            for data, found in zip(batch["data"], batch["marks"].to_pylist()):
                data, found = data.as_py(), found or []
                done = [{"x0": m["x0"], "x1": m["x1"]} for m in found if m["own"] is None]
                todo = [m for m in found if m["own"] is not None]
                contexts = [{"a": m["a"], "base": m["x0"], "body": data[m["x0"]:m["x1"] + length],
                             "parts": [{"x0": m["x0"], "x1": m["x1"], "own": m["own"]}]} for m in todo]
                if any(m["own"] for m in todo):
                    out.append({"data": data, "spans": done, "contexts": contexts})
                else:
                    out.append(_result(data, _pairs(done), length, keep_text) | {"contexts": contexts})
            rest = pa.RecordBatch.from_pylist(out, kinds)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["key"], *rest.columns], schema.names)

    judged = materialize(joined.mapInArrow(judge, schema), "judged_texts")
    contexts = judged.select("key", F.explode("contexts").alias("c")).select("key", "c.*")
    small, tiny = _settle(_smaller_blocks(contexts, SMALL_BLOCK, length))
    parts = tiny.groupBy("key", "a").agg(F.collect_list(F.struct("x0", "x1", "own")).alias("parts"))
    single, _ = _settle(_smaller_blocks(contexts.drop("parts").join(parts, ["key", "a"]), 1, length))
    late = small.unionByName(single).groupBy("key").agg(F.collect_list(F.struct("x0", "x1")).alias("late"))
    pending = (judged.where(F.col("data").isNotNull()).select("row", "key", "data", "spans").join(late, "key", "left")
               .select("row", "data", F.concat("spans", F.coalesce("late", F.array().cast(span))).alias("spans")))
    final = T.StructType([joined.schema["row"], *RESULT])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.schema([(f.name, _arrow(f.dataType)) for f in RESULT])
        for batch in batches:
            rest = pa.RecordBatch.from_pylist([_result(d.as_py(), _pairs(s), length, keep_text) for d, s in
                                               zip(batch["data"], batch["spans"].to_pylist())], kinds)
            yield pa.RecordBatch.from_arrays([batch["row"], *rest.columns], final.names)

    return judged.where(F.col("data").isNull()).select(final.names).unionByName(pending.mapInArrow(finish, final))


def _arrow(kind: T.DataType) -> pa.DataType:
    if isinstance(kind, T.ArrayType):
        return pa.list_(_arrow(kind.elementType))
    if isinstance(kind, T.StructType):
        return pa.struct([(f.name, _arrow(f.dataType)) for f in kind.fields])
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.string(),
            T.BinaryType: pa.binary(), T.BooleanType: pa.bool_()}[type(kind)]


def repeat_report(docs: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 of every row of ``docs``."""
    return (cut_repeats(docs.select("doc_id", "text"), length)
            .select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def drop_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with repeated strings cut from ``text``; characters cut in half go whole.

    Rows stay, even if no text is left, and null texts become empty. ``n_chars``,
    where there is such a column, counts what is left.
    """
    cut = cut_repeats(docs, length, keep_text=True)
    text = F.col("kept").cast("string")
    count = {"n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return (cut.select("row.*", text.alias("text")).withColumns(count).select(docs.columns))
