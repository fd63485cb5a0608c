"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the n-grams (of its UTF-8 bytes, ASCII lower-cased, white
space as blanks) that occur in it, hashed into ``2 ** SLOT_BITS`` slots. Each
slot's log-count ratio says how much likelier it is in toxic than in other
texts. The slots whose frequencies differ most clearly, each scaled by its
ratio, feed a logistic regression.

Training reads at most ``max_rows`` labelled texts, drawn by a hash of their
ids: the counts and the regression then fit the session's own process at any
corpus size. Scoring is one pass over all texts without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize

SLOT_BITS = 20
ORDERS = (4, 7)
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")
#: Bytes hashed at a time, so that very long texts need little memory.
BLOCK = 1_000_000


def slot_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Slots of all n-grams of the text, repeats included, block by block."""
    raw = b" " + (text or "").encode().translate(FOLD) + b" "
    padded = raw + bytes(8)
    for order in ORDERS:
        for first in range(0, len(raw) - order + 1, BLOCK):
            n = min(BLOCK, len(raw) - order + 1 - first)
            window = np.ndarray((n,), "<u8", padded, first, (1,)) << np.uint64(64 - 8 * order)
            yield ((window * np.uint64(0x9E3779B97F4A7C15 + 2 * order))
                   >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


@dataclass
class ToxicityModel:
    """Weights of the chosen slots and the bias of the log-odds."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to its probability of being toxic."""
        place = np.zeros(1 << SLOT_BITS, np.int32)
        place[self.slots] = np.arange(1, len(self.slots) + 1)
        weights = np.append(0.0, self.weights)

        def score(text: str | None) -> float:
            found = [p[p > 0] for p in (place[b] for b in slot_blocks(text))]
            odds = self.bias + weights[np.unique(np.concatenate(found or [place[:0]]))].sum()
            return float(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
        return score


def _slot_counts(sample: DataFrame) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Texts that hold each slot, and all texts, for toxic and for other ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((2, 1 << SLOT_BITS), np.uint32), [0, 0]
        none = np.zeros(0, np.int32)
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
                counts[label, np.unique(np.concatenate([none, *slot_blocks(text)]))] += 1
                texts[label] += 1
        yield pa.RecordBatch.from_pydict({"label": [0, 1], "texts": texts,
                                          "counts": [counts[0].tobytes(), counts[1].tobytes()]})

    total, texts = np.zeros((2, 1 << SLOT_BITS)), [0, 0]
    # Four partial tables of fixed size, whatever the size of the sample.
    for row in sample.coalesce(4).mapInArrow(run, "label long, texts long, counts binary").collect():
        total[row["label"]] += np.frombuffer(row["counts"], np.uint32)
        texts[row["label"]] += row["texts"]
    return total[1], total[0], texts[1], texts[0]


def _chosen_slots(sample: DataFrame, slots: np.ndarray) -> DataFrame:
    """label, found: per text, the indexes into ``slots`` of those it holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.zeros(1 << SLOT_BITS, np.int32)
        place[slots] = np.arange(1, len(slots) + 1)
        for batch in batches:
            found = [np.unique(np.concatenate([place[:0], *(place[b] for b in slot_blocks(t))]))
                     for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict(
                {"label": batch["label"], "found": [(f[f > 0] - 1).astype(np.int32).tobytes()
                                                    for f in found]})

    return sample.mapInArrow(run, "label int, found binary")


def _fit_logistic(held: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, bias: float,
                  penalty: float, steps: int) -> tuple[np.ndarray, float]:
    """Weights of the ratio-scaled features and the bias, by Adam over all texts."""
    index = np.concatenate(held)
    text = np.repeat(np.arange(len(held)), [len(h) for h in held])
    value, n = ratios[index], len(held)
    params = np.append(np.zeros(len(ratios)), bias)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        odds = np.bincount(text, value * params[index], n) + params[-1]
        error = (1 / (1 + np.exp(-np.clip(odds, -500, 500))) - labels) / n
        grad = np.append(np.bincount(index, value * error[text], len(ratios))
                         + penalty * params[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        params -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return params[:-1], float(params[-1])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, features: int = 4096,
          penalty: float = 1e-3, steps: int = 100) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose doc_id has a 0 or 1 in ``labels.toxic``.

    Rows with a null id, label or other value are not learned from. Without both
    classes the model knows only how common they are.
    """
    drawn = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
             .select("doc_id", F.col("toxic").cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most ``max_rows`` ids and labels: small enough to send to every task.
    sample = materialize(docs.select("doc_id", F.col("text").cast("string"))
                         .join(F.broadcast(drawn), "doc_id").select("text", "label"), "labelled")
    toxic, other, n_toxic, n_other = _slot_counts(sample)
    bias = float(np.log((n_toxic + 0.5) / (n_other + 1.5)))
    if not n_toxic or not n_other:
        return ToxicityModel(np.zeros(0, np.int32), np.zeros(0), bias)
    p, q = (toxic + 0.5) / (n_toxic + 1), (other + 0.5) / (n_other + 1)
    pooled = (toxic + other + 1) / (n_toxic + n_other + 2)
    clear = np.abs(p - q) / np.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_other))
    clear[toxic + other < 3] = 0
    slots = np.argsort(-clear, kind="stable")[:features]
    slots = slots[clear[slots] > 0].astype(np.int32)
    ratios = np.log(p / q)[slots]
    rows = _chosen_slots(sample, slots).collect()
    weights, bias = _fit_logistic([np.frombuffer(r["found"], np.int32) for r in rows],
                                  np.array([r["label"] for r in rows]), ratios, bias, penalty, steps)
    return ToxicityModel(slots, weights * ratios, bias)


def held_out(doc_id: Column, folds: int) -> Column:
    """True for the rows kept from training: one in ``folds``, by a checksum of the id."""
    return F.crc32(doc_id.cast("string")) % folds == 0


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows and columns of ``docs`` (``text`` among them) and ``_toxicity``, from 0 to 1."""
    names = docs.columns
    at = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            scores = pa.array([score(t) for t in batch.column(at).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*names, "_toxicity"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields,
                                              T.StructField("_toxicity", T.DoubleType())]))


def toxicity_scores(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """doc_id, held_out, score, predicted for every row of ``docs``.

    The model sees only labels of rows that are not held out, and only texts.
    Null and empty texts are scored like texts without any n-gram; repeated rows
    get equal scores; other columns are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string"))
    model = train(texts, labels.where(~held_out(F.col("doc_id"), folds)))
    return (score_texts(texts, model)
            .select("doc_id", held_out(F.col("doc_id"), folds).alias("held_out"),
                    F.col("_toxicity").alias("score"),
                    (F.col("_toxicity") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the classifier does not reject."""
    model = train(docs, labels.where(~held_out(F.col("doc_id"), folds)))
    return score_texts(docs, model).where(F.col("_toxicity") < 0.5).drop("_toxicity")
