"""Log-probabilities of texts under a small causal self-attention model.

The model reads subword ids. Word counts over all training texts tell how often
each id follows another inside a word. Ids with like neighbours form a class, and
the attention layer learns from wider context (such as the language of the text)
which classes are likelier next than those frequencies say. It is trained in numpy
where the texts are: adjoining windows cover every training text from end to end,
each task descends along its own, and the tasks' parameters are averaged. Texts are scored in overlapping windows in which each id counts once,
with at least ``OVERLAP`` ids before it except at the start of the text.

A word unigram model with additive smoothing serves as the baseline. Counts of
the most frequent words and pairs of ids go to every task; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .packing import WordTokenizer, word_tokenizer
from .simhash import LOWER

WIDTH, WINDOW, OVERLAP, CLASSES = 16, 48, 16, 64
#: The end of a text as a word; no word holds a blank.
END_WORD = b" "
#: Words whose counts every task holds, and the smoothing of the unigram model.
FREQUENT, ADDED = 200_000, 0.1
#: Pairs of ids whose counts every task holds, the most frequent ones; the others are joined.
PAIRS = 2_000_000
#: Words whose ids a worker remembers; most others never return, and the model needs room beside them.
REMEMBERED = 400_000
#: Directions in which ids are compared to form classes, and rounds to find them.
DIRECTIONS, ROUNDS = 12, 15
RATE, BATCH, PARAMETER_BLOCK = 0.15, 64, 4096


def model_tokenizer(vocabulary: str) -> WordTokenizer:
    return word_tokenizer(vocabulary, REMEMBERED)


def text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(LOWER).split()


def count_words(texts: DataFrame) -> DataFrame:
    """word, c: occurrences of each word and of the end of a text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(text_words(text))
            counts[END_WORD] += batch.num_rows
            if len(counts) > 500_000:
                yield pa.RecordBatch.from_pydict({"word": [*counts], "c": [*counts.values()]})
                counts = Counter()
        if counts:
            yield pa.RecordBatch.from_pydict({"word": [*counts], "c": [*counts.values()]})

    return texts.select("text").mapInArrow(run, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def id_pairs(words: DataFrame, vocabulary: str) -> DataFrame:
    """before, id, c: how often an id follows another inside the counted words.

    The end mark, the last id, stands before the first id of a word and after any
    id that ends one, and follows itself at the end of a text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = model_tokenizer(vocabulary)
        end, ends_word = tokenizer.size - 1, tokenizer.word_ends()
        for batch in batches:
            ids = tokenizer.encode([w.decode(errors="replace") for w in batch["word"].to_pylist()])
            flat = np.concatenate(ids).astype(np.int64)
            before = np.append(end, flat[:-1])[:len(flat)]
            pairs, at = np.unique(np.where(ends_word[before], end, before) * tokenizer.size + flat,
                                  return_inverse=True)
            c = np.bincount(at, np.repeat(batch["c"].to_numpy(), [len(i) for i in ids]), len(pairs))
            yield pa.RecordBatch.from_pydict({"before": pairs // tokenizer.size, "id": pairs % tokenizer.size,
                                              "c": c.astype(np.int64)})

    end = F.lit(model_tokenizer(vocabulary).size - 1).cast("long")
    is_end = F.col("word") == F.lit(END_WORD)
    return (words.where(~is_end).mapInArrow(run, "before long, id long, c long")
            .unionByName(words.where(is_end).select(end.alias("before"), end.alias("id"), "c"))
            .groupBy("before", "id").agg(F.sum("c").alias("c")))


def id_classes(before: np.ndarray, ids: np.ndarray, c: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A class per id: ids with like neighbours inside words share one; the end mark has its own.

    Ids are placed by the leading directions of their scaled pair counts and then
    grouped around centres, which start at the most frequent ids.
    """
    size = len(counts)
    inner = (before != size - 1) & (ids != size - 1)
    a, b = before[inner], ids[inner]
    weight = c[inner] / np.sqrt((np.bincount(a, c[inner], size) + 10)[a] * (np.bincount(b, c[inner], size) + 10)[b])
    place = np.random.default_rng(11).standard_normal((size, DIRECTIONS)) * (counts > 1)[:, None]
    for _ in range(ROUNDS):
        place = np.linalg.qr(np.stack([np.bincount(a, weight * p[b], size) + np.bincount(b, weight * p[a], size)
                                       + p / 2 for p in place.T], 1))[0]
    place /= np.linalg.norm(place, axis=1, keepdims=True) + 1e-9
    centres = place[np.argsort(-counts[:-1], kind="stable")[:CLASSES - 1]]
    for _ in range(ROUNDS):
        nearest = np.argmax(place @ centres.T, 1)
        centres = np.stack([np.bincount(nearest, counts * p, len(centres)) for p in place.T], 1)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
    classes = 1 + nearest
    classes[-1] = 0
    return classes


class PairModel:
    """Probability of an id after the one before it in its word, smoothed by the ids' own frequencies."""

    def __init__(self, before: np.ndarray, ids: np.ndarray, c: np.ndarray, counts: np.ndarray,
                 classes: np.ndarray, ends_word: np.ndarray, others: pa.Table | None = None):
        """``others`` sums up the pairs that are not listed: before, class of the id, kinds, c."""
        size = self.size = len(counts)
        if others is None:
            others = pa.table({n: np.zeros(0, np.int64) for n in ("before", "class", "kinds", "c")})
        first, group, more_kinds, more = (others[n].to_numpy() for n in ("before", "class", "kinds", "c"))
        share = counts / counts.sum()
        # Ids with many different followers leave more to those not seen after them.
        kinds = np.maximum(np.bincount(before, minlength=size) + np.bincount(first, more_kinds, size), 1.0)
        total = np.bincount(before, c, size) + np.bincount(first, more, size) + kinds
        keys = before * size + ids
        order = np.argsort(keys)
        # A last key beyond all others ends every search.
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.seen = np.append(np.log((c + kinds[before] * share[ids]) / total[before])[order], 0.0)
        self.kinds, self.unseen, self.share = kinds, np.log(kinds / total), np.log(share)
        self.state = np.where(ends_word, size - 1, np.arange(size))
        self.state[-1] = size - 1
        by_class = ((np.bincount(before * CLASSES + classes[ids], c, size * CLASSES)
                     + np.bincount(first * CLASSES + group, more, size * CLASSES)).reshape(size, CLASSES)
                    + kinds[:, None] * np.bincount(classes, share, CLASSES))
        self.class_shares = (by_class / total[:, None]).astype(np.float32)

    def log_prob(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Of each id in ``y`` after the one in ``x``."""
        before = self.state[x]
        keys = before * self.size + y
        at = np.searchsorted(self.keys, keys)
        return np.where(self.keys[at] == keys, self.seen[at], self.unseen[before] + self.share[y])

    def unlisted(self, text: np.ndarray) -> np.ndarray:
        """Keys of the pairs in a text, its end included, that ``log_prob`` takes as never seen."""
        stream = np.concatenate(([self.size - 1], text, [self.size - 1])).astype(np.int64)
        keys = self.state[stream[:-1]] * self.size + stream[1:]
        return keys[self.keys[np.searchsorted(self.keys, keys)] != keys]


def rows(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


@dataclass
class AttentionModel:
    """One causal attention head over id embeddings, whose output scales the pair model's classes."""

    params: dict[str, np.ndarray]
    classes: np.ndarray
    pairs: PairModel

    @classmethod
    def fresh(cls, before: np.ndarray, ids: np.ndarray, c: np.ndarray, counts: np.ndarray,
              ends_word: np.ndarray, others: Callable[[np.ndarray], pa.Table] | None = None) -> AttentionModel:
        """From counts of pairs and of single ids; untrained, it scores like the pair model.

        ``others`` sums up the pairs that are not listed, given the classes of the ids.
        """
        size, rng = len(counts), np.random.default_rng(11)
        classes = id_classes(before, ids, c, counts)
        pairs = PairModel(before, ids, c, counts, classes, ends_word, others and others(classes))
        scales = {"ids": ((size, WIDTH), 0.1), "places": ((WINDOW, WIDTH), 0.1), "out": ((WIDTH, CLASSES), 0.0)}
        scales |= {n: ((WIDTH, WIDTH), WIDTH ** -0.5) for n in "qkv"}
        return cls({n: (rng.standard_normal(shape) * scale).astype(np.float32)
                    for n, (shape, scale) in scales.items()}, classes, pairs)

    def forward(self, x: np.ndarray, first: int = 0) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Factor (as a logarithm) and scaled share of the next id's class, from place ``first`` of each window on."""
        p = self.params
        e = p["ids"][x] + p["places"]
        late = e[:, first:]
        q = (rows(late) @ (p["q"] * np.float32(WIDTH ** -0.5))).reshape(late.shape)
        k, v = ((rows(e) @ p[n]).reshape(e.shape) for n in "kv")
        a = q @ k.transpose(0, 2, 1)
        a += MASK[first:]
        a -= a.max(-1, keepdims=True)
        np.exp(a, out=a)
        a /= a.sum(-1, keepdims=True)
        h = late + a @ v
        factor = np.clip(rows(h) @ p["out"], -30, 30)
        scaled = np.exp(factor)
        scaled *= self.pairs.class_shares[self.pairs.state[x[:, first:].ravel()]]
        return factor, scaled, (e, q, k, v, a, h)

    def log_prob(self, x: np.ndarray, y: np.ndarray, first: int = 0) -> np.ndarray:
        """Of the ids ``y`` that follow those of ``x``, from place ``first`` of each window on."""
        factor, scaled, _ = self.forward(x, first)
        y = y[:, first:]
        chosen = factor[np.arange(y.size), self.classes[y.ravel()]] - np.log(scaled.sum(-1))
        return self.pairs.log_prob(x[:, first:], y) + chosen.reshape(y.shape)

    def gradients(self, x: np.ndarray, y: np.ndarray, real: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean loss over the ``real`` targets; "rows" belongs to the embeddings of ``x``."""
        p, (_, d, (e, q, k, v, a, h)) = self.params, self.forward(x)
        d /= d.sum(-1, keepdims=True)
        d[np.arange(y.size), self.classes[y.ravel()]] -= 1
        d *= (real / max(real.sum(), 1)).astype(d.dtype).reshape(-1, 1)
        dh = (d @ p["out"].T).reshape(h.shape)
        da, dv = dh @ v.transpose(0, 2, 1), a.transpose(0, 2, 1) @ dh
        ds = a * (da - (da * a).sum(-1, keepdims=True))
        dq, dk = ds @ k * np.float32(WIDTH ** -0.5), ds.transpose(0, 2, 1) @ q
        de = dh + dq @ p["q"].T + dk @ p["k"].T + dv @ p["v"].T
        return {"out": rows(h).T @ d, "q": rows(e).T @ rows(dq), "k": rows(e).T @ rows(dk),
                "v": rows(e).T @ rows(dv), "places": de.sum(0), "rows": de}

    def step(self, x: np.ndarray, y: np.ndarray, real: np.ndarray, squares: dict[str, np.ndarray]) -> None:
        """One step of gradient descent, scaled by past gradients of each parameter."""
        for name, g in self.gradients(x, y, real).items():
            if name == "rows":
                name, (used, at) = "ids", np.unique(x, return_inverse=True)
                order = np.argsort(at.ravel(), kind="stable")
                g = np.add.reduceat(rows(g)[order], np.searchsorted(at.ravel()[order], np.arange(len(used))))
            else:
                used = slice(None)
            squares[name][used] += g * g
            self.params[name][used] -= RATE * g / (np.sqrt(squares[name][used]) + 1e-6)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each text, its end included."""
        end = len(self.classes) - 1
        stream = np.concatenate([np.concatenate(([end], t, [end])) for t in texts]).astype(np.int64)
        sizes = np.array([len(t) + 1 for t in texts])
        begins = np.cumsum(sizes + 1) - sizes - 1
        new = WINDOW - OVERLAP
        windows = 1 + np.maximum(0, -(-(sizes - WINDOW) // new))
        text = np.repeat(np.arange(len(texts)), windows)
        number = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
        total = np.zeros(len(texts))
        # Beyond a text's first window, the overlap is context only.
        for chosen, first in ((number == 0, 0), (number > 0, OVERLAP)):
            own, places = text[chosen], number[chosen, None] * new + np.arange(WINDOW)
            for i in range(0, len(own), 64):
                t, place = own[i:i + 64], places[i:i + 64]
                at = begins[t, None] + np.minimum(place, sizes[t, None] - 1)
                logp = self.log_prob(stream[at], stream[at + 1], first)
                total += np.bincount(t, (logp * (place < sizes[t, None])[:, first:]).sum(1), len(texts))
        return total / np.log(10)


MASK = np.triu(np.full((WINDOW, WINDOW), -1e9, np.float32), 1)


def training_windows(text: np.ndarray, end: int) -> np.ndarray:
    """Rows of WINDOW + 1 ids in which each id of the text, and its end, follows another once; -1 fills the last."""
    row = np.full(-(-(len(text) + 1) // WINDOW) * WINDOW + 1, -1, np.int64)
    row[0], row[1:len(text) + 1], row[len(text) + 1] = end, text, end
    return np.lib.stride_tricks.sliding_window_view(row, WINDOW + 1)[::WINDOW]


def train_attention(texts: DataFrame, model: AttentionModel, vocabulary: str) -> AttentionModel:
    """Descend along windows of all ``texts`` in each task, then average the tasks' parameters."""
    names = list(model.params)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = model_tokenizer(vocabulary), len(model.classes) - 1
        own = AttentionModel({n: p.copy() for n, p in model.params.items()}, model.classes, model.pairs)
        squares = {n: np.full_like(p, 1e-8) for n, p in own.params.items()}
        windows, steps, rng = np.zeros((0, WINDOW + 1), np.int64), 0, np.random.default_rng(11)

        def descend(block: np.ndarray) -> None:
            own.step(np.maximum(block[:, :-1], 0), np.maximum(block[:, 1:], 0), block[:, 1:] >= 0, squares)

        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                texts = tokenizer.encode(batch["text"].slice(first, 200).to_pylist())
                windows = np.concatenate([windows, *(training_windows(t, end) for t in texts)])
                # Mixed, so that a step does not follow a single long text.
                rng.shuffle(windows)
                whole = len(windows) // BATCH * BATCH
                for i in range(0, whole, BATCH):
                    descend(windows[i:i + BATCH])
                windows, steps = windows[whole:], steps + whole // BATCH
        if len(windows):
            descend(windows)
            steps += 1
        flat = np.concatenate([own.params[n].ravel() for n in names]) if steps else np.zeros(0, np.float32)
        for i in range(0, len(flat), PARAMETER_BLOCK):
            yield pa.RecordBatch.from_pydict({"block": [i // PARAMETER_BLOCK], "steps": [float(steps)],
                                              "part": [flat[i:i + PARAMETER_BLOCK].tobytes()]})

    def average(group: pa.Table) -> pa.Table:
        parts = np.stack([np.frombuffer(p, np.float32) for p in group["part"].to_pylist()])
        mean = np.average(parts, 0, group["steps"].to_numpy()).astype(np.float32)
        return pa.table({"block": group["block"][:1], "part": [mean.tobytes()]})

    parts = (texts.select("text").mapInArrow(run, "block long, steps double, part binary")
             .groupBy("block").applyInArrow(average, "block long, part binary").collect())
    if not parts:
        return model
    flat = np.frombuffer(b"".join(r["part"] for r in sorted(parts, key=lambda r: r["block"])), np.float32)
    ends = np.cumsum([model.params[n].size for n in names])
    learned = {n: part.reshape(model.params[n].shape) for n, part in zip(names, np.split(flat, ends[:-1]))}
    return AttentionModel(learned, model.classes, model.pairs)


def class_sums(pairs: DataFrame, classes: np.ndarray) -> pa.Table:
    """before, class, kinds, c: how many ``pairs`` lead from an id to a class, and how often."""
    of_id = pairs.sparkSession.createDataFrame(pa.table({"id": np.arange(len(classes)), "class": classes}))
    return (pairs.join(F.broadcast(of_id), "id").groupBy("before", "class")
            .agg(F.count(F.lit(1)).alias("kinds"), F.sum("c").alias("c")).toArrow())


def pair_gains(pairs: DataFrame, model: PairModel) -> DataFrame:
    """pair, gain: what scores lack for each of ``pairs``, which the model does not list."""
    size, kinds, share = model.size, model.kinds, model.share

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, ids, c = (batch[n].to_numpy() for n in ("before", "id", "c"))
            yield pa.RecordBatch.from_pydict({"pair": before * size + ids,
                                              "gain": np.log1p(c / (kinds[before] * np.exp(share[ids])))})

    return pairs.mapInArrow(run, "pair long, gain double")


def score_texts(docs: DataFrame, vocabulary: str, folds: int = 10) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score for every row of ``docs``.

    Tokens are words, A-Z lower-cased, and one end per text. ``n_known`` of them
    occur in the training texts, those not held out (one in ``folds``, by a
    checksum of the id); ``train_tokens`` is how many those hold. Both scores are
    log10 probabilities of the whole text: ``base_score`` of its words on their
    own, ``score`` of its subword ids under the attention model. Null texts are
    empty, rows without a doc_id are scored but not learned from, repeated rows
    count each time, and other columns are ignored.
    """
    held = F.crc32(F.col("doc_id").cast("string")) % folds == 0
    texts = docs.select("doc_id", held.alias("held_out"), F.col("text").cast("string"))
    training = texts.where(~F.col("held_out"))
    words = materialize(count_words(training), "word_counts")
    total = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    base = float(np.log10(total["n"] + ADDED * (total["v"] + 1)))
    pairs = materialize(id_pairs(words, vocabulary), "id_pairs")
    ends_word = model_tokenizer(vocabulary).word_ends()
    single = pairs.groupBy("id").agg(F.sum("c").alias("c")).toArrow()
    counts = np.bincount(single["id"].to_numpy(), single["c"].to_numpy(), len(ends_word)) + 1
    kept = pairs.orderBy(F.desc("c"), "before", "id").limit(PAIRS).toArrow()
    listed = [kept[n].to_numpy() for n in ("before", "id", "c")]
    others = sums = None
    if len(kept) == PAIRS:
        before, i, c = (F.lit(int(x[-1])) for x in listed)
        others = pairs.where((F.col("c") < c) | (F.col("c") == c) & (
            (F.col("before") > before) | (F.col("before") == before) & (F.col("id") > i)))
        sums = partial(class_sums, others)
    model = AttentionModel.fresh(*listed, counts, ends_word, sums)
    model = train_attention(training, model, vocabulary)
    top = words.orderBy(F.desc("c"), "word").limit(FREQUENT).toArrow()
    # At most FREQUENT words and one model of fixed size, whatever the size of the corpus.
    shared = docs.sparkSession.sparkContext.broadcast(
        (top["word"].to_pylist(), np.log10(top["c"].to_numpy() + ADDED) - base, model))

    look_up = others is not None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, values, model = shared.value
        known, tokenizer = dict(zip(frequent, values.tolist())), model_tokenizer(vocabulary)
        row = TaskContext.get().partitionId() << 36
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                raw = part["text"].to_pylist()
                split = [[*text_words(t), END_WORD] for t in raw]
                found = [[*map(known.get, w)] for w in split]
                rare = [[w for w, v in zip(ws, vs) if v is None] for ws, vs in zip(split, found)]
                ids = tokenizer.encode(raw)
                unlisted = [model.pairs.unlisted(t) if look_up else [] for t in ids]
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(row, row + part.num_rows), pa.int64()), part["doc_id"], part["held_out"],
                    pa.array(map(len, split), pa.int64()), pa.array(rare, pa.list_(pa.binary())),
                    pa.array([sum(v for v in vs if v is not None) for vs in found], pa.float64()),
                    pa.array(unlisted, pa.list_(pa.int64())), pa.array(model.score(ids))],
                    ["row", "doc_id", "held_out", "n_tokens", "rare", "base", "pairs", "score"])
                row += part.num_rows

    kind = texts.schema["doc_id"].dataType.simpleString()
    scored = materialize(texts.mapInArrow(run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, "
                                               "rare array<binary>, base double, pairs array<long>, score double"),
                         "text_scores")
    if look_up:
        gains = (scored.select("row", F.explode("pairs").alias("pair")).join(pair_gains(others, model.pairs), "pair")
                 .groupBy("row").agg((F.sum("gain") / float(np.log(10))).alias("gain")))
        scored = scored.join(gains, "row", "left").withColumn("score", F.col("score") + F.coalesce("gain", F.lit(0.0)))
    rare = (scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("row")
            .agg(F.count_if(F.col("c").isNull()).alias("unknown"),
                 F.sum(F.log10(F.coalesce("c", F.lit(0)) + F.lit(ADDED)) - F.lit(base)).alias("rest")))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(total["n"]).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"), "score")
