import math
import os
import random
import zlib
from collections import Counter

import numpy as np

from vintagelake.llm import language_model as lm

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _model(rng):
    ends_word = np.arange(300) % 2 == 0
    pairs = np.unique(rng.integers(0, 150, (4000, 2)), axis=0).T * 2 + 1
    c = rng.integers(1, 50, pairs.shape[1])
    counts = np.bincount(pairs[1], c, 300) + 1
    model = lm.AttentionModel.fresh(*pairs, c, counts, ends_word)
    model.params["out"] = rng.standard_normal((lm.WIDTH, lm.CLASSES)).astype(np.float32) / 4
    return model


def test_probabilities_of_all_next_ids_sum_to_one():
    rng = np.random.default_rng(3)
    model = _model(rng)
    x = np.repeat(rng.integers(0, 300, (1, lm.WINDOW)), 300, 0)
    y = np.repeat(np.arange(300)[:, None], lm.WINDOW, 1)
    assert np.allclose(np.exp(model.log_prob(x, y)).sum(0), 1, rtol=1e-4)


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = _model(rng)
    model.params = {n: p.astype(float) for n, p in model.params.items()}
    x, y = rng.integers(0, 300, (2, 3, lm.WINDOW))
    real = rng.random((3, lm.WINDOW)) < 0.8

    def loss():
        return -(model.log_prob(x, y) * real).sum() / real.sum()

    found = model.gradients(x, y, real)
    for name in ("out", "q", "k", "v", "places"):
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in model.params[name].shape)
            model.params[name][at] += 1e-4
            more = loss()
            model.params[name][at] -= 2e-4
            slope = (more - loss()) / 2e-4
            model.params[name][at] += 1e-4
            assert math.isclose(slope, found[name][at], rel_tol=1e-2, abs_tol=1e-5)


def test_windows_score_each_id_once():
    rng = np.random.default_rng(2)
    model = _model(rng)
    texts = [rng.integers(0, 299, n) for n in (0, 1, 30, 31, 32, 33, 46, 47, 48, 49, 54, 55, 56, 78, 79, 80, 500)]
    for text, total in zip(texts, model.score(texts)):
        s, want = np.concatenate(([299], text, [299])), 0.0
        for t in range(len(s) - 1):
            n = 0 if t < lm.WINDOW else 1 + (t - lm.WINDOW) // (lm.WINDOW - lm.OVERLAP)
            first = n * (lm.WINDOW - lm.OVERLAP)
            x = np.resize(s[first:t + 1], (1, lm.WINDOW))
            want += model.log_prob(x, np.full_like(x, s[t + 1]))[0, t - first]
        assert math.isclose(total, want / math.log(10), rel_tol=1e-4)


def test_later_ids_are_scored_with_sixteen_before_them(monkeypatch):
    model, firsts = _model(np.random.default_rng(2)), []
    monkeypatch.setattr(model, "log_prob", lambda x, y, first=0: firsts.append(first) or np.zeros(y[:, first:].shape))
    model.score([np.arange(200)])
    assert len(firsts) == 2 and firsts[0] == 0 and firsts[1] >= 16


def test_training_reaches_the_end_of_long_texts(spark):
    rnd = random.Random(4)
    texts = [" ".join(rnd.choices(["one", "two", "red"], k=300) + ["garden", "water"]) for _ in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    pairs = lm.id_pairs(lm.count_words(df), VOCABULARY).toPandas()
    tokenizer = lm.word_tokenizer(VOCABULARY)
    columns = [pairs[n].to_numpy() for n in ("before", "id", "c")]
    counts = np.bincount(columns[1], columns[2], tokenizer.size) + 1
    fresh = lm.AttentionModel.fresh(*columns, counts, tokenizer.word_ends())
    learned = lm.train_attention(df, fresh, VOCABULARY)
    late = tokenizer.encode(["garden"])[0]
    assert (learned.params["ids"][late] != fresh.params["ids"][late]).all()


def test_scores_of_a_small_corpus(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 20)
    rnd = random.Random(5)
    left, right = [f"la{i}" for i in range(30)], [f"ro{i}" for i in range(30)]
    texts = {i: " ".join(rnd.choices(rnd.choice((left, right)), k=rnd.randint(1, 300))) for i in range(200)}
    texts |= {200: None, 201: "", 202: "New É é\n\x85 word"}
    df = spark.createDataFrame([(i, t, 0.0) for i, t in texts.items()], "doc_id long, text string, score double")
    words = {i: [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
                 .replace("\n", " ").split(" ") if w] + [None] for i, t in texts.items()}
    held = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i in texts}
    counts = Counter(w for i, ws in words.items() if not held[i] for w in ws)
    n, v = sum(counts.values()), len(counts)
    rows = lm.score_texts(df, VOCABULARY).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ws = words[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(ws), sum(counts[w] > 0 for w in ws), n)
        assert math.isclose(r["base_score"], sum(math.log10((counts[w] + .1) / (n + .1 * (v + 1))) for w in ws),
                            rel_tol=1e-9)
        assert r["score"] < 0
    assert lm.score_texts(df.limit(0), VOCABULARY).collect() == []


def test_rare_pairs_count_as_much_as_listed_ones(spark, monkeypatch):
    monkeypatch.setattr(lm, "id_classes", lambda before, ids, c, counts: np.append(
        1 + np.arange(len(counts) - 1) % (lm.CLASSES - 1), 0))
    rnd = random.Random(6)
    words = ["".join(rnd.choices("abcdefgh", k=9)) for _ in range(80)]
    df = spark.createDataFrame([(i, " ".join(rnd.choices(words, k=60))) for i in range(60)], "doc_id long, text string")
    whole = {r["doc_id"]: r["score"] for r in lm.score_texts(df, VOCABULARY).collect()}
    monkeypatch.setattr(lm, "PAIRS", 25)
    for r in lm.score_texts(df, VOCABULARY).collect():
        assert math.isclose(r["score"], whole[r["doc_id"]], rel_tol=1e-3)


def test_words_that_never_return_are_forgotten():
    tokenizer = lm.model_tokenizer(VOCABULARY)
    for i in range(0, 600_000, 50_000):
        tokenizer.encode([" ".join(map(str, range(i, i + 50_000)))])
    assert len(tokenizer.known) <= lm.REMEMBERED + 50_000
