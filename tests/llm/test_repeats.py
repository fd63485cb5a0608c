import hashlib
import random
from collections import Counter

import numpy as np

from vintagelake.llm import repeats


def _slow(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 2, bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i + 1:i + 1 + length] = True
        kept = bytes(b for b, g in zip(r, gone[1:]) if not g)
        out.append((len(r), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum()),
                    hashlib.sha256(kept).hexdigest()))
    return out


def _texts(rnd, length):
    word = lambda: "".join(rnd.choice("abcdé ") for _ in range(rnd.randint(1, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(rnd.choice((8, 12, 20, 60))) for _ in range(6)]
    texts = [None, "", "short", "x" * (length - 1), "x" * length, "y" * (length + 1), "ab" * 200, "ba" * 90]
    for _ in range(60):
        parts = [prose(rnd.randint(0, 60))]
        for _ in range(rnd.randrange(4)):
            passage = rnd.choice(shared)
            cut = rnd.randrange(len(passage))
            parts += [rnd.choice((passage, passage[cut:], passage[:cut])), prose(rnd.randint(0, 20))]
        texts.append("".join(parts))
    return texts + texts[20:24]


def test_matches_brute_force(spark):
    for seed, length in ((1, 40), (2, 64)):
        texts = _texts(random.Random(seed), length)
        df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, key int")
        got = {r["doc_id"]: tuple(r)[1:] for r in repeats.repeat_report(df, length).collect()}
        assert [got[i] for i in range(len(texts))] == _slow(texts, length)


def test_dropping_keeps_rows_and_whole_characters(spark):
    passage = "é" * 30 + " passage that two texts share, " * 3
    rows = [(1, "one a" + passage + "end", "x", 9), (2, "two " + passage + "END", None, 9), (3, None, "y", 0), (4, "new", "z", 3),
            (5, "è" + "\u00e9" * 30, "", 0), (6, "ũ" + "\u00e9" * 30, "", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, row string, n_chars int")
    out = repeats.drop_repeats(df, 40)
    assert out.schema.names == df.schema.names
    got = {r["doc_id"]: r["text"] for r in out.collect()}
    assert got == {1: "one aend", 2: "two END", 3: "", 4: "new", 5: "è", 6: ""}


def test_chunks_do_not_change_blocks(monkeypatch):
    data = bytes(random.Random(1).choices(range(97, 101), k=5000))
    whole = repeats.anchored_blocks(data, 40)
    monkeypatch.setattr(repeats, "CHUNK", 333)
    assert all((a == b).all() for a, b in zip(whole, repeats.anchored_blocks(data, 40)))


def test_empty_table(spark):
    assert repeats.repeat_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
