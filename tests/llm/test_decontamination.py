import hashlib
import random
import re

from vintagelake.llm import decontamination as dc


def _words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _slow(docs, items, width):
    windows = {}
    for i, text in items:
        w = _words(text)
        for s in range(max(1, len(w) - width + 1) if w else 0):
            windows.setdefault(tuple(w[s:s + width]), set()).add(str(i))
    out = {}
    for d, text in docs:
        w, hit, ids = _words(text), set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s:s + n]) in windows:
                    hit.update(range(s, s + n))
                    ids |= windows[tuple(w[s:s + n])]
        out[d] = (len(w), len(hit), len(ids), hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest(),
                  bool(hit) and 20 * len(hit) >= len(w))
    return out


def _case():
    rnd = random.Random(11)
    vocabulary = ["the", "The", "É", "é", "STRASSE", "straße", "x1", "of"] + [f"w{i}" for i in range(40)]
    make = lambda n: [rnd.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(make(rnd.choice((2, 6, 9, 20))))) for i in range(20)]
    items += [(90, None), (91, ""), (92, " -- "), (None, "the of"), (93, "the the the the the"), (9, "w1")]
    docs = [(0, None), (1, ""), (2, "!?"), (3, "(the) THE the; the-the the"), (4, "w1 " * 3000)]
    for d in range(5, 60):
        w = make(rnd.choice((1, 30, 400)))
        if d % 2:
            w[3:3] = (rnd.choice(items[:20])[1]).upper().split()
        docs.append((d, rnd.choice((" ", ", ", "\n")).join(w)))
    return docs, items


def test_matches_brute_force(spark):
    docs, items = _case()
    df = spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, n_hit int")
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = {r[0]: tuple(r)[1:] for r in dc.contamination(df, tests, width=6).collect()}
    assert got == _slow(docs, [x for x in items if x[0] is not None], 6)
    kept = dc.drop_contaminated(df, tests, width=6)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, x in got.items() if not x[-1]}


def test_proximity_finds_changed_passage(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta"
    docs = spark.createDataFrame([(1, "one " + phrase.replace("delta", "new words")),
                                  (2, "theta alpha " + "filler " * 50 + "gamma beta")],
                                 "doc_id long, text string")
    phrases, _ = dc.test_phrases(spark.createDataFrame([(1, phrase)], "item_id long, text string"), 13)
    index = dc.positional_index(docs, phrases)
    assert {r["doc_id"] for r in dc.proximity_matches(index, phrases, slack=2).collect()} == {1}
    assert dc.phrase_matches(docs, index, phrases).collect() == []


def test_texts_that_begin_inside_a_phrase(spark):
    common, rare = [f"c{i}" for i in range(10)], ["r1", "r2", "r3"]
    phrase = common[:2] + rare + common[2:]
    docs = [(1, " ".join(phrase[2:] + ["more"] * 5)), (2, " ".join(phrase[3:])), (3, " ".join(phrase))]
    docs += [(d, " ".join(common[::-1])) for d in range(4, 9)]
    items = [(1, " ".join(phrase))]
    got = dc.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _slow(docs, items, 13)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    rows = dc.contamination(docs, none).collect()
    assert [tuple(r)[:4] for r in rows] == [(1, 2, 0, 0, hashlib.sha256(b"").hexdigest())[:4]]
    assert dc.contamination(docs.limit(0), none).collect() == []
