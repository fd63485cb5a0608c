import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from vintagelake.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _waste(lengths, window):
    return sum(0 if n & (n - 1) == 0 else window - n for n in lengths)


def test_cuts_are_as_cheap_as_brute_force():
    rnd = random.Random(2)
    for _ in range(200):
        places = np.cumsum([rnd.randint(1, 9) for _ in range(rnd.randint(1, 12))])
        penalties = np.array([rnd.choice((0.0, 2.0, 32.0)) for _ in places])

        def cost(cuts):
            ends = [0, *places[cuts]]
            return (_waste(np.diff(ends).tolist(), 16) + penalties[cuts].sum()
                    + packing.SEQUENCE * len(cuts))

        best = {0: 0.0}
        at = [0, *places.tolist()]
        for j in range(1, len(at)):
            best[j] = min(best[i] + _waste([at[j] - at[i]], 16) for i in range(j)
                          if at[j] - at[i] <= 16) + penalties[j - 1] + packing.SEQUENCE
        cuts = packing.choose_cuts(places, penalties, 16)
        assert cuts[-1] == len(places) - 1 and max(np.diff([0, *places[cuts]])) <= 16
        assert cost(cuts) == best[len(places)]


def test_ids_of_stops_and_commas():
    words, whole = packing.WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text in ("a.,b a., b. c", "x's, it's. É. ñ, é, ².", "_. a_, 3. 4.5, . , \n.\n a.\n", "T̈. İ, ſ.",
                 "日本, 語. 語。", "a.\r b,\t c. d,", "...", "a. . b", "’s. 's, 're, don't."):
        assert words.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids


def test_ids_of_random_texts():
    rnd = random.Random(3)
    # Latin letters, signs and control characters, contractions, marks, and texts that are never split.
    signs = [*map(chr, range(0x250)), *"'sStTdDlLrReEvVmM' " * 9, "<|endoftext|>", "\u0301", "Σ", "中", "😀"]
    texts = [None, "", *("".join(rnd.choices(signs, k=rnd.randrange(40))) for _ in range(5000))]
    words, whole = packing.WordTokenizer(VOCABULARY), Tokenizer.from_file(VOCABULARY)
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids
    assert words.encode([]) == []


def test_pieces_rebuild_every_document(spark):
    rnd = random.Random(4)
    texts = [None, "", "  \n\t ", "Hello, WORLD! é É ﬁ <|endoftext|> \x85 a　b", "x" * 9000, "a\0b \0 c", "\u0301a e \u0301"]
    texts += [" ".join(rnd.choice(("one", "two.", "Trois!\n", "vier", "İstanbul", "12,5"))
                       for _ in range(rnd.choice((3, 50, 700, 6000)))) for _ in range(60)]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset long").coalesce(2)
    got = packing.pack_documents(df, VOCABULARY, window=256, block_tokens=5000).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text, _ in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"]:at].tobytes())
        assert at == len(ids)
    lengths = []
    for rs in sequences.values():
        rs.sort(key=lambda r: r["offset"])
        assert [r["offset"] for r in rs] == np.cumsum([0] + [r["length"] for r in rs])[:-1].tolist()
        lengths.append(sum(r["length"] for r in rs))
    assert max(lengths) <= 256 and _waste(lengths, 256) <= 0.05 * sum(lengths)


def test_empty_table_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sum(r["length"] for r in packing.pack_documents(df, VOCABULARY).collect()) == 8
    assert packing.pack_documents(df.limit(0), VOCABULARY).collect() == []
