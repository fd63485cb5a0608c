import os
import random

import numpy as np
from tokenizers import Tokenizer

from vintagelake.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "\n\n \t", "Hello, WORLD! it's o'clock, don't 'S 're", "qzk xqj zqzqzq", "é É é ́a ﬁ İ ſ Σς",
       "<|endoftext|>", "a<|startoftext|>b <|endoftext| > </w> a</w>", "\0", "a\0b \0 c", "x" * 5000, "日本語、テスト。🙂🙂🏽 عربى",
       "1234 12.5% ²½", "a\x85b　c\r\nd e\x1ff", "�\U0010ffff", "…—‘quoted’", "_" * 300 + "!?" * 99]


def _texts(seed, count):
    rnd = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzABCXYZQJ '’.,-_0129éßñΩж語🙂\n\t́"
    return ["".join(rnd.choice(letters) for _ in range(rnd.randrange(90))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(spark):
    whole, texts = Tokenizer.from_file(VOCABULARY), ODD + _texts(3, 3000)
    rows = [(i, t, b"x") for i, t in enumerate(texts)] + [(None, "no key", None), (0, "again", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    got = bpe.decode_documents(bpe.encode_documents(df, VOCABULARY), VOCABULARY).collect()
    found = sorted(((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["text"]) for r in got), key=str)
    want = []
    for key, text, _ in rows:
        ids = whole.encode(text or "", add_special_tokens=False).ids
        want.append((key, ids, whole.decode(ids, skip_special_tokens=False)))
    assert found == sorted(want, key=str)


def test_forgetting_changes_nothing():
    texts = _texts(5, 300)
    small, large = bpe.FragmentEncoder(VOCABULARY, remembered=50), bpe.FragmentEncoder(VOCABULARY)
    assert [small.encode([t])[0] for t in texts] == large.encode(texts)


def test_cuts_fall_only_where_no_token_reaches_across():
    encoder = bpe.FragmentEncoder(VOCABULARY)
    assert encoder.cut("hello ") == ["hello "]
    assert encoder.cut("aqzb cd ") == ["aq", "zb ", "cd "]
    inside = {a + b for t in encoder.whole.get_vocab() for a, b in zip(t, t[1:])}
    for word in ("jqxkzvq", "strengthsqj", "vzxgx"):
        parts = encoder.cut(f"{word} ")
        assert "".join(parts) == f"{word} " and len(parts) > 1
        assert all(a[-1] + b[0] not in inside for a, b in zip(parts, parts[1:]))


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(df, VOCABULARY), VOCABULARY).collect() == []
