"""Byte-pair encoding and decoding of whole texts, cut where no token can reach across.

A token never spans two neighbouring bytes that stand side by side inside no entry
of the vocabulary. Texts are cut at every such place, blanks first of all. The
fragments are encoded on their own, each once however often it occurs in the texts at
hand, and a text's ids are those of its fragments in turn.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import map_batches

#: Stands between words that are cut together. Words that hold it are encoded whole.
MARK = "\0"
#: Texts cut at a time.
TEXTS = 500


class FragmentEncoder:
    """Ids of texts under the vocabulary file at ``path``.

    About ``remembered`` words are kept at once.
    """

    def __init__(self, path: str, remembered: int = 600_000):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model, self.end = settings["model"], settings["model"]["end_of_word_suffix"]
        self.whole, self.remembered = Tokenizer.from_file(path), remembered
        bare = settings | dict.fromkeys(("normalizer", "pre_tokenizer", "post_processor", "decoder")) | {"added_tokens": []}
        # Fragments inside a word and at its end; only the latter take the end mark.
        self.inner, self.final = (Tokenizer.from_str(json.dumps(bare | {"model": model | {"end_of_word_suffix": end}}))
                                  for end in (None, self.end))
        self.whole_only = [MARK, *[t["content"] for t in settings["added_tokens"]]]
        self.joined = joined_pairs([t.removesuffix(self.end) for t in model["vocab"]])
        self.mark = self.pieces(MARK)
        self.words: dict[str, bytes] = {}

    def pieces(self, text: str) -> str:
        """The words that the vocabulary sees in ``text``, a character a byte, each followed by a blank."""
        plain = self.whole.normalizer.normalize_str(text)
        return "".join([f"{piece} " for piece, _ in self.whole.pre_tokenizer.pre_tokenize_str(plain)])

    def cut(self, pieces: str) -> list[str]:
        """``pieces`` cut between all neighbours that no token holds side by side."""
        codes = np.frombuffer(pieces.encode("utf-16-le"), "<u2")
        ends = (np.flatnonzero(~self.joined[codes[:-1], codes[1:]]) + 1).tolist()
        return [pieces[a:b] for a, b in zip([0, *ends], [*ends, len(pieces)])] if pieces else []

    def fragment_ids(self, fragments: set[str]) -> dict[str, bytes]:
        """The ids of each fragment, encoded on its own."""
        ending = [f for f in fragments if f[-1] == " "]
        inside = [f for f in fragments if f[-1] != " "]
        out: dict[str, bytes] = {}
        for model, names, texts in ((self.final, ending, [f[:-1] for f in ending]), (self.inner, inside, inside)):
            if texts:
                found = model.encode(texts, is_pretokenized=True, add_special_tokens=False)
                raw = np.array(found.ids, "<u4").tobytes()
                ends = (4 * np.searchsorted(np.array(found.word_ids), np.arange(len(texts) + 1))).tolist()
                out.update(zip(names, [raw[a:b] for a, b in zip(ends, ends[1:])]))
        return out

    def learn_words(self, words: list[str]) -> None:
        whole = {w for w in words if any(map(w.__contains__, self.whole_only))}
        for w in whole:
            ids = self.whole.encode(w, add_special_tokens=False).ids
            self.words[w] = np.array(ids, "<u4").tobytes()
        # Plain letters are one piece as they are, in lower case.
        plain = {w for w in words if w.isascii() and w.isalpha()}
        other = [w for w in words if w not in whole and w not in plain]
        words = [*plain, *other]
        if words:
            lowered = " ".join(plain).lower().split(" ") if plain else []
            pieces = [f" {self.mark}".join(lowered) + " "] if plain else []
            pieces += [self.pieces(f" {MARK} ".join(other))] if other else []
            fragments = self.cut(self.mark.join(pieces))
            known, first = self.fragment_ids(set(fragments)), 0
            ids = list(map(known.__getitem__, fragments))
            ends = [i for i, f in enumerate(fragments) if f == self.mark] + [len(fragments)]
            for word, end in zip(words, ends, strict=True):
                self.words[word] = b"".join(ids[first:end])
                first = end + 1

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text; null is empty."""
        cut = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.words) > self.remembered:
            self.words.clear()
        self.learn_words(list(set().union(*cut) - self.words.keys()))
        return [b"".join(map(self.words.__getitem__, words)) for words in cut]


def joined_pairs(tokens: list[str]) -> np.ndarray:
    """Whether two characters stand side by side inside any token; a blank joins what it follows."""
    joined = np.zeros((512, 512), bool)
    codes = np.frombuffer(" ".join(tokens).encode("utf-16-le"), "<u2")
    joined[codes[:-1], codes[1:]] = True
    joined[ord(" ")] = False
    joined[:, ord(" ")] = True
    return joined


@cache
def fragment_encoder(path: str) -> FragmentEncoder:
    """One per worker process, so that its tasks share what it remembers."""
    return FragmentEncoder(path)


@cache
def token_texts(path: str) -> list[str]:
    """The text of every id."""
    from tokenizers import Tokenizer

    vocabulary = Tokenizer.from_file(path).get_vocab()
    return sorted(vocabulary, key=vocabulary.__getitem__)


def decode(ids: bytes, texts: list[str]) -> str:
    """The texts of ``ids``, with blanks between them."""
    return " ".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _path(vocabulary: str | None) -> str:
    return vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit numbers) of every row's whole text.

    Null and empty texts have no ids; repeated rows and rows without a doc_id are
    encoded like any other, an empty table gives no rows, and other columns are
    ignored. Texts may be of any length; each must fit a task's memory.
    ``vocabulary`` is the path of a tokenizer file that every worker can open: byte
    pairs whose words end in a mark, with white space between words dropped.
    """
    path = _path(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(path)
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(encoder.encode(part["text"].to_pylist()), pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, ids and the text they stand for, for rows of :func:`encode_documents`.

    The text shows each token as the vocabulary writes it, with blanks between them.
    """
    path = _path(vocabulary)

    def run(batch: pa.RecordBatch) -> dict:
        texts = token_texts(path)
        return {"doc_id": batch["doc_id"], "ids": batch["ids"],
                "text": pa.array([decode(ids.as_py(), texts) for ids in batch["ids"]], pa.string())}

    return map_batches(encoded.select("doc_id", "ids"), run, "doc_id long, ids binary, text string")
