"""Packing tokenised documents into fixed-length training sequences.

Documents keep their order and are laid end to end; a sequence is a window of
that stream. Windows may start and end where a document or a sentence does, or,
in stretches without such a place, at any fixed step. Dynamic programming picks
the cuts that minimise padding plus a penalty for cutting inside a document.
The best earlier cut within reach is a sliding-window minimum, kept in a
monotone queue; windows whose length is a power of two need no padding and are
tried on their own.

Each task packs the documents of its own partition block by block and carries
what the last full window leaves over into the next block, so memory is bounded
by one block and at most one sequence per task ends early.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END_ID = 2
#: A character that is a token of its own between blanks.
MARK = "\0"
#: Letters and numbers of Latin-1, as ranges of a regular expression.
LETTERS, NUMBERS = "a-zA-Zªµº\xc0-\xd6\xd8-\xf6\xf8-\xff", "0-9²³¹¼-¾"
#: The vocabulary shows bytes that are no visible Latin-1 character as those from 256 on, in their order.
BYTES = {b: 256 + i for i, b in enumerate([*range(33), *range(127, 161), 173])}
#: Penalties in tokens of padding: a cut at a sentence's end, and at a fixed step.
SENTENCE_CUT, HARD_CUT = 2.0, 32.0
#: Cost of a sequence of its own, so that short ones are not made for their own sake.
SEQUENCE = 8.0
STEP = 256
#: Texts encoded at a time.
TEXTS = 2000
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Ids of whole texts, with the ids of blank-separated words remembered.

    The vocabulary never joins text across white space, so a text's ids are those
    of its words in turn. Each distinct word of a call is looked up once.
    """

    def __init__(self, path: str, remembered: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.model = self.tokenizer.model
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        # How the vocabulary splits words, said for Latin-1 alone, and its texts that are never split.
        pattern = settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.split = re.compile(pattern.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS)).findall
        self.unsplit = re.compile("|".join(re.escape(t["content"]) for t in settings["added_tokens"]) or "(?!)").search
        self.raw = [i.to_bytes(4, "little") for i in range(self.size)]
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self.mark, = self.ids(MARK)

    def encode(self, texts: list[str | None] | pa.Array) -> list[np.ndarray]:
        """An array of unsigned 32-bit ids for each text; null is empty."""
        if not len(texts):
            return []
        filled = pc.fill_null(pa.array(texts, pa.large_string()), "")
        split = pc.split_pattern(pc.replace_substring(filled, "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        names = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > self.remembered:
            self.known.clear()
            self.pieces.clear()
        self.learn([w for w in names if w not in self.known])
        ids = pa.array([self.known[w] for w in names], pa.large_binary()).take(words.indices)
        _, ends, raw = ids.buffers()
        ends = np.frombuffer(ends, "<i8", len(ids) + 1) // 4
        return np.split(np.frombuffer(raw or b"", "<u4", ends[-1]), ends[split.offsets.to_numpy()[1:-1]])

    def learn(self, words: list[str]) -> None:
        """Remember the ids of ``words``."""
        other = []
        for word in words:
            # Latin-1 has no parts of characters, so only the case of such a word can change.
            if word.isprintable() and (word.isascii() or max(word) <= "\xff") and not self.unsplit(word):
                self.known[word] = b"".join([self.pieces.get(p) or self.piece(p) for p in self.split(word.lower())])
            else:
                other.append(word)
        self.learn_marked(other)

    def piece(self, text: str) -> bytes:
        """The ids of a piece that the vocabulary does not split, remembered."""
        shown = text if text.isascii() else text.encode().decode("latin-1").translate(BYTES)
        ids = self.pieces[text] = b"".join([self.raw[t.id] for t in self.model.tokenize(shown)])
        return ids

    def learn_marked(self, words: list[str]) -> None:
        """Remember the ids of any words: many in one call, told apart by a mark between them."""
        marked = [w for w in words if MARK in w]
        self.known.update((w, self.ids(w).tobytes()) for w in marked)
        plain = [w for w in words if MARK not in w] if marked else words
        for i in range(0, len(plain), 100):
            part = plain[i:i + 100]
            ids = self.ids(f" {MARK} ".join(part))
            ends = (4 * np.append(np.flatnonzero(ids == self.mark), len(ids))).tolist()
            raw, first = ids.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.known[word] = raw[first:end]
                first = end + 4

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    @property
    def size(self) -> int:
        """All ids, special ones included."""
        return self.tokenizer.get_vocab_size()

    def word_ends(self) -> np.ndarray:
        """For each id, whether it ends a word."""
        ends = np.zeros(self.size, bool)
        for text, i in self.tokenizer.get_vocab().items():
            ends[i] = text.endswith("</w>")
        return ends

    def sentence_ends(self) -> np.ndarray:
        """For each id, whether its text ends a sentence."""
        ends = np.zeros(self.size, bool)
        for text, i in self.tokenizer.get_vocab().items():
            ends[i] = text.removesuffix("</w>")[-1:] in (".", "!", "?")
        return ends


@cache
def word_tokenizer(path: str, remembered: int = 1_500_000) -> WordTokenizer:
    """One per worker process, so that its tasks share the words it remembers."""
    return WordTokenizer(path, remembered)


def choose_cuts(places: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Indexes into ``places`` of the best sequence ends; the last place is always one.

    ``places`` are rising positions after the stream's start at 0, none more than
    ``window`` beyond the one before.
    """
    at = np.concatenate(([0], places))
    exact = []
    for length in (2 ** k for k in range(window.bit_length()) if 2 ** k <= window):
        found = np.searchsorted(at, at - length)
        exact.append(np.where(at[found] == at - length, found, -1))
    hits = [()] * len(at)
    for j, row in zip(*[x.tolist() for x in np.nonzero(np.array(exact).T >= 0)]):
        hits[j] += (exact[row][j],)
    at, extra = at.tolist(), [0.0, *penalties.tolist()]
    cost, back = [0.0] * len(at), [0] * len(at)
    queue = deque([(0.0, 0)])  # cost + position of each useful start, smallest first
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - window:
            queue.popleft()
        best, start = queue[0]
        best += window - at[j]
        for i in hits[j]:
            if cost[i] < best:
                best, start = cost[i], i
        cost[j], back[j] = best + extra[j] + SEQUENCE, start
        value = cost[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(j - 1)
        j = back[j]
    return cuts[::-1]


def _cut_places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and the penalty of each."""
    steps = np.arange(STEP, len(ids), STEP)
    sentences = np.flatnonzero(ends[ids]) + 1
    places = np.unique(np.concatenate((steps, sentences, doc_ends)))
    penalties = np.full(len(places), HARD_CUT)
    penalties[np.searchsorted(places, sentences)] = SENTENCE_CUT
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def pack_documents(docs: DataFrame, vocabulary: str | None = None, window: int = 4096,
                   block_tokens: int = 1_000_000) -> DataFrame:
    """One row per piece of a document: where it lies and which ids it holds.

    ``start`` and ``length`` say which of the document's ids (``doc_tokens`` in
    all, its end mark included) the piece holds, ``ids_crc32`` is the checksum of
    those ids as little-endian unsigned 32-bit numbers, and ``offset`` is the
    piece's place in the sequence ``sequence_id``. A sequence holds at most
    ``window`` ids. Null and empty texts are one end mark; repeated rows and rows
    without a doc_id are packed like any other; other columns are ignored.
    ``vocabulary`` is the path of a tokenizer file that every worker can open.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        ends = tokenizer.sentence_ends()
        sequence = TaskContext.get().partitionId() << 36
        # What is not packed yet: (doc_id, ids before, all ids, ids).
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []

        def pack(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting
            ids = np.concatenate([w[3] for w in waiting])
            doc_ends = np.cumsum([len(w[3]) for w in waiting])
            places, penalties = _cut_places(ids, doc_ends, ends)
            cuts = places[choose_cuts(places, penalties, window)]
            if not last and len(cuts) > 1:
                cuts = cuts[:-1]
            bounds = np.unique(np.concatenate(([0], cuts, doc_ends[doc_ends < cuts[-1]])))
            first, after = bounds[:-1], bounds[1:]
            doc = np.searchsorted(doc_ends, first, "right")
            number = np.searchsorted(cuts, first, "right")
            offset = first - np.concatenate(([0], cuts))[number]
            starts = np.concatenate(([0], doc_ends[:-1]))
            skipped = np.array([w[1] for w in waiting])
            raw = ids.tobytes()
            out = pa.RecordBatch.from_pydict({
                "doc_id": pa.array([waiting[d][0] for d in doc.tolist()], pa.int64()),
                "start": first - starts[doc] + skipped[doc], "length": after - first,
                "ids_crc32": pa.array([zlib.crc32(raw[4 * a:4 * b])
                                       for a, b in zip(first.tolist(), after.tolist())], pa.int64()),
                "doc_tokens": np.array([w[2] for w in waiting])[doc],
                "sequence_id": sequence + number, "offset": offset})
            sequence += len(cuts)
            left = int(np.searchsorted(doc_ends, cuts[-1], "right"))
            done = int(cuts[-1] - starts[left]) if left < len(waiting) else 0
            waiting = waiting[left:]
            if done:
                doc_id, before, total, rest = waiting[0]
                waiting[0] = (doc_id, before + done, total, rest[done:])
            return out

        size = 0
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                encoded = tokenizer.encode(batch["text"][first:first + TEXTS])
                for doc_id, ids in zip(batch["doc_id"][first:first + TEXTS].to_pylist(), encoded):
                    ids = np.append(ids, np.uint32(END_ID))
                    waiting.append((doc_id, 0, len(ids), ids))
                    size += len(ids)
                if size >= block_tokens:
                    yield pack(last=False)
                    size = sum(len(w[3]) for w in waiting)
        if waiting:
            yield pack(last=True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCHEMA)
