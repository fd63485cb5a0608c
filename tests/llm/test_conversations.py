import hashlib
import random
from collections import defaultdict

import pytest

from vintagelake.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int"


def _slow(rows, ids=()):
    talks = defaultdict(list, {i: [] for i in ids if i is not None})
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), (role is not None, role or ""),
                                (text is not None, text or "")))
    talks = {c: [(r[1], x[1]) for _, r, x in sorted(t)] for c, t in talks.items()}
    members = defaultdict(list)
    for c, t in talks.items():
        for d in range(len(t) + 1):
            members[tuple(t[:d])].append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(m[:len(n)] == n and len(m) > len(n) for m in below) for n in below)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children),
                 leaves, sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _talks(seed, convs, longest):
    """Made-up conversations that share beginnings of any length."""
    rnd, rows, told = random.Random(seed), [], [[]]
    for c in range(convs):
        talk = list(rnd.choice(told))
        talk = talk[:rnd.randint(0, len(talk))]
        talk += [(rnd.choice(("user", "assistant", None)), rnd.choice(("a", "né", "", None, "long " * 9)))
                 for _ in range(rnd.choice((0, 1, 3, longest)))]
        told.append(talk)
        rows += [(c * 7, t, role, text, "x", 3) for t, (role, text) in enumerate(talk)]
    return rows


@pytest.mark.parametrize("band", [2, 3, 16])
def test_matches_brute_force(spark, band):
    rows = _talks(band, 25, 14)
    rows += [(None, 1, "user", "of no conversation", "x", 1), (500, None, "user", "b", "", 1), (500, 2, None, None, "", 1),
             (500, 2, "user", "tie", "", 1), (500, 2, "user", "tie", "", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    silent = spark.createDataFrame([(1000,), (7,), (None,), (1000,)], "conv_id long")
    got = conversations.prefix_tree(df, silent, band=band).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == _slow(rows, (1000, 7))


def test_one_conversation_across_many_ranges(spark):
    rows = [(3, t, "user", f"{t % 5}", "", 0) for t in range(300)]
    rows += [(4, t, "user", f"{t % 5}", "", 0) for t in range(200)]
    got = conversations.prefix_tree(spark.createDataFrame(rows, SCHEMA).repartition(5), band=4).collect()
    assert {tuple(r) for r in got} == _slow(rows)


def test_many_conversations_with_one_end(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 7)
    rows = [(c, 1, "user", "hello", "", 0) for c in range(120)]
    got = conversations.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == _slow(rows)


def test_empty_table(spark):
    assert conversations.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []
