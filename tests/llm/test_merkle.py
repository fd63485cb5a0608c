import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from vintagelake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, block long, root string"


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _digest(row):
    fields = [None if row[i] is None else str(row[i]) for i in (0, 1, 2, 3, 4)]
    return _hash(*["-" if f is None else f"{len(f.encode())}:{f}" for f in fields])


def _climb(leaves):
    """(root, for each leaf the (left, right) digests of each level)."""
    nodes, paths = leaves, [[] for _ in leaves]
    width = 1
    while len(nodes) > 1:
        for i, path in enumerate(paths):
            at = i // width
            run = at - at % 8
            path.append(("".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])))
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        width *= 8
    return nodes[0], paths


def _slow(rows, lowered):
    langs = defaultdict(list)
    for r in rows:
        langs[(r[2] is not None, r[2] or "")].append(((r[0] is not None, r[0] or 0), _digest(r), r))
    order = sorted(langs, key=lambda k: (k[0], k[1].encode()))
    trees = [sorted(langs[k], key=lambda x: x[:2]) for k in order]
    climbed = [_climb([d for _, d, _ in t]) for t in trees]
    root, above = _climb([r for r, _ in climbed])
    out = []
    for tree, (subroot, paths), upper in zip(trees, climbed, above):
        for (_, leaf, row), path in zip(tree, paths):
            path = path + upper
            copy = list(row)
            if row[4] and lowered(row):
                copy[4] = row[4].lower()
            folded = _digest(copy)
            for left, right in path:
                folded = _hash(left, folded, right)
            out.append((row[0], leaf, subroot, root, _hash(*[x for p in path for x in p]), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_matches_brute_force(spark, levels):
    rnd = random.Random(levels)
    rows = [(i * 3, rnd.choice(("a", None)), rnd.choice(("en", "en", "en", "en", None, "é", "")), rnd.choice((None, 7)),
             rnd.choice(("One", "no capitals", "", None, "É " * 50)), "t", 5, "r") for i in range(330)]
    rows += [(1, "a", f"x{i}", 1, "T", "", 0, "") for i in range(9)]
    rows += [(None, None, None, None, None, "", 0, ""), (None, "A", "en", 1, "B", "", 0, ""), *rows[:2]]
    df = spark.createDataFrame(rows, SCHEMA)
    copy = {"text": F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))}
    got = merkle.audit_copies(df, copy, levels).collect()
    assert sorted(map(tuple, got), key=str) == _slow(rows, lambda r: r[0] is not None and r[0] % 2 == 0)


def test_a_single_document_is_the_root(spark):
    row, = merkle.audit_copies(spark.createDataFrame([(1, "a", "en", 1, "T", "", 0, "")], SCHEMA)).collect()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
    assert row["proof_sha256"] == _hash() and row["verified"]


def test_every_node_has_its_own_address():
    for levels in range(1, 6):
        where = merkle.addresses(levels)
        assert [len(w) for w in where] == [8 ** d for d in range(levels)]
        assert sorted(np.concatenate(where)) == list(range(sum(map(len, where))))
    # Four levels are split in half: the upper two lie first, then each lower pair together.
    assert merkle.addresses(4)[2][1] == 18 and merkle.addresses(4)[3][8] == 19


def test_empty_table(spark):
    assert merkle.audit_copies(spark.createDataFrame([], SCHEMA)).collect() == []
