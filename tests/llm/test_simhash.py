import itertools
import random

import xxhash

from vintagelake.llm import simhash


def _slow_fingerprint(text, n):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0D]+", words) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_set_of_differing_bits():
    masks = simhash.covering_masks(2)
    for r in (1, 2):
        for bits in itertools.combinations(range(64), r):
            diff = sum(1 << b for b in bits)
            assert any(m & diff == 0 for m in masks)
    rnd, masks = random.Random(1), simhash.covering_masks(4)
    for _ in range(20000):
        diff = sum(1 << b for b in rnd.sample(range(64), 4))
        assert any(m & diff == 0 for m in masks)


def test_groups_match_brute_force(spark):
    rnd = random.Random(3)
    vocabulary = [f"Wört{i}" for i in range(300)]
    texts = [None, "", " \t\n", "one", "One", "a b c", "É é K İ", "x " * 5000]
    for _ in range(25):
        base = [rnd.choice(vocabulary) for _ in range(rnd.choice((5, 80, 400)))]
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(5)):
            copy = list(base)
            copy[rnd.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy))
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(3, "one", 0)]
    prints = {i: _slow_fingerprint(t, 4) for i, t, _ in rows}
    group = {i: i for i in prints}
    while True:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4)
               for i in prints}
        if new == group:
            break
        group = new
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long")
    got = simhash.near_duplicate_groups(df).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = simhash.keep_one_per_group(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(df).collect() == []
