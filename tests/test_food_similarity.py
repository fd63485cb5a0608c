"""Food sets compared in tiles give the exact best partners, and little leaves a tile."""

import random

import pyarrow as pa

from vintagelake.operators import similarity


def test_tiles_of_any_size_give_the_best_partners(monkeypatch):
    rnd = random.Random(5)
    # Made-up sets; food 0 is in nearly all of them, so nearly all pairs share a food.
    sets = {i * 3: sorted({0 if i % 10 else 50, *rnd.choices(range(1, 12), k=rnd.randint(0, 5))}) for i in range(300)}
    shuffled = rnd.sample(sorted(sets), len(sets))
    table = pa.table({"first": shuffled, "sig": [sets[i] for i in shuffled]})
    expected = set()
    for a, x in sets.items():
        near = sorted((-len({*x} & {*y}) / len({*x} | {*y}), b) for b, y in sets.items() if {*x} & {*y})[:6]
        expected |= {(a, b, -s) for s, b in near}
    for rows, columns in ((512, 4096), (7, 11), (100, 3)):
        monkeypatch.setattr(similarity, "ROWS", rows)
        monkeypatch.setattr(similarity, "COLUMNS", columns)
        found = similarity.closest_sets(table, table, 6).to_pylist()
        assert len(found) <= 6 * len(sets)
        assert {tuple(r.values()) for r in found} == expected
