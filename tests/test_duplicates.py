"""Wines held twice, against a comparison of every pair of names."""

import random
from itertools import combinations

import pytest

from vintagelake.operators.current import current_wines, unique_ratings
from vintagelake.operators.duplicates import duplicate_wines, pool_duplicates
from vintagelake.sources.feeds import Feeds

from .fixtures import feeds, wine
from .helpers import feed_folder


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def groups_of(wines):
    """Sets of wineids linked by comparing every pair of (wineid, wineryid, type, winename)."""
    group = {w[0]: {w[0]} for w in wines}
    keyed = [(i, m, " ".join(t.split()).casefold(), " ".join(n.split()).casefold())
             for i, m, t, n in wines if None not in (m, t, n)]
    for (i, *first, a), (j, *second, b) in combinations(keyed, 2):
        digits = [[c for c in name if c in "0123456789"] for name in (a, b)]
        if first == second and digits[0] == digits[1] and one_apart(a, b) and group[i] is not group[j]:
            group[i] |= group[j]
            for k in group[j]:
                group[k] = group[i]
    return {tuple(sorted(g)) for g in group.values() if len(g) > 1}


def found(df):
    groups = {}
    for r in df.collect():
        groups.setdefault(r.group_id, []).append(r.wineid)
    assert all(min(ids) == group for group, ids in groups.items())
    return {tuple(sorted(ids)) for ids in groups.values()}


def test_equals_a_comparison_of_every_pair(spark):
    rnd = random.Random(5)
    wines = [(i, rnd.choice([1, 1, 2, None]), rnd.choice(["Red", "red ", "White", None]),
              rnd.choice([None, ""] + ["".join(rnd.choices("aé8 9B", k=rnd.randrange(7))) for _ in range(12)]))
             for i in range(250)]
    df = spark.createDataFrame(wines, "wineid long, wineryid long, type string, winename string")
    assert found(duplicate_wines(df)) == groups_of(wines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_catalogue_equals_a_comparison_of_every_pair(spark, folder):
    wines = current_wines(Feeds.load(spark, feed_folder(folder)).wines)
    rows = [tuple(r) for r in wines.select("wineid", "wineryid", "type", "winename").collect()]
    assert {len(r) for r in rows} == {4}
    assert found(duplicate_wines(wines)) == groups_of(rows)


def test_ratings_are_pooled_with_equal_weight(spark):
    f = feeds(spark, [wine(1, "Lot 8"), wine(2, "Lott 8"), wine(3, "LOT 8"), wine(4, "Lot 9"), wine(5, "Alone")],
              [(1, 4.0), (1, 4.0), (2, 1.0), (2, None), (4, 5.0)])
    rows = pool_duplicates(current_wines(f.wines), unique_ratings(f.ratings)).collect()
    assert [tuple(r) for r in rows] == [(1, [1, 2, 3], [4.0, 1.0, None], 3, 3.0)]
