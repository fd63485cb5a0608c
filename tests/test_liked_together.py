"""Wines liked by the same users, against a count of every pair."""

import random
from itertools import permutations

import pytest

from vintagelake.operators.liked_together import liked_together


def brute_force(likes, n, min_shared):
    fans = {}
    for user, wine in likes:
        fans.setdefault(wine, set()).add(user)
    partners = {}
    for a, b in permutations(fans, 2):
        shared = len(fans[a] & fans[b])
        if shared >= min_shared:
            partners.setdefault(a, []).append((-shared / len(fans[a] | fans[b]), b, shared))
    return {(a, i, b, shared, -s) for a, found in partners.items()
            for i, (s, b, shared) in enumerate(sorted(found)[:n], 1)}


@pytest.mark.parametrize("seed, everywhere, active_users", [(1, 4, 10), (2, 6, 4), (3, 3, 0), (4, 0, 10)])
def test_equals_a_count_of_every_pair(spark, seed, everywhere, active_users):
    rnd = random.Random(seed)
    wines = range(60)
    likes = {(user, wine) for user in range(everywhere) for wine in wines if rnd.random() < 0.8}
    likes |= {(rnd.randrange(100, 140), int(60 * rnd.random() ** 2)) for _ in range(250)}
    found = liked_together(spark.createDataFrame(sorted(likes), "userid long, wineid long"),
                           active_users=active_users)
    assert {tuple(r) for r in found.collect()} == brute_force(likes, 5, 3)


def test_no_likes_give_no_rows(spark):
    assert liked_together(spark.createDataFrame([], "userid long, wineid long")).count() == 0


def test_pairs_are_counted_by_many_tasks(spark, monkeypatch):
    # Made-up likes: 200 users with 8 wines each, 5,600 pairs.
    monkeypatch.setattr("vintagelake.operators.liked_together.TASK_PAIRS", 500)
    rnd = random.Random(5)
    likes = {(user, wine) for user in range(200) for wine in rnd.sample(range(50), 8)}
    found = liked_together(spark.createDataFrame(sorted(likes), "userid long, wineid long"), active_users=0)
    assert {tuple(r) for r in found.collect()} == brute_force(likes, 5, 3)
