import random

from vintagelake.operators.components import connected_components


def _components(spark, edges):
    df = spark.createDataFrame(edges, "x long, y long")
    return {r["node"]: r["component"] for r in connected_components(df, "x", "y").collect()}


def test_long_chain_in_random_order_is_one_component(spark):
    ids = list(range(300))
    random.Random(5).shuffle(ids)
    got = _components(spark, list(zip(ids, ids[1:])))
    assert got == {i: 0 for i in range(300)}


def test_stars_loops_nulls_and_repeats(spark):
    got = _components(spark, [(5, 9), (9, 5), (9, 7), (3, 3), (None, 4), (20, 21), (20, 21)])
    assert got == {5: 5, 9: 5, 7: 5, 20: 20, 21: 20}


def test_no_edges(spark):
    assert _components(spark, []) == {}
