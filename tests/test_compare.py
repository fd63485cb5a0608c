"""Differences between two refreshes of the star tables."""

from vintagelake.operators.compare import compare_refreshes, compare_rows
from vintagelake.operators.star import StarTables, build_star

from . import fixtures as fx
from .helpers import assert_same_rows, spark_rows


def test_changes_by_key(spark):
    schema = "id long, a string, b double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, None), (3, "y", 2.0), (4, "z", None)], schema)
    new = spark.createDataFrame([(1, "x", 1.0), (2, None, 5.0), (4, None, 3.0), (5, "n", 0.0)], schema)
    assert_same_rows(spark_rows(compare_rows(old, new, ["id"])), [
        ("2", "changed", ["b"], 1), ("3", "removed", [], 1), ("4", "changed", ["a", "b"], 1), ("5", "added", [], 1)])
    assert compare_rows(old, old, ["id"]).collect() == []


def test_copies_of_whole_rows(spark):
    old = spark.createDataFrame([(1, 2), (1, 2), (1, 2), (3, 4)], "a long, b long")
    new = spark.createDataFrame([(1, 2), (3, 4), (3, 4), (5, 6)], "a long, b long")
    assert_same_rows(spark_rows(compare_rows(old, new, [])), [
        ("1|2", "removed", [], 2), ("3|4", "added", [], 1), ("5|6", "added", [], 1)])


def test_swapping_refreshes_swaps_added_and_removed(spark):
    feeds = fx.catalogue(spark)
    one = StarTables(**build_star(feeds).tables())
    more = fx.feeds(spark, [fx.wine(11, abv=12.5, url="u11"), fx.wine(20, regionid=8)], [(11, 2.0), (20, 3.0)])
    two = StarTables(**build_star(more).tables())
    there, back = (spark_rows(compare_refreshes(*pair)) for pair in ((one, two), (two, one)))
    swap = {"added": "removed", "removed": "added", "changed": "changed"}
    assert_same_rows(back, [(t, k, swap[c], cols, n) for t, k, c, cols, n in there])
    assert {c for _, _, c, _, _ in there} == set(swap) and compare_refreshes(one, one).isEmpty()
