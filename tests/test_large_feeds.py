"""Checks and readers whose tasks hold only their share of a large feed."""

import json

from vintagelake.operators.constraints import foreign_key_violations
from vintagelake.operators.profile import profile


def test_copies_of_a_rating_are_one_violation(spark):
    # Made-up keys: rating 2 names an unknown wine and is there twice.
    wines = spark.createDataFrame([(1, 1)], "wineid long, wineryid long")
    ratings = spark.createDataFrame([(1, 1), (2, 9), (2, 9), (3, None)], "ratingid long, wineid long")
    found = foreign_key_violations(wines, wines.select("wineryid"), ratings, wines)
    assert list(map(tuple, found.collect())) == [("rating_feed", 2, 9)]


def test_a_profile_groups_one_column_at_a_time(spark):
    # Made-up rows; both zeros are one value.
    rows = spark.createDataFrame([(1, "a", 0.0), (2, None, -0.0), (2, "b\u00e9c", None)], "id long, name string, x double")
    found = profile(rows, "t")
    assert sorted(map(tuple, found.collect())) == [
        ("t", "id", 3, 0, 2, None, None), ("t", "name", 3, 1, 2, 1, 3), ("t", "x", 3, 1, 1, None, None)]
    assert "explode" not in found._jdf.queryExecution().toString()
