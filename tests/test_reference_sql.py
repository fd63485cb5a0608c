"""Each library job against its reference SQL run in DuckDB over the same feeds."""

import importlib

import pytest

from vintagelake.plans.sql import available, reference_sql

from .helpers import assert_same_rows, duck, feed_folder, spark_rows_utc

PLAN_MODULES = ["catalog", "dashboard", "statistics", "quality", "deliveries", "publishing",
                "models"]


def plan_function(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"vintagelake.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    return None


LIBRARY_QUERIES = [n for n in available() if plan_function(n) is not None]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_matches_reference(spark, name, folder_name):
    folder = feed_folder(folder_name)
    got = spark_rows_utc(plan_function(name)(spark, folder))
    expected = duck(folder).execute(reference_sql(name)).fetchall()
    assert_same_rows(got, expected)
