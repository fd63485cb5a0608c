"""List literal validation, integrity checks with injected violations, keys in parallel."""

import pytest
from pyspark.sql import functions as F

from vintagelake.functions.lists import is_list_literal, list_items
from vintagelake.operators import constraints as con
from vintagelake.operators import keys as keymod
from vintagelake.operators.current import current_wines
from vintagelake.operators.validation import validate_wines

from . import fixtures as fx

LISTS = [
    ("['Beef', 'Cold Cuts','Lamb']", ["Beef", "Cold Cuts", "Lamb"]),
    ('["Chef\'s Salad", \'Pizza\']', ["Chef's Salad", "Pizza"]),
    ("[]", []),
    ("[ 'a' , 'a' ]", ["a", "a"]),
    ("['Beef',]", ["Beef"]),
    ("['Crêpes', 'Soufflé']", ["Crêpes", "Soufflé"]),
    ("['a, b']", ["a, b"]),
]
BAD = ["oops", "[None]", "('Lamb', 'Pork')", "['a' 'b']", "['a'", "[,]", "Beef"]


def test_valid_lists_parse_exactly(spark):
    df = spark.createDataFrame([(t,) for t, _ in LISTS], "h string")
    got = [(r.ok, r.items) for r in df.select(is_list_literal(F.col("h")).alias("ok"),
                                               list_items(F.col("h")).alias("items")).collect()]
    assert got == [(True, items) for _, items in LISTS]


def test_invalid_lists_are_rejected(spark):
    df = spark.createDataFrame([(t,) for t in BAD] + [(None,)], "h string")
    assert [r.ok for r in df.select(is_list_literal(F.col("h")).alias("ok")).collect()] == \
        [False] * len(BAD) + [None]


def test_validation_reasons(spark):
    wines = [fx.wine(1), fx.wine(2, harmonize="oops"), fx.wine(3, harmonize=None),
             fx.wine(4, country=None), fx.wine(5, code="CHL"), fx.wine(6, wineryid=99),
             fx.wine(7, wineryid=None), fx.wine(8, winename="x" * 70, harmonize="[None]")]
    f = fx.feeds(spark, wines, [])
    accepted, quarantine = validate_wines(current_wines(f.wines), f.wineries)
    got = sorted((r.wineid, r.reason) for r in quarantine.collect())
    assert got == sorted([(2, "list"), (3, "list"), (4, "required"), (5, "length"),
                          (6, "winery"), (7, "required"), (8, "list"), (8, "length")])
    assert sorted(r.wineid for r in accepted.collect()) == [1]


def test_latest_delivery_wins(spark):
    wines = [fx.wine(1, abv=12.0, fetched_at=fx.T0), fx.wine(1, abv=13.5, fetched_at=fx.T1),
             fx.wine(1, abv=13.5, fetched_at=fx.T1)]
    got = current_wines(fx.feeds(spark, wines, []).wines).collect()
    assert len(got) == 1 and got[0].abv == 13.5


def test_injected_key_violations(spark):
    wines = [fx.wine(1), fx.wine(1), fx.wine(2), fx.wine(2, fetched_at=fx.T1),
             fx.wine(None)]
    f = fx.feeds(spark, wines, [(1, 4.0)])
    ratings = f.ratings.unionByName(f.ratings.limit(1))
    got = con.primary_key_violations({"wine_feed": f.wines, "rating_feed": ratings})
    found = sorted((r.table_name, r.key_value or "", r.occurrences) for r in got.collect())
    assert found == [("rating_feed", "1", 2), ("wine_feed", "", 1), ("wine_feed", "1", 2)]


def test_injected_reference_and_null_violations(spark):
    wines = [fx.wine(1), fx.wine(2, wineryid=42), fx.wine(3, wineryid=None)]
    f = fx.feeds(spark, wines, [(1, 4.0), (777, 3.0), (None, 3.0)])
    fk = con.foreign_key_violations(current_wines(f.wines), f.wineries, f.ratings, f.wines)
    assert sorted((r.child_table, r.missing_key) for r in fk.collect()) == \
        [("rating_feed", 777), ("wine_feed", 42)]
    nulls = con.null_violations(current_wines(f.wines), "wine_feed", "wineid", ["wineryid"])
    assert [(r.key, r.column_name) for r in nulls.collect()] == [(3, "wineryid")]


def test_length_violations_count_code_points(spark):
    decomposed = "Café"  # five code points, four letters
    wines = [fx.wine(1, code="CL"), fx.wine(2, code="CHL"), fx.wine(3, acidity=decomposed + "xx")]
    f = fx.feeds(spark, wines, [])
    got = con.length_violations(f.wines, "wine_feed", "wineid", True).collect()
    assert sorted((r.key_value, r.column_name, r.length) for r in got) == \
        [("2", "code", 3), ("3", "acidity", 7)]


@pytest.mark.parametrize("ranges", [1, 16])
def test_consecutive_ids_do_not_depend_on_ranges(spark, ranges):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("k"), F.col("id").alias("v"))
    got = keymod.consecutive_ids(df, ["k"], "key", 100, ranges).orderBy("k").select("key").collect()
    assert [r.key for r in got] == list(range(100, 5100))


@pytest.mark.parametrize("ranges", [1, 16])
def test_running_max_does_not_depend_on_ranges(spark, ranges):
    df = spark.range(0, 3000).select(F.col("id").alias("k"), ((F.col("id") * 37) % 1009).alias("v"))
    got = [r.m for r in keymod.running_max_before(df, ["k"], "v", "m", ranges).orderBy("k").collect()]
    values = [(i * 37) % 1009 for i in range(3000)]
    assert got == [None] + [max(values[:i]) for i in range(1, 3000)]
