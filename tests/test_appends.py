"""Appends to stored tables: checks, rejects and repeated batches."""

import datetime as dt
import uuid

from vintagelake.schemas import PICTURE_FEED, RATING_FEED, WINE_FEED, WINERY_FEED
from vintagelake.session import run_folder
from vintagelake.sources import loads

from . import fixtures as fx
from .helpers import assert_same_rows, spark_rows


def _batch(spark):
    """Made-up rows, each broken in a known way."""
    wineries = [(1, "One", None, fx.T0), (2, None, None, fx.T0), (3, "Three", "w" * 91, fx.T0), (None, "No key", None, fx.T0)]
    wines = [fx.wine(10), fx.wine(10), fx.wine(11, wineryid=3), fx.wine(12, winename="n" * 70, acidity=None, wineryid=99),
             fx.wine(13, wineryid=7), fx.wine(14, "Two rows"), fx.wine(14, "with one key")]
    pictures = [("Beef", None), ("Seventeen letters", "p")]
    return {"wineries": spark.createDataFrame(wineries, WINERY_FEED), "wines": spark.createDataFrame(wines, WINE_FEED),
            "pictures": spark.createDataFrame(pictures, PICTURE_FEED)}


def _tables(spark, ns):
    return {t.name: spark_rows(spark.table(f"{ns}.{t.name}")) for t in spark.catalog.listTables(ns)}


def test_catalogue_rows_are_judged_in_order_and_once(spark):
    ns, where = f"appends_{uuid.uuid4().hex[:8]}", run_folder(spark, "appends")
    table = loads.ensure_table(spark, ns, "wineries", WINERY_FEED, where)
    spark.createDataFrame([(7, "Seven", None, fx.T0)], WINERY_FEED).write.insertInto(table)
    got = loads.append_catalogue(spark, ns, _batch(spark), where).collect()
    assert_same_rows([tuple(r) for r in got], [
        ("wineries", "1", True, []), ("wineries", "2", False, ["required"]), ("wineries", "3", False, ["length"]),
        ("wineries", None, False, ["key"]), ("wines", "10", True, []), ("wines", "11", False, ["reference"]),
        ("wines", "12", False, ["length", "reference", "required"]), ("wines", "13", True, []),
        ("wines", "14", False, ["key"]), ("wines", "14", False, ["key"]),
        ("pictures", "Beef", True, []), ("pictures", "Seventeen letters", False, ["length"])])
    before = _tables(spark, ns)
    assert [r[0] for r in sorted(before["wines"])] == [10, 13] and len(before["wines_rejects"]) == 4
    again = loads.append_catalogue(spark, ns, _batch(spark), where).collect()
    assert not any(r.accepted for r in again)
    after = _tables(spark, ns)
    assert after.keys() == before.keys()
    for name, rows in before.items():
        assert_same_rows(after[name], rows)


def test_rating_batch_rejects_unknown_wines_and_repeats_change_nothing(spark):
    ns = f"ratings_{uuid.uuid4().hex[:8]}"
    table = loads.ensure_table(spark, ns, "ratings", RATING_FEED, run_folder(spark, "appends"))
    row = lambda i, wine: (i, 5, wine, "2020", 4.0, dt.datetime(2020, 1, 1))
    spark.createDataFrame([row(1, 10)], RATING_FEED).write.insertInto(table)
    batch = spark.createDataFrame([row(1, 10), row(2, 10), row(2, 10), row(3, 77), row(4, None)], RATING_FEED)
    wines = spark.createDataFrame([fx.wine(10)], WINE_FEED)
    for _ in range(2):
        stored = loads.append_batch(spark, batch, table, "ratingid", wines, "wineid", f"{ns}.rejects")
        assert sorted(r.ratingid for r in stored.collect()) == [1, 2, 4]
        assert [r.ratingid for r in spark.table(f"{ns}.rejects").collect()] == [3]
