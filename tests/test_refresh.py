"""Refreshing stored star tables from new rows equals building them from all rows."""

import datetime as dt

import pytest

from vintagelake.operators.star import build_star
from vintagelake.plans.refresh import refresh_star, stored_tables
from vintagelake.schemas import RATING_FEED, WINERY_FEED
from vintagelake.session import run_folder
from vintagelake.sources.feeds import Feeds

from . import fixtures as fx
from .helpers import assert_same_rows, spark_rows

PARTS = ("wines_table", "wineries_table", "regions_table", "harmonize_table", "joined_table")


def _rating(ratingid, wineid, score):
    return (ratingid, 1, wineid, "2020", score, dt.datetime(2020, 1, 1))


def _deliveries(spark):
    """Made-up rows: a first load, then changed, new and late rows."""
    first = [fx.wine(1, harmonize="['Beef', 'Lamb']"), fx.wine(2, harmonize="['Lamb']", wineryid=9),
             fx.wine(3, harmonize="['Soufflé']", regionid=5), fx.wine(4, harmonize="['Beef']")]
    later = [fx.wine(1, harmonize="['Lamb']", fetched_at=fx.T1), fx.wine(3, harmonize="oops", fetched_at=fx.T1),
             fx.wine(5, harmonize="['ColdCuts', 'Beef']", fetched_at=fx.T1), fx.wine(5, harmonize="['ColdCuts', 'Beef']", fetched_at=fx.T1)]
    scores = [_rating(i, i % 4 + 1, 1.0 + i % 5 / 2) for i in range(1, 70000, 997)]
    more = [_rating(70000, 5, 4.5), _rating(2, 1, 5.0), _rating(3, None, 5.0), _rating(4, 1, None), _rating(40000, 2, 1.5)]
    one, nine = (1, "Winery One", "https://one.example", fx.T0), (9, "Late", None, fx.T1)
    old = fx.feeds(spark, first, [], wineries=[one])
    new = fx.feeds(spark, later, [], pictures=[("ColdCuts", "p/new.jpg")], wineries=[nine])
    ratings = [spark.createDataFrame(r, RATING_FEED) for r in (scores, more + scores[:5] + more[:1])]
    return (Feeds(old.wines, old.wineries, ratings[0], old.pictures),
            Feeds(new.wines, new.wineries, ratings[1], new.pictures))


def _same(tables, all_rows):
    """Equal to a full build, with foods compared by name, as they may keep other keys."""
    full = build_star(all_rows)
    for name in ("wines_table", "wineries_table", "regions_table"):
        assert_same_rows(spark_rows(getattr(tables, name)), spark_rows(getattr(full, name)))
    for named in (lambda t: t.joined_table.join(t.harmonize_table, "HarmonizeID").drop("HarmonizeID"),
                  lambda t: t.harmonize_table.drop("HarmonizeID")):
        assert_same_rows(spark_rows(named(tables)), spark_rows(named(full)))


def test_refresh_equals_full_build_and_repeats_change_nothing(spark):
    old, new = _deliveries(spark)
    folders = [run_folder(spark, "refresh") for _ in range(4)]
    first = refresh_star(spark, old, folders[0])
    keys = {r.Harmonize: r.HarmonizeID for r in first.harmonize_table.collect()}
    second = refresh_star(spark, new, folders[1], folders[0])
    pictures = old.pictures.where("snacks != 'ColdCuts'").unionByName(new.pictures)
    whole = Feeds(old.wines.unionByName(new.wines), old.wineries.unionByName(new.wineries),
                  old.ratings.unionByName(new.ratings), pictures)
    _same(second, whole)
    after = {r.Harmonize: r.HarmonizeID for r in second.harmonize_table.collect()}
    assert all(after[f] == k for f, k in keys.items() if f in after)
    assert after["ColdCuts"] > max(keys.values())
    third = refresh_star(spark, new, folders[2], folders[1])
    none = Feeds(new.wines.limit(0), new.wineries.limit(0), new.ratings.limit(0), new.pictures.limit(0))
    fourth = refresh_star(spark, none, folders[3], folders[2])
    for name in PARTS:
        for again in (third, fourth):
            assert_same_rows(spark_rows(getattr(again, name)), spark_rows(getattr(second, name)))


def test_counted_ratings_are_not_read_again(spark):
    old, new = _deliveries(spark)
    first, second = run_folder(spark, "refresh"), run_folder(spark, "refresh")
    kept = run_folder(spark, "old_ratings")
    old.ratings.write.parquet(kept)
    refresh_star(spark, Feeds(old.wines, old.wineries, spark.read.parquet(kept), old.pictures), first)
    assert all("ratingid" not in spark.read.parquet(f"{first}/{t}").columns
               for t in ("rating_sums", "counted_ratings", "checked_wines"))
    tables = refresh_star(spark, new, second, first)
    assert not any(kept in f for name in PARTS for f in getattr(tables, name).inputFiles())


def test_a_refresh_that_stops_leaves_the_earlier_tables(spark):
    old, new = _deliveries(spark)
    first, second = run_folder(spark, "refresh"), run_folder(spark, "refresh")
    before = spark_rows(refresh_star(spark, old, first).wines_table)
    broken = Feeds(new.wines, new.wineries, new.ratings.drop("rating"), new.pictures)
    with pytest.raises(Exception):
        refresh_star(spark, broken, second, first)
    assert_same_rows(spark_rows(stored_tables(spark, first).wines_table), before)


def test_a_late_winery_lets_its_wines_pass(spark):
    old, new = _deliveries(spark)
    only = Feeds(new.wines.limit(0), spark.createDataFrame([(9, "Late", None, fx.T1)], WINERY_FEED),
                 new.ratings.limit(0), new.pictures.limit(0))
    first, second = run_folder(spark, "refresh"), run_folder(spark, "refresh")
    assert 2 not in {r.WineID for r in refresh_star(spark, old, first).wines_table.collect()}
    assert 2 in {r.WineID for r in refresh_star(spark, only, second, first).wines_table.collect()}
