"""Dashboard answers from stored tables equal those computed from the feeds."""

import pytest
from pyspark.sql import functions as F

from vintagelake.operators import dashboard as dash
from vintagelake.operators.star import build_star
from vintagelake.plans import dashboard as jobs
from vintagelake.session import run_folder
from vintagelake.sinks import warehouse
from vintagelake.sources.feeds import Feeds

from . import fixtures as fx
from .helpers import assert_same_rows, feed_folder, spark_rows


def _expected(star, s):
    where = (s.type, s.country, s.food)
    offered = {f: sorted(r.value for r in dash.facets(star, *where).where(F.col("facet") == f).collect())
               for f in ("type", "country", "food")}
    best = dash.top_country(star, *where).collect()
    return (s.number, *where, [r.WineID for r in dash.top_n(star, *where, n=5).orderBy("rank").collect()],
            best[0].country if best else None, sorted(r.harmonize for r in dash.top_pairings(star, *where).collect()),
            offered["type"], offered["country"], offered["food"])


def test_session_equals_single_answers_and_reads_no_feed(spark):
    folder = feed_folder("sf0.001")
    states = [*jobs.SESSION, dash.FilterState(5, "White", "France", "Poultry"), dash.FilterState(6, country="Nowhere")]
    got = jobs.dashboard_from_published_tables(spark, folder, states, "published_test")
    assert not any("_feed" in f for f in got.inputFiles())
    star = build_star(Feeds.load(spark, folder))
    assert_same_rows(spark_rows(got), [_expected(star, s) for s in states])
    none = got.where("state = 6").first()
    assert none.top_wines == none.foods == [] and none.best_country is None and len(none.countries) > 0


def test_facets_of_a_small_catalogue(spark):
    star = build_star(fx.catalogue(spark))
    got = sorted(map(tuple, dash.facets(star, "Red", "France", "Beef").collect()))
    assert got == [("country", "Chile"), ("type", "White")]


def test_cards_and_selections_take_stored_tables(spark):
    star = build_star(fx.catalogue(spark))
    warehouse.publish(spark, star.tables(), "stored_cards", run_folder(spark, "warehouse"))
    stored = warehouse.published_star(spark, "stored_cards")
    for answer in (dash.top_cards, dash.top_card, dash.selected_card, dash.selected_pairings, dash.selected_country,
                   dash.all_cards, dash.top_n_all_contexts):
        assert_same_rows(spark_rows(answer(stored)), spark_rows(answer(star)))


def test_a_refresh_that_stops_while_writing_leaves_the_old_tables(spark, monkeypatch):
    star = build_star(fx.catalogue(spark))
    warehouse.publish(spark, star.tables(), "stopped", run_folder(spark, "warehouse"))
    before = spark_rows(spark.table("stopped.wines_table_clustered"))

    def stop(_):
        raise OSError("stopped while writing")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse, "clustered_wines", stop)
        with pytest.raises(OSError):
            warehouse.publish(spark, star.tables(), "stopped", run_folder(spark, "warehouse"))
    assert_same_rows(spark_rows(spark.table("stopped.wines_table_clustered")), before)
