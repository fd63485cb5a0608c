"""Dashboard and drill-through jobs over the star schema built from the feeds.

Every job takes a Spark session and the feed folder, builds the star tables
lazily and answers one sheet of the dashboard. The default context is every
type, country 'France' and food 'Poultry'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import dashboard as dash
from ..operators import summaries as stats
from ..operators.star import build_star
from ..sinks.warehouse import published_star
from ..sources.feeds import Feeds
from .publishing import publish_star_schema

DEFAULT_TYPE, DEFAULT_COUNTRY, DEFAULT_FOOD = "all", "France", "Poultry"


def _star(spark: SparkSession, folder: str):
    return build_star(Feeds.load(spark, folder))


def top_n_by_average(spark: SparkSession, folder: str, type: str = DEFAULT_TYPE,
                     country: str = DEFAULT_COUNTRY, food: str = DEFAULT_FOOD,
                     n: int = 5) -> DataFrame:
    """rank, WineID, Avg_Rating of the best ``n`` candidate wines of a context."""
    return dash.top_n(_star(spark, folder), type, country, food, n)


def top_five_wines(spark: SparkSession, folder: str, type: str = DEFAULT_TYPE,
                   country: str = DEFAULT_COUNTRY, food: str = DEFAULT_FOOD) -> DataFrame:
    """Cards of the five best wines of a context, best first."""
    return dash.top_cards(_star(spark, folder), type, country, food, 5)


def top_wine(spark: SparkSession, folder: str, type: str = DEFAULT_TYPE,
             country: str = DEFAULT_COUNTRY, food: str = DEFAULT_FOOD) -> DataFrame:
    """Card of the single best wine of a context."""
    return dash.top_card(_star(spark, folder), type, country, food)


def top_wine_pairings(spark: SparkSession, folder: str, type: str = DEFAULT_TYPE,
                      country: str = DEFAULT_COUNTRY, food: str = DEFAULT_FOOD) -> DataFrame:
    """Foods and pictures of the best wine of a context."""
    return dash.top_pairings(_star(spark, folder), type, country, food)


def top_wine_country(spark: SparkSession, folder: str, type: str = DEFAULT_TYPE,
                     country: str = DEFAULT_COUNTRY, food: str = DEFAULT_FOOD) -> DataFrame:
    """Country of the best wine of a context, for the map."""
    return dash.top_country(_star(spark, folder), type, country, food)


def _selection(spark, sel: Sequence | None):
    return None if sel is None else dash.selection_from_values(spark, sel)


def selected_wine(spark: SparkSession, folder: str, sel: Sequence | None = None) -> DataFrame:
    """Card of a selected (acidity, country, region_name, type, wine_name, wine_url)."""
    return dash.selected_card(_star(spark, folder), _selection(spark, sel))


def selected_wine_pairings(spark: SparkSession, folder: str,
                           sel: Sequence | None = None) -> DataFrame:
    """Every food and picture of the wines of a selected card."""
    return dash.selected_pairings(_star(spark, folder), _selection(spark, sel))


def selected_wine_country(spark: SparkSession, folder: str,
                          sel: Sequence | None = None) -> DataFrame:
    """Country of a selected card."""
    return dash.selected_country(_star(spark, folder), _selection(spark, sel))


def facet_values(spark: SparkSession, folder: str, type: str = DEFAULT_TYPE,
                 country: str = DEFAULT_COUNTRY, food: str = DEFAULT_FOOD) -> DataFrame:
    """facet, value still available in each dropdown under the other two filters."""
    return dash.facets(_star(spark, folder), type, country, food)


SESSION = [dash.FilterState(1), dash.FilterState(2, country="France", food="Poultry"),
           dash.FilterState(3, type="Red", food="Beef"), dash.FilterState(4, food="Truffle")]


def dashboard_from_published_tables(spark: SparkSession, folder: str,
                                    states: Sequence[dash.FilterState] = tuple(SESSION),
                                    namespace: str = "dashboard_warehouse") -> DataFrame:
    """Publish the star tables once, then answer a session of filter states from them.

    The answers read the stored tables alone; :func:`vintagelake.sinks.warehouse.published_star`
    gives the same tables to every other dashboard operator.
    """
    publish_star_schema(spark, folder, namespace)
    return dash.answer_states(published_star(spark, namespace), states)


def card_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Every card with its wine count, mean ABV and mean rating."""
    return dash.all_cards(_star(spark, folder))


def exclude_tuples(spark: SparkSession, folder: str,
                   excluded: Sequence[tuple] | None = None) -> DataFrame:
    """Candidate (WineID, RegionName, Type, WineName) rows not on the exclusion list."""
    ex = None
    if excluded is not None:
        ex = spark.createDataFrame(list(excluded),
                                   "RegionName string, Type string, WineName string")
    return dash.exclude_tuples(_star(spark, folder), ex)


def top_five_all_contexts(spark: SparkSession, folder: str) -> DataFrame:
    """The five best wines of every type x country x food context, 'all' included."""
    return dash.top_n_all_contexts(_star(spark, folder), 5)


def max_rating_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Highest average rating per exact wine name."""
    return stats.max_rating_by_name(_star(spark, folder).wines_table)


def wine_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Wine names shared by two or more rated wines."""
    return stats.wine_name_collisions(_star(spark, folder).wines_table)
