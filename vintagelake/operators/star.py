"""The star schema: wines, wineries, regions, foods and the wine-food bridge.

``Star`` builds each table on first use. Two intermediates feed many tables and
every dashboard query: the validated current wines and the rated wine table.
Each is cut from its lineage once by writing it as a table in the session's
shared checkpoint folder, so a query that uses them in several branches reads a
stored copy instead of re-running the window and the rating aggregation per
branch, and a lost executor never forces a rebuild from the raw feeds. Ratings
are averaged per wine before they meet the wine table, so the hot wine (a tenth
of all ratings) is reduced map-side and the join sees one row per wine.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import rounded_mean_from_tenths, tenths
from ..session import materialize
from ..sources.feeds import Feeds
from .current import current_wineries, current_wines, unique_ratings
from .pairings import bridge, explode_elements, food_dimension, food_keys
from .validation import accepted_of, quarantine_of, with_reasons


def average_ratings(ratings: DataFrame) -> DataFrame:
    """Per non-null wineid with a non-null rating: ratings (count) and avg_rating,
    the exact mean rounded to 2 places half away from zero. Input: unique ratings."""
    return averages_of_sums(rating_sums(ratings))


def rating_sums(ratings: DataFrame) -> DataFrame:
    """Per non-null wineid with a non-null rating: ratings (count) and tenths, their exact sum.

    Sums of separate sets of ratings may be added up later.
    """
    return (ratings.where(F.col("wineid").isNotNull() & F.col("rating").isNotNull())
            .groupBy("wineid")
            .agg(F.count("rating").alias("ratings"), F.sum(tenths(F.col("rating"))).alias("tenths")))


def averages_of_sums(sums: DataFrame) -> DataFrame:
    """wineid, ratings and avg_rating from :func:`rating_sums`."""
    return sums.select("wineid", "ratings",
                       rounded_mean_from_tenths(F.col("tenths"), F.col("ratings")).alias("avg_rating"))


def region_dimension(accepted: DataFrame) -> DataFrame:
    """Distinct (RegionID, RegionName) pairs of accepted wines, exact text."""
    return accepted.select(F.col("regionid").alias("RegionID"),
                           F.col("regionname").alias("RegionName")).distinct()


def winery_dimension(current_wineries_df: DataFrame) -> DataFrame:
    """Current wineries with a non-null name: WineryID, WineryName."""
    return current_wineries_df.where(F.col("wineryname").isNotNull()).select(
        F.col("wineryid").alias("WineryID"), F.col("wineryname").alias("WineryName"))


def rated_wine_dimension(accepted: DataFrame, averages: DataFrame) -> DataFrame:
    """Accepted wines with at least one rating value, with their rounded average."""
    return accepted.join(averages.select("wineid", "avg_rating"), "wineid").select(
        F.col("abv").cast("double").alias("ABV"), F.col("acidity").alias("Acidity"),
        F.col("body").alias("Body"), F.col("country").alias("Country"),
        F.col("elaborate").alias("Elaborate"), F.col("type").alias("Type"),
        F.col("url").alias("wine_url"), F.col("vintages").alias("Vintages"),
        F.col("wineid").alias("WineID"), F.col("winename").alias("WineName"),
        F.col("avg_rating").alias("Avg_Rating"))


@dataclass(frozen=True)
class StarTables:
    """Five star tables that are already stored; dashboard queries take them like a :class:`Star`."""

    wines_table: DataFrame
    wineries_table: DataFrame
    regions_table: DataFrame
    harmonize_table: DataFrame
    joined_table: DataFrame


class Star:
    """The five star tables of a set of feeds and the intermediates they come from.

    Pass ``checked`` (current wines with their ``reasons`` column) to build from an
    already written copy of the validated wines, and ``store`` (a function of a
    DataFrame and a table name returning the stored copy) to keep the stored
    intermediates somewhere other than the shared work folder.
    """

    def __init__(self, feeds: Feeds, checked: DataFrame | None = None,
                 store: Callable[[DataFrame, str], DataFrame] | None = None):
        self.feeds = feeds
        self._checked = checked
        self._store = store or materialize

    @cached_property
    def checked(self) -> DataFrame:
        if self._checked is not None:
            return self._checked
        return self._store(with_reasons(current_wines(self.feeds.wines), self.feeds.wineries),
                           "checked_wines")

    @cached_property
    def accepted(self) -> DataFrame:
        return accepted_of(self.checked)

    @cached_property
    def quarantine(self) -> DataFrame:
        return quarantine_of(self.checked)

    @cached_property
    def elements(self) -> DataFrame:
        return explode_elements(self.accepted)

    @cached_property
    def food_keys(self) -> DataFrame:
        return food_keys(self.elements)

    @cached_property
    def harmonize_table(self) -> DataFrame:
        return food_dimension(self.food_keys, self.feeds.pictures)

    @cached_property
    def joined_table(self) -> DataFrame:
        return bridge(self.elements, self.harmonize_table)

    @cached_property
    def regions_table(self) -> DataFrame:
        return region_dimension(self.accepted)

    @cached_property
    def wineries_table(self) -> DataFrame:
        return winery_dimension(current_wineries(self.feeds.wineries))

    @cached_property
    def averages(self) -> DataFrame:
        # Copies of a rating id are identical rows, so filtering before the
        # de-duplication is equivalent, and lets the filter reach the scan.
        scored = self.feeds.ratings.where(F.col("wineid").isNotNull() & F.col("rating").isNotNull())
        return average_ratings(unique_ratings(scored))

    @cached_property
    def wines_table(self) -> DataFrame:
        return self._store(rated_wine_dimension(self.accepted, self.averages), "wines_table")

    def tables(self) -> dict[str, DataFrame]:
        return {
            "wines_table": self.wines_table,
            "wineries_table": self.wineries_table,
            "regions_table": self.regions_table,
            "harmonize_table": self.harmonize_table,
            "joined_table": self.joined_table,
        }


def build_star(feeds: Feeds, checked: DataFrame | None = None,
               store: Callable[[DataFrame, str], DataFrame] | None = None) -> Star:
    """The star schema of ``feeds``; each table is built when first used."""
    return Star(feeds, checked, store)
