"""Jobs that build the star schema from the feeds, and its single tables.

Each function takes a Spark session and the folder holding the four landed
feeds (``wine_feed``, ``winery_feed``, ``rating_feed``, ``picture_feed`` as
Parquet) and returns a DataFrame. Jobs that must leave tables behind write them
under a new folder below the session's shared work folder, or under ``target``,
which must not exist yet: jobs never delete what they did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import current as cur
from ..operators import pairings as pair
from ..operators.spellings import conform_catalogue
from ..operators.star import build_star
from ..operators.validation import accepted_of, quarantine_of, with_reasons
from ..session import materialize, run_folder
from ..sources.feeds import Feeds


def latest_wine_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivered row of every wine, all columns unchanged, no validation."""
    return cur.current_wines(Feeds.load(spark, folder).wines)


def conformed_catalogue(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the current wines' types, countries and regions with one spelling each;
    returns the table as written."""
    target = target or run_folder(spark, "conformed_catalogue")
    wines = cur.current_wines(Feeds.load(spark, folder).wines)
    kept = wines.select("wineid", "type", "country", "regionid", "regionname")
    conform_catalogue(materialize(kept, "catalogue_texts")).write.parquet(target)
    return spark.read.parquet(target)


def validate_wine_feed(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Check current wines; write accepted wines and the quarantine (wineid,
    fetched_at, reason); return the quarantine as written."""
    feeds = Feeds.load(spark, folder)
    target = target or run_folder(spark, "validated")
    checked = materialize(with_reasons(cur.current_wines(feeds.wines), feeds.wineries),
                          "checked_wines")
    quarantine_of(checked).write.parquet(f"{target}/quarantine")
    accepted_of(checked).write.parquet(f"{target}/accepted")
    return spark.read.parquet(f"{target}/quarantine")


def _elements(spark: SparkSession, folder: str):
    star = build_star(Feeds.load(spark, folder))
    return star.feeds, star.accepted, star.elements


def explode_pairings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per food-list element of accepted wines: wineid, position, food."""
    return _elements(spark, folder)[2].select("wineid", "position", "food")


def food_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct foods numbered from 1000001 by first appearance: HarmonizeID, Harmonize."""
    return pair.food_keys(_elements(spark, folder)[2])


def pairing_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed foods that have a picture: HarmonizeID, Harmonize, harmonize_url."""
    return build_star(Feeds.load(spark, folder)).harmonize_table


def build_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Bridge rows WineID, RegionID, WineryID, HarmonizeID, one per pictured element."""
    return build_star(Feeds.load(spark, folder)).joined_table


def region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (RegionID, RegionName) pairs of accepted wines."""
    feeds, accepted, _ = _elements(spark, folder)
    from ..operators.star import region_dimension as regions
    return regions(accepted)


def winery_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Current wineries with a name: WineryID, WineryName."""
    from ..operators.star import winery_dimension as wineries
    return wineries(cur.current_wineries(Feeds.load(spark, folder).wineries))


def rated_wine_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted wines with ratings and their exactly rounded average rating."""
    return build_star(Feeds.load(spark, folder)).wines_table


def foods_without_picture(spark: SparkSession, folder: str) -> DataFrame:
    """Paired foods that match no picture exactly: food, wines, pairings."""
    feeds, _, elements = _elements(spark, folder)
    return pair.foods_without_picture(elements, feeds.pictures)


def write_star(spark: SparkSession, feeds: Feeds, target: str) -> dict[str, str]:
    """Validate, write accepted wines and quarantine, then the five star tables.

    ``target`` must be a new folder. Nothing is ever deleted: a rerun, or a run
    started again after a stop, writes a new folder with the same tables as one
    clean run (food keys depend only on the data). Returns table name -> path.
    """
    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    star = build_star(feeds, store=store)
    quarantine_of(star.checked).write.parquet(f"{target}/_quarantine")
    accepted_of(star.checked).write.parquet(f"{target}/_accepted")
    paths = {}
    for name, df in star.tables().items():
        path = f"{target}/{name}"
        if name != "wines_table":
            df.write.parquet(path)
        paths[name] = path
    return paths


def read_star_tables(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def build_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five star tables and return table_name, row_count for each."""
    target = target or run_folder(spark, "star")
    paths = write_star(spark, Feeds.load(spark, folder), target)
    counts = None
    for name, df in read_star_tables(spark, paths).items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    return counts
