"""Data-quality jobs over the four feeds: keys, references, nulls, lengths,
column profiles and winery entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import constraints as con
from ..operators import duplicates, entities
from ..operators.current import current_wineries, current_wines, unique_ratings
from ..operators.profile import profile
from ..operators.star import build_star
from ..operators.trace import trace_wines
from ..schemas import FEED_KEYS, WINE_REQUIRED_IN_WAREHOUSE
from ..sources.feeds import Feeds


def _feed_map(feeds: Feeds) -> dict[str, DataFrame]:
    return {"wine_feed": feeds.wines, "winery_feed": feeds.wineries,
            "rating_feed": feeds.ratings, "picture_feed": feeds.pictures}


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated keys: wines and wineries within a delivery, ratings, pictures."""
    return con.primary_key_violations(_feed_map(Feeds.load(spark, folder)))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Current wines naming an unknown winery; ratings naming an unknown wine."""
    f = Feeds.load(spark, folder)
    return con.foreign_key_violations(current_wines(f.wines), f.wineries,
                                      f.ratings, f.wines)


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    """Current wine and winery rows with a null in a required column."""
    f = Feeds.load(spark, folder)
    wines = con.null_violations(current_wines(f.wines), "wine_feed", "wineid",
                                WINE_REQUIRED_IN_WAREHOUSE)
    wineries = con.null_violations(current_wineries(f.wineries), "winery_feed", "wineryid",
                                   ["wineryname"])
    return wines.unionByName(wineries)


def check_max_length(spark: SparkSession, folder: str) -> DataFrame:
    """Text values longer than their declared length, over every delivery."""
    out = None
    for table, df in _feed_map(Feeds.load(spark, folder)).items():
        key, per_delivery = FEED_KEYS[table]
        v = con.length_violations(df, table, key, per_delivery)
        out = v if out is None else out.unionByName(v)
    return out


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, nulls, distinct values and text lengths of every feed column."""
    out = None
    for table, df in _feed_map(Feeds.load(spark, folder)).items():
        p = profile(df, table)
        out = p if out is None else out.unionByName(p)
    return out


def duplicate_winery_names(spark: SparkSession, folder: str) -> DataFrame:
    """Name keys (NFC, trimmed, spaces collapsed, case-folded) held by several ids."""
    return entities.duplicate_names(current_wineries(Feeds.load(spark, folder).wineries))


def winery_entity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Transitive winery groups linked by shared name key or website host."""
    return entities.entity_groups(current_wineries(Feeds.load(spark, folder).wineries))


def pool_duplicate_wines(spark: SparkSession, folder: str) -> DataFrame:
    """Wines probably held twice under slightly different names, with their pooled ratings."""
    feeds = Feeds.load(spark, folder)
    return duplicates.pool_duplicates(current_wines(feeds.wines), unique_ratings(feeds.ratings))


def trace_missing_wines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the dashboard shows each wine and, if not, at which step it dropped out."""
    return trace_wines(build_star(Feeds.load(spark, folder)))
