"""Food pairings: list elements, food keys, the food dimension and the bridge.

The paired foods of a wine arrive as a list literal. Each element becomes a row
(wine, position, food); foods are numbered in order of first appearance; foods
with a picture form the food dimension; and the bridge relates each wine to its
region, winery and each pictured food it lists. Food frequencies are skewed (one
food is in about a seventh of all pairings), so nothing here shuffles on food:
the food tables are small and Spark broadcasts them behind its size checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lists import list_items
from .keys import consecutive_ids

FIRST_FOOD_KEY = 1000001


def explode_elements(accepted: DataFrame) -> DataFrame:
    """One row per list element of accepted wines: wineid, position, food, regionid, wineryid.

    Repeats keep their own positions; an empty list gives one row with a null
    position and a null food.
    """
    return accepted.select(
        "wineid", "regionid", "wineryid",
        F.posexplode_outer(list_items(F.col("harmonize"))).alias("position", "food")
    ).select("wineid", F.col("position").cast("int").alias("position"), "food", "regionid", "wineryid")


def first_appearances(elements: DataFrame) -> DataFrame:
    """Per distinct food text (null included), its first element (wineid, position).

    A null position counts as 0. A partial aggregate, so skewed foods are reduced
    map-side before the shuffle.
    """
    first = F.min(F.struct("wineid", F.coalesce("position", F.lit(0)).alias("position")))
    return elements.groupBy("food").agg(first.alias("_first")).select(
        "food", F.col("_first.wineid").alias("first_wineid"),
        F.col("_first.position").alias("first_position"))


def food_keys(elements: DataFrame, start: int = FIRST_FOOD_KEY) -> DataFrame:
    """Number distinct foods consecutively from ``start`` by first appearance:
    HarmonizeID, Harmonize."""
    firsts = first_appearances(elements)
    keyed = consecutive_ids(firsts, ["first_wineid", "first_position"], "HarmonizeID", start)
    return keyed.select("HarmonizeID", F.col("food").alias("Harmonize"))


def food_dimension(keys: DataFrame, pictures: DataFrame) -> DataFrame:
    """Keyed foods whose text equals a picture name exactly, with the picture URL.

    Keys keep their gaps: foods without a picture, and the null food, drop out.
    """
    pics = pictures.select(F.col("snacks").alias("Harmonize"), F.col("url").alias("harmonize_url"))
    return keys.join(pics, "Harmonize").select("HarmonizeID", "Harmonize", "harmonize_url")


def bridge(elements: DataFrame, foods: DataFrame) -> DataFrame:
    """One row per element whose food is in the food dimension:
    WineID, RegionID, WineryID, HarmonizeID. Repeated items stay repeated."""
    return elements.join(foods.select(F.col("Harmonize").alias("food"), "HarmonizeID"), "food").select(
        F.col("wineid").alias("WineID"), F.col("regionid").alias("RegionID"),
        F.col("wineryid").alias("WineryID"), "HarmonizeID")


def foods_without_picture(elements: DataFrame, pictures: DataFrame) -> DataFrame:
    """Non-null foods matching no picture name exactly: food, wines, pairings."""
    pics = pictures.select(F.col("snacks").alias("food"))
    return (
        elements.where(F.col("food").isNotNull())
        .join(pics, "food", "left_anti")
        .groupBy("food")
        .agg(F.countDistinct("wineid").alias("wines"), F.count(F.lit(1)).alias("pairings"))
    )


def refresh_food_keys(previous: DataFrame, elements: DataFrame) -> DataFrame:
    """Keep every earlier food key and number new foods after the greatest one.

    ``previous`` holds HarmonizeID, Harmonize from an earlier run. Foods of the
    current ``elements`` that were not keyed before are numbered consecutively
    after the earlier greatest key, by first appearance in the current run.
    Returns HarmonizeID, Harmonize, is_new for the foods of either run.
    """
    firsts = first_appearances(elements)
    prev = previous.select("HarmonizeID", F.col("Harmonize").alias("food"))
    new = firsts.join(prev, firsts.food.eqNullSafe(prev.food), "left_anti")
    top = previous.agg(F.max("HarmonizeID")).first()[0]
    start = FIRST_FOOD_KEY if top is None else top + 1
    numbered = consecutive_ids(new, ["first_wineid", "first_position"], "HarmonizeID", start)
    fresh = numbered.select("HarmonizeID", F.col("food").alias("Harmonize"),
                            F.lit(True).alias("is_new"))
    kept = previous.select("HarmonizeID", "Harmonize", F.lit(False).alias("is_new"))
    return kept.unionByName(fresh)
