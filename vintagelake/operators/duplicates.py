"""Wines that the catalogue probably holds twice, and their pooled ratings.

Two wines of one winery and type are linked when their names are equal or one character
apart, and hold the same digits ('Lot 8' is not 'Lot 9'). No two names are compared
to find that out:

* names that differ in the character at one place are equal without it, so each name is
  filed under all its texts with one place left out;
* a name with one character more than another is equal to it without that character,
  so these texts are looked up among the names.

The work grows with the lengths of names, not with the wines of a winery squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import rounded_mean_from_tenths
from ..functions.text import name_key
from ..session import materialize
from .components import connected_components
from .star import rating_sums

_MAKER = ["wineryid", "type", "digits"]


def name_links(names: DataFrame) -> DataFrame:
    """Links a, b between ids of ``names`` (id, wineryid, type, digits, name; each name once per
    winery and type) that are one character apart, enough of them to connect all that are."""
    places = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.struct(
        i.alias("place"), F.concat(F.substring("name", F.lit(1), i - 1),
                                   F.substring("name", i + 1, F.length("name"))).alias("rest")))
    # An empty name has no place to leave out, and a sequence from 1 to 0 would run backwards.
    shorter = names.where(F.length("name") > 0).select("id", *_MAKER, F.inline(places))
    # Equal rests of one place: all of them link to the smallest id.
    alike = shorter.groupBy(*_MAKER, "place", "rest").agg(F.min("id").alias("b"), F.count(F.lit(1)).alias("n"))
    replaced = (shorter.join(alike.where("n > 1"), [*_MAKER, "place", "rest"])
                .where("id <> b").select(F.col("id").alias("a"), "b"))
    added = shorter.withColumnRenamed("rest", "name").join(names.withColumnRenamed("id", "b"), [*_MAKER, "name"])
    return replaced.unionByName(added.select(F.col("id").alias("a"), "b"))


def duplicate_wines(wines: DataFrame) -> DataFrame:
    """group_id, wineid of current ``wines`` that are linked to others, directly or through others.

    The smallest wineid names the group. Names and types are compared without regard to case,
    spacing and Unicode form; a wine with a null winery, type or name is in no group.
    """
    keyed = wines.select("wineid", "wineryid", name_key(F.col("type")).alias("type"),
                         name_key(F.col("winename")).alias("name")).dropna()
    keyed = materialize(keyed.withColumn("digits", F.regexp_replace("name", "[^0-9]", "")), "wine_names")
    names = materialize(keyed.groupBy(*_MAKER, "name").agg(
        F.min("wineid").alias("id"), F.count(F.lit(1)).alias("wines")), "distinct_names")
    groups = connected_components(materialize(name_links(names), "name_links"), "a", "b")
    grouped = names.join(groups, names["id"] == groups["node"], "left").where(
        F.col("component").isNotNull() | (F.col("wines") > 1))
    return keyed.join(grouped.select(*_MAKER, "name", F.coalesce("component", "id").alias("group_id")),
                      [*_MAKER, "name"]).select("group_id", "wineid")


def pool_duplicates(wines: DataFrame, unique_ratings: DataFrame) -> DataFrame:
    """Per group of duplicate wines: group_id, wineids, averages, ratings and pooled_average.

    ``averages`` are the wines' own, in the order of wineids, null for a wine without scores.
    In the pooled average every rating weighs the same; it is null when there is none.
    """
    mean = rounded_mean_from_tenths(F.col("tenths"), F.col("ratings"))
    rated = rating_sums(unique_ratings).withColumn("avg_rating", mean)
    rows = duplicate_wines(wines).join(rated, "wineid", "left")
    out = rows.groupBy("group_id").agg(
        F.array_sort(F.collect_list(F.struct("wineid", "avg_rating"))).alias("wines"),
        F.coalesce(F.sum("ratings"), F.lit(0)).alias("ratings"), F.sum("tenths").alias("tenths"))
    return out.select("group_id", F.col("wines.wineid").alias("wineids"), F.col("wines.avg_rating").alias("averages"),
                      "ratings", mean.alias("pooled_average"))
