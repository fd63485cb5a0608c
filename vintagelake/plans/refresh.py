"""Bringing stored star tables up to date from new feed rows alone.

Each refresh reads the folder of the one before and writes a new folder, so a
refresh that stops leaves the earlier tables readable and is simply run again.
Beside the five star tables a folder keeps what the next refresh needs:

* ``checked_wines``, ``wineries``, ``pictures``: the current row of each key;
* ``food_keys``: every food ever numbered;
* ``rating_sums``: count and sum of the ratings of each wine;
* ``counted_ratings``: one bit for each rating id that the sums already hold.

Ratings themselves are not kept. Their history is therefore never read again, and a
rating that is sent once more is recognised by its bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.current import current_wineries, current_wines, latest_rows, unique_ratings
from ..operators.pairings import bridge, explode_elements, food_dimension, refresh_food_keys
from ..operators.star import (StarTables, averages_of_sums, rated_wine_dimension, rating_sums, region_dimension,
                              winery_dimension)
from ..operators.validation import accepted_of, with_reasons
from ..schemas import STAR_SCHEMAS, WINE_FEED
from ..session import materialize
from ..sources.feeds import Feeds

STATE = {
    "checked_wines": ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WINE_FEED) + ", reasons array<string>",
    "food_keys": "HarmonizeID long, Harmonize string",
    "rating_sums": "wineid long, ratings long, tenths long",
    "counted_ratings": "bucket long, bits binary",
}


def stored_tables(spark: SparkSession, folder: str) -> StarTables:
    """The star tables that a refresh wrote to ``folder``."""
    return StarTables(**{name: spark.read.parquet(f"{folder}/{name}") for name in STAR_SCHEMAS})


def uncounted(ratings: DataFrame, counted: DataFrame) -> DataFrame:
    """Ratings with a wine and a score whose id has no bit in ``counted``, each id once.

    Adds the id's ``bucket`` and its place in the bucket's bits. Only the buckets of
    new ids are read, at most 32,768 ids each.
    """
    scored = unique_ratings(ratings.where("wineid is not null and rating is not null")).withColumns({
        "bucket": F.bitmap_bucket_number("ratingid"), "place": F.bitmap_bit_position("ratingid")})
    byte = F.substring("bits", F.expr("cast(place div 8 + 1 as int)"), F.lit(1))
    known = F.expr("shiftright(cast(conv(hex(byte), 16, 10) as int), cast(place % 8 as int)) & 1")
    return (scored.join(counted, "bucket", "left").withColumn("byte", byte)
            .where(F.coalesce(known, F.lit(0)) == 0).drop("byte", "bits"))


def recheck_wines(checked: DataFrame, new: Feeds, wineries: DataFrame) -> DataFrame:
    """Checked current wines after ``new`` rows; only wines that these can change are checked again.

    Those are the wines delivered anew, and the rejected ones whose winery has arrived.
    """
    arrived = new.wineries.select("wineryid").distinct()
    waiting = checked.where(F.array_contains("reasons", "winery")).join(arrived, "wineryid", "left_semi")
    touched = new.wines.select("wineid").unionByName(waiting.select("wineid")).distinct()
    rows = checked.drop("reasons").join(touched, "wineid", "left_semi").select(new.wines.columns)
    again = with_reasons(current_wines(rows.unionByName(new.wines)), wineries)
    return checked.join(touched, "wineid", "left_anti").select(again.columns).unionByName(again)


def refresh_star(spark: SparkSession, new: Feeds, target: str, previous: str | None = None) -> StarTables:
    """Apply ``new`` feed rows to the star tables in ``previous`` and store the result in ``target``.

    ``target`` must not exist yet; without ``previous`` everything is built from
    ``new``. The tables equal a full build from all rows ever given, except that
    foods keep their earlier keys. Rows given before change nothing, and rows may come
    in any number of refreshes. A picture given again replaces the earlier one.
    """
    def before(name: str, like: DataFrame | None = None) -> DataFrame:
        if previous:
            return spark.read.parquet(f"{previous}/{name}")
        return spark.createDataFrame([], like.schema if like is not None else STATE[name])

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{target}/{name}")
        return spark.read.parquet(f"{target}/{name}")

    wineries = store(current_wineries(before("wineries", new.wineries).unionByName(new.wineries)), "wineries")
    given = new.pictures.withColumn("age", F.lit(1)).unionByName(
        before("pictures", new.pictures).withColumn("age", F.lit(0)))
    pictures = store(latest_rows(given, "snacks", "age").drop("age"), "pictures")
    checked = store(recheck_wines(before("checked_wines"), new, wineries), "checked_wines")

    fresh = materialize(uncounted(new.ratings, before("counted_ratings")), "uncounted_ratings")
    bits = fresh.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))
    store(before("counted_ratings").unionByName(bits).groupBy("bucket").agg(F.bitmap_or_agg("bits").alias("bits")),
          "counted_ratings")
    sums = store(before("rating_sums").unionByName(rating_sums(fresh)).groupBy("wineid").agg(
        F.sum("ratings").alias("ratings"), F.sum("tenths").alias("tenths")), "rating_sums")

    accepted = accepted_of(checked)
    elements = explode_elements(accepted)
    keys = store(refresh_food_keys(before("food_keys"), elements).drop("is_new"), "food_keys")
    paired = keys.join(elements.select(F.col("food").alias("Harmonize")).distinct(), "Harmonize", "left_semi")
    foods = store(food_dimension(paired, pictures), "harmonize_table")
    store(rated_wine_dimension(accepted, averages_of_sums(sums)), "wines_table")
    store(winery_dimension(wineries), "wineries_table")
    store(region_dimension(accepted), "regions_table")
    store(bridge(elements, foods), "joined_table")
    return stored_tables(spark, target)
