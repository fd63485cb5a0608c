"""Current rows of delivered feeds and de-duplicated ratings.

A catalogue feed delivers the same key again in later deliveries; the current
row of a key is the one with the latest delivery time. Rows sharing a key and a
delivery time are identical copies, so there is never a tie to break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_rows(df: DataFrame, key: str, order_col: str = "fetched_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Planned as a window with a row-number limit of one, which Spark turns into a
    partial group limit before the shuffle, so re-deliveries are dropped map-side.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def current_wines(wine_feed: DataFrame) -> DataFrame:
    """Per wineid, the wine_feed row of its latest delivery, every column unchanged."""
    return latest_rows(wine_feed.where(F.col("wineid").isNotNull()), "wineid")


def current_wineries(winery_feed: DataFrame) -> DataFrame:
    """Per wineryid, the winery_feed row of its latest delivery."""
    return latest_rows(winery_feed.where(F.col("wineryid").isNotNull()), "wineryid")


def unique_ratings(rating_feed: DataFrame) -> DataFrame:
    """The rating feed with re-sent copies removed: one row per ratingid.

    Rows that share a ratingid are identical, so any one of them stands for all;
    Spark plans this as a partial hash aggregate on the key.
    """
    return rating_feed.dropDuplicates(["ratingid"])


def rating_copies(rating_feed: DataFrame) -> DataFrame:
    """One row per ratingid with its values and ``copies``, its number of feed rows.

    Rows sharing a ratingid are identical, so grouping on every column is grouping
    on the rating id; it keeps the aggregate a hash aggregate with a fixed-width
    buffer (a count) and nulls in other columns form no extra groups.
    """
    return rating_feed.groupBy(*rating_feed.columns).agg(F.count(F.lit(1)).alias("copies"))
