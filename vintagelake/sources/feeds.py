"""The four catalogue feeds as landed Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed feed, ``<folder>/<name>.parquet``; filters and projections push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Feeds:
    """The raw wine, winery, rating and picture feeds."""

    wines: DataFrame
    wineries: DataFrame
    ratings: DataFrame
    pictures: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Feeds":
        return cls(
            wines=read_feed(spark, folder, "wine_feed"),
            wineries=read_feed(spark, folder, "winery_feed"),
            ratings=read_feed(spark, folder, "rating_feed"),
            pictures=read_feed(spark, folder, "picture_feed"),
        )

    def register(self, spark: SparkSession) -> None:
        """Expose the feeds as temporary views under their feed names."""
        self.wines.createOrReplaceTempView("wine_feed")
        self.wineries.createOrReplaceTempView("winery_feed")
        self.ratings.createOrReplaceTempView("rating_feed")
        self.pictures.createOrReplaceTempView("picture_feed")
