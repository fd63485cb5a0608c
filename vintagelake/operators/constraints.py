"""Integrity checks that return the violating rows.

The warehouse declares primary keys, foreign keys, required columns and text
lengths, but Parquet tables do not enforce them, so each check is a job whose
result is empty when the data is clean. Loads run them before writing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import DECLARED_LENGTHS, FEED_KEYS


def duplicate_keys(df: DataFrame, table: str, key: str, per_delivery: bool) -> DataFrame:
    """Key values occurring in more than one row, and null keys, per delivery if asked.

    Returns table_name, fetched_at, key_value, occurrences.
    """
    groups = [F.col("fetched_at") if per_delivery else F.lit(None).cast("timestamp"), F.col(key)]
    counted = df.groupBy(groups[0].alias("fetched_at"), groups[1].alias("_k")).agg(
        F.count(F.lit(1)).alias("occurrences"))
    return counted.where(F.col("_k").isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), "fetched_at",
        F.col("_k").cast("string").alias("key_value"), "occurrences")


def primary_key_violations(feeds: dict[str, DataFrame]) -> DataFrame:
    """Key violations of every given feed, by its key and delivery rule."""
    out = None
    for table, df in feeds.items():
        key, per_delivery = FEED_KEYS[table]
        v = duplicate_keys(df, table, key, per_delivery)
        out = v if out is None else out.unionByName(v)
    return out


def foreign_key_violations(current_wines: DataFrame, winery_feed: DataFrame,
                           ratings: DataFrame, wine_feed: DataFrame) -> DataFrame:
    """child_table, child_key, missing_key for references to unknown parents.

    ``ratings`` may hold copies of a rating, which count once. They are dropped from the
    violations alone, so no task has to hold the ids of all ratings.
    """
    wineries = winery_feed.select("wineryid").where(F.col("wineryid").isNotNull()).distinct()
    wines = wine_feed.select("wineid").where(F.col("wineid").isNotNull()).distinct()
    bad_wines = (current_wines.where(F.col("wineryid").isNotNull())
                 .join(wineries, "wineryid", "left_anti")
                 .select(F.lit("wine_feed").alias("child_table"), F.col("wineid").alias("child_key"),
                         F.col("wineryid").alias("missing_key")))
    bad_ratings = (ratings.where(F.col("wineid").isNotNull())
                   .join(wines, "wineid", "left_anti").dropDuplicates(["ratingid"])
                   .select(F.lit("rating_feed").alias("child_table"),
                           F.col("ratingid").alias("child_key"), F.col("wineid").alias("missing_key")))
    return bad_wines.unionByName(bad_ratings)


def null_violations(df: DataFrame, table: str, key: str, required: list[str]) -> DataFrame:
    """table_name, key, column_name for every required column that is null."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]))
    return df.select(F.lit(table).alias("table_name"), F.col(key).alias("key"),
                     F.explode(names).alias("column_name"))


def length_violations(df: DataFrame, table: str, key: str, per_delivery: bool) -> DataFrame:
    """Text values longer than their declared length, in code points, once per
    (table, key, fetched_at, column)."""
    limits = DECLARED_LENGTHS[table]
    items = F.array_compact(F.array(*[
        F.when(F.char_length(c) > n, F.struct(F.lit(c).alias("column_name"),
                                              F.char_length(c).alias("length"),
                                              F.lit(n).alias("max_length")))
        for c, n in limits.items()]))
    fetched = F.col("fetched_at") if per_delivery else F.lit(None).cast("timestamp")
    return (df.select(F.col(key).cast("string").alias("key_value"), fetched.alias("fetched_at"),
                      F.explode(items).alias("_v"))
            .select(F.lit(table).alias("table_name"), "key_value", "fetched_at",
                    "_v.column_name", F.col("_v.length").cast("int").alias("length"),
                    F.col("_v.max_length").cast("int").alias("max_length"))
            .distinct())


def key_and_null_check(df: DataFrame, keys: list[str], nullable: set[str]) -> DataFrame:
    """Rows breaking a star table's key (null or repeated) or a required column.

    Returns problem, detail; empty when the table may be published.
    """
    required = [c for c in df.columns if c not in nullable]
    nulls = null_violations(df.withColumn("_key", F.to_json(F.struct(*keys)) if keys
                                          else F.lit(None).cast("string")),
                            "", "_key", required).select(
        F.lit("null").alias("problem"), F.concat_ws(" ", "column_name", "key").alias("detail"))
    if not keys:
        return nulls
    dups = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            .select(F.lit("duplicate key").alias("problem"),
                    F.to_json(F.struct(*keys)).alias("detail")))
    return nulls.unionByName(dups)
