"""Publishing to the warehouse namespace: validated full refresh and clustered wines.

The namespace is a database in the session catalog. A refresh validates the
new tables first and leaves the namespace untouched when they break a key or a
required column; only then is the namespace dropped, recreated and loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.lists import strip_brackets
from ..operators.constraints import key_and_null_check
from ..operators.star import StarTables
from ..schemas import STAR_KEYS, STAR_SCHEMAS, WINES_TABLE, ddl

NULLABLE = {"wine_url", "Vintages", "harmonize_url"}
CLUSTER_KEYS = ["Type", "Country"]
PUBLISHED_WINES = "wines_table_clustered"
#: What a refresh leaves in the namespace.
PUBLISHED = {**{n: s for n, s in STAR_SCHEMAS.items() if n != "wines_table"}, PUBLISHED_WINES: WINES_TABLE}


class PublishError(ValueError):
    """The tables to publish break a key or a required column."""


def clustered_wines(staging: DataFrame) -> DataFrame:
    """The published wines: ABV as double, brackets stripped from Vintages, the
    rating rounded, rows range-partitioned and sorted by Type then Country.

    WineID is a third range key so that one very large (Type, Country) is split
    over neighbouring files instead of landing in one task; the files together
    stay in (Type, Country) order.
    """
    out = staging.select(
        F.col("ABV").cast("double").alias("ABV"), "Acidity", "Body", "Country", "Elaborate", "Type",
        "wine_url", strip_brackets(F.col("Vintages")).alias("Vintages"), "WineID", "WineName",
        F.round("Avg_Rating", 2).alias("Avg_Rating"))
    keys = CLUSTER_KEYS + ["WineID"]
    return out.repartitionByRange(*keys).sortWithinPartitions(*keys)


def validate_star(tables: dict[str, DataFrame]) -> None:
    """Raise PublishError if any star table breaks its key or a required column."""
    problems = None
    for name, df in tables.items():
        p = key_and_null_check(df, STAR_KEYS[name], NULLABLE).select(
            F.lit(name).alias("table_name"), "problem", "detail")
        problems = p if problems is None else problems.unionByName(p)
    found = problems.limit(20).collect()
    if found:
        raise PublishError("star tables fail validation: " +
                           "; ".join(f"{r.table_name}: {r.problem} {r.detail}" for r in found))


def publish(spark: SparkSession, tables: dict[str, DataFrame], namespace: str,
            location: str) -> DataFrame:
    """Full refresh of ``namespace``; returns table_name, row_count of what it holds.

    All tables are first written to ``location``, a folder of this refresh alone,
    under their declared schemas. Only then is the namespace dropped and made again
    over the new files, which moves no data: a refresh that stops before leaves the
    earlier tables as they were, and one that stops within that last step is
    completed by running it again. The wines are staged in files of their own, which
    never become a table of the namespace.
    """
    validate_star(tables)
    for name, df in tables.items():
        _declared(df, STAR_SCHEMAS[name]).write.parquet(f"{location}/{name}")
    staging = spark.read.parquet(f"{location}/wines_table")
    _declared(clustered_wines(staging), WINES_TABLE).write.parquet(f"{location}/{PUBLISHED_WINES}")
    spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")
    spark.sql(f"CREATE DATABASE `{namespace}` LOCATION '{location}/namespace'")
    for name, schema in PUBLISHED.items():
        spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({ddl(schema)}) USING parquet "
                  f"LOCATION '{location}/{name}'")
    return table_counts(spark, namespace)


def _declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f"`{f.name}`").cast(f.dataType) for f in schema.fields])


def published_star(spark: SparkSession, namespace: str) -> StarTables:
    """The star tables that :func:`publish` left in ``namespace``."""
    names = ("wineries_table", "regions_table", "harmonize_table", "joined_table")
    return StarTables(wines_table=spark.table(f"`{namespace}`.{PUBLISHED_WINES}"),
                      **{n: spark.table(f"`{namespace}`.{n}") for n in names})


def table_counts(spark: SparkSession, namespace: str) -> DataFrame:
    """table_name, row_count of every table in ``namespace``."""
    names = sorted(t.name for t in spark.catalog.listTables(namespace))
    out = None
    for n in names:
        one = spark.table(f"`{namespace}`.`{n}`").agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(n).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    if out is None:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return out
