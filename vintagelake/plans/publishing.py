"""Publishing and export jobs: the clustered wines table, the warehouse refresh,
CSV hand-off files and JSON record exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.current import current_wineries, current_wines, unique_ratings
from ..operators.star import average_ratings, build_star
from ..schemas import FEED_SCHEMAS, STAR_SCHEMAS
from ..session import run_folder
from ..sinks import csv_tables, json_records, warehouse
from ..sources.feeds import Feeds
from .catalog import read_star_tables, write_star

DEFAULT_NAMESPACE = "wine_warehouse"


def clustered_wines_table(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The published wines table, stored clustered by Type then Country."""
    target = target or run_folder(spark, "wines_table_clustered")
    warehouse.clustered_wines(build_star(Feeds.load(spark, folder)).wines_table) \
        .write.parquet(target)
    return spark.read.parquet(target)


def publish_star_schema(spark: SparkSession, folder: str, namespace: str = DEFAULT_NAMESPACE,
                        star_folder: str | None = None) -> DataFrame:
    """Build the star tables, validate them, then fully refresh ``namespace``.

    The star tables are first written outside the namespace, so the refresh never
    reads from what it replaces. Returns table_name, row_count per published table.
    """
    star_folder = star_folder or run_folder(spark, "star")
    tables = read_star_tables(spark, write_star(spark, Feeds.load(spark, folder), star_folder))
    location = run_folder(spark, f"warehouse-{namespace}")
    return warehouse.publish(spark, tables, namespace, location)


def write_csv_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the five star tables as headed CSV under ``target``; read wineries back.

    ``target`` (by default a new folder under the shared work folder) must not
    exist yet, so a refresh of the hand-off files goes to a new folder and earlier
    files are left to whoever made them.
    """
    target = target or run_folder(spark, "csv")
    star = build_star(Feeds.load(spark, folder))
    for name, df in star.tables().items():
        csv_tables.write_csv(df, f"{target}/{name}", STAR_SCHEMAS[name])
    return csv_tables.read_csv(spark, f"{target}/wineries_table", STAR_SCHEMAS["wineries_table"])


def export_average_ratings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Average rating of every rated wine as JSON records (avg_rating, wineid)."""
    target = target or run_folder(spark, "export_ratings")
    averages = average_ratings(unique_ratings(Feeds.load(spark, folder).ratings))
    json_records.write_json_records(averages.select("avg_rating", "wineid"), target)
    return json_records.read_json_records(spark, target, "avg_rating double, wineid bigint")


def export_wine_records(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """JSON exports of current wines, current wineries and pictures; returns the wines."""
    target = target or run_folder(spark, "export_catalogue")
    feeds = Feeds.load(spark, folder)
    wines = current_wines(feeds.wines).drop("fetched_at")
    json_records.write_json_records(wines, f"{target}/wine")
    json_records.write_json_records(current_wineries(feeds.wineries).drop("fetched_at"),
                                    f"{target}/wineries")
    json_records.write_json_records(feeds.pictures, f"{target}/harmonizer")
    schema = json_records.sorted_lower(
        spark.createDataFrame([], FEED_SCHEMAS["wine_feed"]).drop("fetched_at")).schema
    return json_records.read_json_records(spark, f"{target}/wine", schema)


def query_tables(spark: SparkSession, folder: str, query: str | None = None) -> DataFrame:
    """Run caller-supplied SQL over the feeds registered as views under their names.

    The default query counts current wines and their mean ABV per country.
    """
    Feeds.load(spark, folder).register(spark)
    return spark.sql(query or DEFAULT_QUERY)


DEFAULT_QUERY = """
select country, count(*) as wines, avg(abv) as mean_abv
from (select *, row_number() over (partition by wineid order by fetched_at desc) as rn
      from wine_feed where wineid is not null)
where rn = 1
group by country
"""
