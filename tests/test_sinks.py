"""Sinks and loads: CSV and JSON round trips, publishing, all-or-nothing loads."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vintagelake.operators.star import build_star
from vintagelake.schemas import RATING_FEED, WINES_TABLE, WINERIES_TABLE
from vintagelake.sinks import csv_tables, json_records, warehouse
from vintagelake.sources import loads

from . import fixtures as fx


def fresh():
    return tempfile.mkdtemp(prefix="vintagelake-test-")


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up winery names with a comma, quotes, an accent, outer spaces and an empty string.
    names = [(1, 'Bodega, "Grande"'), (2, "Viña Alta"), (3, "  Spaced  "), (4, ""),
             (5, "Line\nbreak"), (6, "back\\slash")]
    df = spark.createDataFrame(names, WINERIES_TABLE)
    path = fresh() + "/w"
    csv_tables.write_csv(df, path, WINERIES_TABLE)
    back = csv_tables.read_csv(spark, path, WINERIES_TABLE)
    assert sorted(map(tuple, back.collect())) == sorted(names)
    nulls = spark.createDataFrame([(1.0, "a", "b", "c", "d", "e", None, "", 7, "n", 4.0)],
                                  WINES_TABLE)
    p2 = fresh() + "/n"
    csv_tables.write_csv(nulls, p2, WINES_TABLE)
    row = csv_tables.read_csv(spark, p2, WINES_TABLE).collect()[0]
    assert row.wine_url is None and row.Vintages == ""


def test_malformed_csv_fails(spark):
    path = fresh() + "/bad.csv"
    with open(path, "w") as fh:
        fh.write("WineryID,WineryName\n1,ok\nnot-a-number,x\n")
    with pytest.raises(Exception):
        csv_tables.read_csv(spark, path, WINERIES_TABLE).collect()


def test_json_records_have_sorted_lower_keys_and_nulls(spark):
    df = spark.createDataFrame([(2, None, "x")], "WineID long, Zeta string, alpha string")
    path = fresh() + "/j"
    json_records.write_json_records(df, path)
    text = "".join(open(f).read() for f in glob.glob(path + "/*.json"))
    assert text.strip() == '{"alpha":"x","wineid":2,"zeta":null}'


def test_bulk_load_is_all_or_nothing(spark):
    root = fresh()
    table = loads.ensure_table(spark, "bulk_test", "ratings", RATING_FEED, root + "/db")
    good = root + "/good.csv"
    with open(good, "w") as fh:
        fh.write("ratingid,userid,wineid,vintage,rating,date\n"
                 "1,10,100,2019,4.5,2020-01-02T03:04:05\n2,\\N,101,N.V.,\\N,\\N\n")
    loads.bulk_load_delimited(spark, good, table, RATING_FEED)
    assert spark.table(table).count() == 2
    bad = root + "/bad.csv"
    with open(bad, "w") as fh:
        fh.write("ratingid,userid,wineid,vintage,rating,date\n"
                 "3,10,100,2019,4.5,2020-01-02T03:04:05\n4,10,100\n")
    with pytest.raises(Exception):
        loads.bulk_load_delimited(spark, bad, table, RATING_FEED)
    assert sorted(r.ratingid for r in spark.table(table).collect()) == [1, 2]


def test_csv_overwrite_keeps_old_rows_on_failure(spark):
    root = fresh()
    table = loads.ensure_table(spark, "overwrite_test", "wines", WINES_TABLE, root + "/db")
    old = spark.createDataFrame([(1.0, "a", "b", "c", "d", "e", None, None, 1, "old", 4.0)],
                                WINES_TABLE)
    old.write.insertInto(table)
    bad = spark.createDataFrame([(1.0, "a", "b", None, "d", "e", None, None, 2, "new", 4.0)],
                                "ABV double, Acidity string, Body string, Country string, "
                                "Elaborate string, Type string, wine_url string, Vintages string, "
                                "WineID long, WineName string, Avg_Rating double")
    csv_tables.write_csv(bad, root + "/bad", WINES_TABLE)
    with pytest.raises(loads.LoadError):
        loads.load_csv_overwrite(spark, root + "/bad", table, WINES_TABLE, {"wine_url", "Vintages"})
    assert [r.WineName for r in spark.table(table).collect()] == ["old"]
    good = old.withColumn("WineName", F.lit("new")).withColumn("WineID", F.lit(2).cast("long"))
    csv_tables.write_csv(good, root + "/good", WINES_TABLE)
    loads.load_csv_overwrite(spark, root + "/good", table, WINES_TABLE, {"wine_url", "Vintages"})
    assert [r.WineName for r in spark.table(table).collect()] == ["new"]


def _snapshot(spark, ns):
    return {t.name: sorted(map(tuple, spark.table(f"{ns}.{t.name}").collect()),
                           key=lambda r: tuple((v is None, str(v)) for v in r))
            for t in spark.catalog.listTables(ns)}


def test_publish_twice_is_identical_and_drops_staging(spark):
    star = build_star(fx.catalogue(spark))
    tables = star.tables()
    counts = warehouse.publish(spark, tables, "publish_test", fresh())
    names = sorted(r.table_name for r in counts.collect())
    assert names == ["harmonize_table", "joined_table", "regions_table", "wineries_table",
                     "wines_table_clustered"]
    first = _snapshot(spark, "publish_test")
    warehouse.publish(spark, tables, "publish_test", fresh())
    assert _snapshot(spark, "publish_test") == first


def test_publish_validates_before_dropping(spark):
    star = build_star(fx.catalogue(spark))
    warehouse.publish(spark, star.tables(), "publish_guard", fresh())
    before = _snapshot(spark, "publish_guard")
    broken = dict(star.tables())
    broken["wineries_table"] = broken["wineries_table"].unionByName(broken["wineries_table"])
    with pytest.raises(warehouse.PublishError):
        warehouse.publish(spark, broken, "publish_guard", fresh())
    assert _snapshot(spark, "publish_guard") == before


def test_clustered_files_are_sorted_by_type_then_country(spark):
    wines = [fx.wine(i, type=t, country=c, harmonize="['Beef']")
             for i, (t, c) in enumerate([(t, c) for t in ("Red", "White", "Rosé")
                                         for c in ("Chile", "France", "Italy")] * 5, start=1)]
    star = build_star(fx.feeds(spark, wines, [(i, 4.0) for i in range(1, len(wines) + 1)]))
    path = fresh() + "/c"
    warehouse.clustered_wines(star.wines_table).write.parquet(path)
    seen = []
    for f in sorted(glob.glob(path + "/*.parquet")):
        t = pq.read_table(f, columns=["Type", "Country"]).to_pylist()
        keys = [(r["Type"], r["Country"]) for r in t]
        assert keys == sorted(keys)
        seen.extend(keys)
    assert seen == sorted(seen)
    assert os.path.isdir(path)
