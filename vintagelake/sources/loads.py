"""Loading rows into stored tables: bulk text loads, CSV replacement, batch appends.

Each load is all or nothing. A Spark write commits its files only when the whole
job succeeds, so a read that fails on a bad line leaves the table as it was.
Checks that need the whole input (required columns, keys, references) run on a
staged copy before the target is touched.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import DECLARED_LENGTHS, FEED_SCHEMAS, WINE_REQUIRED_IN_WAREHOUSE, ddl
from ..session import materialize, run_folder
from ..sinks.csv_tables import read_csv, read_delimited_text


class LoadError(ValueError):
    """The input breaks a declared constraint; nothing was loaded."""


def ensure_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType,
                 location: str | None = None) -> str:
    """Create the namespace and the table if absent; return its qualified name."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{loc}")
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl(schema)}) USING parquet")
    return name


def bulk_load_delimited(spark: SparkSession, path: str, table: str, schema: T.StructType) -> DataFrame:
    """Append headed, unquoted comma-separated text to ``table`` by column position."""
    rows = read_delimited_text(spark, path, schema)
    rows.write.insertInto(table)
    return spark.table(table)


def load_csv_overwrite(spark: SparkSession, path: str, table: str, schema: T.StructType,
                       nullable: set[str]) -> DataFrame:
    """Replace ``table`` with the CSV rows, after a clean read and a null check.

    The CSV is staged first; a malformed line fails the staging job, and a null
    in a required column raises, both before the table is changed.
    """
    staged_path = run_folder(spark, "csv_stage")
    read_csv(spark, path, schema).write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    required = [f.name for f in schema.fields if f.name not in nullable]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    bad = staged.where(any_null).limit(1).count()
    if bad:
        raise LoadError(f"null in a required column of {table}")
    staged.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
        .write.insertInto(table, overwrite=True)
    return spark.table(table)


def append_batch(spark: SparkSession, batch: DataFrame, table: str, key: str,
                 parents: DataFrame, ref: str, rejects: str) -> DataFrame:
    """Append ``batch`` to ``table`` once per key, setting aside unknown references.

    Batch rows sharing a key are copies and collapse to one. Rows whose non-null
    ``ref`` matches no ``parents`` value are written to the ``rejects`` table;
    rows whose key is already stored are skipped, so appending the same batch
    again changes nothing.
    """
    rows = batch.dropDuplicates([key])
    known = parents.select(ref).where(F.col(ref).isNotNull()).distinct()
    unknown = rows.where(F.col(ref).isNotNull()).join(known, ref, "left_anti")
    stage = run_folder(spark, "append_stage")
    unknown.write.parquet(f"{stage}/rejects")
    rejected = spark.read.parquet(f"{stage}/rejects")
    if spark.catalog.tableExists(rejects):
        rejected.join(spark.table(rejects).select(key), key, "left_anti") \
            .select(*spark.table(rejects).columns).write.insertInto(rejects)
    else:
        rejected.write.saveAsTable(rejects)
    fresh = (rows.join(rejected.select(key), key, "left_anti")
             .join(spark.table(table).select(key), key, "left_anti"))
    fresh.write.parquet(f"{stage}/fresh")
    spark.read.parquet(f"{stage}/fresh").select(*spark.table(table).columns).write.insertInto(table)
    return spark.table(table)


#: Stored catalogue tables in the order they are loaded: their feed, key, required columns and references.
CATALOGUE = {
    "wineries": ("winery_feed", "wineryid", ["wineryname"], {}),
    "wines": ("wine_feed", "wineid", WINE_REQUIRED_IN_WAREHOUSE, {"wineryid": "wineries"}),
    "pictures": ("picture_feed", "snacks", [], {}),
}


def judge_rows(rows: DataFrame, stored: DataFrame, key: str, required: list[str], lengths: dict[str, int],
               parents: dict[str, DataFrame]) -> DataFrame:
    """Distinct ``rows`` with ``reasons``, what keeps each from being appended to ``stored``, ascending.

    ``key``: the key is null, already stored, or shared by different rows. ``length``
    and ``required``: a text is too long, or a required column null. ``reference``: a
    non-null column of ``parents`` names no row there.
    """
    rows = rows.distinct()
    taken = stored.select(key).unionByName(
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    out = rows.join(taken.where(F.col(key).isNotNull()).distinct().withColumn("_taken", F.lit(True)), key, "left")
    unknown = F.lit(False)
    for column, parent in parents.items():
        known = parent.where(F.col(column).isNotNull()).select(column, F.lit(True).alias(f"_{column}")).distinct()
        out = out.join(known, column, "left")
        unknown = unknown | (F.col(column).isNotNull() & F.col(f"_{column}").isNull())
    too_long = reduce(or_, [F.coalesce(F.char_length(c) > n, F.lit(False)) for c, n in lengths.items()], F.lit(False))
    missing = reduce(or_, [F.col(c).isNull() for c in required], F.lit(False))
    reasons = F.array_compact(F.array(
        F.when(F.col(key).isNull() | F.col("_taken").isNotNull(), F.lit("key")), F.when(too_long, F.lit("length")),
        F.when(unknown, F.lit("reference")), F.when(missing, F.lit("required"))))
    return out.select(*rows.columns, reasons.alias("reasons"))


def _set_aside(rejected: DataFrame, stored: DataFrame, table: str) -> None:
    """Add rejected rows to ``table`` unless they are there, or are copies of stored rows."""
    def without(rows: DataFrame, others: DataFrame) -> DataFrame:
        same = reduce(and_, [rows[c].eqNullSafe(others[c]) for c in others.columns])
        return rows.join(others, same, "left_anti")

    new = without(rejected, stored)
    if rejected.sparkSession.catalog.tableExists(table):
        new = materialize(without(new, rejected.sparkSession.table(table)), "rejected_rows")
        new.write.insertInto(table)
    else:
        new.write.saveAsTable(table)


def append_catalogue(spark: SparkSession, namespace: str, batch: dict[str, DataFrame],
                     location: str | None = None) -> DataFrame:
    """Append new wineries, wines and pictures to their stored tables, in that order.

    Missing tables are created. Wines may name wineries of the same batch. Rows that
    :func:`judge_rows` finds fault with go to ``<table>_rejects`` with their reasons;
    stored rows never change. Appending a batch again, also after a stop half-way,
    adds what is still missing and nothing twice. Returns table_name, row_key,
    accepted and reasons of each distinct row of the batch.
    """
    out = None
    for name, (feed, key, required, parents) in CATALOGUE.items():
        if name not in batch:
            continue
        table = ensure_table(spark, namespace, name, FEED_SCHEMAS[feed], location)
        judged = materialize(judge_rows(
            batch[name].select(FEED_SCHEMAS[feed].names), spark.table(table), key, required, DECLARED_LENGTHS[feed],
            {c: spark.table(f"`{namespace}`.{p}") for c, p in parents.items()}), "judged_rows")
        _set_aside(judged.where(F.size("reasons") > 0), spark.table(table), f"`{namespace}`.{name}_rejects")
        judged.where(F.size("reasons") == 0).drop("reasons").write.insertInto(table)
        one = judged.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                            (F.size("reasons") == 0).alias("accepted"), "reasons")
        out = one if out is None else out.unionByName(one)
    return out
