"""What differs between two refreshes of the star tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import STAR_KEYS
from .star import StarTables

#: Names of the compared tables as they are published, with the table each stands for.
COMPARED = {"wines_table_clustered": "wines_table", "wineries_table": "wineries_table",
            "regions_table": "regions_table", "harmonize_table": "harmonize_table", "joined_table": "joined_table"}


def compare_rows(old: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """row_key, change, changed_columns and copies of each ``key`` that differs.

    Rows are counted, new ones up and old ones down, so equal rows cancel out in the
    partial aggregate and only differences are shuffled further. ``change`` is
    ``added``, ``removed`` or ``changed`` (the same key with other values; nulls are
    equal). Where the key is the whole row, ``copies`` says how many more or fewer
    copies there are. Without a ``key`` the whole row is the key.
    """
    columns = new.columns
    key = key or columns
    rest = [c for c in columns if c not in key]
    counted = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    differing = counted.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n != 0")
    row = F.struct(F.lit(1).alias("there"), *rest)
    sides = differing.groupBy(*key).agg(
        F.max(F.when(F.col("_n") > 0, row)).alias("new"), F.max(F.when(F.col("_n") < 0, row)).alias("old"),
        F.max(F.abs("_n")).alias("copies"))
    both = F.col("new").isNotNull() & F.col("old").isNotNull()
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in sorted(rest)]).cast("array<string>"))
    return sides.select(
        F.concat_ws("|", *[F.col(c).cast("string") for c in key]).alias("row_key"),
        F.when(both, "changed").when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        F.when(both, changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"), "copies")


def compare_refreshes(old: StarTables, new: StarTables) -> DataFrame:
    """table_name and the columns of :func:`compare_rows` for every difference between two refreshes."""
    out = None
    for name, table in COMPARED.items():
        one = compare_rows(getattr(old, table), getattr(new, table), STAR_KEYS[table]).select(
            F.lit(name).alias("table_name"), "*")
        out = one if out is None else out.unionByName(one)
    return out
