"""Running counts in a total order, computed in parallel: surrogate keys and ranks.

A global window (``row_number()`` or a running sum with no partition) pulls every
row into one task. Instead the rows are dealt into ranges of the order columns
and stored with their range; each range is summed on its own, and its offset is
the total of the ranges before it. The offsets table has one row per range, so it
is safe to broadcast. The result depends only on the order, never on where the
ranges are cut, and one plan serves every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def in_ranges(df: DataFrame, order_cols: list[str], ranges: int | None = None) -> DataFrame:
    """``df`` stored with ``_range``, the number of the range of ``order_cols`` a row is in."""
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(ranges, *order_cols)
                       .withColumn("_range", F.spark_partition_id()), "ordered")


def running_total_before(df: DataFrame, order_cols: list[str], weight: Column, out_col: str,
                         ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the sum of ``weight`` over all rows strictly before each row.

    ``order_cols`` (ascending) must identify rows uniquely.
    """
    ranged = in_ranges(df.withColumn("_w", weight), order_cols, ranges)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.sum("_w").alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, (F.col("_offset") + F.coalesce(F.sum("_w").over(within), F.lit(0)))
                        .cast("long"))
            .drop("_range", "_offset", "_w"))


def running_max_before(df: DataFrame, order_cols: list[str], value: str, out_col: str,
                       ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value`` over all rows strictly before each row.

    Same ranges as :func:`running_total_before`, with maxima instead of sums; the
    first row gets null.
    """
    ranged = in_ranges(df, order_cols, ranges)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.max(value).alias("_top")).select(
        "_range", F.max("_top").over(before).alias("_prior"))
    within = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_range")
            .withColumn(out_col, F.greatest(F.col("_prior"), F.max(value).over(within)))
            .drop("_range", "_prior"))


def consecutive_ids(df: DataFrame, order_cols: list[str], id_col: str, start: int,
                    ranges: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows start, start+1, ... in ``order_cols`` order."""
    out = running_total_before(df, order_cols, F.lit(1), "_before", ranges)
    return out.withColumn(id_col, (F.col("_before") + F.lit(start)).cast("long")).drop("_before")
