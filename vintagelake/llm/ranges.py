"""Running sums within groups of any size, computed in ranges of the rows' order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def in_order(rows: DataFrame, order: list[str], *columns: Column | str) -> DataFrame:
    """``columns`` of ``rows``, stored with the ``range`` of ``order`` a row is in and its ``place``.

    Places rise with ``order``, which starts with the group. Only ``columns`` are
    stored, so long texts may take part in the order without being kept.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                       .select(*columns, F.spark_partition_id().alias("range"),
                               F.monotonically_increasing_id().alias("place")), "in_order")


def running_sums(rows: DataFrame, group: str, values: dict[str, Column]) -> DataFrame:
    """Add running sums of ``values`` over the rows of each group so far, this row included.

    ``rows`` come from :func:`in_order`. Each range is summed on its own. Only the
    groups at a range's borders go on in another one, so what they bring along is
    at most two rows a range, and safe to broadcast.
    """
    cut = (rows.groupBy("range").agg(F.min(group).alias("low"), F.max(group).alias("high"))
           .select(F.explode(F.array("low", "high")).alias(group)).distinct())
    parts = (rows.join(F.broadcast(cut), group).groupBy(group, "range")
             .agg(*[F.sum(v).alias(n) for n, v in values.items()]))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    brought = parts.select(group, "range", *[F.sum(n).over(before).alias(f"_{n}") for n in values])
    so_far = Window.partitionBy(group, "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumns({n: F.sum(v).over(so_far) for n, v in values.items()})
            .join(F.broadcast(brought), [group, "range"], "left")
            .withColumns({n: F.col(n) + F.coalesce(f"_{n}", F.lit(0)) for n in values})
            .drop(*[f"_{n}" for n in values]))
