"""Column profile of a table: rows, nulls, distinct values and text lengths.

Counting distinct values of many columns in one aggregate makes every task hold the
values of all of them at once. Here each column is read and grouped on its own, by its
own type, so that a task holds the distinct values of one column of its rows; hot
values shrink before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _column_profile(df: DataFrame, table: str, field: T.StructField) -> DataFrame:
    values = df.select(F.col(f"`{field.name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("_n"))
    length = F.char_length("v") if isinstance(field.dataType, T.StringType) else F.lit(None)
    return values.agg(
        F.sum("_n").alias("rows"), F.sum(F.when(F.col("v").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
        F.count("v").alias("distinct_values"), F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
    ).where(F.col("rows") > 0).select(F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "rows",
                                      "nulls", "distinct_values", "min_length", "max_length")


def profile(df: DataFrame, table: str) -> DataFrame:
    """table_name, column_name, rows, nulls, distinct_values, min_length, max_length.

    A table without rows has none here either.
    """
    return reduce(DataFrame.unionByName, (_column_profile(df, table, field) for field in df.schema.fields))
