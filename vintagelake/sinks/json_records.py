"""JSON record exports, shaped like the catalogue API's payloads.

Records carry lower-case keys in alphabetical order and nulls written as
``null``. Spark writes JSON Lines, one object per line, in parallel part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def sorted_lower(df: DataFrame) -> DataFrame:
    """Columns renamed to lower case and ordered alphabetically."""
    names = sorted(df.columns, key=str.lower)
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in names])


def write_json_records(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON records with sorted lower-case keys and explicit nulls."""
    sorted_lower(df).write.option("ignoreNullFields", False).json(path)


def read_json_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON records back under a declared schema; a record that does not fit fails."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
