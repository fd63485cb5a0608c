"""Headed CSV files that keep every value: quotes, commas, accents, outer spaces,
and empty strings apart from nulls.

Writing quotes a field only when needed and doubles embedded quotes. A null is
an empty unquoted field and an empty string is ``""``. Reading uses a sentinel
null marker so that only unquoted empty fields become null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {"header": True, "quote": '"', "escape": '"',
                 "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
READ_OPTIONS = {**WRITE_OPTIONS, "nullValue": "\u0000", "multiLine": True, "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write ``df`` with its columns selected by name in the declared order."""
    df.select(*[F.col(f"`{f.name}`") for f in schema.fields]) \
        .write.options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV under a declared schema; a malformed line fails the read."""
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.schema(nullable).options(**READ_OPTIONS).csv(path)


def read_delimited_text(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed comma-separated text with no quoting and ``\\N`` for null.

    A line with the wrong number of fields, or a field that does not convert to
    its column type, fails the read.
    """
    return (spark.read.schema(schema)
            .options(header=True, quote="", escape="", nullValue="\\N", mode="FAILFAST",
                     enforceSchema=True)
            .csv(path))
