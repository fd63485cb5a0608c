"""An idempotent upsert sink for streaming aggregates, and its reader.

Each micro-batch of updated rows is written to a new folder
``batch_id=<n>/attempt=<id>``. A batch replayed after a restart writes the same
rows again under another attempt, and nothing is ever deleted; a failed attempt
leaves no visible files, since Spark commits a write only when its job ends.
Readers resolve the current row of each key as the one from the greatest batch
(or the greatest version column); copies from two attempts are identical. The log only ever
appends, which suits object stores, and any table engine with MERGE can
compact it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def batch_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(attempt_path(path, batch_id))
    return write


def attempt_path(path: str, batch_id: int) -> str:
    """A new folder for one attempt at writing one micro-batch."""
    return f"{path.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex[:12]}"


def read_latest(spark: SparkSession, path: str, keys: list[str], version: str = "batch_id",
                schema: str | None = None) -> DataFrame:
    """The newest row of each key across all batches of an upsert log."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), F.col("batch_id").desc())
    return (log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn", "batch_id", "attempt"))
