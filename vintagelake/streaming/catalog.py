"""Streaming catalogue upsert: wine deliveries applied as they arrive.

Each micro-batch's rows are reduced to the newest row per wine and appended to
an upsert log; the catalogue is the newest row per wine by fetched_at across
the log, so a row older than one already applied never replaces it, replaying
a batch adds only identical copies, and the result is the same however deliveries are cut
into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.current import latest_rows
from ..schemas import WINE_FEED
from .upsert_log import attempt_path, read_latest


def catalog_upsert_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Apply wine delivery files as they arrive; return the current catalogue."""
    stream = (spark.readStream.schema(WINE_FEED).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest_rows(batch.where("wineid is not null"), "wineid") \
            .write.parquet(attempt_path(sink, batch_id))

    q = (stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_latest(spark, sink, ["wineid"], version="fetched_at")
