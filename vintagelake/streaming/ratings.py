"""Streaming jobs over the rating feed: de-duplication, per-wine averages, daily
counts and weekly trending wines.

The stream is a folder of Parquet files of rating rows; new files are picked up
as they arrive, a bounded number per micro-batch. Progress and state live in
the checkpoint folder, so a stopped query resumes where it left off with
nothing counted twice or lost.

Re-sent copies are told by the table of ratings already taken, not by a state of
single ids: a micro-batch is compared at once with those stored ratings whose ids
lie within its own range. Parquet skips the rest, so a feed that comes nearly in
order of its ids reads little of what it wrote before. Counts and averages are a
second stream over that table. Their state is one row per result, kept in RocksDB,
on disk and off the heap. No watermark is used: ratings arrive up to a year late
and must still count in their own day or week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import rounded_mean_from_tenths, tenths
from ..schemas import RATING_FEED
from .upsert_log import batch_writer, read_latest


def rating_stream(spark: SparkSession, source: str, files_per_batch: int = 2) -> DataFrame:
    """Rating rows from a folder of Parquet files, a bounded number of files per batch."""
    return (spark.readStream.schema(RATING_FEED).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


#: State on disk with a fixed share of memory per executor; a commit uploads only what changed.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _run(spark: SparkSession, query_writer, checkpoint: str) -> None:
    # A query keeps the settings that it was started with.
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def append_unseen(batch: DataFrame, table: str) -> None:
    """Append each ratingid of ``batch`` once to the Parquet ``table``, unless it is stored there.

    Appending a batch again, also after a stop half-way, adds only what is missing.
    """
    key, others = F.col("ratingid"), [c for c in batch.columns if c != "ratingid"]
    low, high = batch.agg(F.min(key), F.max(key)).first()
    stored = (batch.sparkSession.read.schema(batch.schema).parquet(table)
              .where(key.isNull() | key.between(low, high)).select(key, F.lit(1).alias("_stored")))
    rows = batch.withColumn("_stored", F.lit(None).cast("int")).unionByName(stored, allowMissingColumns=True)
    (rows.groupBy(key).agg(*[F.first(c).alias(c) for c in others], F.max("_stored").alias("_stored"))
     .where(F.col("_stored").isNull()).select(batch.columns).write.mode("append").parquet(table))


def dedupe_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                  files_per_batch: int = 2, columns: list[str] = RATING_FEED.names) -> DataFrame:
    """Append each ratingid once to a Parquet table; copies in later batches are dropped."""
    ratings = rating_stream(spark, source, files_per_batch).select(columns)
    empty = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in ratings.schema])
    empty.write.mode("ignore").parquet(sink)
    _run(spark, ratings.writeStream.foreachBatch(lambda batch, _: append_unseen(batch, sink)), checkpoint)
    return spark.read.schema(ratings.schema).parquet(sink)


def _unique_stream(spark: SparkSession, source: str, checkpoint: str, files_per_batch: int,
                   columns: list[str]) -> DataFrame:
    """``columns`` of each new ratingid as a stream, from a table kept in the checkpoint folder."""
    table = f"{checkpoint}/unique/ratings"
    unique = dedupe_stream(spark, source, f"{checkpoint}/unique/progress", table, files_per_batch,
                           ["ratingid", *columns])
    return spark.readStream.schema(unique.schema).parquet(table)


def rating_averages_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                           files_per_batch: int = 2) -> DataFrame:
    """Per wine: non-null rating count and the exactly rounded average, kept current."""
    unique = _unique_stream(spark, source, checkpoint, files_per_batch, ["wineid", "rating"])
    agg = (unique.where(F.col("wineid").isNotNull()).groupBy("wineid")
           .agg(F.count("rating").alias("ratings"), F.sum(tenths(F.col("rating"))).alias("tenths")))
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)
    latest = read_latest(spark, sink, ["wineid"])
    return latest.where(F.col("ratings") > 0).select(
        "wineid", "ratings",
        rounded_mean_from_tenths(F.col("tenths"), F.col("ratings")).alias("avg_rating"))


def daily_counts_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        files_per_batch: int = 2) -> DataFrame:
    """Ratings and mean score per calendar day of the rating date, late rows included."""
    unique = _unique_stream(spark, source, checkpoint, files_per_batch, ["date", "rating"])
    agg = (unique.where(F.col("date").isNotNull()).groupBy(F.to_date("date").alias("day"))
           .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").alias("score_sum"),
                F.count("rating").alias("scored")))
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)
    latest = read_latest(spark, sink, ["day"])
    return latest.select("day", "ratings", (F.col("score_sum") / F.col("scored")).alias("mean_rating"))


def weekly_trending_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                           top: int = 10, files_per_batch: int = 2) -> DataFrame:
    """The ``top`` most-rated wines of each week (Monday start), ties to smaller wineid."""
    unique = _unique_stream(spark, source, checkpoint, files_per_batch, ["date", "wineid"])
    week = F.to_date(F.date_trunc("week", F.col("date"))).alias("week")
    agg = (unique.where(F.col("date").isNotNull() & F.col("wineid").isNotNull())
           .groupBy(week, "wineid").agg(F.count(F.lit(1)).alias("ratings")))
    _run(spark, agg.writeStream.outputMode("update").foreachBatch(batch_writer(sink)), checkpoint)
    latest = read_latest(spark, sink, ["week", "wineid"])
    w = Window.partitionBy("week").orderBy(F.col("ratings").desc(), F.col("wineid").asc())
    return (latest.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top).select("week", "rank", "wineid", "ratings"))
