"""Jobs that track catalogue deliveries over time."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..operators.pairings import refresh_food_keys
from ..session import materialize, run_folder
from ..sources.feeds import Feeds


def wine_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivery of each wine classified as new, changed or same."""
    return changes.delivery_changes(Feeds.load(spark, folder).wines).select(
        "wineid", "fetched_at", "change", "changed_columns")


def wine_attribute_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Versioned wine history with validity intervals, kept as a table.

    The history of every delivery but the newest is built in one pass and
    stored; the newest delivery is then folded in the way each new delivery is
    applied as it arrives, and the updated table is stored as the next version.
    """
    target = target or run_folder(spark, "wine_history")
    wines = Feeds.load(spark, folder).wines
    last = wines.agg(F.max("fetched_at")).first()[0]
    earlier = wines.where(F.col("fetched_at") < F.lit(last))
    changes.attribute_history(earlier).write.parquet(f"{target}/v1")
    stored = spark.read.parquet(f"{target}/v1")
    newest = wines.where(F.col("fetched_at") == F.lit(last))
    changes.apply_delivery_to_history(stored, newest).write.parquet(f"{target}/v2")
    return spark.read.parquet(f"{target}/v2").select(
        "wineid", "version", "valid_from", "valid_to", "is_current", *changes.HISTORY_COLUMNS)


def merge_delivery(spark: SparkSession, stored: DataFrame, delivery: DataFrame,
                   target: str) -> tuple[DataFrame, DataFrame]:
    """Merge ``delivery`` into the ``stored`` catalogue and write the result to ``target``.

    The merged catalogue is written to a new version folder under ``target`` and
    read back, so the stored input is never overwritten while it is being read.
    Returns (catalogue, counts of inserted, updated and unchanged wines).
    """
    merged, counts = changes.merge_latest(stored, delivery)
    counts = materialize(counts, "merge_counts")
    path = f"{target.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(path)
    return spark.read.parquet(path), counts


def refresh_keys(previous_keys: DataFrame, elements: DataFrame) -> DataFrame:
    """Food keys that keep earlier numbers and append new foods after them."""
    return refresh_food_keys(previous_keys, elements)
