"""Change tracking: folding deliveries one at a time equals the one-pass history."""

from pyspark.sql import functions as F

from vintagelake.operators import changes
from vintagelake.session import materialize

from .helpers import assert_same_rows, feed_folder, spark_rows_utc


def test_incremental_history_equals_batch_history(spark):
    wines = spark.read.parquet(f"{feed_folder('odd')}/wine_feed.parquet")
    times = [r[0] for r in wines.select("fetched_at").distinct().orderBy("fetched_at").collect()]
    history = changes.attribute_history(wines.where(F.col("fetched_at") == F.lit(times[0])))
    for t in times[1:]:
        history = changes.apply_delivery_to_history(
            history, wines.where(F.col("fetched_at") == F.lit(t)))
        # Store each step so the plan does not grow with the number of deliveries.
        history = materialize(history, "history_step")
    assert_same_rows(spark_rows_utc(history), spark_rows_utc(changes.attribute_history(wines)))


def test_merge_keeps_newer_rows_and_counts(spark):
    wines = spark.read.parquet(f"{feed_folder('odd')}/wine_feed.parquet")
    last = wines.agg(F.max("fetched_at")).first()[0]
    from vintagelake.operators.current import current_wines
    stored = current_wines(wines.where(F.col("fetched_at") < F.lit(last)))
    delivery = wines.where(F.col("fetched_at") == F.lit(last))
    merged, counts = changes.merge_latest(stored, delivery)
    assert_same_rows(spark_rows_utc(merged), spark_rows_utc(current_wines(wines)))
    again, counts2 = changes.merge_latest(merged, delivery)
    assert_same_rows(spark_rows_utc(again), spark_rows_utc(merged))
    outcomes = dict(map(tuple, counts2.collect()))
    assert outcomes.get("updated", 0) == 0 and outcomes.get("inserted", 0) == 0
