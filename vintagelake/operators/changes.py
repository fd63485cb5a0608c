"""Change tracking across catalogue deliveries: classification, history, merge.

A wine's deliveries are its distinct fetched_at values (exact copies count
once). Windows are partitioned by wine, and a wine has at most one row per
delivery, so each window group stays as small as the delivery count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import WINE_ATTRIBUTES
from .current import latest_rows

HISTORY_COLUMNS = ["winename", "type", "abv", "vintages", "harmonize", "wineryid", "country",
                   "regionid", "url"]


def deliveries(wine_feed: DataFrame) -> DataFrame:
    """One row per (wineid, fetched_at); rows sharing both are identical copies."""
    return wine_feed.where(F.col("wineid").isNotNull()).dropDuplicates(["wineid", "fetched_at"])


def delivery_changes(wine_feed: DataFrame) -> DataFrame:
    """wineid, fetched_at, change ('new', 'changed', 'same'), changed_columns."""
    d = deliveries(wine_feed)
    w = Window.partitionBy("wineid").orderBy("fetched_at")
    prev = [F.lag(c).over(w).alias(f"_p_{c}") for c in WINE_ATTRIBUTES]
    first = (F.row_number().over(w) == 1).alias("_first")
    lagged = d.select("wineid", "fetched_at", *WINE_ATTRIBUTES, *prev, first)
    names = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_p_{c}")), F.lit(c)) for c in sorted(WINE_ATTRIBUTES)]))
    diff = F.when(F.col("_first"), F.array().cast("array<string>")).otherwise(names)
    change = (F.when(F.col("_first"), "new")
              .when(F.size("changed_columns") > 0, "changed").otherwise("same"))
    return (lagged.select("wineid", "fetched_at", *WINE_ATTRIBUTES, diff.alias("changed_columns"),
                          "_first")
            .select("wineid", "fetched_at", change.alias("change"), "changed_columns",
                    *WINE_ATTRIBUTES))


def attribute_history(wine_feed: DataFrame) -> DataFrame:
    """Versioned history: one row per version with validity interval and values.

    A version starts at a 'new' or 'changed' delivery and lasts through the
    following 'same' deliveries; valid_to is the next version's start. All 15
    attributes are kept, so later deliveries can be folded in incrementally.
    """
    starts = delivery_changes(wine_feed).where(F.col("change") != "same")
    w = Window.partitionBy("wineid").orderBy("fetched_at")
    return starts.select(
        "wineid", F.row_number().over(w).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(w).alias("valid_to"),
        F.lead("fetched_at").over(w).isNull().alias("is_current"),
        *WINE_ATTRIBUTES)


def apply_delivery_to_history(history: DataFrame, delivery: DataFrame) -> DataFrame:
    """Fold one newer delivery into a history table (slowly changing dimension).

    Delivered wines whose attributes differ from their current version close
    that version at the delivery time and open the next one; new wines get
    version 1; unchanged wines and wines not delivered keep their rows. Only
    current versions of delivered wines are touched.
    """
    incoming = deliveries(delivery).select("wineid", "fetched_at", *WINE_ATTRIBUTES)
    cur = history.where("is_current").select(
        "wineid", "version", *[F.col(c).alias(f"_c_{c}") for c in WINE_ATTRIBUTES])
    joined = incoming.join(cur, "wineid", "left")
    same = F.lit(True)
    for c in WINE_ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.col(f"_c_{c}"))
    opened = joined.where(F.col("version").isNull() | ~same).select(
        "wineid", (F.coalesce("version", F.lit(0)) + 1).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"), *WINE_ATTRIBUTES)
    closing = opened.select("wineid", F.col("valid_from").alias("_close_at"))
    kept = (history.join(closing, "wineid", "left")
            .select("wineid", "version", "valid_from",
                    F.when(F.col("is_current") & F.col("_close_at").isNotNull(), F.col("_close_at"))
                    .otherwise(F.col("valid_to")).alias("valid_to"),
                    (F.col("is_current") & F.col("_close_at").isNull()).alias("is_current"),
                    *WINE_ATTRIBUTES))
    return kept.unionByName(opened)


def merge_latest(stored: DataFrame, delivery: DataFrame, key: str = "wineid",
                 order_col: str = "fetched_at") -> tuple[DataFrame, DataFrame]:
    """Merge a delivery into a stored catalogue, keeping the newer row of each key.

    Returns (catalogue, counts) where counts has one row each for 'inserted',
    'updated' and 'unchanged'. A delivered row older than the stored one never
    replaces it, so merging the same delivery twice changes nothing.
    """
    incoming = latest_rows(delivery.where(F.col(key).isNotNull()), key, order_col)
    cols = stored.columns
    s = stored.select(*[F.col(c).alias(f"_s_{c}") for c in cols])
    j = incoming.join(s, incoming[key] == s[f"_s_{key}"], "full_outer")
    take_new = F.col(key).isNotNull() & (F.col(f"_s_{key}").isNull()
                                         | (F.col(order_col) >= F.col(f"_s_{order_col}")))
    merged = j.select(*[F.when(take_new, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in cols])
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_s_{c}"))
    kind = (F.when(F.col(key).isNull(), "unchanged")
            .when(F.col(f"_s_{key}").isNull(), "inserted")
            .when(~take_new | same, "unchanged").otherwise("updated"))
    counts = j.groupBy(kind.alias("outcome")).agg(F.count(F.lit(1)).alias("wines"))
    return merged, counts
