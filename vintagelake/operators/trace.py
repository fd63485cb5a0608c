"""Where wines drop out on their way from the feeds to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .current import unique_ratings
from .star import Star


def trace_wines(star: Star) -> DataFrame:
    """wineid, outcome and ratings of every wine that the wine or the rating feed names.

    The outcome is the first that applies: ``unknown`` (rated, but never delivered),
    ``quarantined`` (its current row fails validation), ``unrated`` (no rating value),
    ``unpaired`` (none of its foods has a picture) or ``shown``. Ratings are counted once
    each, those without a value included.
    """
    rated = (unique_ratings(star.feeds.ratings.where(F.col("wineid").isNotNull())).groupBy("wineid")
             .agg(F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("scores")))
    delivered = star.checked.select("wineid", (F.size("reasons") == 0).alias("accepted"))
    paired = star.joined_table.select(F.col("WineID").alias("wineid"), F.lit(True).alias("paired")).distinct()
    outcome = (F.when(F.col("accepted").isNull(), "unknown").when(~F.col("accepted"), "quarantined")
               .when(F.coalesce("scores", F.lit(0)) == 0, "unrated").when(F.col("paired").isNull(), "unpaired")
               .otherwise("shown"))
    return (delivered.join(rated, "wineid", "full").join(paired, "wineid", "left")
            .select("wineid", outcome.alias("outcome"), F.coalesce("ratings", F.lit(0)).alias("ratings")))
