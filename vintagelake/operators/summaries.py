"""Catalogue statistics over the star tables and the de-duplicated ratings.

All of these are grouped aggregations that Spark runs with partial (map-side)
aggregation, so a hot wine, user or country is reduced in each task before the
shuffle. Rating-level statistics per wine attribute join the ratings to a
narrow (wineid, attribute) table; Spark broadcasts it when its measured size is
small and otherwise falls back to a sort-merge join with skew splitting.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import rounded_mean_from_tenths, tenths
from ..session import materialize
from .keys import running_total_before


def best_by(score: str, key: str):
    """Aggregate: the ``key`` with the highest ``score``, ties to the smaller key."""
    return F.min_by(F.col(key), F.struct((-F.col(score)).alias("s"), F.col(key).alias("k")))


def max_rating_by_name(wines: DataFrame) -> DataFrame:
    """wine_name, max_rating: the best average rating per exact wine name."""
    return wines.groupBy(F.col("WineName").alias("wine_name")).agg(
        F.max("Avg_Rating").alias("max_rating"))


def wine_name_collisions(wines: DataFrame) -> DataFrame:
    """Names held by two or more rated wines, with their countries and best rating."""
    return (wines.groupBy(F.col("WineName").alias("wine_name"))
            .agg(F.count(F.lit(1)).alias("wines"), F.countDistinct("Country").alias("countries"),
                 F.max("Avg_Rating").alias("max_rating"))
            .where(F.col("wines") >= 2))


def country_type_summary(wines: DataFrame) -> DataFrame:
    """Per (country, type): rated wines, mean ABV, mean rating, best wine id."""
    return wines.groupBy(F.col("Country").alias("country"), F.col("Type").alias("type")).agg(
        F.count(F.lit(1)).alias("wines"), F.avg("ABV").alias("avg_abv"),
        F.avg("Avg_Rating").alias("avg_rating"), best_by("Avg_Rating", "WineID").alias("best_wineid"))


def food_pairing_stats(foods: DataFrame, bridge: DataFrame, wines: DataFrame) -> DataFrame:
    """Per food of the food dimension: bridge rows, wines, rated wines, mean rating."""
    per_food = bridge.groupBy("HarmonizeID").agg(F.count(F.lit(1)).alias("pairings"),
                                                  F.countDistinct("WineID").alias("wines"))
    rated = (bridge.select("HarmonizeID", "WineID").distinct()
             .join(wines.select("WineID", "Avg_Rating"), "WineID")
             .groupBy("HarmonizeID").agg(F.count(F.lit(1)).alias("rated_wines"),
                                         F.avg("Avg_Rating").alias("avg_rating")))
    return (foods.select("HarmonizeID", F.col("Harmonize").alias("harmonize"))
            .join(per_food, "HarmonizeID", "left").join(rated, "HarmonizeID", "left")
            .select("HarmonizeID", "harmonize",
                    F.coalesce("pairings", F.lit(0)).alias("pairings"),
                    F.coalesce("wines", F.lit(0)).alias("wines"),
                    F.coalesce("rated_wines", F.lit(0)).alias("rated_wines"), "avg_rating"))


def winery_scorecard(wineries: DataFrame, accepted: DataFrame, wines: DataFrame) -> DataFrame:
    """Per winery of the dimension: accepted and rated wines, mean rating, best wine."""
    per = (accepted.select("wineid", "wineryid")
           .join(wines.select(F.col("WineID").alias("wineid"), "Avg_Rating"), "wineid", "left")
           .groupBy(F.col("wineryid").alias("WineryID"))
           .agg(F.count(F.lit(1)).alias("wines"), F.count("Avg_Rating").alias("rated_wines"),
                F.avg("Avg_Rating").alias("avg_rating"),
                F.min_by(F.col("wineid"), F.when(F.col("Avg_Rating").isNotNull(), F.struct(
                    (-F.col("Avg_Rating")).alias("s"), F.col("wineid").alias("k")))).alias("best_wineid")))
    return (wineries.join(per, "WineryID", "left")
            .select("WineryID", F.col("WineryName").alias("winery_name"),
                    F.coalesce("wines", F.lit(0)).alias("wines"),
                    F.coalesce("rated_wines", F.lit(0)).alias("rated_wines"),
                    "avg_rating", "best_wineid"))


def region_scorecard(accepted: DataFrame, wines: DataFrame) -> DataFrame:
    """Per region id of accepted wines: spellings, wines, rated wines, countries, mean rating."""
    return (accepted.select("wineid", "regionid", "regionname", "country")
            .join(wines.select(F.col("WineID").alias("wineid"), "Avg_Rating"), "wineid", "left")
            .where(F.col("regionid").isNotNull())
            .groupBy(F.col("regionid").alias("RegionID"))
            .agg(F.countDistinct("regionname").alias("spellings"),
                 F.count(F.lit(1)).alias("wines"), F.count("Avg_Rating").alias("rated_wines"),
                 F.countDistinct("country").alias("countries"),
                 F.avg("Avg_Rating").alias("avg_rating")))


def wine_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per non-null wineid of unique ratings: counts, raters, extremes, mean, dates."""
    return (ratings.where(F.col("wineid").isNotNull()).groupBy("wineid")
            .agg(F.count(F.lit(1)).alias("ratings"), F.count("rating").alias("scored"),
                 F.countDistinct("userid").alias("raters"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"), F.avg("rating").alias("mean_rating"),
                 F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def vintage_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per (wineid, vintage) with a score: count and exactly rounded mean."""
    return (ratings.where(F.col("wineid").isNotNull() & F.col("rating").isNotNull())
            .groupBy("wineid", "vintage")
            .agg(F.count("rating").alias("ratings"), F.sum(tenths(F.col("rating"))).alias("_t"))
            .select("wineid", "vintage", "ratings",
                    rounded_mean_from_tenths(F.col("_t"), F.col("ratings")).alias("avg_rating")))


def rating_trend_by_vintage(ratings: DataFrame) -> DataFrame:
    """Per wine and four-digit vintage: its ratings and their mean against the wine's.

    Ratings of other vintages count in the wine's mean only. Means are compared as
    products of whole tenths and counts, so equal means are equal.
    """
    year = F.when(F.col("vintage").rlike("^[0-9]{4}$") & (F.length("vintage") == 4), F.col("vintage").cast("int"))
    parts = (ratings.where(F.col("wineid").isNotNull() & F.col("rating").isNotNull())
             .groupBy("wineid", year.alias("vintage_year"))
             .agg(F.count(F.lit(1)).alias("ratings"), F.sum(tenths(F.col("rating"))).alias("_t")))
    whole = Window.partitionBy("wineid")
    both = parts.withColumns({"_n": F.sum("ratings").over(whole), "_all": F.sum("_t").over(whole)})
    mean, wine = F.col("_t") / (10 * F.col("ratings")), F.col("_all") / (10 * F.col("_n"))
    left, right = F.col("_t") * F.col("_n"), F.col("_all") * F.col("ratings")
    return (both.where(F.col("vintage_year").isNotNull())
            .select("wineid", "vintage_year", "ratings", mean.alias("mean_rating"), wine.alias("wine_mean"),
                    F.when(left == right, F.lit(0.0)).otherwise(mean - wine).alias("difference"),
                    (left > right).alias("above_average")))


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per non-null userid: ratings, distinct wines, mean score, first and last dates."""
    return (ratings.where(F.col("userid").isNotNull()).groupBy("userid")
            .agg(F.count(F.lit(1)).alias("ratings"), F.countDistinct("wineid").alias("wines"),
                 F.avg("rating").alias("mean_rating"), F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def rank_by_rating_sum(ratings: DataFrame) -> DataFrame:
    """Competition rank (1, 2, 2, 4) of per-wine rating totals, exact in tenths.

    The rank of a total is one plus the number of wines with a greater total. It
    is computed from the distinct totals: each distinct total with its wine count,
    a parallel running sum over the totals in descending order gives the ranks,
    and wines join back to their total's rank.
    """
    totals = materialize(ratings.where(F.col("wineid").isNotNull() & F.col("rating").isNotNull())
                         .groupBy("wineid").agg(F.sum(tenths(F.col("rating"))).alias("_t")), "wine_totals")
    per_total = totals.groupBy("_t").agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_total_before(per_total.withColumn("_neg", -F.col("_t")), ["_neg"],
                                  F.col("_n"), "_above")
    ranks = ranked.select("_t", (F.col("_above") + 1).cast("int").alias("rank"))
    return totals.join(ranks, "_t").select(
        "wineid", (F.col("_t").cast("decimal(20,0)") / 10).cast("decimal(20,1)").alias("total"),
        "rank")


def limit_ratings(ratings: DataFrame, n: int = 2000) -> DataFrame:
    """The ``n`` ratings with the smallest ratingid: a repeatable first page (top-k)."""
    return ratings.orderBy("ratingid").limit(n)


def ratings_with(ratings: DataFrame, wines: DataFrame, *cols: str) -> DataFrame:
    """Ratings of wines in ``wines``, with the given wine columns attached."""
    side = wines.select(F.col("WineID").alias("wineid"), *cols)
    return ratings.join(side, "wineid")


def score_counts(ratings: DataFrame, wines: DataFrame) -> DataFrame:
    """country, rating, ratings: how often each wine got each score, with the wine's country.

    Counting comes before the join, so a wine with very many ratings joins as a few rows.
    """
    counts = (ratings.where(F.col("wineid").isNotNull() & F.col("rating").isNotNull())
              .groupBy("wineid", "rating").agg(F.count(F.lit(1)).alias("ratings")))
    return ratings_with(counts, wines, F.col("Country").alias("country"))


def monthly_rating_trend(ratings: DataFrame, wines: DataFrame) -> DataFrame:
    """Per (month, type) of rated wines' dated ratings: count and mean score.

    Ratings are summed per wine and month before wines join.
    """
    sums = (ratings.where(F.col("wineid").isNotNull() & F.col("date").isNotNull())
            .groupBy("wineid", F.trunc(F.to_date("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("scored"),
                 F.sum(tenths(F.col("rating"))).alias("tenths")))
    return (ratings_with(sums, wines, F.col("Type").alias("type")).groupBy("month", "type")
            .agg(F.sum("n").alias("ratings"),
                 F.try_divide(F.sum("tenths"), 10 * F.sum("scored")).alias("mean_rating")))


def exact_quantiles(values: DataFrame, group: str, value: str,
                    fractions: dict[str, str], count: Column | None = None) -> DataFrame:
    """Exact quantiles per group: the smallest value v with at least q of the
    group's values at most v.

    Works on the histogram of (group, value) counts rather than on the values, so
    no group's values are ever sorted or held together; only distinct values are.
    ``fractions`` maps output names to decimal fractions given as text; ``count``
    says how many values a row stands for, one by default.
    """
    hist = values.groupBy(group, value).agg(F.sum(F.lit(1) if count is None else count).alias("_c"))
    upto = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = hist.select(group, value, F.sum("_c").over(upto).alias("_cum"),
                      F.sum("_c").over(whole).alias("_total"))
    aggs = [F.first("_total").alias("ratings")]
    for name, q in fractions.items():
        reached = F.col("_cum").cast("decimal(38,6)") >= F.lit(Decimal(q)) * F.col("_total")
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)


def rating_quantiles_by_country(ratings: DataFrame, wines: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of scores per country of rated wines."""
    return exact_quantiles(score_counts(ratings, wines), "country", "rating",
                           {"median": "0.5", "p90": "0.9"}, F.col("ratings"))


def rating_histogram_by_country(ratings: DataFrame, wines: DataFrame) -> DataFrame:
    """Per (country, whole-star bucket): ratings and their share of the country."""
    bucket = F.least(F.floor("rating"), F.lit(4)).cast("int")
    counts = score_counts(ratings, wines).groupBy("country", bucket.alias("bucket")).agg(
        F.sum("ratings").alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy("country"))
    return counts.select("country", "bucket", "ratings", (F.col("ratings") / total).alias("share"))


def approx_distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per wine (partial aggregation)."""
    return (ratings.where(F.col("wineid").isNotNull() & F.col("userid").isNotNull())
            .groupBy("wineid")
            .agg(F.approx_count_distinct("userid", rsd).cast("double").alias("raters")))


def approx_rating_quantiles_by_country(ratings: DataFrame, wines: DataFrame,
                                       accuracy: int = 10000) -> DataFrame:
    """Sketch-based median and 90th percentile per country (rank error 1/accuracy)."""
    r = ratings_with(ratings.where(F.col("rating").isNotNull()), wines,
                     F.col("Country").alias("country"))
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return r.groupBy("country").agg(F.count(F.lit(1)).alias("ratings"), q.alias("_q")).select(
        "country", "ratings", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90"))


def approx_monthly_active_users(ratings: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per calendar month."""
    return (ratings.where(F.col("userid").isNotNull() & F.col("date").isNotNull())
            .groupBy(F.trunc(F.to_date("date"), "month").alias("month"))
            .agg(F.approx_count_distinct("userid", rsd).cast("double").alias("users")))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so a seed always returns the
    same sample however the data is partitioned or re-run after a failure.
    """
    bits = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    u = bits.cast("double") / float(1 << 53)
    return df.where(u < F.lit(fraction))


def sample_ratings_by_country(ratings: DataFrame, wines: DataFrame, fraction: float = 0.01,
                              seed: int = 7) -> DataFrame:
    """A seeded Bernoulli sample of rated wines' ratings with their country."""
    r = ratings_with(ratings, wines, F.col("Country").alias("country"))
    return bernoulli_sample(r, "ratingid", fraction, seed).select(
        "ratingid", "wineid", "rating", "country")


def food_co_pairing(bridge: DataFrame) -> DataFrame:
    """Wines pairing with both foods, per pair of foods sharing at least one wine.

    Pairs are formed within each wine's set of distinct foods (a wine's list is
    short) and counted with a partial aggregate on the pair, so the shuffle
    carries at most one row per pair per task.
    """
    sets = bridge.select("WineID", "HarmonizeID").distinct().groupBy("WineID").agg(
        F.array_sort(F.collect_list("HarmonizeID")).alias("_f"))
    pairs = sets.select(F.explode(F.filter(
        F.flatten(F.transform("_f", lambda a: F.transform("_f", lambda b: F.struct(
            a.alias("food_a"), b.alias("food_b"))))),
        lambda p: p["food_a"] < p["food_b"])).alias("_p"))
    return pairs.groupBy(F.col("_p.food_a").alias("food_a"), F.col("_p.food_b").alias("food_b")) \
        .agg(F.count(F.lit(1)).alias("wines"))


def late_rating_share(ratings: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Per calendar month of rating date: ratings, late ratings and their share.

    Ratings arrive in ratingid order. A rating is late when its date is more than
    ``lateness_days`` before the latest date of any rating that arrived before it.
    The running latest date is a parallel prefix maximum over ratingid ranges, so
    no task sees more than one range.
    """
    from .keys import running_max_before
    dated = ratings.where(F.col("date").isNotNull()).select("ratingid", "date")
    seen = running_max_before(dated, ["ratingid"], "date", "_latest")
    late = F.col("_latest").isNotNull() & (
        F.col("date") < F.col("_latest") - F.expr(f"INTERVAL {int(lateness_days)} DAYS"))
    return (seen.groupBy(F.trunc(F.to_date("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("ratings"),
                 F.sum(F.when(late, 1).otherwise(0)).alias("late"))
            .select("month", "ratings", "late", (F.col("late") / F.col("ratings")).alias("share")))
