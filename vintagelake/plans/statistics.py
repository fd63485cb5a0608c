"""Statistics jobs over the feeds and the star tables.

Each takes a Spark session and the feed folder and returns a DataFrame; ratings
are always de-duplicated by ratingid first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import summaries as stats
from ..operators.current import unique_ratings
from ..operators.liked_together import liked_together, wine_likes
from ..operators.star import build_star
from ..session import materialize
from ..sources.feeds import Feeds


def _ratings(spark, folder):
    return unique_ratings(Feeds.load(spark, folder).ratings)


def _star(spark, folder):
    return build_star(Feeds.load(spark, folder))


def country_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (country, type) of rated wines: count, mean ABV, mean rating, best wine."""
    return stats.country_type_summary(_star(spark, folder).wines_table)


def food_pairing_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per pictured food: bridge rows, distinct wines, rated wines and their mean rating."""
    s = _star(spark, folder)
    return stats.food_pairing_stats(s.harmonize_table, s.joined_table, s.wines_table)


def winery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per winery: accepted and rated wines, their mean rating and the best wine (zeros when none)."""
    s = _star(spark, folder)
    return stats.winery_scorecard(s.wineries_table, s.accepted, s.wines_table)


def region_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per region id: its spellings, accepted and rated wines, countries and mean rating."""
    s = _star(spark, folder)
    return stats.region_scorecard(s.accepted, s.wines_table)


def wine_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated wine id: rating counts, distinct raters, extremes, mean, first and last dates."""
    return stats.wine_rating_summary(_ratings(spark, folder))


def vintage_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly rounded average rating per (wine, vintage), as the ratings endpoint documents it."""
    return stats.vintage_rating_summary(_ratings(spark, folder))


def wine_rating_trend_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of each wine per vintage year against the wine's overall mean."""
    return stats.rating_trend_by_vintage(_ratings(spark, folder))


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: ratings, distinct wines, mean score, first and last activity."""
    return stats.user_activity_summary(_ratings(spark, folder))


def rank_by_rating_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Competition rank of wines by their exact rating totals (1, 2, 2, 4)."""
    return stats.rank_by_rating_sum(_ratings(spark, folder))


def limit_ratings(spark: SparkSession, folder: str, n: int = 2000) -> DataFrame:
    """A repeatable first page: the ``n`` ratings with the smallest ratingid."""
    return stats.limit_ratings(_ratings(spark, folder), n)


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings and mean score per calendar month of rating date and wine type."""
    s = _star(spark, folder)
    return stats.monthly_rating_trend(_ratings(spark, folder), s.wines_table)


def rating_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of individual ratings per wine country."""
    s = _star(spark, folder)
    return stats.rating_quantiles_by_country(_ratings(spark, folder), s.wines_table)


def rating_histogram_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per whole-star bucket (5.0 in bucket 4) and country, with shares."""
    s = _star(spark, folder)
    return stats.rating_histogram_by_country(_ratings(spark, folder), s.wines_table)


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per wine; repeated rows cannot inflate a sketch."""
    return stats.approx_distinct_raters(Feeds.load(spark, folder).ratings)


def approx_rating_quantiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based median and 90th percentile per country (rank error 1e-4)."""
    s = _star(spark, folder)
    return stats.approx_rating_quantiles_by_country(_ratings(spark, folder), s.wines_table)


def approx_monthly_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of distinct rating users per calendar month."""
    return stats.approx_monthly_active_users(Feeds.load(spark, folder).ratings)


def sample_ratings_by_country(spark: SparkSession, folder: str, fraction: float = 0.01,
                              seed: int = 7) -> DataFrame:
    """A seeded 1% Bernoulli sample of rated wines' ratings, with each wine's country."""
    s = _star(spark, folder)
    return stats.sample_ratings_by_country(_ratings(spark, folder), s.wines_table, fraction, seed)


def food_co_pairing(spark: SparkSession, folder: str) -> DataFrame:
    """Wines pairing with both foods, for every pair of pictured foods that co-occur."""
    return stats.food_co_pairing(_star(spark, folder).joined_table)


def dedupe_ratings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """One row per ratingid with its values and copy count; writes the table."""
    from ..operators.current import rating_copies
    from ..session import run_folder
    target = target or run_folder(spark, "ratings_deduplicated")
    rating_copies(Feeds.load(spark, folder).ratings).write.parquet(target)
    return spark.read.parquet(target)


def similar_wines_by_foods(spark: SparkSession, folder: str) -> DataFrame:
    """For each bridged wine, the five wines whose pictured food sets are most alike."""
    from ..operators.similarity import similar_wines
    return similar_wines(_star(spark, folder).joined_table)


def wines_liked_together(spark: SparkSession, folder: str, min_rating: float = 4.0,
                         min_shared: int = 3) -> DataFrame:
    """For each rated wine, the five wines most often liked by the same users."""
    feeds = Feeds.load(spark, folder)
    # A liked wine has a rating, so an accepted one is in the wine dimension.
    likes = materialize(wine_likes(feeds.ratings, build_star(feeds).accepted, min_rating), "likes")
    return liked_together(likes, min_shared=min_shared)


def late_rating_share(spark: SparkSession, folder: str, lateness_days: int = 7) -> DataFrame:
    """Per month: ratings and the share that arrived more than a week behind the
    latest date already seen in arrival order; sizes stream state and watermarks."""
    return stats.late_rating_share(_ratings(spark, folder), lateness_days)
