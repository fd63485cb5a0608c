"""Plan shape: filters reach the scan, no Python in the star build, no products."""

from vintagelake.operators import dashboard as dash
from vintagelake.operators import summaries
from vintagelake.operators.current import unique_ratings
from vintagelake.operators.star import build_star
from vintagelake.sources.feeds import Feeds

from .helpers import feed_folder


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    feeds = Feeds.load(spark, feed_folder("sf0.01"))
    # Copies share every value, so a filter may run before the de-duplication.
    q = unique_ratings(feeds.ratings.where("wineid = 100001")).select("rating")
    text = plan_text(q)
    assert "PushedFilters: [IsNotNull(wineid), EqualTo(wineid,100001)]" in text
    assert "ReadSchema: struct<ratingid:bigint,wineid:bigint,rating:double>" in text


def test_dashboard_plan_has_no_python_or_cartesian_product(spark):
    star = build_star(Feeds.load(spark, feed_folder("sf0.01")))
    for df in (dash.top_cards(star), dash.facets(star), dash.top_n_all_contexts(star)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_top_n_is_a_take_ordered(spark):
    star = build_star(Feeds.load(spark, feed_folder("sf0.01")))
    assert "TakeOrderedAndProject" in plan_text(dash.top_n(star, n=5))


def test_scores_are_counted_before_wines_join(spark):
    ratings = spark.createDataFrame([(7, 4.0, None)] * 3, "wineid long, rating double, date timestamp_ntz")
    wines = spark.createDataFrame([(7, "France", "Red")], "WineID long, Country string, Type string")
    for query in (summaries.rating_quantiles_by_country, summaries.rating_histogram_by_country,
                  summaries.monthly_rating_trend):
        plan = query(ratings, wines)._jdf.queryExecution().optimizedPlan().toString()
        assert "Aggregate [wineid" in plan.split("Join Inner")[1]
