"""Models, estimates and samples against exact or brute-force answers."""

import datetime as dt
import math

import duckdb
import numpy as np

from vintagelake.operators import entities
from vintagelake.plans import statistics
from vintagelake.schemas import WINERY_FEED

from .helpers import feed_folder

UNIQUE = ("select * from (select *, row_number() over (partition by ratingid) rn "
          "from '{f}/rating_feed.parquet') where rn = 1")


def exact_offsets(folder, lam):
    r = duckdb.sql(UNIQUE.format(f=folder) + " and userid is not null and wineid is not null "
                   "and rating is not null").df()
    mu = r.rating.mean()
    u, ui = np.unique(r.userid, return_inverse=True)
    w, wi = np.unique(r.wineid, return_inverse=True)
    res = r.rating.values - mu
    nu, nw = np.bincount(ui), np.bincount(wi)
    bw = np.zeros(len(w))
    for _ in range(10000):
        bu = np.bincount(ui, res - bw[wi]) / (nu + lam)
        new = np.bincount(wi, res - bu[ui]) / (nw + lam)
        done = np.abs(new - bw).max() < 1e-13
        bw = new
        if done:
            break
    return mu, dict(zip(w, bw))


def test_approx_distinct_raters_within_bound(spark):
    folder = feed_folder("sf0.01")
    exact = dict(duckdb.sql(f"select wineid, count(distinct userid) from '{folder}/rating_feed.parquet' "
                            "where wineid is not null and userid is not null group by 1").fetchall())
    got = {r.wineid: r.raters for r in statistics.approx_distinct_raters(spark, folder).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_monthly_users_within_bound(spark):
    folder = feed_folder("sf0.01")
    exact = dict(duckdb.sql(f"select cast(date_trunc('month', date) as date), count(distinct userid) "
                            f"from '{folder}/rating_feed.parquet' where userid is not null and "
                            "date is not null group by 1").fetchall())
    got = {r.month: r.users for r in statistics.approx_monthly_active_users(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[m] - n) <= 0.03 * n for m, n in exact.items())


def test_approx_quantiles_within_rank_error(spark):
    folder = feed_folder("sf0.01")
    exact = statistics.rating_quantiles_by_country(spark, folder).toPandas().set_index("country")
    got = statistics.approx_rating_quantiles_by_country(spark, folder).toPandas().set_index("country")
    assert set(got.index) == set(exact.index)
    assert (got.ratings == exact.ratings.loc[got.index]).all()
    for c in got.index:
        for q in ("median", "p90"):
            assert abs(got.loc[c, q] - exact.loc[c, q]) <= 0.3


def test_sample_is_repeatable_and_near_one_percent(spark):
    folder = feed_folder("sf0.01")
    a = statistics.sample_ratings_by_country(spark, folder, seed=3).toPandas()
    b = statistics.sample_ratings_by_country(spark, folder, seed=3).toPandas()
    assert sorted(a.ratingid) == sorted(b.ratingid) and a.ratingid.is_unique
    pop = statistics.sample_ratings_by_country(spark, folder, fraction=1.0).toPandas()
    sizes = pop.groupby("country").size()
    got = a.groupby("country").size().reindex(sizes.index, fill_value=0)
    for c, n in sizes.items():
        assert abs(got[c] - 0.01 * n) <= 3 * math.sqrt(0.0099 * n) + 1


def test_entity_groups_link_transitively(spark):
    t = dt.datetime(2023, 10, 2)
    # Made-up wineries: 1-2 share a name key, 2-3 share a host, 4 stands alone, 5 has no name.
    rows = [(1, "Casa  Alta", "https://www.alta.example/a", t), (2, " casa alta", "http://b.example", t),
            (3, "Other", "https://B.example/home", t), (4, "Lone", None, t), (5, None, None, t)]
    df = spark.createDataFrame(rows, WINERY_FEED)
    got = sorted(map(tuple, entities.entity_groups(df).collect()))
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    dup = entities.duplicate_names(df).collect()
    assert [(r.name_key, r.wineryids) for r in dup] == [("casa alta", [1, 2])]
