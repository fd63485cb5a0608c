"""Edge cases on hand-made feeds: keys, gaps, rounding, fan-out, ties, drill-through."""

from pyspark.sql import functions as F

from vintagelake.operators import dashboard as dash
from vintagelake.operators import summaries
from vintagelake.operators.current import unique_ratings
from vintagelake.operators.star import build_star
from vintagelake.sinks.warehouse import clustered_wines

from . import fixtures as fx


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


def test_averages_round_half_up_and_ignore_nulls(spark):
    star = build_star(fx.catalogue(spark))
    got = dict(rows(star.wines_table, "WineID", "Avg_Rating"))
    assert got == {11: 4.25, 12: 3.13, 13: 4.25, 15: 5.0}


def test_decimal_rounding_of_a_half(spark):
    # Four 4.1s and four 4.2s: the mean is exactly 4.15, which rounds up to 4.15,
    # while a double average can land just below the half.
    f = fx.feeds(spark, [fx.wine(21)], [(21, 4.1), (21, 4.2)] * 4)
    assert rows(build_star(f).wines_table, "Avg_Rating") == [(4.15,)]
    # 4.1, 4.1, 4.1, 4.2: the mean 4.125 rounds half away from zero to 4.13.
    f = fx.feeds(spark, [fx.wine(22)], [(22, 4.1), (22, 4.1), (22, 4.1), (22, 4.2)])
    assert rows(build_star(f).wines_table, "Avg_Rating") == [(4.13,)]


def test_food_keys_follow_first_appearance_with_gaps(spark):
    star = build_star(fx.catalogue(spark))
    keys = dict(rows(star.food_keys, "Harmonize", "HarmonizeID"))
    assert keys["Beef"] == 1000001 and keys["Cold Cuts"] == 1000002
    assert keys["Lamb"] == 1000003 and keys["Soufflé"] == 1000004
    assert keys[None] == 1000005
    assert len(keys) == 5
    dim = rows(star.harmonize_table, "HarmonizeID", "Harmonize")
    assert dim == [(1000001, "Beef"), (1000003, "Lamb"), (1000004, "Soufflé")]


def test_bridge_keeps_repeats_and_unrated_wines(spark):
    star = build_star(fx.catalogue(spark))
    per_wine = rows(star.joined_table.groupBy("WineID").count(), "WineID", "count")
    assert per_wine == [(11, 2), (12, 2), (13, 2), (14, 1)]
    assert rows(star.wines_table, "WineID") == [(11,), (12,), (13,), (15,)]
    assert rows(star.regions_table, "RegionID") == [(1,), (2,), (3,)]


def test_empty_list_gives_one_null_element(spark):
    star = build_star(fx.catalogue(spark))
    assert rows(star.elements.where("wineid = 15"), "position", "food") == [(None, None)]
    assert rows(star.elements.where("wineid = 13"), "position", "food") == [(0, "Lamb"), (1, "Lamb")]


def test_published_vintages_lose_brackets_only(spark):
    star = build_star(fx.catalogue(spark))
    got = dict(rows(clustered_wines(star.wines_table), "WineID", "Vintages"))
    assert got == {11: "2020, 2019", 12: "2018, 'N.V.'", 13: "", 15: None}


def test_top_five_order_ties_and_two_cards_for_one_name(spark):
    star = build_star(fx.catalogue(spark))
    cards = [(r.wine_name, r.wine_url, r.avg_rating) for r in dash.top_cards(star).collect()]
    assert cards == [("Ridge", "u11", 4.25), ("Ridge", "u13", 4.25), ("Brook", None, 3.13)]


def test_filter_applies_before_rank(spark):
    star = build_star(fx.catalogue(spark))
    assert rows(dash.top_card(star, country="France"), "wine_name") == [("Brook",)]
    assert rows(dash.top_n(star, country="France"), "rank", "WineID") == [(1, 12)]
    assert rows(dash.top_n(star, n=5), "rank", "WineID") == [(1, 11), (2, 13), (3, 12)]


def test_top_wine_pairings_and_food_filter(spark):
    star = build_star(fx.catalogue(spark))
    assert rows(dash.top_pairings(star), "harmonize") == [("Beef",), ("Lamb",)]
    assert rows(dash.top_pairings(star, food="Lamb"), "harmonize") == [("Lamb",)]


def test_selection_matches_null_url(spark):
    star = build_star(fx.catalogue(spark))
    sel = dash.selection_from_values(spark, ["High", "France", "Region 2", "White", "Brook", None])
    assert rows(dash.selected_pairings(star, sel), "harmonize") == [("Beef",), ("Soufflé",)]
    card = dash.selected_card(star, sel).collect()
    assert len(card) == 1 and card[0].avg_rating == 3.13


def test_default_selection_is_top_card(spark):
    star = build_star(fx.catalogue(spark))
    top = dash.top_card(star).collect()[0]
    sel = dash.selected_card(star).collect()
    assert len(sel) == 1 and sel[0].wine_url == top.wine_url == "u11"


def test_facets_ignore_their_own_filter(spark):
    star = build_star(fx.catalogue(spark))
    got = rows(dash.facets(star, country="Chile"), "facet", "value")
    assert got == [("country", "Chile"), ("country", "France"), ("food", "Beef"),
                   ("food", "Lamb"), ("type", "Red")]


def test_measures_do_not_fan_out(spark):
    wines = [fx.wine(31, "Twin", abv=10.0, url="same", harmonize="['Beef']"),
             fx.wine(32, "Twin", abv=14.0, url="same", harmonize="['Beef', 'Lamb', 'Soufflé']")]
    star = build_star(fx.feeds(spark, wines, [(31, 4.0), (32, 4.0)]))
    cards = dash.all_cards(star).collect()
    assert len(cards) == 1 and cards[0].avg_abv == 12.0 and cards[0].wines == 2


def test_exclusion_is_null_safe(spark):
    star = build_star(fx.catalogue(spark))
    ex = spark.createDataFrame([("Region 2", "White", "Brook")],
                               "RegionName string, Type string, WineName string")
    assert rows(dash.exclude_tuples(star, ex), "WineID") == [(11,), (13,)]


def test_all_contexts_match_single_context_queries(spark):
    star = build_star(fx.catalogue(spark))
    allc = dash.top_n_all_contexts(star)
    for t, c, f in [("all", "all", "all"), ("Red", "Chile", "Lamb"), ("all", "France", "Beef")]:
        expect = rows(dash.top_n(star, t, c, f), "rank", "WineID")
        got = rows(allc.where((F.col("type_filter") == t) & (F.col("country_filter") == c)
                              & (F.col("food_filter") == f)), "rank", "WineID")
        assert got == expect


def test_rank_by_sum_shares_ranks(spark):
    f = fx.feeds(spark, [fx.wine(1)], [(1, 5.0), (2, 3.0), (2, 2.0), (3, 5.0), (4, 1.0)])
    got = rows(summaries.rank_by_rating_sum(unique_ratings(f.ratings)), "wineid", "rank")
    assert got == [(1, 1), (2, 1), (3, 1), (4, 4)]


def test_exact_quantile_definition(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4]], "country string, rating double")
    q = summaries.exact_quantiles(df, "country", "rating", {"median": "0.5", "p90": "0.9"}).collect()[0]
    assert (q.ratings, q.median, q.p90) == (4, 2.0, 4.0)


def test_similar_wines_on_skewed_sets_match_brute_force(spark):
    from vintagelake.operators.similarity import similar_wines
    # Made-up bridge: one food set held by many wines, a hot food, ties everywhere.
    sets = {}
    for w in range(1, 21):
        sets[w] = {1}
    for w in range(21, 26):
        sets[w] = {1, 2}
    for w in range(26, 29):
        sets[w] = {2}
    for w in range(29, 35):
        sets[w] = {1, 2, 3, 4} if w % 2 else {3, 5}
    sets[35] = {6}
    rows = [(w, 1, 1, f) for w, fs in sets.items() for f in fs] + [(21, 1, 1, 1)]
    bridge = spark.createDataFrame(rows, "WineID long, RegionID long, WineryID long, HarmonizeID long")
    got = sorted((r.wineid, r.rank, r.similar_wineid, round(r.similarity, 9))
                 for r in similar_wines(bridge).collect())
    expected = []
    for w, a in sets.items():
        cands = [(-len(a & b) / len(a | b), v) for v, b in sets.items() if v != w and a & b]
        for rank, (neg, v) in enumerate(sorted(cands)[:5], start=1):
            expected.append((w, rank, v, round(-neg, 9)))
    assert got == sorted(expected)
