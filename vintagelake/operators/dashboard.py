"""Dashboard queries over the star tables: context filters, top-N, cards, facets.

A *context* is a type, a country and a food, each a value or ``'all'``. Filters
apply before ranking. Candidates are rated wines that have at least one bridge
row. A *card* is (Acidity, Country, RegionName, Type, WineName, wine_url); cards
are keyed by attributes, not by wine, and measures are averaged over distinct
wines so a wine with many foods is not counted many times. The food filter and
the region lookup go through semi joins and distinct (wine, region) pairs, so
the bridge never multiplies a measure.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .star import Star, StarTables

AnyStar = Star | StarTables

ALL = "all"
CARD = ["Acidity", "Country", "RegionName", "Type", "WineName", "wine_url"]
CARD_OUT = ["acidity", "country", "region_name", "type", "wine_name", "wine_url"]


@dataclass(frozen=True)
class FilterState:
    """The filters set at one moment of a dashboard session; each is a value or ``'all'``."""

    number: int
    type: str = ALL
    country: str = ALL
    food: str = ALL


def candidates(star: AnyStar) -> DataFrame:
    """Rated wines with at least one bridge row."""
    return star.wines_table.join(star.joined_table.select("WineID"), "WineID", "left_semi")


def wine_foods(star: AnyStar) -> DataFrame:
    """Distinct (WineID, Harmonize) reached through the bridge."""
    return (star.joined_table.select("WineID", "HarmonizeID").distinct()
            .join(star.harmonize_table.select("HarmonizeID", "Harmonize"), "HarmonizeID")
            .select("WineID", "Harmonize").distinct())


def wine_regions(star: AnyStar) -> DataFrame:
    """Distinct (WineID, RegionName): names of every region row on a wine's bridge rows."""
    pairs = star.joined_table.select("WineID", "RegionID").distinct()
    return pairs.join(star.regions_table, "RegionID").select("WineID", "RegionName").distinct()


def apply_context(wines: DataFrame, star: AnyStar, type: str = ALL, country: str = ALL,
                  food: str = ALL) -> DataFrame:
    """Keep wines matching the context; ``'all'`` means no predicate."""
    out = wines
    if type != ALL:
        out = out.where(F.col("Type") == F.lit(type))
    if country != ALL:
        out = out.where(F.col("Country") == F.lit(country))
    if food != ALL:
        with_food = wine_foods(star).where(F.col("Harmonize") == F.lit(food)).select("WineID")
        out = out.join(with_food, "WineID", "left_semi")
    return out


def _best_first() -> list[Column]:
    return [F.col("Avg_Rating").desc(), F.col("WineID").asc()]


def top_n(star: AnyStar, type: str = ALL, country: str = ALL, food: str = ALL,
          n: int = 5) -> DataFrame:
    """rank, WineID, Avg_Rating of the best ``n`` candidates of a context.

    Planned as a take-ordered top-k; ranks are numbered on the ``n`` kept rows only.
    """
    kept = (apply_context(candidates(star), star, type, country, food)
            .select("WineID", "Avg_Rating").orderBy(*_best_first()).limit(n))
    return kept.select(F.row_number().over(Window.orderBy(*_best_first())).alias("rank"),
                       "WineID", "Avg_Rating")


def _card_select(df: DataFrame) -> list[Column]:
    return [F.col(c).alias(o) for c, o in zip(CARD, CARD_OUT)]


def wine_cards(star: AnyStar, wines: DataFrame) -> DataFrame:
    """One row per (wine, region name) of the given wines, with ABV and Avg_Rating."""
    return wines.join(wine_regions(star), "WineID")


def card_measures(cards: DataFrame, with_count: bool = False) -> DataFrame:
    """Per distinct card: means of ABV and Avg_Rating over its distinct wines.

    Input rows are (wine, region name) pairs, so each wine is one row per card.
    Grouping treats nulls as one group; null-safe by construction.
    """
    aggs = [F.avg("ABV").alias("avg_abv"), F.avg("Avg_Rating").alias("avg_rating")]
    if with_count:
        aggs.insert(0, F.countDistinct("WineID").alias("wines"))
    extra = ["wines"] if with_count else []
    return cards.groupBy(*CARD).agg(*aggs).select(*_card_select(cards), *extra,
                                                   "avg_abv", "avg_rating")


def top_cards(star: AnyStar, type: str = ALL, country: str = ALL, food: str = ALL,
              n: int = 5) -> DataFrame:
    """Cards of the top ``n`` wines, best first (ties by wine_url, then wine_name)."""
    top = top_n(star, type, country, food, n).select("WineID")
    wines = star.wines_table.join(top, "WineID", "left_semi")
    return card_measures(wine_cards(star, wines)).orderBy(
        F.col("avg_rating").desc(), "wine_url", "wine_name")


def top_card(star: AnyStar, type: str = ALL, country: str = ALL, food: str = ALL) -> DataFrame:
    """Card(s) of the single best wine: six values, rating and avg_abv."""
    top = top_n(star, type, country, food, 1).select("WineID")
    wines = star.wines_table.join(top, "WineID", "left_semi")
    return wine_cards(star, wines).select(
        *_card_select(wines), F.col("Avg_Rating").alias("rating"), F.col("ABV").alias("avg_abv"))


def top_pairings(star: AnyStar, type: str = ALL, country: str = ALL, food: str = ALL) -> DataFrame:
    """Distinct (harmonize, harmonize_url) of the best wine; a food filter narrows it."""
    top = top_n(star, type, country, food, 1).select("WineID")
    rows = (star.joined_table.join(top, "WineID", "left_semi").select("HarmonizeID").distinct()
            .join(star.harmonize_table, "HarmonizeID"))
    if food != ALL:
        rows = rows.where(F.col("Harmonize") == F.lit(food))
    return rows.select(F.col("Harmonize").alias("harmonize"), "harmonize_url").distinct()


def top_country(star: AnyStar, type: str = ALL, country: str = ALL, food: str = ALL) -> DataFrame:
    """Country of the best wine of the context."""
    top = top_n(star, type, country, food, 1).select("WineID")
    return (star.wines_table.join(top, "WineID", "left_semi")
            .select(F.col("Country").alias("country")).distinct())


def default_selection(star: AnyStar) -> DataFrame:
    """Card of the best wine with every filter 'all'; the smallest region name if several."""
    card = top_card(star).orderBy(F.col("region_name").asc_nulls_first()).limit(1)
    return card.select(*CARD_OUT)


def selection_from_values(spark, values: Sequence) -> DataFrame:
    """A one-row selection DataFrame from six card values (any may be None)."""
    schema = ", ".join(f"{c} string" for c in CARD_OUT)
    return spark.createDataFrame([tuple(values)], schema)


def _matching_cards(star: AnyStar, sel: DataFrame) -> DataFrame:
    cards = wine_cards(star, candidates(star))
    cond = None
    for c, o in zip(CARD, CARD_OUT):
        term = cards[c].eqNullSafe(sel[o])
        cond = term if cond is None else cond & term
    return cards.join(F.broadcast(sel), cond, "left_semi")


def selected_card(star: AnyStar, sel: DataFrame | None = None) -> DataFrame:
    """The selected card with means over its distinct matching wines; no context filter."""
    sel = default_selection(star) if sel is None else sel
    return card_measures(_matching_cards(star, sel))


def selected_pairings(star: AnyStar, sel: DataFrame | None = None) -> DataFrame:
    """Every (harmonize, harmonize_url) paired with a wine of the selected card."""
    sel = default_selection(star) if sel is None else sel
    wines = _matching_cards(star, sel).select("WineID").distinct()
    return (star.joined_table.join(wines, "WineID", "left_semi").select("HarmonizeID").distinct()
            .join(star.harmonize_table, "HarmonizeID")
            .select(F.col("Harmonize").alias("harmonize"), "harmonize_url").distinct())


def selected_country(star: AnyStar, sel: DataFrame | None = None) -> DataFrame:
    """Distinct country of the wines matching the selected card."""
    sel = default_selection(star) if sel is None else sel
    return _matching_cards(star, sel).select(F.col("Country").alias("country")).distinct()


def all_cards(star: AnyStar) -> DataFrame:
    """Every card of the catalogue with its wine count and means."""
    return card_measures(wine_cards(star, candidates(star)), with_count=True)


def wines_with_foods(star: AnyStar) -> DataFrame:
    """Candidates with ``foods``, the set of foods on their bridge rows."""
    foods = wine_foods(star).groupBy("WineID").agg(F.collect_set("Harmonize").alias("foods"))
    return star.wines_table.join(foods, "WineID")


def _in_states(wines: DataFrame, states: Sequence[FilterState]) -> DataFrame:
    """``wines`` once for each filter state that at least two of their three values pass.

    Adds ``asked`` (the state's number, type, country and food) and whether the wine
    passes its filters: by_type, by_country, by_food.
    """
    given = F.array(*[F.struct(F.lit(s.number).alias("number"), F.lit(s.type).alias("type"),
                               F.lit(s.country).alias("country"), F.lit(s.food).alias("food")) for s in states])
    out = wines.withColumn("asked", F.explode(given)).withColumns({
        "by_type": (F.col("asked.type") == ALL) | (F.col("asked.type") == F.col("Type")),
        "by_country": (F.col("asked.country") == ALL) | (F.col("asked.country") == F.col("Country")),
        "by_food": (F.col("asked.food") == ALL) | F.array_contains("foods", F.col("asked.food"))})
    return out.where("(by_type and by_country) or (by_type and by_food) or (by_country and by_food)")


def _facets_left(in_states: DataFrame) -> DataFrame:
    """Distinct number (of the state), facet, value: what each dropdown still offers."""
    def offer(facet: str, passes: Column, values: Column) -> Column:
        kept = F.filter(values, lambda _: passes)
        return F.transform(kept, lambda v: F.struct(F.lit(facet).alias("facet"), v.alias("value")))

    offers = F.concat(offer("type", F.col("by_country") & F.col("by_food"), F.array("Type")),
                      offer("country", F.col("by_type") & F.col("by_food"), F.array("Country")),
                      offer("food", F.col("by_type") & F.col("by_country"), F.col("foods")))
    return in_states.select(F.col("asked.number"), F.explode(offers).alias("o")).select("number", "o.*").distinct()


def facets(star: AnyStar, type: str = ALL, country: str = ALL, food: str = ALL) -> DataFrame:
    """Values still available in each dropdown under the other two filters."""
    state = FilterState(1, type, country, food)
    return _facets_left(_in_states(wines_with_foods(star), [state])).drop("number")


def answer_states(star: AnyStar, states: Sequence[FilterState], n: int = 5) -> DataFrame:
    """One row per filter state with all that the dashboard shows under it.

    Columns: state, type_filter, country_filter, food_filter, top_wines (ids of the
    best ``n``, best first), best_country and foods of the best wine (the food filter
    narrows them), and types, countries and foods_left, the values still available in
    each dropdown. Lists other than top_wines ascend; a state that no wine passes has
    empty lists and no country. All states are answered in one pass over the tables.
    """
    spark = star.wines_table.sparkSession
    wines = _in_states(wines_with_foods(star), states)
    best = Window.partitionBy("asked.number").orderBy(*_best_first())
    top = (wines.where("by_type and by_country and by_food").withColumn("rank", F.row_number().over(best))
           .where(F.col("rank") <= n))
    shown = F.filter("foods", lambda f: (F.col("asked.food") == ALL) | (f == F.col("asked.food")))
    tops = top.groupBy(F.col("asked.number").alias("state")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "WineID"))).getField("WineID").alias("top_wines"),
        F.max(F.when(F.col("rank") == 1, F.col("Country"))).alias("best_country"),
        F.max(F.when(F.col("rank") == 1, F.sort_array(shown))).alias("foods"))
    names = {"type": "types", "country": "countries", "food": "foods_left"}
    left = _facets_left(wines).groupBy(F.col("number").alias("state")).agg(*[
        F.sort_array(F.collect_list(F.when(F.col("facet") == f, F.col("value")))).alias(c) for f, c in names.items()])
    rows = spark.createDataFrame([(s.number, s.type, s.country, s.food) for s in states],
                                  "state int, type_filter string, country_filter string, food_filter string")
    lists = {c: F.coalesce(c, F.array().cast("array<string>")) for c in ("foods", *names.values())}
    return (rows.join(tops, "state", "left").join(left, "state", "left")
            .withColumns(lists | {"top_wines": F.coalesce("top_wines", F.array().cast("array<bigint>"))})
            .select(*rows.columns, "top_wines", "best_country", "foods", *names.values()))


def top_n_all_contexts(star: AnyStar, n: int = 5) -> DataFrame:
    """Top ``n`` wines of every (type, country, food) context, 'all' included.

    Each candidate is expanded only into the contexts it belongs to: its own type
    or 'all', its own country or 'all', and each of its foods or 'all' (2 x 2 x
    (foods + 1) rows), never into a product of all contexts. A per-context
    row-number limit is planned as a partial group limit before the shuffle, so
    the hot 'all' contexts are cut to ``n`` rows per task early.
    """
    cand = candidates(star).select("WineID", "Type", "Country", "Avg_Rating")
    foods = wine_foods(star).groupBy("WineID").agg(F.collect_set("Harmonize").alias("_foods"))
    expanded = (
        cand.join(foods, "WineID", "left")
        .select(
            "WineID", "Avg_Rating",
            F.explode(F.array(F.lit(ALL), F.col("Type"))).alias("type_filter"),
            F.array(F.lit(ALL), F.col("Country")).alias("_countries"),
            F.array_union(F.array(F.lit(ALL)),
                          F.coalesce("_foods", F.array().cast("array<string>"))).alias("_food_list"))
        .select("WineID", "Avg_Rating", "type_filter",
                F.explode("_countries").alias("country_filter"), "_food_list")
        .select("WineID", "Avg_Rating", "type_filter", "country_filter",
                F.explode("_food_list").alias("food_filter"))
        .where(F.col("type_filter").isNotNull() & F.col("country_filter").isNotNull())
    )
    w = Window.partitionBy("type_filter", "country_filter", "food_filter").orderBy(*_best_first())
    return (expanded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("type_filter", "country_filter", "food_filter", "rank", "WineID", "Avg_Rating"))


def exclude_tuples(star: AnyStar, excluded: DataFrame | None = None) -> DataFrame:
    """Rows (WineID, RegionName, Type, WineName) of candidates whose
    (RegionName, Type, WineName) equals no excluded tuple, null-safely."""
    rows = wine_cards(star, candidates(star)).select("WineID", "RegionName", "Type", "WineName")
    if excluded is None:
        top3 = top_n(star, n=3).select("WineID")
        excluded = rows.join(top3, "WineID", "left_semi").select("RegionName", "Type", "WineName")
    ex = excluded.select(*[F.col(c).alias(f"_x_{c}") for c in ("RegionName", "Type", "WineName")])
    cond = None
    for c in ("RegionName", "Type", "WineName"):
        term = rows[c].eqNullSafe(ex[f"_x_{c}"])
        cond = term if cond is None else cond & term
    return rows.join(ex, cond, "left_anti")
