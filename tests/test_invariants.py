"""Invariants: partitioning does not change results; dashboard sheets agree."""

from pyspark.sql import functions as F

from vintagelake.operators import dashboard as dash
from vintagelake.operators.star import build_star
from vintagelake.sources.feeds import Feeds

from .helpers import assert_same_rows, feed_folder, spark_rows_utc


def _feeds(spark, partitions):
    f = Feeds.load(spark, feed_folder("sf0.01"))
    return Feeds(f.wines.repartition(partitions), f.wineries.repartition(partitions),
                 f.ratings.repartition(partitions), f.pictures.repartition(partitions))


def test_keys_and_tables_do_not_depend_on_partitioning(spark):
    one, many = build_star(_feeds(spark, 1)), build_star(_feeds(spark, 13))
    assert_same_rows(spark_rows_utc(one.food_keys), spark_rows_utc(many.food_keys))
    assert_same_rows(spark_rows_utc(one.joined_table), spark_rows_utc(many.joined_table))
    assert_same_rows(spark_rows_utc(one.wines_table), spark_rows_utc(many.wines_table))


def test_top_card_is_among_top_five_and_selection_returns_cards(spark):
    star = build_star(Feeds.load(spark, feed_folder("sf0.01")))
    five = dash.top_cards(star, "all", "France", "Poultry").collect()
    best = dash.top_card(star, "all", "France", "Poultry").collect()
    six = dash.CARD_OUT
    assert {tuple(r[c] for c in six) for r in best} <= {tuple(r[c] for c in six) for r in five}
    for card in five:
        sel = dash.selection_from_values(spark, [card[c] for c in six])
        got = dash.selected_card(star, sel).collect()
        assert len(got) == 1 and all(got[0][c] == card[c] for c in six)
        # The drill-through averages over every wine with the card, a superset of
        # the top-five wines behind it, so its count is at least theirs.
        counted = dash.card_measures(dash._matching_cards(star, sel), with_count=True).collect()
        top_ids = dash.top_n(star, "all", "France", "Poultry").select("WineID")
        behind = dash.wine_cards(star, star.wines_table.join(top_ids, "WineID", "left_semi"))
        cond = F.lit(True)
        for c, o in zip(dash.CARD, six):
            cond = cond & F.col(c).eqNullSafe(F.lit(card[o]))
        match = behind.where(cond)
        assert counted[0].wines >= match.select("WineID").distinct().count() >= 1
