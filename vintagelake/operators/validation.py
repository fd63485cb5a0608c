"""Checks on current wine rows before the star build, with a quarantine.

A current wine fails for one or more reasons:

* ``list``: harmonize is null or not a valid list literal;
* ``required``: a column the warehouse requires is null;
* ``length``: a text is longer than its declared length, in characters;
* ``winery``: a non-null wineryid matches no wineryid of the winery feed.

Accepted wines are the current wines with no reason at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lists import is_list_literal
from ..schemas import DECLARED_LENGTHS

# Wine columns that must not be null for a wine to enter the star schema.
WINE_REQUIRED = ["winename", "type", "elaborate", "abv", "body", "acidity", "country",
                 "regionid", "regionname", "wineryid"]


def with_reasons(current: DataFrame, winery_feed: DataFrame) -> DataFrame:
    """Current wines with ``reasons``, the array of checks each one fails (one pass)."""
    known = winery_feed.where(F.col("wineryid").isNotNull()).select(
        "wineryid", F.lit(True).alias("_known")).distinct()
    w = current.join(known, "wineryid", "left")
    lengths = DECLARED_LENGTHS["wine_feed"]
    list_bad = F.coalesce(~is_list_literal(F.col("harmonize")), F.lit(True))
    required_bad = F.lit(False)
    for c in WINE_REQUIRED:
        required_bad = required_bad | F.col(c).isNull()
    length_bad = F.lit(False)
    for c, n in lengths.items():
        length_bad = length_bad | F.coalesce(F.char_length(c) > n, F.lit(False))
    winery_bad = F.col("wineryid").isNotNull() & F.col("_known").isNull()
    reasons = F.array_compact(F.array(
        F.when(list_bad, F.lit("list")),
        F.when(required_bad, F.lit("required")),
        F.when(length_bad, F.lit("length")),
        F.when(winery_bad, F.lit("winery")),
    ))
    return w.select(*current.columns, reasons.alias("reasons"))


def quarantine_of(checked: DataFrame) -> DataFrame:
    """One row per failing wine and reason: wineid, fetched_at, reason."""
    return checked.select("wineid", "fetched_at", F.explode("reasons").alias("reason"))


def accepted_of(checked: DataFrame) -> DataFrame:
    """Current wines that no check rejected, with their source columns."""
    return checked.where(F.size("reasons") == 0).drop("reasons")


def validate_wines(current: DataFrame, winery_feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split current wines into (accepted, quarantine)."""
    checked = with_reasons(current, winery_feed)
    return accepted_of(checked), quarantine_of(checked)
