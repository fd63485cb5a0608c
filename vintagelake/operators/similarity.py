"""Wines with alike food sets: the top-5 Jaccard neighbours of every wine, exactly.

1. Wines collapse to their distinct food sets (signatures). Per signature only its
   six smallest wine ids are kept: with ties broken by the smaller id, no other member
   can enter anyone's top five. The row limit is planned as a partial group limit, so a
   signature held by a third of all wines is cut to six rows per task before the shuffle.
2. Nearly all signatures share some popular food, so listing the pairs that do would
   store a table that grows with the square of their number. Instead signatures are dealt
   into blocks, and each task compares two blocks: the shared foods of all their pairs
   are one product of two matrices of zeros and ones, taken in tiles of bounded size.
   Of each tile only what can be among a signature's six best partners leaves it.
3. The six best partners of each signature, itself included, hold the six best wines for
   all its members, each of which drops itself and keeps five.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, materialize_counted

TOP = 5
#: Most signatures in a block, and fewest, unless there are more than ``SPREAD`` blocks of them.
LARGEST, SMALLEST, SPREAD = 65536, 1024, 16
#: Signatures of either side in a tile.
ROWS, COLUMNS = 512, 4096


def _signatures(bridge: DataFrame, keep: int) -> tuple[DataFrame, DataFrame, int]:
    """Stored (WineID, sid, sig) of each wine; stored (sid, sig, ids, first) of each set; the number of sets."""
    sets = materialize(
        bridge.select("WineID", "HarmonizeID").distinct()
        .groupBy("WineID").agg(F.array_sort(F.collect_list("HarmonizeID")).alias("sig"))
        .withColumn("sid", F.concat_ws(",", F.col("sig").cast("array<string>"))), "food_sets")
    first = Window.partitionBy("sid").orderBy("WineID")
    smallest = (sets.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") <= keep)
                .groupBy("sid").agg(F.first("sig").alias("sig"),
                                    F.array_sort(F.collect_list("WineID")).alias("ids")))
    sigs, n = materialize_counted(smallest.withColumn("first", F.col("ids")[0]), "signatures")
    return sets, sigs, n


class FoodSets:
    """Food sets of an Arrow table (first, sig), by ascending ``first``."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("first")
        lists = table["sig"].combine_chunks()
        self.first, self.foods = table["first"].to_numpy(), lists.flatten().to_numpy()
        self.sizes = lists.value_lengths().to_numpy()
        self.ends = np.concatenate(([0], np.cumsum(self.sizes)))

    def matrix(self, start: int, stop: int, foods: np.ndarray) -> np.ndarray:
        """A row per set, with 1 in the column of each of its ``foods``, which are sorted."""
        sizes, named = self.sizes[start:stop], self.foods[self.ends[start]:self.ends[min(stop, len(self.sizes))]]
        column = np.minimum(np.searchsorted(foods, named), len(foods) - 1)
        known = foods[column] == named
        out = np.zeros((len(sizes), len(foods)), np.float32)
        out[np.repeat(np.arange(len(sizes)), sizes)[known], column[known]] = 1
        return out


def closest_sets(left: pa.Table, right: pa.Table, keep: int) -> pa.Table:
    """first, partner, similarity: the ``keep`` most similar sets of ``right`` for each of ``left``.

    Ties go to the smaller ``first``; sets without a common food are no partners.
    """
    a, b = FoodSets(left), FoodSets(right)
    who, partner, score = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    # Candidates come by ascending id, so a later one must be better than the last one kept.
    least, foods = np.zeros(len(a.first)), np.unique(b.foods)
    for column in range(0, len(b.first), COLUMNS):
        others, found = b.matrix(column, column + COLUMNS, foods), [(who, partner, score)]
        for row in range(0, len(a.first), ROWS):
            shared = (a.matrix(row, row + ROWS, foods) @ others.T).astype(float)
            similarity = shared / (a.sizes[row:row + ROWS, None] + b.sizes[column:column + COLUMNS] - shared)
            good = similarity > least[row:row + ROWS, None]
            if not column and similarity.shape[1] > keep:
                good &= similarity >= np.partition(similarity, -keep, axis=1)[:, -keep, None]
            i, j = np.nonzero(good)
            best = np.lexsort((j, -similarity[i, j], i))
            i, j = i[best], j[best]
            best = np.arange(len(i)) - np.searchsorted(i, i) < keep
            i, j = i[best], j[best]
            found.append((i + row, j + column, similarity[i, j]))
        who, partner, score = map(np.concatenate, zip(*found))
        order = np.lexsort((partner, -score, who))
        rank = np.arange(len(who)) - np.searchsorted(who[order], who[order])
        order, rank = order[rank < keep], rank[rank < keep]
        who, partner, score = who[order], partner[order], score[order]
        least[who[rank == keep - 1]] = score[rank == keep - 1]
    return pa.table({"first": a.first[who], "partner": b.first[partner], "similarity": score})


def similar_wines(bridge: DataFrame, top: int = TOP) -> DataFrame:
    """wineid, similar_wineid, rank (1..top), similarity for every bridged wine."""
    keep = top + 1
    wines, sigs, n = _signatures(bridge, keep)
    blocks = max(1, math.ceil(n / LARGEST), min(SPREAD, math.ceil(n / SMALLEST)))
    own = F.pmod(F.xxhash64("first"), F.lit(blocks)).cast("int")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = sigs.select("first", "sig", own.alias("block"), each.alias("other"))
    offered = sigs.select("first", "sig", own.alias("other"), each.alias("block"))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            return closest_sets(left, right, keep)
        return pa.table({"first": pa.array([], pa.int64()), "partner": pa.array([], pa.int64()),
                         "similarity": pa.array([], pa.float64())})

    found = asked.groupBy("block", "other").cogroup(offered.groupBy("block", "other")).applyInArrow(
        compare, "first long, partner long, similarity double")
    nearest = Window.partitionBy("first").orderBy(F.col("similarity").desc(), "partner")
    partners = found.withColumn("_r", F.row_number().over(nearest)).where(F.col("_r") <= keep).drop("_r")

    best = Window.partitionBy("first").orderBy(F.col("similarity").desc(), "similar_wineid")
    per_sig = (partners.join(sigs.select(F.col("first").alias("partner"), "ids"), "partner")
               .select("first", F.explode("ids").alias("similar_wineid"), "similarity")
               .withColumn("_r", F.row_number().over(best)).where(F.col("_r") <= keep)
               .join(sigs.select("first", "sid"), "first").select("sid", "similar_wineid", "similarity"))
    ranked = Window.partitionBy("WineID").orderBy(F.col("similarity").desc(), "similar_wineid")
    return (wines.select("WineID", "sid").join(per_sig, "sid")
            .where(F.col("WineID") != F.col("similar_wineid"))
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .where(F.col("rank") <= top)
            .select(F.col("WineID").alias("wineid"), "similar_wineid", "rank", "similarity"))
