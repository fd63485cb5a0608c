"""For each wine, the other wines most often liked by the same users.

Similarity is the share of users liking both wines among those liking either. Most
users like few wines, so their pairs of wines are counted directly: each wine of a user
is sent the user's more popular wines as one list, which keeps the shuffle small and gives
no popular wine a long list of partners to count. A user who likes
everything would give every pair there is, so the most active users are kept apart, as
one bit each in a number that every wine carries:

* the active users whom two wines share are the common bits of their numbers;
* two wines that share active users only rank by the number of common bits and the
  users of the partner. So per number, and per count of common bits, a few wines with the
  fewest users stand for all others. Both tables have a size that the number of bits
  bounds, however many wines there are.

No user or pair is left out, and the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Users kept as bits; the numbers' table has at most two to this power rows.
ACTIVE_USERS = 10
#: Pairs of wines that a task counts, on average.
TASK_PAIRS = 1_000_000
#: What a pair knows of each wine; by this order the less popular wine comes first.
WINE = ("users", "wineid", "active")


def wine_likes(ratings: DataFrame, wines: DataFrame, min_rating: float) -> DataFrame:
    """userid, wineid: each user with each of ``wines`` that a rating of theirs likes, once."""
    liked = ratings.where(F.col("userid").isNotNull() & (F.col("rating") >= min_rating))
    return liked.select("userid", "wineid").distinct().join(wines.select("wineid"), "wineid", "left_semi")


def _first(rows: DataFrame, keys: list[str], order: list, n: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n)


def _active_partners(wines: DataFrame, min_shared: int, n: int) -> DataFrame:
    """Per value of ``active``, the wines that can be partners through active users alone."""
    # One more than asked for, since a wine is no partner of its own.
    few = _first(wines.where(F.bit_count("active") >= min_shared), ["active"], ["users", "wineid"], n + 1)
    partner = few.select(F.struct(*WINE).alias("partner"))
    common = F.bit_count(F.col("active").bitwiseAND(F.col("partner.active")))
    # At most 2 ** ACTIVE_USERS numbers, with n + 1 wines each.
    pairs = few.select("active").distinct().join(F.broadcast(partner), common >= min_shared)
    return _first(pairs.withColumn("common", common), ["active", "common"],
                  ["partner.users", "partner.wineid"], n + 1).select("active", "partner")


def liked_together(likes: DataFrame, n: int = 5, min_shared: int = 3, active_users: int = ACTIVE_USERS) -> DataFrame:
    """The ``n`` most similar wines of each wine: wineid, rank, liked_wineid, shared_users, similarity.

    ``likes`` holds userid and wineid, each pair once, none null; it is read several times, so
    pass a stored table. Pairs with fewer than ``min_shared`` users in common are left out;
    ties go to the smaller wineid. A wine without partners has no row.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    if not 0 <= active_users <= 16:
        raise ValueError("active_users must be from 0 to 16")
    counts = likes.groupBy("userid").count()
    top = counts.orderBy(F.desc("count"), "userid").limit(active_users).collect()
    bits = F.lit(0).cast("long")
    for i, user in enumerate(top):
        bits = F.when(F.col("userid") == user.userid, F.lit(1 << i).cast("long")).otherwise(bits)
    wines = likes.groupBy("wineid").agg(F.count(F.lit(1)).alias("users"), F.bit_or(bits).alias("active"))
    wine = F.struct(*WINE)

    common = F.bit_count(F.col("a.active").bitwiseAND(F.col("b.active")))
    less_active = ~F.col("userid").isin([u.userid for u in top])
    n_pairs = counts.where(less_active).agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0] or 0
    others = likes.where(less_active).join(wines, "wineid")
    liked = others.groupBy("userid").agg(F.sort_array(F.collect_list(wine)).alias("liked"))
    lists = (liked.select("liked", F.posexplode("liked").alias("at", "a")).where(F.col("at") + 1 < F.size("liked"))
             .select("a", F.slice("liked", F.col("at") + 2, F.size("liked")).alias("b"))
             .select("a", F.col("b.wineid").alias("wineid"), F.col("b.active").cast("array<short>").alias("active")))
    # All lists of a wine meet in one task, so its pairs are counted there without another shuffle.
    met = (lists.repartition(1 + int(n_pairs / TASK_PAIRS), "a")
           .select("a", F.explode(F.arrays_zip("wineid", "active")).alias("b")).groupBy("a", "b")
           .agg(F.count(F.lit(1)).alias("met")).where(F.col("met") + common >= min_shared)
           .select("a", "met", "b.wineid").join(wines, "wineid").select("a", wine.alias("b"), "met"))
    by_active = (wines.withColumn("wine", wine).join(F.broadcast(_active_partners(wines, min_shared, n)), "active")
                 .where(F.col("wineid") != F.col("partner.wineid"))
                 .select(F.least("wine", "partner").alias("a"), F.greatest("wine", "partner").alias("b"),
                         F.lit(0).cast("long").alias("met")))
    pairs = met.unionByName(by_active).groupBy("a", "b").agg((F.sum("met") + common).alias("shared_users"))
    similarity = F.col("shared_users") / (F.col("a.users") + F.col("b.users") - F.col("shared_users"))
    scored = pairs.where(F.col("shared_users") >= min_shared).select(
        F.inline(F.array(F.struct(F.col("a.wineid").alias("wineid"), F.col("b.wineid").alias("liked_wineid")),
                         F.struct(F.col("b.wineid").alias("wineid"), F.col("a.wineid").alias("liked_wineid")))),
        "shared_users", similarity.alias("similarity"))
    return _first(scored, ["wineid"], [F.desc("similarity"), "liked_wineid"], n).select(
        "wineid", "rank", "liked_wineid", "shared_users", "similarity")
