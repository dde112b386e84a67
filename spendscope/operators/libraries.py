"""Libraries compared as sets: games owned together, and players whose games are nearly the same.

Only games with a price above 0 take part.  A free game that everybody has would tell nothing and
tie everybody to everybody.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.valuation import counted_rows
from spendscope.session import materialise

#: Two libraries are nearly equal if they share 4 of 5 of the games in either.
SHARED, OF = 4, 5

#: Libraries of up to ``FEW`` games are compared if they share ``TOGETHER`` of their rarest games, larger ones if one.
FEW, TOGETHER = 24, 3


def paid_libraries(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """``steamid, games`` of every player with paid games: their distinct appids, ascending."""
    paid = counted_rows(owned_games, apps.where("price > 0"))
    return paid.groupBy("steamid").agg(F.array_sort(F.collect_set("appid")).alias("games"))


def games_owned_together(owned_games: DataFrame, apps: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of two or more paid games that at least ``percent`` of 100 players own completely.

    ``appids, owners, share, lift, price``.  ``lift`` above 1 means that the games go together more
    often than by chance, ``price`` is the sum of their prices.  Frequent sets are found by FP-growth.
    """
    libraries = materialise(paid_libraries(owned_games, apps), "paid-libraries")
    players = libraries.count()
    wanted = max(1, -(-players * percent // 100))
    # half a player less than wanted, so that rounding cannot shift the limit
    growth = FPGrowth(itemsCol="games", minSupport=max(0.0, (wanted - 0.5) / max(1, players)))
    found = materialise(growth.fit(libraries).freqItemsets.select(F.array_sort("items").alias("appids"), "freq"), "frequent-sets")
    single = found.where(F.size("appids") == 1).select(F.col("appids")[0].alias("appid"), (F.col("freq") / players).alias("own_share"))
    games = single.join(apps.select("appid", "price"), "appid")
    parts = found.where(F.size("appids") > 1).select("appids", "freq", F.explode("appids").alias("appid")).join(games, "appid")
    return parts.groupBy("appids", F.col("freq").alias("owners")).agg(
        F.product("own_share").alias("chance"), F.sum("price").cast("decimal(22,2)").alias("price")
    ).select("appids", "owners", (F.col("owners") / players).alias("share"), (F.col("owners") / players / F.col("chance")).alias("lift"), "price")


def _shared(size: int, other: int) -> int:
    """Games that libraries of these sizes have in common at least if they are nearly equal."""
    return -(-SHARED * (size + other) // (SHARED + OF))


def _meeting_keys(games: list[int]) -> tuple[list[int], list[int]]:
    """Keys of a library, its rarest game first: those for larger partners, and those for smaller ones.

    Of two nearly equal libraries, the smaller one's first keys and the larger one's second keys have one in
    common.  A key is a hash of some games and of the smaller one's size (0 if above ``FEW``).  Two libraries
    that miss ``m`` games of each other at most share their ``k`` rarest common games among the first ``m + k``.
    """
    size = len(games)

    def keys(least: int, common: int) -> list[int]:
        together = TOGETHER if least else 1
        return [hash((least, *chosen)) for chosen in combinations(games[:size - common + together], together)]

    smallest = -(-size * SHARED // OF)
    for_smaller = [key for least in range(smallest, min(size, FEW) + 1) if _shared(least, size) < size for key in keys(least, _shared(least, size))]
    if size > FEW:
        for_smaller += keys(0, _shared(max(smallest, FEW + 1), size))
    return keys(size if size <= FEW else 0, _shared(size, size)), for_smaller


def _similar_sets(sets: DataFrame) -> DataFrame:
    """Ordered pairs of different near-equal sets: ``set_id, other_id, similarity``.

    ``sets`` has ``set_id, games``.  Only sets with a key in common are compared.  A key of several games
    keeps sets apart that share one popular game and little else.
    """
    large = sets.where(F.size("games") >= SHARED)  # smaller ones are only near themselves
    items = large.select("set_id", F.explode("games").alias("appid"))
    rarity = items.groupBy("appid").agg(F.count(F.lit(1)).alias("held"))
    ordered = items.join(rarity, "appid").groupBy("set_id").agg(F.array_sort(F.collect_list(F.struct("held", "appid"))).getField("appid").alias("games"))
    meeting = F.udf(_meeting_keys, "struct<a:array<bigint>,b:array<bigint>>", useArrow=True)
    keys = materialise(ordered.select("set_id", F.size("games").alias("size"), meeting("games").alias("keys")), "library-keys")
    a, b = (keys.select(F.explode(f"keys.{side}").alias("key"), F.col("set_id").alias(f"set_id_{side}"), F.col("size").alias(f"size_{side}")) for side in "ab")
    # a pair with several keys in common is formed once for each, and then made distinct
    near = a.join(b, "key").where(
        ((F.col("size_a") < F.col("size_b")) | ((F.col("size_a") == F.col("size_b")) & (F.col("set_id_a") < F.col("set_id_b"))))
        & (F.col("size_a") * OF >= F.col("size_b") * SHARED)
    ).select("set_id_a", "set_id_b").distinct()
    for side in "ab":
        near = near.join(sets.select(F.col("set_id").alias(f"set_id_{side}"), F.col("games").alias(f"games_{side}")), f"set_id_{side}")
    both = F.size(F.array_intersect("games_a", "games_b"))
    compared = near.select("set_id_a", "set_id_b", both.alias("both"), (F.size("games_a") + F.size("games_b") - both).alias("either")).where(
        F.col("both") * OF >= F.col("either") * SHARED
    )
    return compared.select(F.explode(F.array(
        F.struct(F.col("set_id_a").alias("set_id"), F.col("set_id_b").alias("other_id")),
        F.struct(F.col("set_id_b").alias("set_id"), F.col("set_id_a").alias("other_id")),
    )).alias("pair"), (F.col("both") / F.col("either")).alias("similarity")).select("pair.*", "similarity")


def near_equal_libraries(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Per player whose paid games are nearly those of others: how many others, and the closest one.

    ``steamid, library_size, matches, closest, similarity``; ties go to the smaller ``steamid``.
    Players with the same games are compared as one, however many they are.
    """
    libraries = materialise(paid_libraries(owned_games, apps), "paid-libraries")
    sets = materialise(libraries.groupBy("games").agg(
        F.count(F.lit(1)).alias("players"), F.min("steamid").alias("set_id")
    ), "distinct-libraries")
    # the second smallest id of each set, which is the closest player to the first
    seconds = libraries.join(sets.where("players > 1").select("games", "set_id"), "games").where("steamid > set_id").groupBy("set_id").agg(
        F.min("steamid").alias("second")
    )
    others = materialise(_similar_sets(sets), "similar-libraries").join(
        sets.select(F.col("set_id").alias("other_id"), F.col("players").alias("more")), "other_id"
    ).groupBy("set_id").agg(
        F.sum("more").alias("more"), F.max(F.struct("similarity", (-F.col("other_id")).alias("nearest"))).alias("best")
    )
    known = materialise(sets.join(seconds, "set_id", "left").join(others, "set_id", "left").where("players > 1 OR more IS NOT NULL"), "library-matches")
    same = F.col("players") > 1
    return libraries.join(known, "games").select(
        "steamid", F.size("games").cast("long").alias("library_size"),
        (F.col("players") - 1 + F.coalesce("more", F.lit(0))).alias("matches"),
        F.when(same & (F.col("steamid") == F.col("set_id")), F.col("second")).when(same, F.col("set_id")).otherwise(-F.col("best.nearest")).alias("closest"),
        F.when(same, 1.0).otherwise(F.col("best.similarity")).alias("similarity"),
    )
