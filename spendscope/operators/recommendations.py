"""Games to recommend to each player, learned from what players own together.

A game's score for a player is the share of all players who own it, plus what the player's own
games say beyond that: the mean, over these, of how much more often the game's owners have them
too.  Counts of rare games are damped, so that a few common owners prove little.

Pairs of games are counted within libraries and combined before the shuffle, so their number is
bounded by the catalog, not by the players.  Each game keeps its strongest neighbours.  A game
that is nobody's neighbour in a library scores its share of owners alone, so of those only the most
popular ones can be recommended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.split import split_bucket
from spendscope.operators.valuation import counted_rows
from spendscope.session import materialise

TOP = 10

#: Neighbours kept for each game, and the owners that damp the counts of rare ones.
NEIGHBOURS = 50
DAMPING = 20


def owned_pairs(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Every player and catalogued game they own, once: ``steamid, appid``."""
    return counted_rows(owned_games, apps).select("steamid", "appid").distinct()


def learned_from(pairs: DataFrame, seed: int = 42, percent: int = 70) -> DataFrame:
    """The part of the owned pairs to learn from; the others are held out to judge the result."""
    return pairs.where(split_bucket(F.concat_ws(":", "steamid", "appid"), seed) < percent)


def _ranked_by_player(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("steamid").orderBy(F.desc("score"), "appid")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def game_neighbours(libraries: DataFrame, owners: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``appid, other, gain``: how much likelier owners of ``appid`` are to own ``other`` than all players are.

    ``libraries`` has ``games`` of each player, and ``owners`` the ``owners`` and the ``share`` of each game.
    """
    pairs = libraries.select("games", F.explode("games").alias("appid")).select("appid", F.explode("games").alias("other")).where("appid != other")
    together = pairs.groupBy("appid", "other").agg(F.count(F.lit(1)).alias("both"))
    gains = together.join(owners.select("appid", "owners"), "appid").join(owners.select(F.col("appid").alias("other"), "share"), "other").select(
        "appid", "other", ((F.col("both") - F.col("owners") * F.col("share")) / (F.col("owners") + DAMPING)).alias("gain")
    ).where("gain > 0")
    order = Window.partitionBy("appid").orderBy(F.desc("gain"), "other")
    return gains.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours).drop("place")


def recommend_games(pairs: DataFrame, top: int = TOP, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``steamid, rank, appid, score``: the ``top`` best games that each player doesn't own.

    ``pairs`` has distinct ``steamid, appid``.  A player gets fewer games only if they own nearly all.
    """
    libraries = materialise(pairs.groupBy("steamid").agg(F.collect_list("appid").alias("games")), "libraries")
    players = libraries.agg(F.count(F.lit(1)).alias("players"))
    owners = materialise(
        pairs.groupBy("appid").agg(F.count(F.lit(1)).alias("owners")).crossJoin(F.broadcast(players))
        .select("appid", "owners", (F.col("owners") / F.col("players")).alias("share")), "game-owners",
    )
    near = materialise(game_neighbours(libraries, owners, neighbours), "game-neighbours")
    shares = owners.select(F.col("appid").alias("other"), "share")
    found = near.join(shares, "other").groupBy("appid").agg(F.collect_list(F.struct(F.col("other").alias("appid"), "share", "gain")).alias("found"))
    popular = owners.agg(F.array_sort(F.collect_list(F.struct((-F.col("owners")).alias("order"), "appid", "share"))).alias("popular"))
    sized = libraries.withColumn("size", F.size("games"))
    suggested = sized.select("steamid", "size", F.explode("games").alias("appid")).join(found, "appid").select("steamid", "size", "found")
    usual = sized.crossJoin(F.broadcast(popular)).select("steamid", "size", F.transform(
        F.slice("popular", F.lit(1), F.col("size") + top), lambda g: F.struct(g.appid.alias("appid"), g.share.alias("share"), F.lit(0.0).alias("gain"))
    ).alias("found"))
    # owned games have no share, which marks them
    owned = sized.select("steamid", "size", F.transform(
        "games", lambda g: F.struct(g.alias("appid"), F.lit(None).cast("double").alias("share"), F.lit(0.0).alias("gain"))
    ).alias("found"))
    # lists travel whole and only once: those of one game are equal and compress well, their single rows don't
    lists = suggested.unionByName(usual).unionByName(owned).repartition("steamid")
    scored = lists.select("steamid", "size", F.inline("found")).groupBy("steamid", "appid").agg(
        (F.max("share") + F.sum(F.col("gain") / F.col("size"))).alias("score"), F.bool_or(F.col("share").isNull()).alias("owned")
    ).where("NOT owned")
    return _ranked_by_player(scored, top).select("steamid", "rank", "appid", "score")
