"""The friendship graph: friendships, friend counts, communities and friends' value.

A *friendship* is an unordered pair of distinct players listed with relationship
``friend`` from at least one side; both directions, repeats and one-sided listings give one
friendship.  It is stored once as ``(a, b)`` with ``a < b``.

A few players are friends of very many.  Joins keyed by player read their second side from a
written table, so that adaptive execution can split such a player's partition; only
``player_influence``, which joins again and again, keeps each player's friends in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.operators.graph import both_directions, component_stars
from spendscope.session import materialise, materialise_by


def friendships(friends: DataFrame) -> DataFrame:
    """Distinct unordered friendships as ``(a, b)`` with ``a < b``."""
    listed = friends.where(
        (F.col("relationship") == "friend") & (F.col("steamid_a") != F.col("steamid_b"))
    )
    return listed.select(
        F.least("steamid_a", "steamid_b").alias("a"), F.greatest("steamid_a", "steamid_b").alias("b")
    ).distinct()


def _both_directions(edges: DataFrame) -> DataFrame:
    return both_directions(edges).toDF("steamid", "friend")


def friend_counts(friends: DataFrame) -> DataFrame:
    """Per player in some friendship: the number of distinct friends."""
    return _both_directions(friendships(friends)).groupBy("steamid").agg(
        F.count(F.lit(1)).alias("friends")
    )


def one_sided_friendships(friends: DataFrame) -> DataFrame:
    """Friend-list entries the other player's list does not confirm, with first listing time."""
    listed = friends.where(
        (F.col("relationship") == "friend") & (F.col("steamid_a") != F.col("steamid_b"))
    )
    entries = listed.groupBy("steamid_a", "steamid_b").agg(F.min("dateretrieved").alias("first_listed"))
    reverse = entries.select(
        F.col("steamid_b").alias("steamid_a"), F.col("steamid_a").alias("steamid_b")
    )
    return entries.join(reverse, ["steamid_a", "steamid_b"], "left_anti")


def friend_value_mean(friends: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per player: friends with an account row and the mean library value of those friends."""
    pairs = _both_directions(friendships(friends))
    worth = materialise(accounts.select(F.col("steamid").alias("friend"), "NetWorth"), "friend-worth")
    valued = pairs.join(worth, "friend")
    return valued.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("friends_with_account"),
        F.try_divide(F.sum("NetWorth").cast("double"), F.count("NetWorth")).alias("mean_friend_networth"),
    )


def friend_value_correlations(friends: DataFrame, accounts: DataFrame) -> DataFrame:
    """How alike friends are in value, games and play time: ``metric, correlation, friendships``.

    Every friendship counts in both orders, so neither side is special.
    """
    metrics = ["NetWorth", "NumberOfGamesOwned", "TotalPlayTime"]
    values = materialise(accounts.select("steamid", F.struct(*(F.col(m).cast("double").alias(m) for m in metrics)).alias("of")), "friend-values")
    pairs = friendships(friends)
    for side in ("a", "b"):
        pairs = pairs.join(values.select(F.col("steamid").alias(side), F.col("of").alias(f"of_{side}")), side)
    ordered = pairs.select(F.inline(F.array(
        F.struct(F.col("of_a").alias("x"), F.col("of_b").alias("y")), F.struct(F.col("of_b").alias("x"), F.col("of_a").alias("y")),
    )))

    def row(metric: str) -> Column:
        known = F.col(f"x.{metric}").isNotNull() & F.col(f"y.{metric}").isNotNull()
        x, y = (F.when(known, F.col(f"{side}.{metric}")) for side in "xy")
        return F.struct(
            F.lit(metric).alias("metric"), F.when(F.min(x) < F.max(x), F.corr(x, y)).alias("correlation"),
            F.floor(F.count(x) / 2).alias("friendships"),
        )

    return ordered.agg(F.array(*map(row, metrics)).alias("rows")).select(F.inline("rows"))


#: Share of influence that comes from friends; the rest is the same for everybody.
FROM_FRIENDS = 0.85


def player_influence(friends: DataFrame, tolerance: float = 1e-4) -> DataFrame:
    """Per player in some friendship: ``influence``, which friends pass on in equal parts (PageRank).

    All influences add up to 1.  Influence is passed on until no player's changes by more than
    ``tolerance`` of itself.  As friendship is mutual, Chebyshev's method (Golub and Varga, 1961)
    needs a third of the rounds of plain repetition.  Friendships and influences are written as
    tables dealt out by player, so a round shuffles nothing but the shares that friends receive.
    """
    pairs = materialise_by(_both_directions(friendships(friends)).repartition("steamid"), "steamid", "friend-pairs")
    counts = pairs.groupBy("steamid").agg(F.count(F.lit(1)).alias("friends"))
    total = counts.agg(F.count(F.lit(1)).alias("players"), F.sum("friends").alias("listed"))
    state = materialise_by(counts.crossJoin(F.broadcast(total)).select(
        "steamid", "friends", ((1 - FROM_FRIENDS) / F.col("players")).alias("base"),
        (F.col("friends") / F.col("listed")).alias("influence"), F.lit(0.0).alias("before"),
    ), "steamid", "influence")
    weight, change = 1.0, 1.0
    while change > tolerance:
        shares = state.select("steamid", (F.col("influence") / F.col("friends")).alias("share"))
        received = pairs.join(shares.hint("shuffle_hash"), "steamid").groupBy(F.col("friend").alias("steamid")).agg(
            (FROM_FRIENDS * F.sum("share")).alias("received")
        )
        renewed = F.col("before") + weight * (F.col("base") + F.col("received") - F.col("before"))
        state = materialise_by(state.join(received.hint("shuffle_hash"), "steamid").select(
            "steamid", "friends", "base", renewed.alias("influence"), F.col("influence").alias("before")
        ), "steamid", "influence")
        change = state.agg(F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence"))).first()[0] or 0.0
        weight = 1 / (1 - FROM_FRIENDS**2 * weight / (2 if weight == 1 else 4))
    return state.select("steamid", "influence")


def friend_circle_closeness(friends: DataFrame) -> DataFrame:
    """Per player: ``friends``, the ``linked_pairs`` of them who are friends too, and their share of all pairs.

    Every friendship is seen from the player with fewer friends, and only their more popular
    friends are paired.  Nobody has more of these than the square root of twice all
    friendships, so a player with very many friends does not create all their pairs.
    """
    edges = materialise(friendships(friends), "friendships")
    counts = materialise(_both_directions(edges).groupBy("steamid").agg(F.count(F.lit(1)).alias("friends")), "friend-counts")
    place = {side: counts.select(F.col("steamid").alias(side), F.struct("friends", "steamid").alias(f"at_{side}")) for side in "ab"}
    upward = materialise(edges.join(place["a"], "a").join(place["b"], "b").select(
        F.least("at_a", "at_b").alias("low"), F.greatest("at_a", "at_b").alias("high")
    ).select(F.col("low.steamid").alias("low"), "high"), "upward-friendships")
    other = upward.select("low", F.col("high").alias("higher"))
    paired = upward.join(other, "low").where("high < higher").select("low", F.col("high.steamid").alias("middle"), F.col("higher.steamid").alias("top"))
    triangles = paired.join(upward.select(F.col("low").alias("middle"), F.col("high.steamid").alias("top")), ["middle", "top"])
    linked = triangles.select(F.explode(F.array("low", "middle", "top")).alias("steamid")).groupBy("steamid").agg(F.count(F.lit(1)).alias("linked"))
    pairs = F.col("friends") * (F.col("friends") - 1) / 2
    return counts.join(linked, "steamid", "left").select(
        "steamid", "friends", F.coalesce("linked", F.lit(0)).alias("linked_pairs"),
        F.try_divide(F.coalesce("linked", F.lit(0)), pairs).alias("closeness"),
    )


def friend_components(friends: DataFrame) -> DataFrame:
    """Per player in some friendship: the smallest id of its community and the community size.

    The sizes are written as a table before they are joined to the members, so that the
    largest community's partition can be split.
    """
    stars = component_stars(friendships(friends))
    labels = stars.select(F.col("member").alias("steamid"), "component").unionByName(
        stars.select(F.col("component").alias("steamid"), "component").distinct()
    )
    sizes = materialise(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "community-sizes")
    return labels.join(sizes, "component").select("steamid", "component", "size")


def friend_community_value(friends: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per friendship community: members, members with an account row, their total and mean value."""
    members = friend_components(friends).join(
        accounts.select("steamid", "NetWorth", F.lit(True).alias("has_account")), "steamid", "left"
    )
    return members.groupBy("component").agg(
        F.first("size").alias("size"),
        F.count_if(F.col("has_account").isNotNull()).cast("long").alias("members_with_account"),
        F.sum("NetWorth").cast("decimal(32,2)").alias("total_networth"),
        F.try_divide(F.sum("NetWorth").cast("double"), F.count("NetWorth")).alias("mean_networth"),
    )


_FRIENDSHIPS_SQL = """
f AS (SELECT DISTINCT least(steamid_a, steamid_b) AS a, greatest(steamid_a, steamid_b) AS b
      FROM friends WHERE relationship = 'friend' AND steamid_a <> steamid_b),
d AS (SELECT a AS steamid, b AS friend FROM f UNION ALL SELECT b, a FROM f)
"""

FRIEND_COUNTS_SQL = "WITH " + _FRIENDSHIPS_SQL + """
SELECT steamid, count(*)::BIGINT AS friends FROM d GROUP BY steamid
"""

FRIEND_CIRCLE_CLOSENESS_SQL = "WITH " + _FRIENDSHIPS_SQL + """,
c AS (SELECT steamid, count(*)::BIGINT AS friends FROM d GROUP BY steamid),
l AS (SELECT x.steamid, count(*)::BIGINT AS linked_pairs
      FROM d x JOIN d y ON x.steamid = y.steamid AND x.friend < y.friend JOIN f ON f.a = x.friend AND f.b = y.friend GROUP BY x.steamid)
SELECT steamid, friends, coalesce(linked_pairs, 0) AS linked_pairs,
       coalesce(linked_pairs, 0) / nullif(friends * (friends - 1) / 2, 0) AS closeness
FROM c LEFT JOIN l USING (steamid)
"""

ONE_SIDED_FRIENDSHIPS_SQL = """
WITH e AS (SELECT steamid_a, steamid_b, min(dateretrieved) AS first_listed FROM friends
           WHERE relationship = 'friend' AND steamid_a <> steamid_b GROUP BY 1, 2)
SELECT e.* FROM e WHERE NOT EXISTS (
  SELECT 1 FROM e r WHERE r.steamid_a = e.steamid_b AND r.steamid_b = e.steamid_a)
"""

FRIEND_VALUE_MEAN_SQL = "WITH " + _FRIENDSHIPS_SQL + """,
t AS (SELECT o.steamid, sum(a.price) AS networth
      FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.* FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries))
SELECT d.steamid, count(*)::BIGINT AS friends_with_account,
       sum(acc.networth)::DOUBLE / count(acc.networth) AS mean_friend_networth
FROM d JOIN acc ON acc.steamid = d.friend GROUP BY d.steamid
"""

FRIEND_VALUE_CORRELATIONS_SQL = "WITH " + _FRIENDSHIPS_SQL + """,
t AS (SELECT o.steamid, sum(a.price)::DOUBLE AS NetWorth, count(*)::DOUBLE AS NumberOfGamesOwned,
             sum(o.playtime_forever)::DOUBLE AS TotalPlayTime
      FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.* FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries)),
p AS (SELECT x, y FROM d JOIN acc x ON x.steamid = d.steamid JOIN acc y ON y.steamid = d.friend)
""" + " UNION ALL ".join(
    f"""
SELECT '{m}' AS metric, covar_pop(x.{m}, y.{m}) / nullif(stddev_pop(x.{m}) * stddev_pop(y.{m}), 0) AS correlation,
       count(*) // 2 AS friendships FROM p WHERE x.{m} IS NOT NULL AND y.{m} IS NOT NULL"""
    for m in ("NetWorth", "NumberOfGamesOwned", "TotalPlayTime")
)
