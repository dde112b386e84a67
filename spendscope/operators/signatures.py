"""What sets a part of the players apart: games typical of a group, traits of the biggest spenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.stats import ranked_values, value_at
from spendscope.operators.friends import friend_counts
from spendscope.operators.valuation import account_table, catalog_genres, counted_rows
from spendscope.session import materialise


def group_signature_games(owned_games: DataFrame, apps: DataFrame, group_members: DataFrame, limit: int = 10) -> DataFrame:
    """Per group, the games that its members own more often than players in general.

    ``groupid, rank, appid, owners, member_share, overall_share``, at most ``limit`` rows a group,
    by the difference of the shares, ties by ``appid``.  Only players who own a catalogued game
    count, as members too.  Within one group the difference is ordered by the whole number
    ``owners * players - everywhere * members``, so no rounding decides a rank.

    A player's games travel as one array, at most as long as the catalog, and memberships are
    joined by player, so the largest group is spread over all tasks and counted where it lies.
    """
    libraries = materialise(
        counted_rows(owned_games, apps).groupBy("steamid").agg(F.collect_set("appid").alias("games")), "owned-sets"
    )
    players = libraries.count()
    everywhere = libraries.select(F.explode("games").alias("appid")).groupBy("appid").agg(F.count(F.lit(1)).alias("everywhere"))
    members = group_members.select("steamid", "groupid").distinct().join(libraries, "steamid")
    sizes = members.groupBy("groupid").agg(F.count(F.lit(1)).alias("members"))
    owners = members.select("groupid", F.explode("games").alias("appid")).groupBy("groupid", "appid").agg(
        F.count(F.lit(1)).alias("owners")
    )

    def whole(c: Column) -> Column:
        return c.cast("decimal(18,0)")

    gain = whole(F.col("owners")) * whole(F.lit(players)) - whole(F.col("everywhere")) * whole(F.col("members"))
    best = Window.partitionBy("groupid").orderBy(F.desc("gain"), "appid")
    return (
        owners.join(sizes, "groupid").join(everywhere, "appid").withColumn("gain", gain).where("gain > 0")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
        .select(
            "groupid", "rank", "appid", "owners", (F.col("owners") / F.col("members")).alias("member_share"),
            (F.col("everywhere") / F.lit(players)).alias("overall_share"),
        )
    )


def genre_shares(owned_games: DataFrame, apps: DataFrame, app_genres: DataFrame, genres: list[str]) -> DataFrame:
    """Per player, the share of counted rows whose app has each genre: columns ``genre0``, ``genre1``, ...

    Flags are set once for each app of the catalog and then only added up.
    """
    names = [f"genre{i}" for i in range(len(genres))]
    # "listed" keeps the aggregate valid for a catalog without genres
    flags = app_genres.groupBy("appid").agg(
        F.count(F.lit(1)).alias("listed"), *(F.max((F.col("genre") == g).cast("int")).alias(n) for n, g in zip(names, genres))
    )
    rows = counted_rows(owned_games, apps).select("steamid", "appid").join(flags, "appid", "left")
    return rows.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("counted"), *((F.coalesce(F.sum(n), F.lit(0)) / F.count(F.lit(1))).alias(n) for n in names)
    )


def big_spender_traits(
    owned_games: DataFrame, apps: DataFrame, player_summaries: DataFrame, app_genres: DataFrame,
    group_members: DataFrame, friends: DataFrame, above: str = "0.99",
) -> DataFrame:
    """How players above a percentile of library value differ from all others.

    ``trait, big_mean, rest_mean, effect``, where ``effect`` is the difference of the means in
    standard deviations of all players.  It is null if one side has no value or all values are
    equal.  Players with an unknown trait are left out of that trait's row alone; players of
    unknown value are left out altogether.  Without players there are no rows.
    """
    accounts = materialise(account_table(owned_games, apps, player_summaries).where("NetWorth IS NOT NULL"), "valued-accounts")
    limit = ranked_values(accounts, ["NetWorth"]).agg(value_at(above)).first()[0]
    genres = catalog_genres(app_genres)
    groups = group_members.select("steamid", "groupid").distinct().groupBy("steamid").agg(F.count(F.lit(1)).alias("groups"))
    players = (
        accounts.join(groups, "steamid", "left").join(friend_counts(friends), "steamid", "left")
        .join(genre_shares(owned_games, apps, app_genres, genres), "steamid", "left")
    )
    traits = {
        "games": F.col("NumberOfGamesOwned"),
        "playtime": F.col("TotalPlayTime"),
        "price_per_game": F.col("NetWorth").cast("double") / F.col("NumberOfGamesOwned"),
        "created_year": F.year("timecreated"),
        "groups": F.coalesce("groups", F.lit(0)),
        "friends": F.coalesce("friends", F.lit(0)),
        **{f"genre:{g}": F.col(f"genre{i}") for i, g in enumerate(genres)},
    }
    pairs = F.array(*(F.struct(F.lit(name).alias("trait"), value.cast("double").alias("value")) for name, value in traits.items()))
    value = F.col("value")
    means = players.select((F.col("NetWorth") > F.lit(limit)).alias("big"), F.explode(pairs).alias("t")).select("big", "t.*").groupBy("trait").agg(
        F.avg(F.when(F.col("big"), value)).alias("big_mean"), F.avg(F.when(~F.col("big"), value)).alias("rest_mean"),
        F.when(F.min(value) < F.max(value), F.stddev_samp(value)).alias("spread"),
    )
    return means.select("trait", "big_mean", "rest_mean", ((F.col("big_mean") - F.col("rest_mean")) / F.col("spread")).alias("effect"))


GROUP_SIGNATURE_GAMES_SQL = """
WITH own AS (SELECT DISTINCT o.steamid, o.appid FROM owned_games o JOIN apps a ON o.appid = a.appid),
n AS (SELECT count(DISTINCT steamid) AS players FROM own),
e AS (SELECT appid, count(*) AS everywhere FROM own GROUP BY appid),
m AS (SELECT DISTINCT groupid, steamid FROM group_members WHERE steamid IN (SELECT steamid FROM own)),
s AS (SELECT groupid, count(*) AS members FROM m GROUP BY groupid),
c AS (SELECT m.groupid, own.appid, count(*) AS owners FROM m JOIN own ON own.steamid = m.steamid GROUP BY 1, 2),
g AS (SELECT c.*, s.members, e.everywhere, n.players,
             c.owners::HUGEINT * n.players - e.everywhere::HUGEINT * s.members AS gain
      FROM c JOIN s ON s.groupid = c.groupid JOIN e ON e.appid = c.appid CROSS JOIN n),
r AS (SELECT *, row_number() OVER (PARTITION BY groupid ORDER BY gain DESC, appid) AS rank FROM g WHERE gain > 0)
SELECT groupid, rank::INTEGER AS rank, appid, owners::BIGINT AS owners,
       owners::DOUBLE / members AS member_share, everywhere::DOUBLE / players AS overall_share
FROM r WHERE rank <= 10
"""

BIG_SPENDER_TRAITS_SQL = """
WITH counted AS (SELECT o.steamid, o.appid, a.price, o.playtime_forever FROM owned_games o JOIN apps a ON o.appid = a.appid),
acc AS (
  SELECT c.steamid, count(*) AS games, sum(c.price) AS networth, sum(c.playtime_forever) AS playtime,
         (SELECT year(min(p.timecreated)) FROM player_summaries p WHERE p.steamid = c.steamid) AS created_year
  FROM counted c WHERE c.steamid IN (SELECT steamid FROM player_summaries)
  GROUP BY c.steamid HAVING sum(c.price) IS NOT NULL),
b AS (SELECT networth AS edge FROM (SELECT networth, row_number() OVER (ORDER BY networth) AS k, count(*) OVER () AS m FROM acc)
      WHERE k = (99 * m + 99) // 100),
f AS (SELECT DISTINCT least(steamid_a, steamid_b) AS x, greatest(steamid_a, steamid_b) AS y FROM friends
      WHERE relationship = 'friend' AND steamid_a <> steamid_b),
fc AS (SELECT steamid, count(*) AS friends FROM (SELECT x AS steamid FROM f UNION ALL SELECT y FROM f) GROUP BY steamid),
gc AS (SELECT steamid, count(DISTINCT groupid) AS groups FROM group_members GROUP BY steamid),
ag AS (SELECT DISTINCT appid, genre FROM app_genres WHERE genre IS NOT NULL),
gn AS (SELECT c.steamid, ag.genre, count(*) AS n FROM counted c JOIN ag ON ag.appid = c.appid GROUP BY 1, 2),
t AS (
  SELECT steamid, 'games' AS trait, games::DOUBLE AS v FROM acc
  UNION ALL SELECT steamid, 'playtime', playtime::DOUBLE FROM acc
  UNION ALL SELECT steamid, 'price_per_game', networth::DOUBLE / games FROM acc
  UNION ALL SELECT steamid, 'created_year', created_year::DOUBLE FROM acc
  UNION ALL SELECT acc.steamid, 'groups', coalesce(gc.groups, 0)::DOUBLE FROM acc LEFT JOIN gc ON gc.steamid = acc.steamid
  UNION ALL SELECT acc.steamid, 'friends', coalesce(fc.friends, 0)::DOUBLE FROM acc LEFT JOIN fc ON fc.steamid = acc.steamid
  UNION ALL SELECT acc.steamid, 'genre:' || g.genre, coalesce(gn.n, 0)::DOUBLE / acc.games
            FROM acc CROSS JOIN (SELECT DISTINCT genre FROM ag) g
            LEFT JOIN gn ON gn.steamid = acc.steamid AND gn.genre = g.genre),
s AS (SELECT t.trait, avg(v) FILTER (WHERE acc.networth > b.edge) AS big_mean, avg(v) FILTER (WHERE acc.networth <= b.edge) AS rest_mean,
             CASE WHEN min(v) < max(v) THEN stddev_samp(v) END AS spread
      FROM t JOIN acc ON acc.steamid = t.steamid CROSS JOIN b GROUP BY t.trait)
SELECT trait, big_mean, rest_mean, (big_mean - rest_mean) / spread AS effect FROM s
"""
