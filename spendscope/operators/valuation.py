"""Library valuation: what each player's games are worth, the account table and genre profile.

*Counted rows* are ownership rows whose app is in the catalog.  Every such row counts:
repeated rows and later re-crawls of the same pair are not merged here (see
``quality.owned_games_current`` for that).  A game with no price still counts as a game but
adds no value, and a library whose prices are all unknown is worth null, not zero.

The catalog keeps the same size as the crawl grows, so the price and genre lookups are
left to Spark's size-checked broadcast; the player-sized sides are aggregated by
``steamid`` before they meet, so the account join reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.stats import ranked_top


def counted_rows(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Ownership rows of catalogued apps, each with the app's price."""
    return owned_games.join(apps.select("appid", "price"), "appid")


def library_value(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Per player: games owned and their summed price, without genres or profiles."""
    return counted_rows(owned_games, apps).groupBy("steamid").agg(
        F.count(F.lit(1)).alias("NumberOfGames"),
        F.sum("price").alias("NetWorth"),
    )


def _profile_created(player_summaries: DataFrame) -> DataFrame:
    return player_summaries.groupBy("steamid").agg(
        F.to_date(F.min("timecreated")).alias("timecreated")
    )


def account_table(
    owned_games: DataFrame,
    apps: DataFrame,
    player_summaries: DataFrame,
    app_genres: DataFrame | None = None,
    genre_weighted: bool = False,
) -> DataFrame:
    """Per player with a profile: creation date, games owned, library value, play time.

    ``genre_weighted=True`` gives the legacy genre-weighted figures: each counted row is
    repeated once per genre row of its app (repeats and null genres included), and apps with
    no genre row drop out.
    """
    rows = counted_rows(owned_games, apps)
    if genre_weighted:
        if app_genres is None:
            raise ValueError("genre_weighted=True needs app_genres")
        rows = rows.join(app_genres.select("appid"), "appid")
    totals = rows.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("NumberOfGamesOwned"),
        F.sum("price").alias("NetWorth"),
        F.sum("playtime_forever").alias("TotalPlayTime"),
    )
    return totals.join(_profile_created(player_summaries), "steamid").select(
        "steamid", "timecreated", "NumberOfGamesOwned", "NetWorth", "TotalPlayTime"
    )


def top_players_by_value(accounts: DataFrame, limit: int = 100) -> DataFrame:
    """The accounts with the highest library value (known values only), ties by steamid."""
    valued = accounts.where(F.col("NetWorth").isNotNull()).select(
        "steamid", "NetWorth", "NumberOfGamesOwned", "TotalPlayTime"
    )
    return ranked_top(valued, [-F.col("NetWorth"), F.col("steamid")], limit)


def unplayed_library_value(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Per player: games never played (play time 0) and the share of library value they hold.

    Counted rows as in ``library_value``; rows with unknown play time are not unplayed.
    ``unplayed_share`` is null when the library value is null or zero.
    """
    unplayed = F.col("playtime_forever") == 0
    per_player = counted_rows(owned_games, apps).groupBy("steamid").agg(
        F.count(F.lit(1)).alias("NumberOfGames"),
        F.count_if(unplayed).alias("unplayed_games"),
        F.sum(F.when(unplayed, F.col("price"))).alias("unplayed_value"),
        F.sum("price").alias("NetWorth"),
    )
    return per_player.select(
        "steamid", "NumberOfGames", "unplayed_games", "unplayed_value", "NetWorth",
        F.when(F.col("NetWorth") != 0, F.try_divide(F.col("unplayed_value").cast("double"), F.col("NetWorth").cast("double")))
        .alias("unplayed_share"),
    )


def player_lookup(accounts: DataFrame, steamid: int) -> DataFrame:
    """The account rows of one player, compared as a 64-bit integer literal."""
    return accounts.where(F.col("steamid") == F.lit(int(steamid)).cast("long"))


def genre_column_name(genre: str) -> str:
    """Pivot column name of a genre: spaces and quotes removed."""
    return "".join(ch for ch in genre if ch not in " '\"`")


def catalog_genres(app_genres: DataFrame) -> list[str]:
    """Distinct non-null genre names in the catalog (a small job over a catalog table)."""
    return sorted(r[0] for r in app_genres.where(F.col("genre").isNotNull()).select("genre").distinct().collect())


def app_genre_sets(app_genres: DataFrame) -> DataFrame:
    """Per app, the set of genre column names it carries (null genres ignored)."""
    names = F.regexp_replace(F.col("genre"), "[ '\"`]", "")
    return (
        app_genres.where(F.col("genre").isNotNull())
        .groupBy("appid")
        .agg(F.array_distinct(F.collect_list(names)).alias("genres"))
    )


def genre_profile(
    owned_games: DataFrame,
    apps: DataFrame,
    app_genres: DataFrame,
    genres: Sequence[str] | None = None,
    genre_weighted: bool = False,
) -> DataFrame:
    """Per player: library size, sorted library and a count of owned games per genre.

    One aggregation over the counted rows produces everything: the library (``Games``,
    sorted, repeats kept), its size and one zero-filled count column per genre, named with
    spaces removed.  By default a game counts once, players whose games carry no genre keep a
    row of zeros, and an app counts once per genre however often the pair is listed.  With
    ``genre_weighted=True`` the legacy genre fan-out is reproduced: each counted row is
    repeated per genre row of its app and apps without genres drop out.

    ``genres`` fixes the pivot columns; by default they are discovered from the catalog.
    """
    if genres is None:
        genres = catalog_genres(app_genres)
    names = [genre_column_name(g) for g in genres]
    if len(set(names)) != len(names):
        raise ValueError(f"genre names clash once spaces are removed: {names}")
    rows = counted_rows(owned_games, apps)
    if genre_weighted:
        keyed = app_genres.select(
            "appid", F.regexp_replace(F.col("genre"), "[ '\"`]", "").alias("g")
        )
        rows = rows.join(keyed, "appid").withColumn("genres", F.array("g"))
    else:
        rows = rows.join(app_genre_sets(app_genres), "appid", "left")
    per_genre = [
        F.count_if(F.coalesce(F.array_contains("genres", name), F.lit(False))).cast("long").alias(name)
        for name in names
    ]
    return rows.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("NumberOfGamesOwned"),
        F.sort_array(F.collect_list("appid")).alias("Games"),
        *per_genre,
    )


def player_top_genre(owned_games: DataFrame, apps: DataFrame, app_genres: DataFrame) -> DataFrame:
    """Each player's favourite genre: most owned games, ties by column name (byte order).

    Works on the long form (player, genre, games) rather than the wide profile, so it needs
    no pivot list; players whose games carry no genre have no row.
    """
    per_app = app_genre_sets(app_genres).select("appid", F.explode("genres").alias("genre"))
    counts = (
        counted_rows(owned_games, apps)
        .select("steamid", "appid")
        .join(per_app, "appid")
        .groupBy("steamid", "genre")
        .agg(F.count(F.lit(1)).alias("games"))
    )
    best = F.min_by(F.struct("genre", "games"), F.struct(-F.col("games"), F.col("genre")))
    return counts.groupBy("steamid").agg(best.alias("b")).select(
        "steamid", F.col("b.genre").alias("top_genre"), F.col("b.games").cast("long").alias("games")
    )


LIBRARY_VALUE_SQL = """
SELECT o.steamid,
       count(*)::BIGINT AS NumberOfGames,
       sum(a.price)::DECIMAL(22,2) AS NetWorth
FROM owned_games o JOIN apps a ON o.appid = a.appid
GROUP BY o.steamid
"""

ACCOUNT_TABLE_SQL = """
WITH t AS (
  SELECT o.steamid, count(*)::BIGINT AS NumberOfGamesOwned,
         sum(a.price)::DECIMAL(22,2) AS NetWorth,
         sum(o.playtime_forever)::BIGINT AS TotalPlayTime
  FROM owned_games o JOIN apps a ON o.appid = a.appid
  GROUP BY o.steamid),
p AS (SELECT steamid, CAST(min(timecreated) AS DATE) AS timecreated
      FROM player_summaries GROUP BY steamid)
SELECT t.steamid, p.timecreated, t.NumberOfGamesOwned, t.NetWorth, t.TotalPlayTime
FROM t JOIN p ON t.steamid = p.steamid
"""

ACCOUNT_TABLE_GENRE_WEIGHTED_SQL = """
WITH t AS (
  SELECT o.steamid, count(*)::BIGINT AS NumberOfGamesOwned,
         sum(a.price)::DECIMAL(22,2) AS NetWorth,
         sum(o.playtime_forever)::BIGINT AS TotalPlayTime
  FROM owned_games o JOIN apps a ON o.appid = a.appid
  JOIN app_genres g ON g.appid = o.appid
  GROUP BY o.steamid),
p AS (SELECT steamid, CAST(min(timecreated) AS DATE) AS timecreated
      FROM player_summaries GROUP BY steamid)
SELECT t.steamid, p.timecreated, t.NumberOfGamesOwned, t.NetWorth, t.TotalPlayTime
FROM t JOIN p ON t.steamid = p.steamid
"""

PLAYER_TOP_GENRE_SQL = """
WITH g AS (SELECT DISTINCT appid, replace(genre, ' ', '') AS genre
           FROM app_genres WHERE genre IS NOT NULL),
c AS (SELECT o.steamid, g.genre, count(*) AS games
      FROM owned_games o JOIN apps a ON o.appid = a.appid JOIN g ON g.appid = o.appid
      GROUP BY o.steamid, g.genre),
r AS (SELECT *, row_number() OVER (PARTITION BY steamid ORDER BY games DESC, genre::BLOB) AS rn FROM c)
SELECT steamid, genre AS top_genre, games::BIGINT AS games FROM r WHERE rn = 1
"""

TOP_PLAYERS_BY_VALUE_SQL = "WITH acc AS (" + ACCOUNT_TABLE_SQL + """),
r AS (SELECT *, row_number() OVER (ORDER BY NetWorth DESC, steamid) AS rank FROM acc WHERE NetWorth IS NOT NULL)
SELECT rank::INTEGER AS rank, steamid, NetWorth, NumberOfGamesOwned, TotalPlayTime FROM r WHERE rank <= 100
"""

UNPLAYED_LIBRARY_VALUE_SQL = """
SELECT o.steamid, count(*)::BIGINT AS NumberOfGames,
       count(*) FILTER (WHERE o.playtime_forever = 0)::BIGINT AS unplayed_games,
       sum(a.price) FILTER (WHERE o.playtime_forever = 0)::DECIMAL(22,2) AS unplayed_value,
       sum(a.price)::DECIMAL(22,2) AS NetWorth,
       CASE WHEN sum(a.price) <> 0 THEN (sum(a.price) FILTER (WHERE o.playtime_forever = 0))::DOUBLE
            / sum(a.price)::DOUBLE END AS unplayed_share
FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid
"""
