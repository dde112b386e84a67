"""Account roll-ups by profile attributes: country and account-creation year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.operators.quality import player_profile_current


def _value_means() -> list:
    return [
        F.try_divide(F.sum("NetWorth").cast("double"), F.count("NetWorth")).alias("mean_networth"),
    ]


def country_value_summary(accounts: DataFrame, player_summaries: DataFrame) -> DataFrame:
    """Per country of the current profile: players, total and mean value, mean games."""
    country = player_profile_current(player_summaries).select("steamid", "loccountrycode")
    return accounts.join(country, "steamid").groupBy("loccountrycode").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("NetWorth").cast("decimal(32,2)").alias("total_networth"),
        *_value_means(),
        F.avg("NumberOfGamesOwned").alias("mean_games"),
    )


def account_age_cohorts(accounts: DataFrame) -> DataFrame:
    """Per account-creation year (null year for unknown): players and mean figures."""
    return accounts.groupBy(F.year("timecreated").alias("year")).agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("NumberOfGamesOwned").alias("mean_games"),
        *_value_means(),
        F.avg("TotalPlayTime").alias("mean_playtime"),
    )


_ACCOUNT_CTE = """
t AS (
  SELECT o.steamid, count(*) AS games, sum(a.price) AS networth, sum(o.playtime_forever) AS playtime
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
p AS (SELECT steamid, CAST(min(timecreated) AS DATE) AS timecreated FROM player_summaries GROUP BY steamid),
acc AS (SELECT t.*, p.timecreated FROM t JOIN p ON p.steamid = t.steamid)
"""

COUNTRY_VALUE_SUMMARY_SQL = "WITH " + _ACCOUNT_CTE + """,
cur AS (SELECT steamid, loccountrycode FROM (
  SELECT *, row_number() OVER (PARTITION BY steamid ORDER BY dateretrieved DESC) AS rn FROM player_summaries)
  WHERE rn = 1)
SELECT cur.loccountrycode, count(*)::BIGINT AS players, sum(acc.networth)::DECIMAL(32,2) AS total_networth,
       sum(acc.networth)::DOUBLE / count(acc.networth) AS mean_networth, avg(acc.games) AS mean_games
FROM acc JOIN cur ON cur.steamid = acc.steamid GROUP BY cur.loccountrycode
"""

ACCOUNT_AGE_COHORTS_SQL = "WITH " + _ACCOUNT_CTE + """
SELECT year(timecreated)::INTEGER AS year, count(*)::BIGINT AS players, avg(games) AS mean_games,
       sum(networth)::DOUBLE / count(networth) AS mean_networth, avg(playtime) AS mean_playtime
FROM acc GROUP BY year(timecreated)
"""
