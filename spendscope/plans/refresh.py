"""Bring the derived tables up to date after a crawl, without rebuilding them.

Only rows of players and groups that the new rows touch are computed again, from all of their raw
rows; every other row is taken over from the written tables.  Nothing is added to an old total, so
new rows may arrive in any order, and merging the same rows again gives the same tables.  The new
state goes to its own folder: the earlier one stays readable, and a run that failed halfway is
simply repeated from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import valuation
from spendscope.plans import jobs
from spendscope.session import materialise
from spendscope.sources.files import write_clustered, write_csv
from spendscope.sources.tables import Tables

#: The raw tables that grow with each crawl; the catalog tables are read whole.
CRAWLED_TABLES = ["owned_games", "player_summaries", "group_members"]
#: The column that identifies a row of each derived table.
KEYS = {name: "steamid" for name in jobs.DERIVED_TABLES} | {
    "PlayerNetWorthSum": "summary", "GroupNetWorth": "groupid", "GroupsPlayers": "groupid",
}


def _only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return rows.join(keys, keys.columns, "left_semi")


def update_derived_tables(
    spark: SparkSession, t: Tables, newer: Tables, earlier_dir: str, out_dir: str, workers: int = 4
) -> None:
    """Write the eight derived tables of ``t`` to ``out_dir``, starting from those in ``earlier_dir``.

    ``t`` holds all rows, ``newer`` those that the tables in ``earlier_dir`` don't know yet.  The
    catalog must be the one that they were made with.
    """
    owners = materialise(newer.owned_games.select("steamid").distinct(), "touched-owners")
    players = materialise(owners.union(newer.player_summaries.select("steamid")).distinct(), "touched-players")
    members = materialise(players.union(newer.group_members.select("steamid")).distinct(), "touched-members")
    # a group changes with its members' accounts, too; all rows of new memberships are among these
    groups = materialise(_only(t.group_members, members).select("groupid").distinct(), "touched-groups")

    def merged(name: str, touched: DataFrame, again: DataFrame) -> DataFrame:
        kept = jobs.read_derived(spark, earlier_dir, name).join(touched, KEYS[name], "left_anti")
        return kept.unionByName(again)

    def library_valuation() -> None:
        again = valuation.library_value(_only(t.owned_games, owners), t.apps)
        write_csv(merged("PlayerNetWorth", owners, again), f"{out_dir}/PlayerNetWorth", files=1, key="steamid")
        jobs.write_valuation_summary(spark, out_dir)

    def accounts() -> None:
        again = valuation.account_table(_only(t.owned_games, players), t.apps, _only(t.player_summaries, players))
        write_csv(merged("PlayerAccountData", players, again), f"{out_dir}/PlayerAccountData")

    def genre_profile() -> None:
        again = valuation.genre_profile(_only(t.owned_games, owners), t.apps, t.app_genres)
        write_clustered(merged("PlayerGamesAndGenres", owners, again), f"{out_dir}/PlayerGamesAndGenres", "steamid")

    def group_table(name: str) -> None:
        operator, write, key = jobs.GROUP_TABLES[name]
        touched = groups if key == "groupid" else members
        again = operator(jobs.read_accounts(spark, out_dir), _only(t.group_members, touched))
        write(merged(name, touched, again), f"{out_dir}/{name}", files=10, key=key)

    jobs.run_concurrently([library_valuation, accounts, genre_profile], workers)
    jobs.run_concurrently([lambda name=name: group_table(name) for name in jobs.GROUP_TABLES], workers)


def _differs(new: Column, old: Column, kind: str) -> Column:
    """Unequal values; doubles only beyond one part in a billion, as sums may be added in another order."""
    unequal = ~new.eqNullSafe(old)
    if kind != "double":
        return unequal
    return unequal & F.coalesce(F.abs(new - old) > F.greatest(F.abs(new), F.abs(old)) * 1e-9, F.lit(True))


def change_report(spark: SparkSession, earlier_dir: str, out_dir: str, workers: int = 4) -> DataFrame:
    """Per derived table: its rows now, and how many of them are new or changed since ``earlier_dir``."""
    def changes(name: str) -> tuple:
        key, now = KEYS[name], jobs.read_derived(spark, out_dir, name)
        values = [(column, kind) for column, kind in now.dtypes if column != key]
        old = jobs.read_derived(spark, earlier_dir, name).select(key, F.struct(*(F.col(f"`{c}`") for c, _ in values)).alias("_old"))
        known = F.col("_old").isNotNull()
        changed = reduce(Column.__or__, [_differs(F.col(f"`{c}`"), F.col("_old").getField(c), kind) for c, kind in values])
        return (name, *now.join(old, key, "left").agg(F.count(F.lit(1)), F.count_if(~known), F.count_if(known & changed)).first())

    rows = jobs.run_concurrently([lambda name=name: changes(name) for name in jobs.DERIVED_TABLES], workers)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added bigint, changed bigint")
