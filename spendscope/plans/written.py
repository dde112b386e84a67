"""Queries answered from tables that the jobs have written.

Each function writes what its job writes into a new folder below the session's shared working
folder, and returns the table as read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.plans import jobs, refresh
from spendscope.session import fresh_dir
from spendscope.sources.files import read_csv_texts
from spendscope.sources.inference import column_types
from spendscope.sources.tables import Tables


def library_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``PlayerNetWorth``: games and value per player."""
    out_dir = fresh_dir(spark, "valuation")
    jobs.write_library_valuation(spark, Tables(spark, tables_dir), out_dir)
    return jobs.read_derived(spark, out_dir, "PlayerNetWorth")


def library_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``PlayerNetWorthSum``: the extended summary of ``PlayerNetWorth``."""
    out_dir = fresh_dir(spark, "valuation")
    jobs.write_library_valuation(spark, Tables(spark, tables_dir), out_dir)
    return jobs.read_derived(spark, out_dir, "PlayerNetWorthSum")


def account_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``PlayerAccountData``: the account table."""
    out_dir = fresh_dir(spark, "accounts")
    jobs.write_account_table(spark, Tables(spark, tables_dir), out_dir)
    return jobs.read_accounts(spark, out_dir)


def _group_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    out_dir, tables = fresh_dir(spark, "groups"), Tables(spark, tables_dir)
    jobs.write_account_table(spark, tables, out_dir)
    jobs.write_group_table(spark, tables, out_dir, name)
    return jobs.read_derived(spark, out_dir, name)


def group_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``GroupNetWorth``: statistics of each group."""
    return _group_table(spark, tables_dir, "GroupNetWorth")


def users_number_of_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``UsersNumberOfGroups``: group counts beside account figures."""
    return _group_table(spark, tables_dir, "UsersNumberOfGroups")


def groups_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``GroupsPlayers``: the members of each group."""
    return _group_table(spark, tables_dir, "GroupsPlayers")


def players_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``PlayersGroups``: the groups of each player."""
    return _group_table(spark, tables_dir, "PlayersGroups")


def _converted(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    written = jobs.convert_dump(spark, Tables(spark, tables_dir).dump_lines, fresh_dir(spark, "dump"))
    return spark.read.parquet(written[name])


def dump_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded tuples of a dump conversion."""
    return _converted(spark, tables_dir, "tuples")


def dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine of a dump conversion."""
    return _converted(spark, tables_dir, "rejects")


def dump_games_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ownership rows converted from dump text."""
    return _converted(spark, tables_dir, "Games")


def dump_groups_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership rows converted from dump text."""
    return _converted(spark, tables_dir, "Groups")


def dump_friends_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list entries converted from dump text."""
    return _converted(spark, tables_dir, "Friends")


def dump_apps_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rows converted from dump text."""
    return _converted(spark, tables_dir, "App_ID_Info")


def dump_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of a full dump as read back from its CSV tables: ``table_name, fields``."""
    written = jobs.dump_to_csv(spark, Tables(spark, tables_dir).full_dump_lines, fresh_dir(spark, "dump-csv"))

    def records(name: str, path: str) -> DataFrame:
        texts = read_csv_texts(spark, path)
        return texts.select(F.lit(name).alias("table_name"), F.array(*texts.columns).alias("fields"))

    return reduce(DataFrame.unionByName, [records(name, path) for name, path in written.items()])


def csv_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type of every column of a converted dump, found from all values of its CSV tables."""
    written = jobs.dump_to_csv(spark, Tables(spark, tables_dir).full_dump_lines, fresh_dir(spark, "dump-csv"))
    found = [column_types(read_csv_texts(spark, path)).select(F.lit(name).alias("table_name"), "*") for name, path in written.items()]
    return reduce(DataFrame.unionByName, found)


def refresh_from_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts and value of the derived tables built from the text of a full dump alone."""
    return jobs.refresh_from_dump(spark, Tables(spark, tables_dir).full_dump_lines, fresh_dir(spark, "from-dump"))


def refresh_after_crawl(spark: SparkSession, tables_dir: str, since: str = "2019-08-01") -> DataFrame:
    """What the rows crawled from ``since`` on added and changed in each derived table.

    The tables are first written from the earlier rows alone and then updated with the newer ones.
    """
    t = Tables(spark, tables_dir)
    before = F.coalesce(F.col("dateretrieved") < F.lit(since).cast("timestamp_ntz"), F.lit(False))
    crawled = {name: t.table(name) for name in refresh.CRAWLED_TABLES}
    earlier = Tables(spark, tables_dir, {name: rows.where(before) for name, rows in crawled.items()})
    newer = Tables(spark, tables_dir, {name: rows.where(~before) for name, rows in crawled.items()})
    earlier_dir, out_dir = fresh_dir(spark, "before-crawl"), fresh_dir(spark, "after-crawl")
    jobs.write_derived_tables(spark, earlier, earlier_dir)
    refresh.update_derived_tables(spark, t, newer, earlier_dir, out_dir)
    return refresh.change_report(spark, earlier_dir, out_dir)


def owned_games_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-library table after an upsert of all crawled rows."""
    current_dir = fresh_dir(spark, "owned-current")
    jobs.upsert_owned_current(spark, current_dir, Tables(spark, tables_dir).owned_games)
    return jobs.read_version(spark, current_dir)


def player_profile_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-profile table after an upsert of all snapshots."""
    current_dir = fresh_dir(spark, "profile-current")
    jobs.upsert_profile_current(spark, current_dir, Tables(spark, tables_dir).player_summaries)
    return jobs.read_version(spark, current_dir)


def lookup(table: DataFrame, steamid: int) -> DataFrame:
    """The rows of a written table for one player; ids compare as 64-bit integers."""
    return table.where(F.col("steamid") == F.lit(steamid).cast("long"))


def written_table_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The smallest player id's row in ``PlayerNetWorth``, answered from the written table alone."""
    table = library_value(spark, tables_dir)
    smallest = table.agg(F.min("steamid")).first()[0]
    return lookup(table, smallest)
