"""Jobs that write the derived tables and keep the catalog current.

Stages hand tables to each other through storage: a later stage reads what the earlier
one wrote, never a re-derived copy, so the lineage of each stage is one scan deep and a
failed run can simply be rerun (every sink replaces its output).

Derived tables and formats:

=======================  ========  =====================================================
``PlayerNetWorth``        CSV, 1    games and value per player
``PlayerNetWorthSum``     CSV, 1    extended summary of ``PlayerNetWorth``
``PlayerAccountData``     CSV       the account table
``PlayerGamesAndGenres``  Parquet   library list and per-genre counts (arrays need Parquet)
``GroupNetWorth``         CSV, 10   group statistics
``UsersNumberOfGroups``   CSV, 10   group counts with account figures
``GroupsPlayers``         Parquet   member lists per group, at most 10 files
``PlayersGroups``         Parquet   group lists per player, at most 10 files
=======================  ========  =====================================================
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schemas
from spendscope.functions import stats
from spendscope.operators import groups, valuation
from spendscope.operators.quality import nulls_low, owned_order
from spendscope.session import fresh_dir, materialise
from spendscope.sources import dump
from spendscope.sources.files import read_csv, write_clustered, write_csv, write_parquet
from spendscope.sources.tables import Tables

DERIVED_TABLES = [
    "PlayerNetWorth", "PlayerNetWorthSum", "PlayerAccountData", "PlayerGamesAndGenres",
    "GroupNetWorth", "UsersNumberOfGroups", "GroupsPlayers", "PlayersGroups",
]
PLAYER_NET_WORTH_SUM = "summary string, NumberOfGames double, NetWorth double"


def write_library_valuation(spark: SparkSession, t: Tables, out_dir: str) -> None:
    """``PlayerNetWorth`` and its summary, each as one CSV file."""
    write_csv(valuation.library_value(t.owned_games, t.apps), f"{out_dir}/PlayerNetWorth", files=1, key="steamid")
    write_valuation_summary(spark, out_dir)


def write_valuation_summary(spark: SparkSession, out_dir: str) -> None:
    """``PlayerNetWorthSum``, from the written ``PlayerNetWorth``."""
    written = read_csv(spark, f"{out_dir}/PlayerNetWorth", schemas.LIBRARY_VALUE)
    summary = stats.summary(written, ["NumberOfGames", "NetWorth"], stats.EXTENDED_STATS)
    write_csv(summary, f"{out_dir}/PlayerNetWorthSum", files=1)


def write_account_table(spark: SparkSession, t: Tables, out_dir: str) -> None:
    """``PlayerAccountData`` as CSV; reread with ``schemas.ACCOUNT`` it gives the same rows."""
    write_csv(valuation.account_table(t.owned_games, t.apps, t.player_summaries), f"{out_dir}/PlayerAccountData")


def read_accounts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The written ``PlayerAccountData`` table, read with its declared schema."""
    return read_csv(spark, f"{out_dir}/PlayerAccountData", schemas.ACCOUNT)


def write_genre_profile(spark: SparkSession, t: Tables, out_dir: str) -> None:
    """``PlayerGamesAndGenres`` as Parquet, sorted by player."""
    write_clustered(valuation.genre_profile(t.owned_games, t.apps, t.app_genres), f"{out_dir}/PlayerGamesAndGenres", "steamid")


#: Each group table's operator, sink and key.
GROUP_TABLES = {
    "GroupNetWorth": (groups.group_statistics, write_csv, "groupid"),
    "UsersNumberOfGroups": (groups.users_number_of_groups, write_csv, "steamid"),
    "GroupsPlayers": (groups.groups_players, write_parquet, "groupid"),
    "PlayersGroups": (groups.players_groups, write_parquet, "steamid"),
}


def write_group_table(spark: SparkSession, t: Tables, out_dir: str, name: str) -> None:
    """One group table, from the written account table, in at most 10 files."""
    operator, write, key = GROUP_TABLES[name]
    write(operator(read_accounts(spark, out_dir), t.group_members), f"{out_dir}/{name}", files=10, key=key)


def write_group_tables(spark: SparkSession, t: Tables, out_dir: str, workers: int = 4) -> None:
    """Group statistics, per-player group counts and both membership lists.

    All four read the written account table and are independent, so they run as concurrent
    Spark jobs.
    """
    run_concurrently([lambda name=name: write_group_table(spark, t, out_dir, name) for name in GROUP_TABLES], workers)


def run_concurrently(tasks: list, workers: int) -> list:
    """Run independent Spark actions as concurrent jobs; re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return [f.result() for f in [pool.submit(task) for task in tasks]]


def read_derived(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Read one derived table written by ``full_refresh``."""
    path = f"{out_dir}/{name}"
    if name in ("PlayerGamesAndGenres", "GroupsPlayers", "PlayersGroups"):
        return spark.read.parquet(path)
    schema = {
        "PlayerNetWorth": schemas.LIBRARY_VALUE,
        "PlayerNetWorthSum": PLAYER_NET_WORTH_SUM,
        "PlayerAccountData": schemas.ACCOUNT,
        "GroupNetWorth": schemas.GROUP_STATS,
        "UsersNumberOfGroups": schemas.USER_GROUPS,
    }[name]
    return read_csv(spark, path, schema)


def full_refresh(spark: SparkSession, tables_dir: str, out_dir: str, workers: int = 4) -> DataFrame:
    """Rebuild the eight derived tables in ``out_dir`` from a folder of tables and return their row counts."""
    write_derived_tables(spark, Tables(spark, tables_dir), out_dir, workers)
    counts = run_concurrently(
        [lambda name=name: (name, read_derived(spark, out_dir, name).count()) for name in DERIVED_TABLES], workers
    )
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def write_derived_tables(spark: SparkSession, t: Tables, out_dir: str, workers: int = 4) -> None:
    """Write the eight derived tables.

    Stages: valuation, account table and genre profile (independent, run concurrently),
    then the group tables, which read the written account table.  Every sink replaces its
    output, so rerunning after a failure rebuilds the same tables.
    """
    run_concurrently([
        lambda: write_library_valuation(spark, t, out_dir),
        lambda: write_account_table(spark, t, out_dir),
        lambda: write_genre_profile(spark, t, out_dir),
    ], workers)
    write_group_tables(spark, t, out_dir, workers)


#: The ids without which a dumped row means nothing.
REQUIRED_IDS = {
    "owned_games": ["steamid", "appid"], "player_summaries": ["steamid"], "group_members": ["steamid", "groupid"],
    "app_genres": ["appid"],
}
#: The column that holds value in the derived tables that have one.
VALUE_COLUMNS = {
    "PlayerNetWorth": "NetWorth", "PlayerAccountData": "NetWorth", "UsersNumberOfGroups": "NetWorth",
    "GroupNetWorth": "NetWorthOfGroup",
}


def latest_dumped_apps(spark: SparkSession, apps_path: str) -> DataFrame:
    """The catalog of a dump converted to CSV: per app, its last row in the dump."""
    columns = [f.name for f in schemas.RAW_TABLES["apps"].fields]
    position = T.StructType.fromDDL("file string, line_no bigint, tuple_no int")
    rows = read_csv(spark, apps_path, T.StructType([*position.fields, *schemas.RAW_TABLES["apps"].fields]))
    latest = rows.where("appid IS NOT NULL").groupBy("appid").agg(
        F.max_by(F.struct(*columns), F.struct(*position.names)).alias("row")
    )
    return latest.select("row.*")


def refresh_from_dump(spark: SparkSession, lines: DataFrame, out_dir: str, workers: int = 4) -> DataFrame:
    """From the text of a full dump to the eight derived tables in one run.

    All dumped tables are converted to CSV under ``<out_dir>/converted``, beside the quarantine,
    and the tables under ``<out_dir>/derived`` are built from those alone.  Rows without an id are
    ignored, and an app dumped twice counts as in its last row.  Returns each derived table's
    ``row_count`` and the sum of its value column as ``networth``.
    """
    converted, derived = f"{out_dir}/converted", f"{out_dir}/derived"
    written = convert_dump(spark, lines, converted, fmt="csv", tables=list(schemas.DUMP_TABLES), workers=workers)
    stored = Tables(spark, converted)
    frames = {name: stored.table(name).dropna(subset=ids) for name, ids in REQUIRED_IDS.items()}
    frames["apps"] = latest_dumped_apps(spark, written["App_ID_Info"])
    write_derived_tables(spark, Tables(spark, converted, frames), derived, workers)

    def totals(name: str) -> tuple:
        value = F.sum(VALUE_COLUMNS[name]) if name in VALUE_COLUMNS else F.lit(None)
        return (name, *read_derived(spark, derived, name).agg(F.count(F.lit(1)), value.cast("decimal(38,2)")).first())

    rows = run_concurrently([lambda name=name: totals(name) for name in DERIVED_TABLES], workers)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, networth decimal(38,2)")


def full_refresh_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``full_refresh`` into a new folder below the session's shared working folder."""
    return full_refresh(spark, tables_dir, fresh_dir(spark, "derived"))


# -- dump conversion ---------------------------------------------------------------------

CLUSTER_KEYS = {
    "Games": "steamid", "Groups": "steamid", "Friends": "steamid_a", "App_ID_Info": "appid", "Player_Summaries": "steamid", "Games_Genres": "appid", "Games_Developers": "appid",
    "Games_Publishers": "appid", "Achievement_Percentages": "appid",
}


def convert_dump(
    spark: SparkSession, lines: DataFrame, out_dir: str, files: int | None = None,
    fmt: str = "parquet", tables: list[str] | None = None, workers: int = 4,
) -> dict[str, str]:
    """Convert dump lines into typed tables plus the quarantine.

    Decoded tuples are written once and every typed table reads them back; the rejects need a
    second pass over the text.  Each typed table is clustered by its key: rows of one key in one
    file, files in key order, rows sorted by the key as a number.  ``files`` fixes their number,
    which otherwise follows the data; ``fmt="csv"`` writes CSV with a header.  ``tables`` chooses the dump tables to convert
    among those of ``schemas.DUMP_TABLES``, by default all; tuples of other tables go to the quarantine.  Returns the written paths by table; the folder
    can be read as a folder of raw tables.
    """
    names = tables or list(schemas.DUMP_TABLES)
    counts = {name: schemas.DUMP_FIELD_COUNTS[name] for name in names}
    tuples_path = f"{out_dir}/_tuples"
    write_parquet(dump.dump_tuples(lines, counts), tuples_path)
    tuples = spark.read.parquet(tuples_path)
    paths = {name: f"{out_dir}/{schemas.DUMP_TABLES[name]}.{fmt}" for name in names}
    run_concurrently([
        *(lambda name=name: write_clustered(dump.typed_table(tuples, name), paths[name], CLUSTER_KEYS[name], files, fmt)
          for name in names),
        lambda: write_parquet(dump.dump_rejects(lines, counts), f"{out_dir}/_rejects"),
    ], workers)
    return {"tuples": tuples_path, **paths, "rejects": f"{out_dir}/_rejects"}


def dump_to_csv(spark: SparkSession, lines: DataFrame, out_dir: str, workers: int = 4) -> dict[str, str]:
    """Write the decoded texts of all dumped tables as CSV, one folder for each, without loss.

    Unlike ``convert_dump``, nothing is typed: what the dump says stays as it is.  Records with
    the same first field share a file.  Rejects go to ``_rejects``.  Returns the written paths by
    dump table.
    """
    counts = schemas.DUMP_FIELD_COUNTS
    tuples = materialise(dump.dump_tuples(lines, counts), "dump-tuples")

    def write(name: str, path: str) -> None:
        columns = schemas.RAW_TABLES[schemas.DUMP_TABLES[name]].names
        texts = tuples.where(F.col("table_name") == name).select(*(F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(columns)))
        write_clustered(texts, path, columns[0], fmt="csv")

    paths = {name: f"{out_dir}/{table}.csv" for name, table in schemas.DUMP_TABLES.items()}
    run_concurrently([
        *(lambda name=name, path=path: write(name, path) for name, path in paths.items()),
        lambda: write_parquet(dump.dump_rejects(lines, counts), f"{out_dir}/_rejects"),
    ], workers)
    return paths


def merge_latest(current: DataFrame, new_rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` among current and new rows.

    ``order`` is a struct column both sides can evaluate; rows of one key tied on it must be
    equal, so the merge does not depend on which side or which arrival comes first, and
    merging the same rows again changes nothing.  One aggregation keyed by ``keys``.
    """
    columns = current.columns
    both = current.select(*columns, order.alias("_order")).unionByName(
        new_rows.select(*columns, order.alias("_order"))
    )
    latest = both.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("_order")).alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in columns])


def upsert_catalog(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Merge new catalog rows into the catalog by ``appid``.

    Among new rows of one appid, the one latest in the dump (greatest file, line, tuple)
    wins; it replaces the catalog row in all columns.  Other catalog rows stay unchanged.
    Merging the same rows again gives the same catalog.
    """
    columns = [f.name for f in schemas.RAW_TABLES["apps"].fields]
    marked_current = current.select(*columns, F.lit(0).alias("_new"), F.lit(None).cast("string").alias("file"),
                                    F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("int").alias("tuple_no"))
    marked_new = new_rows.where(F.col("appid").isNotNull()).select(*columns, F.lit(1).alias("_new"), "file", "line_no", "tuple_no")
    order = F.struct("_new", "file", "line_no", "tuple_no")
    merged = merge_latest(marked_current, marked_new, ["appid"], order)
    return merged.select(*columns)


def versions(spark: SparkSession, table_dir: str) -> int | None:
    """The latest version number of a table kept as ``v=<n>`` partitions (None if none yet)."""
    try:
        return spark.read.parquet(table_dir).agg(F.max("v")).first()[0]
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_version(spark: SparkSession, table_dir: str, version: int | None = None) -> DataFrame:
    """The rows of one version (the latest by default)."""
    version = versions(spark, table_dir) if version is None else version
    return spark.read.parquet(table_dir).where(F.col("v") == version).drop("v")


def write_version(df: DataFrame, table_dir: str, version: int, key: str) -> None:
    """Write one version, clustered by ``key``; earlier versions stay readable."""
    parts = max(1, df.sparkSession.sparkContext.defaultParallelism)
    write_clustered(df, f"{table_dir}/v={version}", key, parts)


def catalog_version(spark: SparkSession, catalog_dir: str) -> int:
    """The latest version number of a catalog kept as ``v=<n>`` partitions."""
    return versions(spark, catalog_dir)


def read_catalog(spark: SparkSession, catalog_dir: str) -> DataFrame:
    """The current catalog: the rows of its latest version."""
    return read_version(spark, catalog_dir)


def apply_catalog_upsert(spark: SparkSession, catalog_dir: str, lines: DataFrame) -> int:
    """Upsert the App_ID_Info rows of ``lines`` into the catalog kept under ``catalog_dir``.

    The catalog is a series of versions ``v=<n>``; each upsert writes version n+1 from
    version n, so readers of version n are never disturbed and a failed upsert leaves the
    current version intact.  Returns the new version number.
    """
    version = catalog_version(spark, catalog_dir)
    new_rows = dump.typed_table(dump.dump_tuples(lines), "App_ID_Info")
    write_version(upsert_catalog(read_version(spark, catalog_dir, version), new_rows), catalog_dir, version + 1, "appid")
    return version + 1


def upsert_owned_current(spark: SparkSession, current_dir: str, crawl: DataFrame) -> int:
    """Merge one crawl of ``owned_games`` rows into the current-library table.

    Per (steamid, appid) the row with the latest crawl time wins, then the most play time;
    an older row never replaces a newer one and re-merging a crawl changes nothing.  The
    first merge starts the table.  Returns the new version number.
    """
    columns = [f.name for f in schemas.RAW_TABLES["owned_games"].fields]
    version = versions(spark, current_dir)
    crawl = crawl.select(*columns)
    if version is None:
        current = crawl.limit(0)
        version = -1
    else:
        current = read_version(spark, current_dir, version)
    write_version(merge_latest(current, crawl, ["steamid", "appid"], owned_order()), current_dir, version + 1, "steamid")
    return version + 1


def upsert_profile_current(spark: SparkSession, current_dir: str, snapshots: DataFrame) -> int:
    """Merge profile snapshots into the current-profile table: latest crawl time per player."""
    columns = [f.name for f in schemas.RAW_TABLES["player_summaries"].fields]
    version = versions(spark, current_dir)
    snapshots = snapshots.select(*columns)
    if version is None:
        current = snapshots.limit(0)
        version = -1
    else:
        current = read_version(spark, current_dir, version)
    write_version(merge_latest(current, snapshots, ["steamid"], F.struct(nulls_low("dateretrieved"))), current_dir, version + 1, "steamid")
    return version + 1


def start_catalog(apps: DataFrame, catalog_dir: str) -> None:
    """Write the initial catalog version ``v=0`` from an apps table."""
    columns = [f.name for f in schemas.RAW_TABLES["apps"].fields]
    write_version(apps.select(*columns), catalog_dir, 0, "appid")


def catalog_upsert_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a catalog from ``apps``, upsert the dumped App_ID_Info rows, return the result."""
    t = Tables(spark, tables_dir)
    catalog_dir = fresh_dir(spark, "catalog")
    start_catalog(t.apps, catalog_dir)
    apply_catalog_upsert(spark, catalog_dir, t.dump_lines)
    return read_catalog(spark, catalog_dir)
