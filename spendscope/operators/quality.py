"""Load audits, data-quality reports and current-state views of re-crawled tables.

The crawl re-fetches some libraries and profiles later, keeps exact copies of some rows and
references apps and players missing elsewhere.  These operators measure that, and build
the "current" tables where each key keeps its latest row.  Latest-row selection uses
``max_by`` over a struct ordering key, an aggregate with a partial step, rather than a
window that would sort every row of a key in one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def load_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts of the valuation inputs and profiles without an account creation time.

    ``tables`` maps a table name to its DataFrame, in output order.  The profile table
    (``player_summaries``) also reports null ``timecreated``; others report null.
    """
    parts = []
    for name, df in tables.items():
        if name == "player_summaries":
            null_created = F.count_if(F.col("timecreated").isNull()).cast("long")
        else:
            null_created = F.lit(None).cast("long")
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            null_created.alias("null_timecreated"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in key order (all columns by default): a top-k, not a full sort."""
    keys = order_by or df.columns
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def table_null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows and nulls, one scan per table.

    Empty strings and the text ``NULL`` are values, not nulls.
    """
    parts = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
        )
        cells = [
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("rows").alias("rows"), F.col(f"n{i}").cast("long").alias("nulls"),
            )
            for i, c in enumerate(df.columns)
        ]
        parts.append(agg.select(F.inline(F.array(*cells))))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ownership_orphans(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Owned apps missing from the catalog, with affected rows and players."""
    orphans = owned_games.join(apps.select("appid"), "appid", "left_anti")
    return (
        orphans.groupBy("appid", "steamid").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("appid").agg(F.sum("rows").alias("owned_rows"), F.count(F.lit(1)).alias("owners"))
    )


def players_without_profile(owned_games: DataFrame, player_summaries: DataFrame) -> DataFrame:
    """Players who own games but have no profile row, with their rows and distinct apps."""
    per_pair = owned_games.groupBy("steamid", "appid").agg(F.count(F.lit(1)).alias("rows"))
    per_player = per_pair.groupBy("steamid").agg(
        F.sum("rows").alias("owned_rows"), F.count(F.lit(1)).alias("apps")
    )
    return per_player.join(player_summaries.select("steamid"), "steamid", "left_anti")


def duplicate_ownership_report(owned_games: DataFrame) -> DataFrame:
    """Player-app pairs listed more than once: rows, distinct crawl times and exact copies.

    Exact copies are rows minus distinct full rows, with nulls comparing equal (as
    ``groupBy`` treats them).
    """
    full = owned_games.groupBy(*owned_games.columns).agg(F.count(F.lit(1)).alias("copies"))
    return (
        full.groupBy("steamid", "appid")
        .agg(
            F.sum("copies").alias("rows"),
            F.count_distinct("dateretrieved").alias("retrievals"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("rows") > 1)
        .select(
            "steamid", "appid", "rows", "retrievals",
            (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
        )
    )


def nulls_low(c: str) -> Column:
    """An ordering key for ``c`` in which null sorts below every value."""
    return F.struct(F.col(c).isNotNull(), F.col(c))


def owned_order() -> Column:
    """Latest crawl first, then most play time, then most recent play time; nulls lowest."""
    return F.struct(nulls_low("dateretrieved"), nulls_low("playtime_forever"), nulls_low("playtime_2weeks"))


def owned_games_current(owned_games: DataFrame) -> DataFrame:
    """One current row per (player, app): latest crawl, then most play time (nulls lowest).

    The result does not depend on arrival order: the chosen row is the maximum of a total
    order on (dateretrieved, playtime_forever, playtime_2weeks), and rows tied on all three
    are equal in every column.
    """
    row = F.struct(*[F.col(c) for c in owned_games.columns])
    latest = owned_games.groupBy("steamid", "appid").agg(F.max_by(row, owned_order()).alias("r"))
    return latest.select("r.*")


def player_profile_current(player_summaries: DataFrame) -> DataFrame:
    """One current profile per player: the snapshot with the latest crawl time."""
    row = F.struct(*[F.col(c) for c in player_summaries.columns])
    latest = player_summaries.groupBy("steamid").agg(F.max_by(row, F.col("dateretrieved")).alias("r"))
    return latest.select("r.*")


def persona_name_changes(player_summaries: DataFrame) -> DataFrame:
    """Each change of display name between a player's successive distinct snapshots.

    Snapshots are few per player (one per crawl), so a window per player is bounded.
    """
    snaps = player_summaries.select("steamid", "dateretrieved", "personaname").distinct()
    w = Window.partitionBy("steamid").orderBy("dateretrieved")
    with_prev = snaps.withColumn("old_name", F.lag("personaname").over(w)).withColumn(
        "has_prev", F.lag("dateretrieved").over(w).isNotNull()
    )
    return with_prev.where(
        F.col("has_prev") & ~F.col("old_name").eqNullSafe(F.col("personaname"))
    ).select(
        "steamid", F.col("dateretrieved").alias("changed_at"), "old_name", F.col("personaname").alias("new_name")
    )


LOAD_AUDIT_SQL = """
SELECT 'owned_games' AS table_name, count(*)::BIGINT AS row_count, NULL::BIGINT AS null_timecreated FROM owned_games
UNION ALL SELECT 'apps', count(*), NULL FROM apps
UNION ALL SELECT 'player_summaries', count(*), count(*) FILTER (WHERE timecreated IS NULL) FROM player_summaries
UNION ALL SELECT 'app_genres', count(*), NULL FROM app_genres
"""

OWNERSHIP_ORPHANS_SQL = """
SELECT appid, count(*)::BIGINT AS owned_rows, count(DISTINCT steamid)::BIGINT AS owners
FROM owned_games WHERE appid NOT IN (SELECT appid FROM apps) GROUP BY appid
"""

PLAYERS_WITHOUT_PROFILE_SQL = """
SELECT steamid, count(*)::BIGINT AS owned_rows, count(DISTINCT appid)::BIGINT AS apps
FROM owned_games WHERE steamid NOT IN (SELECT steamid FROM player_summaries) GROUP BY steamid
"""

DUPLICATE_OWNERSHIP_REPORT_SQL = """
WITH d AS (SELECT steamid, appid, playtime_2weeks, playtime_forever, dateretrieved, count(*) AS c
           FROM owned_games GROUP BY ALL)
SELECT steamid, appid, sum(c)::BIGINT AS rows, count(DISTINCT dateretrieved)::BIGINT AS retrievals,
       (sum(c) - count(*))::BIGINT AS exact_copies
FROM d GROUP BY steamid, appid HAVING sum(c) > 1
"""

OWNED_GAMES_CURRENT_SQL = """
SELECT steamid, appid, playtime_2weeks, playtime_forever, dateretrieved FROM (
  SELECT *, row_number() OVER (PARTITION BY steamid, appid
    ORDER BY dateretrieved DESC NULLS LAST, playtime_forever DESC NULLS LAST, playtime_2weeks DESC NULLS LAST) AS rn
  FROM owned_games) WHERE rn = 1
"""

PLAYER_PROFILE_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY steamid ORDER BY dateretrieved DESC) AS rn
  FROM player_summaries) WHERE rn = 1
"""

PERSONA_NAME_CHANGES_SQL = """
WITH s AS (SELECT DISTINCT steamid, dateretrieved, personaname FROM player_summaries),
l AS (SELECT *, lag(personaname) OVER w AS old_name, lag(dateretrieved) OVER w AS prev
      FROM s WINDOW w AS (PARTITION BY steamid ORDER BY dateretrieved))
SELECT steamid, dateretrieved AS changed_at, old_name, personaname AS new_name
FROM l WHERE prev IS NOT NULL AND old_name IS DISTINCT FROM personaname
"""


def _null_profile_sql(tables: list[str]) -> str:
    from spendscope.schemas import RAW_TABLES

    parts = [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*)::BIGINT AS rows, "
        f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS nulls FROM {t}"
        for t in tables
        for f in RAW_TABLES[t].fields
    ]
    return "\nUNION ALL ".join(parts)


TABLE_NULL_PROFILE_SQL = _null_profile_sql(
    ["owned_games", "apps", "player_summaries", "app_genres", "group_members", "friends"]
)
