"""Per-app, per-genre and per-firm views of ownership.

Distinct owners per app are counted with a two-level aggregation: first ``(appid,
steamid)`` pairs, then per app.  The free app held by a tenth of all rows therefore never
sends its rows to one task un-combined; both levels are partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.stats import descending, ranked_groups, ranked_top, value_at
from spendscope.operators.valuation import counted_rows


def app_ownership_stats(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """Per owned app: rows, distinct owners, total and unplayed play time, catalog presence."""
    per_pair = owned_games.groupBy("appid", "steamid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("playtime_forever").alias("playtime"),
        F.count_if(F.col("playtime_forever") == 0).alias("unplayed"),
    )
    per_app = per_pair.groupBy("appid").agg(
        F.sum("rows").alias("owned_rows"),
        F.count(F.lit(1)).alias("owners"),
        F.sum("playtime").alias("total_playtime"),
        F.sum("unplayed").alias("never_played_rows"),
    )
    known = apps.select("appid").distinct().withColumn("known", F.lit(True))
    return per_app.join(known, "appid", "left").select(
        "appid", "owned_rows", "owners", "total_playtime", "never_played_rows",
        F.coalesce("known", F.lit(False)).alias("in_catalog"),
    )


def owners_per_app(owned_games: DataFrame) -> DataFrame:
    """Exact distinct owners and rows per app (two-level, skew-safe)."""
    return (
        owned_games.groupBy("appid", "steamid").agg(F.count(F.lit(1)).alias("rows"))
        .groupBy("appid").agg(F.count(F.lit(1)).alias("owners"), F.sum("rows").alias("owned_rows"))
    )


def top_apps_by_owners(owned_games: DataFrame, apps: DataFrame, limit: int = 30) -> DataFrame:
    """The apps owned by most distinct players, with catalog titles; a top-k, not a sort."""
    owners = owners_per_app(owned_games).select("appid", "owners")
    ranked = ranked_top(owners, [*descending(F.col("owners")), F.col("appid")], limit)
    return ranked.join(apps.select("appid", "title"), "appid", "left").select(
        "rank", "appid", "title", "owners"
    )


def approx_distinct_owners_per_app(owned_games: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per app: a HyperLogLog++ estimate of distinct owners, and the exact row count.

    One aggregation with mergeable sketches, the cheap alternative to the exact two-level
    count when a few percent of error is acceptable.  The default standard error of 1%
    keeps estimates well inside 5% of the exact count.
    """
    return owned_games.groupBy("appid").agg(
        F.approx_count_distinct("steamid", relative_sd).cast("long").alias("owners_estimate"),
        F.count(F.lit(1)).alias("owned_rows"),
    )


def genre_value_totals(owned_games: DataFrame, apps: DataFrame, app_genres: DataFrame) -> DataFrame:
    """Per genre of some app: owned copies, owners, catalog value, total and recent play time.

    Rows are first summed per (genre, player), so the owners count is one more partial
    aggregation instead of a distinct aggregate over raw rows.  A genre whose apps nobody
    owns keeps a row with zero copies and null sums.
    """
    pairs = app_genres.where(F.col("genre").isNotNull()).select("appid", "genre").distinct()
    per_player = (
        counted_rows(owned_games, apps)
        .join(pairs, "appid")
        .groupBy("genre", "steamid")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("price").alias("value"),
            F.sum("playtime_forever").alias("playtime"),
            F.sum("playtime_2weeks").alias("recent_playtime"),
        )
    )
    owned = per_player.groupBy("genre").agg(
        F.sum("rows").alias("owned_rows"),
        F.count(F.lit(1)).alias("owners"),
        F.sum("value").cast("decimal(22,2)").alias("value"),
        F.sum("playtime").alias("playtime"),
        F.sum("recent_playtime").alias("recent_playtime"),
    )
    genres = pairs.select("genre").distinct()
    return genres.join(owned, "genre", "left").select(
        "genre",
        F.coalesce("owned_rows", F.lit(0)).cast("long").alias("owned_rows"),
        F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
        "value", "playtime", "recent_playtime",
    )


def genre_playtime_share(owned_games: DataFrame, apps: DataFrame, app_genres: DataFrame) -> DataFrame:
    """Per genre: play time, recent play time and catalog value, with each one's share of the
    totals over all genres (a game with several genres counts in each).

    Comparing a genre's share of play time with its share of value shows where spending and
    engagement part ways.  Shares are null when the total is null or zero.
    """
    totals = genre_value_totals(owned_games, apps, app_genres)
    sums = totals.agg(
        F.struct(
            F.sum("playtime").alias("playtime"),
            F.sum("recent_playtime").alias("recent_playtime"),
            F.sum("value").alias("value"),
        ).alias("all")
    ).scalar()

    def share(part: str):
        whole = sums.getField(part)
        return F.when(whole != 0, F.try_divide(F.col(part).cast("double"), whole.cast("double")))

    return totals.select(
        "genre", "playtime", "recent_playtime", "value",
        share("playtime").alias("playtime_share"),
        share("recent_playtime").alias("recent_playtime_share"),
        share("value").alias("value_share"),
    )


def firm_owned_value(
    owned_games: DataFrame, apps: DataFrame, app_firms: DataFrame, firm_column: str
) -> DataFrame:
    """Per developer or publisher: apps, owned copies, owners and value of those copies.

    Names are trimmed of surrounding white space; case is kept.  Firms whose apps nobody
    owns still get a row with zero copies.
    """
    pairs = app_firms.select("appid", F.btrim(firm_column, F.lit(" \t\n\r\x0b\x0c")).alias(firm_column)).distinct()
    apps_per_firm = pairs.groupBy(firm_column).agg(F.count(F.lit(1)).alias("apps"))
    per_player = (
        counted_rows(owned_games, apps)
        .join(pairs, "appid")
        .groupBy(firm_column, "steamid")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("price").alias("value"))
    )
    owned = per_player.groupBy(firm_column).agg(
        F.sum("rows").alias("owned_rows"),
        F.count(F.lit(1)).alias("owners"),
        F.sum("value").cast("decimal(22,2)").alias("value"),
    )
    return apps_per_firm.join(owned, firm_column, "left").select(
        firm_column,
        "apps",
        F.coalesce("owned_rows", F.lit(0)).cast("long").alias("owned_rows"),
        F.coalesce("owners", F.lit(0)).cast("long").alias("owners"),
        "value",
    )


def genre_price_quartiles(apps: DataFrame, app_genres: DataFrame) -> DataFrame:
    """Per genre: apps, priced apps, and exact minimum, quartiles, maximum and mean price.

    Quartiles are catalog prices at rank ``ceil(p * m)`` of the genre's ``m`` priced apps,
    from one ranked histogram keyed by genre (see ``functions.stats``); an app counts once
    per genre however often the pair is listed, and free apps count at 0.00.
    """
    pairs = app_genres.where(F.col("genre").isNotNull()).select("appid", "genre").distinct()
    priced = pairs.join(apps.select("appid", "price"), "appid")
    ranked = ranked_groups(priced, "genre", "price")
    per_genre = ranked.groupBy(F.col("column").alias("genre")).agg(
        F.sum("n").alias("apps"),
        F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).alias("priced_apps"),
        F.min("v").alias("min_price"),
        value_at("0.25").alias("p25_price"),
        value_at("0.5").alias("median_price"),
        value_at("0.75").alias("p75_price"),
        F.max("v").alias("max_price"),
        F.first("mean", ignorenulls=True).alias("mean_price"),
    )
    return per_genre.select(
        "genre", F.col("apps").cast("long"), F.col("priced_apps").cast("long"),
        *[F.col(c).cast("decimal(12,2)").alias(c) for c in ("min_price", "p25_price", "median_price", "p75_price", "max_price")],
        "mean_price",
    )


def achievement_summary_by_app(achievement_percentages: DataFrame) -> DataFrame:
    """Per app: distinct achievements, rows, and mean/min/max share of owners earning them.

    Achievements per app are bounded by the catalog, so the distinct count is exact here.
    """
    return achievement_percentages.groupBy("appid").agg(
        F.count_distinct("name").alias("achievements"),
        F.count(F.lit(1)).alias("rows"),
        F.avg("percentage").alias("mean_percentage"),
        F.min("percentage").alias("min_percentage"),
        F.max("percentage").alias("max_percentage"),
    )


APP_OWNERSHIP_STATS_SQL = """
SELECT o.appid, count(*)::BIGINT AS owned_rows, count(DISTINCT o.steamid)::BIGINT AS owners,
       sum(o.playtime_forever)::BIGINT AS total_playtime,
       count(*) FILTER (WHERE o.playtime_forever = 0)::BIGINT AS never_played_rows,
       o.appid IN (SELECT appid FROM apps) AS in_catalog
FROM owned_games o GROUP BY o.appid
"""

TOP_APPS_BY_OWNERS_SQL = """
WITH c AS (SELECT appid, count(DISTINCT steamid)::BIGINT AS owners FROM owned_games GROUP BY appid),
r AS (SELECT appid, owners, row_number() OVER (ORDER BY owners DESC, appid) AS rank FROM c)
SELECT r.rank::INTEGER AS rank, r.appid, a.title, r.owners
FROM r LEFT JOIN apps a ON a.appid = r.appid WHERE r.rank <= 30
"""

GENRE_VALUE_TOTALS_SQL = """
WITH g AS (SELECT DISTINCT appid, genre FROM app_genres WHERE genre IS NOT NULL),
o AS (SELECT g.genre, count(*)::BIGINT AS owned_rows, count(DISTINCT o.steamid)::BIGINT AS owners,
             sum(a.price)::DECIMAL(22,2) AS value, sum(o.playtime_forever)::BIGINT AS playtime,
             sum(o.playtime_2weeks)::BIGINT AS recent_playtime
      FROM owned_games o JOIN apps a ON o.appid = a.appid JOIN g ON g.appid = o.appid
      GROUP BY g.genre)
SELECT n.genre, coalesce(o.owned_rows, 0)::BIGINT AS owned_rows, coalesce(o.owners, 0)::BIGINT AS owners,
       o.value, o.playtime, o.recent_playtime
FROM (SELECT DISTINCT genre FROM g) n LEFT JOIN o ON o.genre = n.genre
"""

_FIRM_OWNED_VALUE_SQL = """
WITH f AS (SELECT DISTINCT appid, trim({col}) AS {col} FROM {table}),
n AS (SELECT {col}, count(*)::BIGINT AS apps FROM f GROUP BY {col}),
o AS (SELECT f.{col}, count(*)::BIGINT AS owned_rows, count(DISTINCT g.steamid)::BIGINT AS owners,
             sum(a.price)::DECIMAL(22,2) AS value
      FROM owned_games g JOIN apps a ON g.appid = a.appid JOIN f ON f.appid = g.appid
      GROUP BY f.{col})
SELECT n.{col}, n.apps, coalesce(o.owned_rows, 0)::BIGINT AS owned_rows,
       coalesce(o.owners, 0)::BIGINT AS owners, o.value
FROM n LEFT JOIN o ON o.{col} = n.{col}
"""
DEVELOPER_OWNED_VALUE_SQL = _FIRM_OWNED_VALUE_SQL.format(col="developer", table="app_developers")
PUBLISHER_OWNED_VALUE_SQL = _FIRM_OWNED_VALUE_SQL.format(col="publisher", table="app_publishers")

ACHIEVEMENT_SUMMARY_BY_APP_SQL = """
SELECT appid, count(DISTINCT name)::BIGINT AS achievements, count(*)::BIGINT AS rows,
       avg(percentage) AS mean_percentage, min(percentage) AS min_percentage,
       max(percentage) AS max_percentage
FROM achievement_percentages GROUP BY appid
"""

GENRE_PRICE_QUARTILES_SQL = """
WITH p AS (SELECT DISTINCT g.appid, g.genre, a.price FROM app_genres g JOIN apps a ON a.appid = g.appid
           WHERE g.genre IS NOT NULL),
r AS (SELECT genre, price, row_number() OVER (PARTITION BY genre ORDER BY price) AS rk,
             count(price) OVER (PARTITION BY genre) AS m FROM p WHERE price IS NOT NULL)
SELECT p.genre, count(*)::BIGINT AS apps, count(p.price)::BIGINT AS priced_apps,
       min(p.price)::DECIMAL(12,2) AS min_price,
       (SELECT price FROM r WHERE r.genre = p.genre AND rk = ceil(0.25 * m))::DECIMAL(12,2) AS p25_price,
       (SELECT price FROM r WHERE r.genre = p.genre AND rk = ceil(0.5 * m))::DECIMAL(12,2) AS median_price,
       (SELECT price FROM r WHERE r.genre = p.genre AND rk = ceil(0.75 * m))::DECIMAL(12,2) AS p75_price,
       max(p.price)::DECIMAL(12,2) AS max_price, avg(p.price::DOUBLE) AS mean_price
FROM p GROUP BY p.genre
"""

GENRE_PLAYTIME_SHARE_SQL = "WITH t AS (" + GENRE_VALUE_TOTALS_SQL + """),
s AS (SELECT sum(playtime) AS p, sum(recent_playtime) AS r, sum(value) AS v FROM t)
SELECT t.genre, t.playtime, t.recent_playtime, t.value,
       CASE WHEN s.p <> 0 THEN t.playtime::DOUBLE / s.p::DOUBLE END AS playtime_share,
       CASE WHEN s.r <> 0 THEN t.recent_playtime::DOUBLE / s.r::DOUBLE END AS recent_playtime_share,
       CASE WHEN s.v <> 0 THEN t.value::DOUBLE / s.v::DOUBLE END AS value_share
FROM t, s
"""
