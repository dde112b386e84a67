"""Every analysis as a function of a session and a folder of raw tables.

Each function reads the tables it needs from ``tables_dir`` (one ``<name>.parquet`` per
table), composes the operators and returns a lazy DataFrame; nothing is collected.  The
account table and group statistics are built once per query from the raw tables, so every
figure traces back to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope.functions import stats
from spendscope.operators import catalog, concentration, firms, friends, groups, libraries, models, periods, profiles, quality
from spendscope.operators import recommendations, segments, signatures, valuation
from spendscope.session import fresh_dir, materialise
from spendscope.sources import dump
from spendscope.sources.tables import Tables


def _accounts(t: Tables) -> DataFrame:
    return valuation.account_table(t.owned_games, t.apps, t.player_summaries)


def _group_stats(t: Tables) -> DataFrame:
    return groups.group_statistics(_accounts(t), t.group_members)


def _user_groups(t: Tables) -> DataFrame:
    return groups.users_number_of_groups(_accounts(t), t.group_members)


def _written_user_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Written once, as a model is fitted on them in several passes and then scores them."""
    return materialise(_user_groups(Tables(spark, tables_dir)), "user-groups")


# -- valuation ---------------------------------------------------------------------------

def library_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games owned and summed catalog price per player."""
    t = Tables(spark, tables_dir)
    return valuation.library_value(t.owned_games, t.apps)


def library_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended summary of library sizes and values."""
    t = Tables(spark, tables_dir)
    return stats.summary(valuation.library_value(t.owned_games, t.apps), ["NumberOfGames", "NetWorth"], stats.EXTENDED_STATS)


def catalog_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default summary of catalog prices."""
    t = Tables(spark, tables_dir)
    return stats.summary(t.apps, ["price"], stats.SUMMARY_STATS)


def account_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-player account table: creation date, games, value and play time."""
    return _accounts(Tables(spark, tables_dir))


def account_table_genre_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account table with each game counted once per genre row of its app."""
    t = Tables(spark, tables_dir)
    return valuation.account_table(t.owned_games, t.apps, t.player_summaries, t.app_genres, genre_weighted=True)


def player_lookup(spark: SparkSession, tables_dir: str, steamid: int) -> DataFrame:
    """The account rows of one player."""
    return valuation.player_lookup(_accounts(Tables(spark, tables_dir)), steamid)


def top_players_by_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most valuable accounts."""
    return valuation.top_players_by_value(_accounts(Tables(spark, tables_dir)))


def unplayed_library_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player, never-played games and their share of library value."""
    t = Tables(spark, tables_dir)
    return valuation.unplayed_library_value(t.owned_games, t.apps)


def genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: library size, sorted library and games per genre."""
    t = Tables(spark, tables_dir)
    return valuation.genre_profile(t.owned_games, t.apps, t.app_genres)


def genre_profile_genre_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The genre profile with each game counted once per genre row of its app."""
    t = Tables(spark, tables_dir)
    return valuation.genre_profile(t.owned_games, t.apps, t.app_genres, genre_weighted=True)


def value_percentiles_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of library value for each month and all days, from stored daily summaries."""
    t, path = Tables(spark, tables_dir), fresh_dir(spark, "daily-values")
    periods.write_daily_summaries(periods.daily_value_summaries(t.owned_games, t.apps), path)
    return periods.monthly_percentiles(spark, path)


def player_top_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's genre with the most owned games."""
    t = Tables(spark, tables_dir)
    return valuation.player_top_genre(t.owned_games, t.apps, t.app_genres)


# -- catalog -----------------------------------------------------------------------------

def app_ownership_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owned app: rows, distinct owners, total and unplayed play time, catalog presence."""
    t = Tables(spark, tables_dir)
    return catalog.app_ownership_stats(t.owned_games, t.apps)


def top_apps_by_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 apps with the most distinct owners, with catalog titles."""
    t = Tables(spark, tables_dir)
    return catalog.top_apps_by_owners(t.owned_games, t.apps)


def genre_value_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: owned copies, owners, catalog value, total and recent play time."""
    t = Tables(spark, tables_dir)
    return catalog.genre_value_totals(t.owned_games, t.apps, t.app_genres)


def developer_owned_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per developer (trimmed name): apps, owned copies, owners and their catalog value."""
    t = Tables(spark, tables_dir)
    return catalog.firm_owned_value(t.owned_games, t.apps, t.app_developers, "developer")


def publisher_owned_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per publisher (trimmed name): apps, owned copies, owners and their catalog value."""
    t = Tables(spark, tables_dir)
    return catalog.firm_owned_value(t.owned_games, t.apps, t.app_publishers, "publisher")


def firm_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of developer and publisher names that probably mean the same firm."""
    t = Tables(spark, tables_dir)
    return firms.firm_spellings(t.app_developers, t.app_publishers)


def achievement_summary_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: achievements, rows and mean, lowest and highest share of owners earning them."""
    t = Tables(spark, tables_dir)
    return catalog.achievement_summary_by_app(t.achievement_percentages)


def genre_playtime_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per genre: play time, recent play time and value with their shares of all genres."""
    t = Tables(spark, tables_dir)
    return catalog.genre_playtime_share(t.owned_games, t.apps, t.app_genres)


def genre_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact catalog price quartiles per genre."""
    t = Tables(spark, tables_dir)
    return catalog.genre_price_quartiles(t.apps, t.app_genres)


def approx_distinct_owners_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: an estimate of distinct owners (HyperLogLog, well within 5%) and exact rows."""
    t = Tables(spark, tables_dir)
    return catalog.approx_distinct_owners_per_app(t.owned_games)


# -- profiles ----------------------------------------------------------------------------

def country_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country of the current profile: accounts, total and mean value, mean games."""
    t = Tables(spark, tables_dir)
    return profiles.country_value_summary(_accounts(t), t.player_summaries)


def account_age_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per account-creation year: accounts and their mean games, value and play time."""
    return profiles.account_age_cohorts(_accounts(Tables(spark, tables_dir)))


# -- friends -----------------------------------------------------------------------------

def friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: distinct friends, merging both directions of the friend lists."""
    return friends.friend_counts(Tables(spark, tables_dir).friends)


def friend_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: the smallest id of its friendship community and the community size."""
    return friends.friend_components(Tables(spark, tables_dir).friends)


def friend_value_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: friends with an account row and their mean library value."""
    t = Tables(spark, tables_dir)
    return friends.friend_value_mean(t.friends, _accounts(t))


def friend_value_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike friends are in library value, games owned and play time."""
    t = Tables(spark, tables_dir)
    return friends.friend_value_correlations(t.friends, _accounts(t))


def player_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's influence in the friendship graph."""
    return friends.player_influence(Tables(spark, tables_dir).friends)


def friend_circle_closeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each player's friends are friends with each other."""
    return friends.friend_circle_closeness(Tables(spark, tables_dir).friends)


def game_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten games for each player, learned from 70% of all owned pairs."""
    t = Tables(spark, tables_dir)
    pairs = recommendations.learned_from(recommendations.owned_pairs(t.owned_games, t.apps))
    return recommendations.recommend_games(materialise(pairs, "learned-pairs"))


def games_owned_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of paid games that at least 1% of players own together."""
    t = Tables(spark, tables_dir)
    return libraries.games_owned_together(t.owned_games, t.apps)


def near_equal_libraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players whose paid games are nearly the same as another player's."""
    t = Tables(spark, tables_dir)
    return libraries.near_equal_libraries(t.owned_games, t.apps)


def player_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's segment, from small spenders to big ones."""
    return segments.player_segments(_accounts(Tables(spark, tables_dir)))


def friend_community_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Account value gathered in each friendship community."""
    t = Tables(spark, tables_dir)
    return friends.friend_community_value(t.friends, _accounts(t))


def one_sided_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Friend-list entries the other player's list does not confirm, with first listing time."""
    return friends.one_sided_friendships(Tables(spark, tables_dir).friends)


# -- groups ------------------------------------------------------------------------------

def group_value_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of all group-member value held by the top 1% and 10% of groups."""
    return concentration.group_value_concentration(_group_stats(Tables(spark, tables_dir)))


def value_inequality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini coefficient of library value, overall and within each country."""
    t = Tables(spark, tables_dir)
    return concentration.value_inequality(_accounts(t), quality.player_profile_current(t.player_summaries))


def table_preview(spark: SparkSession, tables_dir: str, name: str = "owned_games", rows: int = 10) -> DataFrame:
    """The first rows of a raw table, to check that it was read properly."""
    return quality.preview(Tables(spark, tables_dir).table(name), rows)


def group_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: members with an account row and the mean and total of their value, games, play time."""
    return _group_stats(Tables(spark, tables_dir))


def users_number_of_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player in a group: group count with the account's games, play time and value."""
    return _user_groups(Tables(spark, tables_dir))


def groups_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group: member ids ascending (repeats kept) and their number."""
    t = Tables(spark, tables_dir)
    return groups.groups_players(_accounts(t), t.group_members)


def groups_players_chunked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member lists per group in id-ordered chunks of at most 100,000 ids."""
    t = Tables(spark, tables_dir)
    return groups.groups_players_chunked(_accounts(t), t.group_members)


def players_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player: group ids ascending (repeats kept) and their number."""
    t = Tables(spark, tables_dir)
    return groups.players_groups(_accounts(t), t.group_members)


def group_leaderboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 30 groups by members, by average member value and by total value."""
    return groups.group_leaderboards(_group_stats(Tables(spark, tables_dir)))


def group_metric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default summary of group size, average member value and group value."""
    cols = ["AverageMemberNetWorth", "NetWorthOfGroup", "NumberOfMembers"]
    return stats.summary(_group_stats(Tables(spark, tables_dir)), cols, stats.SUMMARY_STATS)


def group_stats_extended_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended summary of the group statistics over groups with no missing value."""
    complete = models.complete_rows(_group_stats(Tables(spark, tables_dir)))
    return stats.summary(complete, models.GROUP_METRICS, stats.EXTENDED_STATS)


def group_overlap_top_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 30 pairs of groups sharing the most distinct members."""
    return groups.group_overlap_top_pairs(Tables(spark, tables_dir).group_members)


# -- dump conversion ---------------------------------------------------------------------

def dump_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted INSERT tuple of the dump text, with decoded field texts."""
    return dump.dump_tuples(Tables(spark, tables_dir).dump_lines)


def _typed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return dump.typed_table(dump.dump_tuples(Tables(spark, tables_dir).dump_lines), name)


def dump_games_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Games dump tuples as a typed ownership table."""
    return _typed(spark, tables_dir, "Games")


def dump_groups_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Groups dump tuples as a typed membership table."""
    return _typed(spark, tables_dir, "Groups")


def dump_friends_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Friends dump tuples as a typed friend-list table."""
    return _typed(spark, tables_dir, "Friends")


def dump_apps_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The App_ID_Info dump tuples as a typed catalog table."""
    return _typed(spark, tables_dir, "App_ID_Info")


def dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump tuples with the wrong field count and unterminated INSERT lines, with the reason."""
    return dump.dump_rejects(Tables(spark, tables_dir).dump_lines)


def dump_conversion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dump file: lines, INSERT lines, accepted and rejected tuples, unterminated lines."""
    return dump.conversion_audit(Tables(spark, tables_dir).dump_lines)


# -- quality and current state -----------------------------------------------------------

def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the valuation inputs and profiles without a creation time."""
    t = Tables(spark, tables_dir)
    return quality.load_audit({
        "owned_games": t.owned_games, "apps": t.apps,
        "player_summaries": t.player_summaries, "app_genres": t.app_genres,
    })


def table_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and nulls per column of the raw tables, as stored."""
    names = ["owned_games", "apps", "player_summaries", "app_genres", "group_members", "friends"]
    return quality.table_null_profile({n: spark.read.parquet(f"{tables_dir.rstrip('/')}/{n}.parquet") for n in names})


def ownership_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owned apps missing from the catalog, with affected rows and players."""
    t = Tables(spark, tables_dir)
    return quality.ownership_orphans(t.owned_games, t.apps)


def players_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players who own games but have no profile row."""
    t = Tables(spark, tables_dir)
    return quality.players_without_profile(t.owned_games, t.player_summaries)


def duplicate_ownership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player-app pairs listed more than once: rows, crawl times, exact copies."""
    return quality.duplicate_ownership_report(Tables(spark, tables_dir).owned_games)


def owned_games_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per player and app across repeated crawls."""
    return quality.owned_games_current(Tables(spark, tables_dir).owned_games)


def player_profile_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest profile snapshot of every player."""
    return quality.player_profile_current(Tables(spark, tables_dir).player_summaries)


def persona_name_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change of display name between successive profile snapshots."""
    return quality.persona_name_changes(Tables(spark, tables_dir).player_summaries)


# -- concentration -----------------------------------------------------------------------

def population_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts and total library value, the concentration report's denominators."""
    return concentration.population_totals(_accounts(Tables(spark, tables_dir)))


def account_value_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended summary of accounts' games, value and play time, up to the 99.9th percentile."""
    cols = ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"]
    return stats.summary(_accounts(Tables(spark, tables_dir)), cols, stats.EXTENDED_STATS_999)


def concentration_tails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and value strictly below and above each tail percentile of library value."""
    return concentration.concentration_tails(_accounts(Tables(spark, tables_dir)))


def concentration_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and value in ten disjoint bands between the value deciles."""
    return concentration.concentration_deciles(_accounts(Tables(spark, tables_dir)))


def concentration_deciles_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decile bands closed at both ends, rows on a break counting in both bands."""
    return concentration.concentration_deciles(_accounts(Tables(spark, tables_dir)), overlap=True)


def approx_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate value percentiles from one mergeable sketch."""
    return concentration.approx_value_quantiles(_accounts(Tables(spark, tables_dir)))


# -- correlations and models -------------------------------------------------------------

def group_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group size against average member value, games and play time, over complete groups."""
    return models.group_correlations(_group_stats(Tables(spark, tables_dir)))


def account_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play time against games and value, over rows where both are present."""
    return models.account_correlations(_accounts(Tables(spark, tables_dir)))


def account_correlations_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play time against games and value, missing values read as zero."""
    return models.account_correlations(_accounts(Tables(spark, tables_dir)), zero_filled=True)


def account_complete_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended summary of accounts with no missing value."""
    complete = models.complete_rows(_accounts(Tables(spark, tables_dir)))
    return stats.summary(complete, ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"], stats.EXTENDED_STATS)


def users_groups_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended summary of group counts, games, play time and value of players in groups."""
    cols = ["NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime", "NetWorth"]
    return stats.summary(_user_groups(Tables(spark, tables_dir)), cols, stats.EXTENDED_STATS)


def spend_feature_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Library value against group count, games and play time, over complete rows."""
    return models.spend_feature_correlations(_user_groups(Tables(spark, tables_dir)))


def spend_model_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every player in a group with its hash bucket and train/test part."""
    return models.spend_model_split(_user_groups(Tables(spark, tables_dir)))


def spend_model_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and coefficients of the least-squares spend model, fitted on the training part."""
    path = fresh_dir(spark, "spend-model")
    models.save_spend_model(models.fit_spend_model(_written_user_groups(spark, tables_dir)), path)
    return models.model_terms(models.load_spend_model(path), spark)


def spend_model_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard errors and 95% intervals of the spend model's terms."""
    user_groups = _written_user_groups(spark, tables_dir)
    return models.spend_model_certainty(user_groups, models.fit_spend_model(user_groups))


def spend_model_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete test rows with actual and predicted library value."""
    user_groups = _written_user_groups(spark, tables_dir)
    return models.spend_model_holdout(user_groups, models.fit_spend_model(user_groups))


def spend_model_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE, MAE and R squared of the spend model on the test part."""
    return models.holdout_error(spend_model_holdout(spark, tables_dir))


def spend_curve_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and slope of library value on group count."""
    return models.spend_curve_terms(_user_groups(Tables(spark, tables_dir)))


def spend_curve_whatif(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted library value at fixed group counts from the one-feature curve."""
    return models.spend_curve_whatif(_user_groups(Tables(spark, tables_dir)))


# -- what sets players apart -------------------------------------------------------------

def group_signature_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per group, the ten games its members own more often than players in general."""
    t = Tables(spark, tables_dir)
    return signatures.group_signature_games(t.owned_games, t.apps, t.group_members)


def big_spender_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the top 1% of spenders differ from all other players, trait by trait."""
    t = Tables(spark, tables_dir)
    return signatures.big_spender_traits(t.owned_games, t.apps, t.player_summaries, t.app_genres, t.group_members, t.friends)


# -- statements of the results in SQL (DuckDB, over views named after the raw tables) ------

def _summary_sql(source: str, columns: list[str], stat_names: list[str]) -> str:
    """Rank-based summary in SQL: p% is the value at row ``ceil(p * m)`` of the sorted values."""
    long_form = " UNION ALL ".join(f"SELECT '{c}' AS col, {c}::DOUBLE AS v FROM src" for c in columns)
    pct = {s: s[:-1] for s in stat_names if s.endswith("%")}
    pct_cols = ", ".join(
        f"max(CASE WHEN rk = ceil(({p}::DECIMAL(10,4) / 100) * m) THEN v END) AS \"{s}\"" for s, p in pct.items()
    )
    moment = {"count": "cnt", "mean": "mean", "stddev": "sd", "min": "mn", "max": "mx"}
    selects = []
    for s in stat_names:
        source_col = f'"{s}"' if s in pct else moment[s]
        cells = ", ".join(f"max(CASE WHEN col = '{c}' THEN {source_col} END) AS {c}" for c in columns)
        selects.append(f"SELECT '{s}' AS summary, {cells} FROM r")
    return f"""
WITH src AS ({source}),
long AS ({long_form}),
nn AS (SELECT col, v, row_number() OVER (PARTITION BY col ORDER BY v) AS rk,
              count(*) OVER (PARTITION BY col) AS m FROM long WHERE v IS NOT NULL),
a AS (SELECT col, count(v)::DOUBLE AS cnt, avg(v) AS mean, stddev_samp(v) AS sd, min(v) AS mn, max(v) AS mx
      FROM long GROUP BY col),
p AS (SELECT col{', ' + pct_cols if pct_cols else ''} FROM nn GROUP BY col),
r AS (SELECT a.*{', ' + ', '.join(f'p."{s}"' for s in pct) if pct else ''} FROM a LEFT JOIN p ON p.col = a.col)
{' UNION ALL '.join(selects)}
"""


def _no_nulls(source: str, columns: list[str]) -> str:
    return f"SELECT * FROM ({source}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in columns)


_ACCOUNT_COLUMNS = ["steamid", "timecreated", "NumberOfGamesOwned", "NetWorth", "TotalPlayTime"]

LIBRARY_VALUE_SUMMARY_SQL = _summary_sql(valuation.LIBRARY_VALUE_SQL, ["NumberOfGames", "NetWorth"], stats.EXTENDED_STATS)
CATALOG_PRICE_SUMMARY_SQL = _summary_sql("SELECT price FROM apps", ["price"], stats.SUMMARY_STATS)
GROUP_METRIC_SUMMARY_SQL = _summary_sql(
    groups.GROUP_STATISTICS_SQL, ["AverageMemberNetWorth", "NetWorthOfGroup", "NumberOfMembers"], stats.SUMMARY_STATS
)
GROUP_STATS_EXTENDED_SUMMARY_SQL = _summary_sql(
    _no_nulls(groups.GROUP_STATISTICS_SQL, ["groupid", *models.GROUP_METRICS]), models.GROUP_METRICS, stats.EXTENDED_STATS
)
USERS_GROUPS_SUMMARY_SQL = _summary_sql(
    groups.USERS_NUMBER_OF_GROUPS_SQL, ["NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime", "NetWorth"],
    stats.EXTENDED_STATS,
)
ACCOUNT_VALUE_SUMMARY_SQL = _summary_sql(
    valuation.ACCOUNT_TABLE_SQL, ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"], stats.EXTENDED_STATS_999
)
ACCOUNT_COMPLETE_SUMMARY_SQL = _summary_sql(
    _no_nulls(valuation.ACCOUNT_TABLE_SQL, _ACCOUNT_COLUMNS), ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"],
    stats.EXTENDED_STATS,
)
