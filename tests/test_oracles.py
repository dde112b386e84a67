"""Every query with a SQL statement of what it returns, against DuckDB, on two folders.

``sf0.01`` is the regular data; ``odd`` holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from spendscope.operators import catalog, concentration, friends, groups, models, profiles, quality, signatures, valuation
from spendscope.plans import queries as q
from tests.conftest import data_dir, rows_of, same_rows

CASES = {
    "group_value_concentration": (q.group_value_concentration, concentration.GROUP_VALUE_CONCENTRATION_SQL),
    "value_inequality": (q.value_inequality, concentration.VALUE_INEQUALITY_SQL),
    "library_value": (q.library_value, valuation.LIBRARY_VALUE_SQL),
    "library_value_summary": (q.library_value_summary, q.LIBRARY_VALUE_SUMMARY_SQL),
    "catalog_price_summary": (q.catalog_price_summary, q.CATALOG_PRICE_SUMMARY_SQL),
    "account_table": (q.account_table, valuation.ACCOUNT_TABLE_SQL),
    "account_table_genre_weighted": (q.account_table_genre_weighted, valuation.ACCOUNT_TABLE_GENRE_WEIGHTED_SQL),
    "player_top_genre": (q.player_top_genre, valuation.PLAYER_TOP_GENRE_SQL),
    "app_ownership_stats": (q.app_ownership_stats, catalog.APP_OWNERSHIP_STATS_SQL),
    "top_apps_by_owners": (q.top_apps_by_owners, catalog.TOP_APPS_BY_OWNERS_SQL),
    "genre_value_totals": (q.genre_value_totals, catalog.GENRE_VALUE_TOTALS_SQL),
    "developer_owned_value": (q.developer_owned_value, catalog.DEVELOPER_OWNED_VALUE_SQL),
    "publisher_owned_value": (q.publisher_owned_value, catalog.PUBLISHER_OWNED_VALUE_SQL),
    "achievement_summary_by_app": (q.achievement_summary_by_app, catalog.ACHIEVEMENT_SUMMARY_BY_APP_SQL),
    "country_value_summary": (q.country_value_summary, profiles.COUNTRY_VALUE_SUMMARY_SQL),
    "account_age_cohorts": (q.account_age_cohorts, profiles.ACCOUNT_AGE_COHORTS_SQL),
    "friend_counts": (q.friend_counts, friends.FRIEND_COUNTS_SQL),
    "friend_value_mean": (q.friend_value_mean, friends.FRIEND_VALUE_MEAN_SQL),
    "friend_value_correlations": (q.friend_value_correlations, friends.FRIEND_VALUE_CORRELATIONS_SQL),
    "one_sided_friendships": (q.one_sided_friendships, friends.ONE_SIDED_FRIENDSHIPS_SQL),
    "group_statistics": (q.group_statistics, groups.GROUP_STATISTICS_SQL),
    "users_number_of_groups": (q.users_number_of_groups, groups.USERS_NUMBER_OF_GROUPS_SQL),
    "group_leaderboards": (q.group_leaderboards, groups.GROUP_LEADERBOARDS_SQL),
    "group_metric_summary": (q.group_metric_summary, q.GROUP_METRIC_SUMMARY_SQL),
    "group_stats_extended_summary": (q.group_stats_extended_summary, q.GROUP_STATS_EXTENDED_SUMMARY_SQL),
    "group_signature_games": (q.group_signature_games, signatures.GROUP_SIGNATURE_GAMES_SQL),
    "big_spender_traits": (q.big_spender_traits, signatures.BIG_SPENDER_TRAITS_SQL),
    "group_overlap_top_pairs": (q.group_overlap_top_pairs, groups.GROUP_OVERLAP_TOP_PAIRS_SQL),
    "load_audit": (q.load_audit, quality.LOAD_AUDIT_SQL),
    "table_null_profile": (q.table_null_profile, quality.TABLE_NULL_PROFILE_SQL),
    "ownership_orphans": (q.ownership_orphans, quality.OWNERSHIP_ORPHANS_SQL),
    "players_without_profile": (q.players_without_profile, quality.PLAYERS_WITHOUT_PROFILE_SQL),
    "duplicate_ownership_report": (q.duplicate_ownership_report, quality.DUPLICATE_OWNERSHIP_REPORT_SQL),
    "owned_games_current": (q.owned_games_current, quality.OWNED_GAMES_CURRENT_SQL),
    "player_profile_current": (q.player_profile_current, quality.PLAYER_PROFILE_CURRENT_SQL),
    "persona_name_changes": (q.persona_name_changes, quality.PERSONA_NAME_CHANGES_SQL),
    "population_totals": (q.population_totals, concentration.POPULATION_TOTALS_SQL),
    "account_value_summary": (q.account_value_summary, q.ACCOUNT_VALUE_SUMMARY_SQL),
    "concentration_tails": (q.concentration_tails, concentration.CONCENTRATION_TAILS_SQL),
    "concentration_deciles": (q.concentration_deciles, concentration.CONCENTRATION_DECILES_SQL),
    "concentration_deciles_overlap": (q.concentration_deciles_overlap, concentration.CONCENTRATION_DECILES_OVERLAP_SQL),
    "group_correlations": (q.group_correlations, models.GROUP_CORRELATIONS_SQL),
    "account_correlations": (q.account_correlations, models.ACCOUNT_CORRELATIONS_SQL),
    "account_correlations_zero_filled": (q.account_correlations_zero_filled, models.ACCOUNT_CORRELATIONS_ZERO_FILLED_SQL),
    "account_complete_summary": (q.account_complete_summary, q.ACCOUNT_COMPLETE_SUMMARY_SQL),
    "users_groups_summary": (q.users_groups_summary, q.USERS_GROUPS_SUMMARY_SQL),
    "spend_feature_correlations": (q.spend_feature_correlations, models.SPEND_FEATURE_CORRELATIONS_SQL),
    "spend_model_split": (q.spend_model_split, models.SPEND_MODEL_SPLIT_SQL),
    "spend_curve_terms": (q.spend_curve_terms, models.SPEND_CURVE_TERMS_SQL),
    "spend_curve_whatif": (q.spend_curve_whatif, models.SPEND_CURVE_WHATIF_SQL),
    "genre_price_quartiles": (q.genre_price_quartiles, catalog.GENRE_PRICE_QUARTILES_SQL),
    "top_players_by_value": (q.top_players_by_value, valuation.TOP_PLAYERS_BY_VALUE_SQL),
    "unplayed_library_value": (q.unplayed_library_value, valuation.UNPLAYED_LIBRARY_VALUE_SQL),
    "genre_playtime_share": (q.genre_playtime_share, catalog.GENRE_PLAYTIME_SHARE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, duck, folder, name):
    query, sql = CASES[name]
    actual = rows_of(query(spark, data_dir(folder)))
    expected = duck(folder).sql(sql).fetchall()
    assert same_rows(actual, expected), f"{name} differs on {folder}"
