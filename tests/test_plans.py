"""Physical plans: built-in expressions only, top-k for leaderboards, pruned scans."""

from __future__ import annotations

import pytest

from spendscope.plans import queries as q
from tests.conftest import data_dir

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

LAZY_QUERIES = [
    "library_value", "library_value_summary", "catalog_price_summary", "account_table", "account_table_genre_weighted",
    "genre_profile", "player_top_genre", "app_ownership_stats", "top_apps_by_owners", "genre_value_totals",
    "developer_owned_value", "publisher_owned_value", "achievement_summary_by_app", "approx_distinct_owners_per_app",
    "genre_price_quartiles", "country_value_summary", "account_age_cohorts", "friend_counts", "friend_value_mean",
    "one_sided_friendships", "group_statistics", "users_number_of_groups", "groups_players", "players_groups",
    "group_leaderboards", "group_metric_summary", "group_stats_extended_summary", "dump_tuples",
    "dump_games_to_table", "dump_rejects", "dump_conversion_audit", "load_audit", "table_null_profile",
    "ownership_orphans", "players_without_profile", "duplicate_ownership_report", "owned_games_current",
    "player_profile_current", "persona_name_changes", "population_totals", "account_value_summary",
    "concentration_tails", "concentration_deciles", "approx_value_quantiles", "group_correlations",
    "account_correlations", "spend_feature_correlations", "spend_model_split", "spend_curve_whatif",
    "top_players_by_value", "unplayed_library_value", "genre_playtime_share", "groups_players_chunked",
]


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or a frame, i.e. without partition keys."""
    found = []
    for piece in plan.split("windowspecdefinition(")[1:]:
        first = piece.split(",", 1)[0]
        if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
            found.append(piece[:120])
    return found


@pytest.mark.parametrize("name", LAZY_QUERIES)
def test_no_python_and_every_window_partitioned(spark, capsys, name):
    plan = plan_text(getattr(q, name)(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert unpartitioned_windows(plan) == []


def test_leaderboards_use_top_k(spark, capsys):
    plan = plan_text(q.group_leaderboards(spark, data_dir("sf0.001")), capsys)
    assert plan.count("TakeOrderedAndProject") >= 3


def test_scans_are_pruned_and_filtered(spark, capsys):
    plan = plan_text(q.player_lookup(spark, data_dir("sf0.001"), 76561197960265728), capsys)
    assert "EqualTo(steamid,76561197960265728)" in plan
    assert "ReadSchema: struct<steamid:bigint,appid:bigint,playtime_forever:bigint>" in plan
    assert "ReadSchema: struct<appid:bigint,price:decimal(12,2)>" in plan


def test_account_join_reuses_the_aggregates_partitioning(spark, capsys):
    # without broadcasts, as for player-sized tables at scale
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")
    previous = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        q.account_table(spark, data_dir("sf0.001")).explain()
        plan = capsys.readouterr().out
    finally:
        for k, v in previous.items():
            spark.conf.set(k, v)
    assert "SortMergeJoin" in plan
    # one exchange per steamid aggregate; the join between them adds none
    assert plan.count("Exchange hashpartitioning(steamid") == 2
