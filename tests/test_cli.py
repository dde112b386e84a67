"""The command line, run in-process against the test session."""

from __future__ import annotations

import os

from spendscope import __main__ as cli
from spendscope.plans import queries as q
from spendscope.sources.tables import read_table
from tests.conftest import data_dir, rows_of, same_rows


def test_every_simple_query_is_offered():
    names = cli.query_names()
    assert "account_table" in names and "concentration_tails" in names
    assert "player_lookup" not in names


def test_query_command_writes_the_result(spark, tmp_path):
    out = str(tmp_path / "lv")
    assert cli.main(["query", "library_value", "--tables", data_dir("sf0.01"), "--out", out], spark=spark) == 0
    assert same_rows(rows_of(spark.read.parquet(out)), rows_of(q.library_value(spark, data_dir("sf0.01"))))


def test_convert_dump_command_reads_sql_files(spark, tmp_path, capsys):
    lines = sorted(rows_of(read_table(spark, data_dir("odd"), "dump_lines")), key=lambda r: (r[0], r[1]))
    sql = tmp_path / "sql"
    sql.mkdir()
    by_file = {}
    for file, _, line in lines:
        by_file.setdefault(file, []).append(line)
    for file, texts in by_file.items():
        (sql / file).write_text("\n".join(texts) + "\n", encoding="utf-8")
    out = str(tmp_path / "converted")
    assert cli.main(["convert-dump", "--input", str(sql), "--out", out], spark=spark) == 0
    assert "Games" in capsys.readouterr().out
    games = spark.read.parquet(os.path.join(out, "owned_games.parquet"))
    assert same_rows(rows_of(games), rows_of(q.dump_games_to_table(spark, data_dir("odd"))))


def test_sql_views(spark):
    from spendscope.plans.views import register_views

    names = register_views(spark, data_dir("sf0.01"), prefix="t_")
    assert "t_accounts" in names and "t_owned_games" in names
    top = spark.sql("SELECT steamid, NetWorth FROM t_accounts WHERE NetWorth IS NOT NULL ORDER BY NetWorth DESC, steamid LIMIT 5")
    accounts = [(r.steamid, r.NetWorth) for r in q.account_table(spark, data_dir("sf0.01")).collect() if r.NetWorth is not None]
    assert rows_of(top) == sorted(accounts, key=lambda r: (-r[1], r[0]))[:5]
