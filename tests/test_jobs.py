"""Jobs that write tables: full refresh, dump conversion and catalog upsert."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spendscope import schemas
from spendscope.operators import valuation
from spendscope.plans import jobs, written
from spendscope.plans import queries as q
from spendscope.sources import dump
from spendscope.sources.files import read_csv, write_csv
from spendscope.sources.tables import Tables
from tests.conftest import data_dir, rows_of, same_rows


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path)


def test_full_refresh_counts_and_formats(spark, out_dir):
    folder = data_dir("sf0.01")
    counts = dict(rows_of(jobs.full_refresh(spark, folder, out_dir)))
    assert list(counts) == jobs.DERIVED_TABLES
    assert counts["PlayerNetWorth"] == q.library_value(spark, folder).count()
    assert counts["PlayerNetWorthSum"] == 12
    assert counts["PlayerAccountData"] == q.account_table(spark, folder).count()
    assert counts["PlayerGamesAndGenres"] == q.genre_profile(spark, folder).count()
    assert counts["GroupNetWorth"] == q.group_statistics(spark, folder).count()
    assert counts["UsersNumberOfGroups"] == q.users_number_of_groups(spark, folder).count()
    assert counts["GroupsPlayers"] == counts["GroupNetWorth"]
    assert counts["PlayersGroups"] == counts["UsersNumberOfGroups"]
    assert len(glob.glob(f"{out_dir}/PlayerNetWorth/*.csv")) == 1
    assert len(glob.glob(f"{out_dir}/PlayerNetWorthSum/*.csv")) == 1
    assert len(glob.glob(f"{out_dir}/GroupNetWorth/*.csv")) <= 10
    assert len(glob.glob(f"{out_dir}/GroupsPlayers/*.parquet")) <= 10
    # a second run replaces the tables and gives the same counts
    again = dict(rows_of(jobs.full_refresh(spark, folder, out_dir)))
    assert again == counts


def test_account_csv_round_trip(spark, out_dir):
    accounts = q.account_table(spark, data_dir("odd"))
    write_csv(accounts, f"{out_dir}/acc")
    back = read_csv(spark, f"{out_dir}/acc", schemas.ACCOUNT)
    assert back.schema == schemas.ACCOUNT
    assert same_rows(rows_of(back), rows_of(accounts))


def test_genre_profile_zero_fills_and_counts_once(spark):
    # made-up catalog: app 10 has two genres (listed twice), app 30 none, app 40 a null genre
    apps = spark.createDataFrame([(10, 1.0), (20, 2.0), (30, 3.0), (40, 4.0)], "appid long, price double").withColumn(
        "price", F.col("price").cast("decimal(12,2)"))
    genres = spark.createDataFrame(
        [(10, "Action"), (10, "Action"), (10, "Free to Play"), (20, "Action"), (40, None)], "appid long, genre string")
    owned = spark.createDataFrame(
        [(1, 10), (1, 20), (1, 10), (2, 30), (3, 40), (4, 99)], "steamid long, appid long").withColumn(
        "playtime_forever", F.lit(1).cast("long"))
    prof = {r.steamid: r for r in valuation.genre_profile(owned, apps, genres).collect()}
    assert set(prof) == {1, 2, 3}
    assert prof[1].NumberOfGamesOwned == 3 and prof[1].Games == [10, 10, 20]
    assert prof[1].Action == 3 and prof[1].FreetoPlay == 2
    assert prof[2].Action == 0 and prof[2].FreetoPlay == 0
    top = {r.steamid: (r.top_genre, r.games) for r in valuation.player_top_genre(owned, apps, genres).collect()}
    assert top == {1: ("Action", 3)}


def test_dump_conversion_clusters_by_key(spark, out_dir):
    t = Tables(spark, data_dir("sf0.01"))
    paths = jobs.convert_dump(spark, t.dump_lines, out_dir, files=3)
    games = spark.read.parquet(paths["Games"])
    assert same_rows(rows_of(games), rows_of(q.dump_games_to_table(spark, data_dir("sf0.01"))))
    ranges = []
    for path in sorted(glob.glob(f"{paths['Games']}/*.parquet")):
        ids = pq.read_table(path, columns=["steamid"]).column("steamid").to_pylist()
        if ids:
            assert ids == sorted(ids, key=lambda v: (v is None, v or 0))
            ranges.append((ids[0], ids[-1]))
    keyed = [r for r in ranges if r[0] is not None]
    for (_, hi), (lo, _) in zip(keyed, keyed[1:]):
        assert hi is None or lo is None or hi < lo
    rejects = spark.read.parquet(paths["rejects"])
    assert rejects.count() == q.dump_rejects(spark, data_dir("sf0.01")).count()


def test_catalog_upsert_replaces_and_is_idempotent(spark, out_dir):
    t = Tables(spark, data_dir("odd"))
    catalog_dir = os.path.join(out_dir, "catalog")
    jobs.start_catalog(t.apps, catalog_dir)
    jobs.apply_catalog_upsert(spark, catalog_dir, t.dump_lines)
    first = rows_of(jobs.read_catalog(spark, catalog_dir))
    jobs.apply_catalog_upsert(spark, catalog_dir, t.dump_lines)
    second = rows_of(jobs.read_catalog(spark, catalog_dir))
    assert same_rows(first, second)
    new = {r.appid: r for r in q.dump_apps_to_table(spark, data_dir("odd")).where("appid IS NOT NULL").collect()}
    latest = {}
    for r in sorted(new.values(), key=lambda r: (r.file, r.line_no, r.tuple_no)):
        latest[r.appid] = r
    merged = {r.appid: r for r in jobs.read_catalog(spark, catalog_dir).collect()}
    old = {r.appid: r for r in t.apps.collect()}
    assert set(merged) == set(old) | set(latest)
    cols = [f.name for f in schemas.RAW_TABLES["apps"].fields]
    for appid, row in merged.items():
        source = latest.get(appid) or old[appid]
        assert [row[c] for c in cols] == [source[c] for c in cols]


def test_current_tables_keep_the_newest_row(spark, out_dir, duck):
    from spendscope.operators import quality

    t = Tables(spark, data_dir("odd"))
    owned = t.owned_games
    # crawls arrive in two parts, the later-retrieved half first, then everything again
    late = owned.where("dateretrieved >= '2019-07-01'")
    early = owned.where("dateretrieved < '2019-07-01'")
    current_dir = os.path.join(out_dir, "owned_current")
    for part in (late, early, owned):
        jobs.upsert_owned_current(spark, current_dir, part)
    got = rows_of(jobs.read_version(spark, current_dir))
    assert same_rows(got, rows_of(quality.owned_games_current(owned)))
    profile_dir = os.path.join(out_dir, "profile_current")
    for part in (t.player_summaries.where("dateretrieved >= '2019-07-01'"), t.player_summaries):
        jobs.upsert_profile_current(spark, profile_dir, part)
    assert same_rows(rows_of(jobs.read_version(spark, profile_dir)), rows_of(quality.player_profile_current(t.player_summaries)))


def test_spend_model_round_trip(spark, out_dir):
    from spendscope.operators import models

    ug = q.users_number_of_groups(spark, data_dir("sf0.01"))
    model = models.fit_spend_model(ug)
    path = os.path.join(out_dir, "model")
    models.save_spend_model(model, path)
    loaded = models.load_spend_model(path)
    a = rows_of(models.spend_model_holdout(ug, model))
    b = rows_of(models.spend_model_holdout(ug, loaded))
    assert same_rows(a, b)


def test_dump_export_as_clustered_csv(spark, out_dir):
    t = Tables(spark, data_dir("sf0.01"))
    paths = jobs.convert_dump(spark, t.dump_lines, out_dir, fmt="csv")
    schema = "file string, line_no bigint, tuple_no int, steamid bigint, appid bigint, playtime_2weeks bigint, playtime_forever bigint, dateretrieved timestamp_ntz"
    back = spark.read.option("header", True).schema(schema).csv(paths["Games"])
    assert same_rows(rows_of(back), rows_of(q.dump_games_to_table(spark, data_dir("sf0.01"))))


def test_preview_is_a_deterministic_top_k(spark):
    from spendscope.operators import quality

    accounts = q.account_table(spark, data_dir("sf0.01"))
    a = rows_of(quality.preview(accounts, 10, ["steamid"]))
    b = rows_of(quality.preview(accounts.repartition(7), 10, ["steamid"]))
    assert a == b == sorted(rows_of(accounts))[:10]


def _dumped(spark, folder, name):
    tuples = dump.dump_tuples(Tables(spark, data_dir(folder)).full_dump_lines, schemas.DUMP_FIELD_COUNTS)
    return dump.typed_table(tuples, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_from_dump_needs_nothing_but_the_dump(spark, out_dir, folder):
    got = {r.table_name: r for r in jobs.refresh_from_dump(spark, Tables(spark, data_dir(folder)).full_dump_lines, out_dir).collect()}
    assert list(got) == jobs.DERIVED_TABLES
    last = {}
    for row in sorted(_dumped(spark, folder, "App_ID_Info").collect(), key=lambda r: (r.file, r.line_no, r.tuple_no)):
        if row.appid is not None:
            last[row.appid] = row.price
    libraries = {}
    for row in _dumped(spark, folder, "Games").collect():
        if row.steamid is not None and row.appid in last:
            libraries.setdefault(row.steamid, []).append(last[row.appid])
    assert got["PlayerNetWorth"].row_count == got["PlayerGamesAndGenres"].row_count == len(libraries)
    assert got["PlayerNetWorth"].networth == sum(price for prices in libraries.values() for price in prices if price is not None)
    profiles = {r.steamid for r in _dumped(spark, folder, "Player_Summaries").collect()}
    assert got["PlayerAccountData"].row_count == len(profiles & set(libraries))
    assert got["PlayerNetWorthSum"].networth is None and got["GroupNetWorth"].networth is not None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dump_to_csv_loses_nothing(spark, folder):
    tuples = dump.dump_tuples(Tables(spark, data_dir(folder)).full_dump_lines, schemas.DUMP_FIELD_COUNTS)
    back = Counter((r.table_name, tuple(r.fields)) for r in written.dump_to_csv(spark, data_dir(folder)).collect())
    assert back == Counter((r.table_name, tuple(r.fields)) for r in tuples.collect())
    assert len({name for name, _ in back}) == 9


def test_queries_read_csv_tables(spark, out_dir):
    t = Tables(spark, data_dir("odd"))
    for name in ("owned_games", "apps", "player_summaries"):
        write_csv(t.table(name), f"{out_dir}/{name}.csv")
    assert same_rows(rows_of(q.account_table(spark, out_dir)), rows_of(q.account_table(spark, data_dir("odd"))))
    assert same_rows(rows_of(Tables(spark, out_dir).apps), rows_of(t.apps))


def test_dump_conversion_of_every_crawler_table(spark, out_dir):
    # made-up dump lines for the profile, genre and achievement tables
    profile = ("76561190000000001,'Ann','https://example.invalid/1','a.jpg','am.jpg','af.jpg',1,3,1,"
               "'2019-03-01 10:00:00',1,NULL,103582790000000001,'2010-01-02 03:04:05',NULL,NULL,NULL,NULL,"
               "'DE',NULL,NULL,'2019-03-05 00:00:00'")
    lines = spark.createDataFrame([
        ("p.sql", 1, f"INSERT INTO `Player_Summaries` VALUES ({profile});"),
        ("g.sql", 1, "INSERT INTO `Games_Genres` VALUES (10,'Action'),(10,'Free to Play'),(20,NULL);"),
        ("a.sql", 1, "INSERT INTO `Achievement_Percentages` VALUES (10,'ACH_WIN_1',12.5),(10,'ACH_WIN_2',NULL);"),
    ], "file string, line_no long, line string")
    paths = jobs.convert_dump(spark, lines, out_dir)
    people = spark.read.parquet(paths["Player_Summaries"]).collect()
    assert len(people) == 1 and people[0].steamid == 76561190000000001 and people[0].loccountrycode == "DE"
    assert people[0].primaryclanid == 103582790000000001 and people[0].realname is None
    genres = sorted(rows_of(spark.read.parquet(paths["Games_Genres"]).select("appid", "genre")), key=str)
    assert genres == sorted([(10, "Action"), (10, "Free to Play"), (20, None)], key=str)
    ach = sorted(rows_of(spark.read.parquet(paths["Achievement_Percentages"]).select("name", "percentage")))
    assert ach == [("ACH_WIN_1", 12.5), ("ACH_WIN_2", None)]
    assert spark.read.parquet(paths["rejects"]).count() == 0
    some = jobs.convert_dump(spark, lines, os.path.join(out_dir, "some"), tables=["Games", "Games_Genres"])
    assert spark.read.parquet(some["rejects"]).count() == 3


def test_genres_without_owned_copies_keep_a_row(spark):
    from spendscope.operators import catalog

    # made-up catalog: genre Racing belongs only to app 30, which nobody owns
    apps = spark.createDataFrame([(10, Decimal("5.00")), (30, Decimal("9.00"))], "appid long, price decimal(12,2)")
    genres = spark.createDataFrame([(10, "Action"), (30, "Racing"), (30, None)], "appid long, genre string")
    owned = spark.createDataFrame([(1, 10, 3, None)], "steamid long, appid long, playtime_forever long, playtime_2weeks long")
    got = {r.genre: tuple(r)[1:] for r in catalog.genre_value_totals(owned, apps, genres).collect()}
    assert got == {"Action": (1, 1, Decimal("5.00"), 3, None), "Racing": (0, 0, None, None, None)}


def test_csv_keeps_any_text(spark, out_dir):
    from spendscope.sources.files import read_csv, write_csv

    texts = [None, "", "NULL", "  D ", 'a "quoted" \\ one', "line\nbreak\r\nand\ttab", ",", "\\", '\\"', "\n", '"', "漢字 😀"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, title string")
    write_csv(df, f"{out_dir}/texts")
    assert {r.id: r.title for r in read_csv(spark, f"{out_dir}/texts", df.schema).collect()} == dict(enumerate(texts))
