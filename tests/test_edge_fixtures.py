"""Accounts, genres and groups on a tiny hand-built crawl with known answers.

Made-up data: player k has the id 76561190000000000 + k, so passing an id through a double
would merge neighbours.  App 30 has no price, app 40 no genre, app 99 is not in the catalog,
player 5 has a profile but no games, and player 7 has games but no profile.
"""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from spendscope.operators import groups, valuation

BASE = 76561190000000000


def pid(k: int) -> int:
    return BASE + k


@pytest.fixture(scope="module")
def crawl(spark):
    apps = spark.createDataFrame(
        [(10, Decimal("10.00")), (20, Decimal("20.00")), (30, None), (40, Decimal("5.00")), (50, Decimal("0.00"))],
        "appid long, price decimal(12,2)",
    )
    genres = spark.createDataFrame(
        [(10, "Action"), (10, "RPG"), (20, "Action"), (30, "Indie"), (50, "Free to Play")], "appid long, genre string"
    )
    owned = spark.createDataFrame(
        [(pid(1), 10, 100), (pid(1), 20, 50), (pid(2), 10, None), (pid(2), 40, 30), (pid(3), 30, 5),
         (pid(4), 40, 7), (pid(4), 99, 1), (pid(7), 50, 9)],
        "steamid long, appid long, playtime_forever long",
    )
    created = [(1, "2010-01-02"), (2, None), (3, "2011-05-06"), (4, "2012-07-08"), (5, "2013-09-10")]
    players = spark.createDataFrame(
        [(pid(k), datetime.datetime.fromisoformat(d) if d else None) for k, d in created],
        "steamid long, timecreated timestamp_ntz",
    )
    members = spark.createDataFrame(
        [(pid(1), 100), (pid(2), 100), (pid(5), 100), (pid(1), 200), (pid(3), 200), (pid(5), 300)],
        "steamid long, groupid long",
    )
    return apps, genres, owned, players, members


def by_player(rows, width):
    return {r[0] - BASE: tuple(r[1:width]) for r in rows}


def test_library_value(crawl):
    apps, _, owned, _, _ = crawl
    got = by_player(valuation.library_value(owned, apps).collect(), 3)
    assert got == {1: (2, 30), 2: (2, 15), 3: (1, None), 4: (1, 5), 7: (1, 0)}


def test_account_table(crawl):
    apps, genres, owned, players, _ = crawl
    rows = valuation.account_table(owned, apps, players).collect()
    got = {r.steamid - BASE: (r.NumberOfGamesOwned, r.NetWorth, r.TotalPlayTime) for r in rows}
    assert got == {1: (2, 30, 150), 2: (2, 15, 30), 3: (1, None, 5), 4: (1, 5, 7)}
    assert {r.steamid - BASE: r.timecreated for r in rows}[2] is None
    weighted = valuation.account_table(owned, apps, players, genres, genre_weighted=True).collect()
    got = {r.steamid - BASE: (r.NumberOfGamesOwned, r.NetWorth, r.TotalPlayTime) for r in weighted}
    assert got == {1: (3, 40, 250), 2: (2, 20, None), 3: (1, None, 5)}


def test_lookup_does_not_match_neighbours(crawl):
    apps, _, owned, players, _ = crawl
    accounts = valuation.account_table(owned, apps, players)
    assert [r.steamid for r in valuation.player_lookup(accounts, pid(2)).collect()] == [pid(2)]
    assert valuation.player_lookup(accounts, pid(6)).count() == 0


def test_genre_profile(crawl):
    apps, genres, owned, _, _ = crawl
    profile = {r.steamid - BASE: r for r in valuation.genre_profile(owned, apps, genres).collect()}
    cells = {
        (k, g): getattr(r, g)
        for k, r in profile.items()
        for g in ("Action", "RPG", "Indie", "FreetoPlay")
        if getattr(r, g)
    }
    assert cells == {(1, "Action"): 2, (1, "RPG"): 1, (2, "Action"): 1, (2, "RPG"): 1, (3, "Indie"): 1, (7, "FreetoPlay"): 1}
    assert {k: r.Games for k, r in profile.items()} == {1: [10, 20], 2: [10, 40], 3: [30], 4: [40], 7: [50]}
    weighted = {r.steamid - BASE: r.Games for r in valuation.genre_profile(owned, apps, genres, genre_weighted=True).collect()}
    assert weighted == {1: [10, 10, 20], 2: [10, 10], 3: [30], 7: [50]}


def test_group_tables(crawl):
    apps, _, owned, players, members = crawl
    accounts = valuation.account_table(owned, apps, players)
    stats = {r.groupid: tuple(r)[1:] for r in groups.group_statistics(accounts, members).collect()}
    assert stats == {
        100: (2, 22.5, Decimal("45.00"), 2.0, 4, 90.0, 180),
        200: (2, 30.0, Decimal("30.00"), 1.5, 3, 77.5, 155),
    }
    lists = {r.groupid: [m - BASE for m in r.Members] for r in groups.groups_players(accounts, members).collect()}
    assert lists == {100: [1, 2], 200: [1, 3]}
    per_player = {r.steamid - BASE: (r.groups, r.NumberOfGroups) for r in groups.players_groups(accounts, members).collect()}
    assert per_player == {1: ([100, 200], 2), 2: ([100], 1), 3: ([200], 1)}
    counts = {r.steamid - BASE: r.NumberOfGroups for r in groups.users_number_of_groups(accounts, members).collect()}
    assert counts == {1: 2, 2: 1, 3: 1}
