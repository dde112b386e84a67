"""Whole, exact results when one key holds a third of all rows.

Made-up crawl: one app sits in a third of all ownership rows, one group holds a third of
all memberships and one player is a friend of a third of all players.  Every result is
checked in full against plain Python.
"""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from spendscope.functions import stats
from spendscope.operators import catalog, friends, groups, valuation

PLAYERS = 3000
HOT_APP, HOT_GROUP, HUB = 999, 4242, 1


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    apps = [(a, Decimal(rnd.randint(0, 5000)) / 100) for a in range(1, 200)] + [(HOT_APP, Decimal("0.00"))]
    owned = []
    for p in range(1, PLAYERS + 1):
        owned.append((p, HOT_APP, rnd.randint(0, 50)))
        for _ in range(2):
            owned.append((p, rnd.randint(1, 199), rnd.choice([None, rnd.randint(0, 500)])))
    members = [(p, HOT_GROUP) for p in range(1, PLAYERS + 1)]
    members += [(p, rnd.randint(1, 300)) for p in range(1, PLAYERS + 1) for _ in range(2)]
    friend_rows = [(HUB, p, "friend") for p in range(2, PLAYERS + 1, 3)]
    friend_rows += [(p, p + 1, "friend") for p in range(2, PLAYERS, 7)]
    dfs = {
        "apps": spark.createDataFrame(apps, "appid long, price decimal(12,2)"),
        "owned": spark.createDataFrame(owned, "steamid long, appid long, playtime_forever long"),
        "profiles": spark.createDataFrame([(p, None) for p in range(1, PLAYERS + 1)], "steamid long, timecreated timestamp_ntz"),
        "members": spark.createDataFrame(members, "steamid long, groupid long"),
        "friends": spark.createDataFrame(friend_rows, "steamid_a long, steamid_b long, relationship string"),
    }
    return dfs, dict(apps), owned, members, friend_rows


def python_values(apps, owned):
    value, games, play = defaultdict(lambda: None), defaultdict(int), defaultdict(lambda: None)
    for p, a, t in owned:
        if a in apps:
            games[p] += 1
            if apps[a] is not None:
                value[p] = (value[p] or 0) + apps[a]
            if t is not None:
                play[p] = (play[p] or 0) + t
    return value, games, play


def test_library_value_with_a_hot_app(spark, skewed):
    dfs, apps, owned, _, _ = skewed
    value, games, _ = python_values(apps, owned)
    got = {r.steamid: (r.NumberOfGames, r.NetWorth) for r in valuation.library_value(dfs["owned"], dfs["apps"]).collect()}
    assert got == {p: (games[p], value[p]) for p in games}
    owners = {r.appid: r.owners for r in catalog.owners_per_app(dfs["owned"]).collect()}
    assert owners[HOT_APP] == PLAYERS


def test_group_statistics_with_a_hot_group(spark, skewed):
    dfs, apps, owned, members, _ = skewed
    value, games, play = python_values(apps, owned)
    accounts = valuation.account_table(dfs["owned"], dfs["apps"], dfs["profiles"])
    got = {r.groupid: r for r in groups.group_statistics(accounts, dfs["members"]).collect()}
    hot = [p for p, g in members if g == HOT_GROUP]
    assert got[HOT_GROUP].NumberOfMembers == len(hot)
    assert got[HOT_GROUP].TotalNumberOfGames == sum(games[p] for p in hot)
    assert got[HOT_GROUP].NetWorthOfGroup == sum(value[p] for p in hot if value[p] is not None)
    assert got[HOT_GROUP].TotalPlayTime == sum(play[p] for p in hot if play[p] is not None)
    chunks = groups.groups_players_chunked(accounts, dfs["members"], chunk_size=500).where(
        f"groupid = {HOT_GROUP}"
    ).collect()
    listed = [m for c in sorted(chunks, key=lambda c: c.chunk_no) for m in c.Members]
    assert listed == sorted(hot) and all(len(c.Members) <= 500 for c in chunks)


def test_friends_of_a_hub(spark, skewed):
    dfs, apps, owned, _, friend_rows = skewed
    value, _, _ = python_values(apps, owned)
    accounts = valuation.account_table(dfs["owned"], dfs["apps"], dfs["profiles"])
    got = {r.steamid: (r.friends_with_account, r.mean_friend_networth) for r in friends.friend_value_mean(dfs["friends"], accounts).collect()}
    hub_friends = {b for a, b, _ in friend_rows if a == HUB}
    valued = [value[p] for p in hub_friends if value[p] is not None]
    assert got[HUB][0] == len(hub_friends)
    assert got[HUB][1] == pytest.approx(float(sum(valued)) / len(valued))
    components = {r.steamid: r.component for r in friends.friend_components(dfs["friends"]).collect()}
    assert all(components[p] == HUB for p in hub_friends)


def test_percentiles_with_a_hot_value(spark, skewed):
    dfs, apps, owned, _, _ = skewed
    value, _, _ = python_values(apps, owned)
    lib = valuation.library_value(dfs["owned"], dfs["apps"])
    present = sorted(v for v in value.values() if v is not None)
    probs = ["0.01", "0.25", "0.5", "0.9", "0.999"]
    expected = [present[int((Decimal(p) * len(present)).to_integral_value(rounding="ROUND_CEILING")) - 1] for p in probs]
    assert stats.exact_percentiles(lib, ["NetWorth"], probs).first()["values"] == expected
