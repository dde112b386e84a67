"""Recommendations, games owned together and near-equal libraries against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from spendscope.operators.libraries import _meeting_keys, near_equal_libraries
from spendscope.operators.recommendations import recommend_games
from spendscope.plans import queries as q
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def libraries(duck, folder, paid):
    """The distinct catalogued games of each player."""
    found = defaultdict(set)
    rows = duck(folder).sql(f"SELECT steamid, appid FROM owned_games JOIN apps USING (appid) WHERE {'price > 0' if paid else 'true'}").fetchall()
    for steamid, appid in rows:
        found[steamid].add(appid)
    return found


def bucket(steamid, appid):
    return int(hashlib.md5(f"42:{steamid}:{appid}".encode()).hexdigest()[:8], 16) % 100


@pytest.mark.parametrize("folder", FOLDERS)
def test_recommendations_find_held_out_games(spark, duck, folder):
    owned = libraries(duck, folder, paid=False)
    kept = {s: {a for a in games if bucket(s, a) < 70} for s, games in owned.items()}
    kept = {s: games for s, games in kept.items() if games}
    popularity = Counter(a for games in kept.values() for a in games)
    order = sorted(popularity, key=lambda a: (-popularity[a], a))
    found = defaultdict(list)
    for r in sorted(q.game_recommendations(spark, data_dir(folder)).collect(), key=lambda r: r["rank"]):
        found[r.steamid].append((r["rank"], r.appid, r.score))
    assert set(found) == set(kept)
    hits = usual = 0
    for steamid, rows in found.items():
        ranks, games, scores = zip(*rows)
        assert ranks == tuple(range(1, min(10, len(order) - len(kept[steamid])) + 1)) and list(scores) == sorted(scores, reverse=True)
        assert len(set(games)) == len(games) and not kept[steamid] & set(games) and set(games) <= set(order)
        hidden = owned[steamid] - kept[steamid]
        hits += len(hidden & set(games))
        usual += len(hidden & set([a for a in order if a not in kept[steamid]][:10]))
    assert hits >= 0.95 * usual


def test_recommendations_follow_taste(spark):
    """Two tastes with ten games each: nobody is recommended the other one's before their own."""
    pairs = [(s, 100 * (s % 2) + g) for s in range(200) for g in range(10) if (s // 2 + g) % 3]
    found = recommend_games(spark.createDataFrame(pairs, "steamid long, appid long"), top=2).collect()
    owned = set(pairs)
    assert len(found) == 400 and all(r.appid // 100 == r.steamid % 2 and (r.steamid, r.appid) not in owned for r in found)


def test_suggestions_are_shuffled_once(spark):
    """Every suggested game of every player is far more than the input, so it must not be dealt out again."""
    pairs = spark.createDataFrame([(s, g) for s in range(30) for g in range(20) if (s + g) % 3], "steamid long, appid long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = recommend_games(pairs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    before_lists_open = plan[:plan.index("Generate inline")]
    assert "Window" in before_lists_open and "Exchange" not in before_lists_open


@pytest.mark.parametrize("folder", FOLDERS)
def test_games_owned_together(spark, duck, folder):
    owned = libraries(duck, folder, paid=True)
    prices = dict(duck(folder).sql("SELECT appid, price FROM apps").fetchall())
    least, counts = math.ceil(len(owned) / 100), Counter()
    single = Counter(a for games in owned.values() for a in games)
    expected, level = {}, {(a,) for a, n in single.items() if n >= least}
    while level:  # every larger set grows from frequent smaller ones
        size, frequent = len(next(iter(level))) + 1, {a for items in level for a in items}
        counts = Counter()
        for games in owned.values():
            for items in combinations(sorted(games & frequent), size):
                if all(items[:i] + items[i + 1:] in level for i in range(size)):
                    counts[items] += 1
        level = {items for items, n in counts.items() if n >= least}
        expected |= {items: counts[items] for items in level}
    rows = q.games_owned_together(spark, data_dir(folder)).collect()
    assert {tuple(r.appids): r.owners for r in rows} == expected and len(rows) == len(expected) > 0
    for r in rows:
        chance = math.prod(single[a] / len(owned) for a in r.appids)
        assert r.price == sum(prices[a] for a in r.appids)
        assert r.share == pytest.approx(r.owners / len(owned)) and r.lift == pytest.approx(r.share / chance)


def plain_matches(owned):
    out = {}
    holders = defaultdict(set)
    for s, games in owned.items():
        for a in games:
            holders[a].add(s)
    for s, games in owned.items():
        near = []
        for other in set().union(*(holders[a] for a in games)) - {s}:
            both = len(games & owned[other])
            either = len(games) + len(owned[other]) - both
            if 5 * both >= 4 * either:
                near.append((-both / either, other))
        if near:
            out[s] = (len(games), len(near), min(near)[1], -min(near)[0])
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_near_equal_libraries(spark, duck, folder):
    rows = q.near_equal_libraries(spark, data_dir(folder)).collect()
    assert {r.steamid: tuple(r)[1:] for r in rows} == plain_matches(libraries(duck, folder, paid=True))


def test_larger_libraries_that_differ_a_little(spark):
    owned = {s: {(s // 10) * 50 + g for g in range(12) if (g * 7 + s * 3) % 11 > s % 3} for s in range(300)}
    games = spark.createDataFrame([(s, a) for s, found in owned.items() for a in found], "steamid long, appid long")
    apps = spark.range(2000).selectExpr("id AS appid", "CAST(5 AS decimal(12,2)) AS price")
    assert {r.steamid: tuple(r)[1:] for r in near_equal_libraries(games, apps).collect()} == plain_matches(owned)


def test_only_libraries_that_share_several_games_meet():
    """Near-equal libraries always have a key in common; one popular game in common is not enough for small ones."""
    draw = random.Random(5)
    near = 0
    for _ in range(5000):
        one = set(draw.sample(range(1000), draw.choice([draw.randint(4, 12), draw.randint(20, 34), draw.randint(4, 90)])))
        other = set(draw.sample(sorted(one), len(one) - draw.randint(0, len(one) // 6))) | set(draw.sample(range(1000), draw.randint(0, len(one) // 6 + 1)))
        small, large = sorted((one, other), key=len)
        if one != other and 5 * len(one & other) >= 4 * len(one | other):
            near += 1
            assert set(_meeting_keys(sorted(small))[0]) & set(_meeting_keys(sorted(large))[1])
    assert near > 1000
    strangers = [[5000, *range(n * 10 + 10_000, n * 10 + 10_007)] for n in range(500)]
    met = Counter(key for games in strangers for side in _meeting_keys(games) for key in set(side))
    assert max(met.values()) <= 2
