"""Influence and closeness in the friendship graph."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from spendscope.operators import friends
from spendscope.plans import queries as q
from tests.conftest import data_dir, rows_of, same_rows


def plain_influence(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    at = {s: i for i, s in enumerate(near)}
    source = np.array([at[s] for s, found in near.items() for _ in found])
    target = np.array([at[f] for found in near.values() for f in found])
    degree, x = np.bincount(source).astype(float), np.full(len(near), 1 / len(near))
    for _ in range(200):
        x = 0.15 / len(near) + 0.85 * np.bincount(target, (x / degree)[source])
    return dict(zip(near, x))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_influence_solves_its_equations(spark, duck, folder):
    pairs = duck(folder).sql("SELECT steamid_a, steamid_b FROM friends WHERE relationship = 'friend' AND steamid_a <> steamid_b").fetchall()
    found = {r.steamid: r.influence for r in q.player_influence(spark, data_dir(folder)).collect()}
    expected = plain_influence(pairs)
    assert set(found) == set(expected) and sum(found.values()) == pytest.approx(1, rel=1e-3)
    assert max(abs(found[s] / x - 1) for s, x in expected.items()) < 5e-4


def listed(spark, pairs):
    return spark.createDataFrame([(a, b, "friend") for a, b in pairs], "steamid_a long, steamid_b long, relationship string")


def test_influence_of_chains_and_stars(spark):
    """A chain is the slowest to settle, a star the most uneven."""
    pairs = [(i, i + 1) for i in range(60)] + [(1000, 1001 + i) for i in range(500)] + [(7, 7)]
    found = {r.steamid: r.influence for r in friends.player_influence(listed(spark, pairs)).collect()}
    expected = plain_influence(pairs[:-1])
    assert max(abs(found[s] / x - 1) for s, x in expected.items()) < 5e-4
    assert friends.player_influence(listed(spark, pairs).limit(0)).count() == 0


def test_a_round_of_influence_shuffles_only_the_shares(spark, monkeypatch):
    """Friendships and influences stay where they are; without broadcasts, as for very many players."""
    rounds, write = [], friends.materialise_by

    def written(df, key, name):
        rounds.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return write(df, key, name)

    monkeypatch.setattr(friends, "materialise_by", written)
    tables = spark.catalog.listTables()
    friends.player_influence(listed(spark, [(i, i + 1) for i in range(60)]))
    assert len(rounds) > 3 and set(rounds[2:]) == {1}
    assert spark.catalog.listTables() == tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_closeness_matches_sql(spark, duck, folder):
    assert same_rows(rows_of(q.friend_circle_closeness(spark, data_dir(folder))), duck(folder).sql(friends.FRIEND_CIRCLE_CLOSENESS_SQL).fetchall())


def test_closeness_around_a_hub(spark):
    """One player is friends with everybody; the others form a ring."""
    n = 3000
    pairs = [(0, i) for i in range(1, n + 1)] + [(i, i % n + 1) for i in range(1, n + 1)]
    found = {r.steamid: (r.friends, r.linked_pairs) for r in friends.friend_circle_closeness(listed(spark, pairs + pairs[:9])).collect()}
    assert found == {0: (n, n), **{i: (3, 2) for i in range(1, n + 1)}}
