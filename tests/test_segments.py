"""Player segments against their definition, recomputed with numpy."""

from __future__ import annotations

import numpy as np
import pytest

from spendscope.operators.segments import player_segments
from spendscope.plans import queries as q
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_players_are_in_the_nearest_of_four_segments(spark, folder):
    names = ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"]
    accounts = {r.steamid: [float(r[n]) for n in names] for r in q.account_table(spark, data_dir(folder)).dropna(subset=names).collect()}
    got = {r.steamid: r.segment for r in q.player_segments(spark, data_dir(folder)).collect()}
    assert set(got) == set(accounts) and set(got.values()) == {1, 2, 3, 4}
    raw = np.array([accounts[i] for i in got])
    at = np.log1p(np.maximum(raw, 0))
    at = (at - at.mean(0)) / at.std(0, ddof=1)
    segment = np.array(list(got.values()))
    centres = np.array([at[segment == s].mean(0) for s in (1, 2, 3, 4)])
    distances = np.linalg.norm(at[:, None] - centres, axis=2)
    own = distances[np.arange(len(at)), segment - 1]
    assert (own <= distances.min(1) + 1e-9).mean() >= 0.99
    assert (own**2).sum() <= (at**2).sum() / 2
    worth = [raw[segment == s, 1].mean() for s in (1, 2, 3, 4)]
    assert worth == sorted(worth)


def test_few_positions_are_a_segment_each(spark):
    rows = [(1, 5, 10, 7), (2, 5, 10, 7), (3, 1, 0, 0), (4, 9, 99, -3), (5, None, 1, 1)]
    accounts = spark.createDataFrame(rows, "steamid long, NumberOfGamesOwned long, NetWorth long, TotalPlayTime long")
    assert {r.steamid: r.segment for r in player_segments(accounts).collect()} == {1: 2, 2: 2, 3: 1, 4: 3}
    assert player_segments(accounts.limit(0)).collect() == []
