"""Models, exact and approximate statistics against numpy and brute force."""

from __future__ import annotations

import hashlib
import math
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendscope.functions import stats
from spendscope.operators import concentration, models
from spendscope.plans import queries as q
from tests.conftest import data_dir


def rank_value(values, p):
    xs = sorted(values)
    return xs[math.ceil(Decimal(str(p)) * len(xs)) - 1] if xs else None


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-50, 50), st.integers(-10**15, 10**15)), min_size=0, max_size=60))
def test_exact_percentiles_match_ranks(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x long")
    probs = ["0.01", "0.1", "0.25", "0.5", "0.93", "0.999", "1"]
    got = stats.exact_percentiles(df, ["x"], probs).collect()
    present = [v for v in values if v is not None]
    if not present:
        assert got == []
        return
    assert got[0].m == len(present)
    assert got[0]["values"] == [rank_value(present, p) for p in probs]


def test_exact_percentiles_with_a_dominant_value(spark):
    # made-up values: a third of all rows hold the same value, plus negatives and a long tail
    values = [0] * 3000 + list(range(-500, 4500)) + [10**9]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    probs = ["0.1", "0.3", "0.34", "0.5", "0.99"]
    assert stats.exact_percentiles(df, ["x"], probs).first()["values"] == [rank_value(values, p) for p in probs]


def test_concentration_with_ties(spark):
    # ten made-up players, values 0, 10, 10, 10, 20, 30, 40, 50, 80 and 750 (total 1,000)
    vals = [0, 10, 10, 10, 20, 30, 40, 50, 80, 750]
    df = spark.createDataFrame([(i, Decimal(v)) for i, v in enumerate(vals)], "steamid long, NetWorth decimal(22,2)")
    tails = {(r.side, r.quantile): r for r in concentration.concentration_tails(df).collect()}
    expect = {0.25: (10, 1, 0, 6, 970), 0.5: (20, 4, 30, 5, 950), 0.9: (80, 8, 170, 1, 750), 0.99: (750, 9, 250, 0, None)}
    for p, (b, bn, bv, tn, tv) in expect.items():
        bottom, top = tails[("bottom", p)], tails[("top", p)]
        assert bottom.break_value == b and bottom.NumberOfUsers == bn and bottom.TotalNetWorth == bv
        assert top.NumberOfUsers == tn and (top.TotalNetWorth == tv if tv is not None else top.TotalNetWorth is None)
    assert tails[("top", 0.999)].Percentile == "Top: 0.1" and tails[("bottom", 0.25)].Percentile == "Bottom: 25.0"
    disjoint = [r.NumberOfUsers for r in sorted(concentration.concentration_deciles(df).collect(), key=lambda r: r.band)]
    overlap = [r.NumberOfUsers for r in sorted(concentration.concentration_deciles(df, overlap=True).collect(), key=lambda r: r.band)]
    assert disjoint == [1, 3, 0, 0, 1, 1, 1, 1, 1, 1]
    assert overlap == [1, 4, 3, 3, 4, 2, 2, 2, 2, 1]


def test_approx_quantiles_within_rank_error(spark):
    accounts = q.account_table(spark, data_dir("sf0.01"))
    values = sorted(r.NetWorth for r in accounts.where("NetWorth IS NOT NULL").collect())
    m = len(values)
    for r in q.approx_value_quantiles(spark, data_dir("sf0.01")).collect():
        p = r.quantile
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        lo, hi = math.floor((p - 1e-5) * m), math.ceil((p + 1e-5) * m)
        assert ranks and any(lo <= k <= hi for k in ranks), (r, lo, hi)


def test_approx_distinct_within_five_percent(spark, duck):
    exact = dict(duck("sf0.01").sql("SELECT appid, count(DISTINCT steamid) FROM owned_games GROUP BY appid").fetchall())
    rows = q.approx_distinct_owners_per_app(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(exact)
    for r in rows:
        assert abs(r.owners_estimate - exact[r.appid]) <= 0.05 * exact[r.appid]


def test_exact_fit_recovers_coefficients(spark):
    # made-up rows with an exact linear label, so the fit must recover 5, 2, 3 and 0.5
    rows = []
    for i in range(100):
        x1, x2, x3 = i % 7, i % 11, i * i % 13
        rows.append((10**16 + i, x1, x2, x3, Decimal(5 + 2 * x1 + 3 * x2 + 0.5 * x3).quantize(Decimal("0.01"))))
    df = spark.createDataFrame(rows, "steamid long, NumberOfGroups long, NumberOfGamesOwned long, TotalPlayTime long, NetWorth decimal(22,2)")
    model = models.fit_spend_model(df, train_percent=100)
    terms = dict(rows_ for rows_ in models.model_terms(model, spark).collect())
    assert terms["intercept"] == pytest.approx(5, abs=1e-8)
    assert terms["NumberOfGroups"] == pytest.approx(2, abs=1e-8)
    assert terms["NumberOfGamesOwned"] == pytest.approx(3, abs=1e-8)
    assert terms["TotalPlayTime"] == pytest.approx(0.5, abs=1e-8)


def _bucket(steamid: int) -> int:
    return int(hashlib.md5(f"42:{steamid}".encode()).hexdigest()[:8], 16) % 100


def test_spend_model_matches_lstsq(spark):
    ug = q.users_number_of_groups(spark, data_dir("sf0.01")).collect()
    complete = [r for r in ug if None not in (r.NetWorth, r.NumberOfGroups, r.NumberOfGamesOwned, r.TotalPlayTime)]
    train = [r for r in complete if _bucket(r.steamid) < 70]
    x = np.array([[1.0, r.NumberOfGroups, r.NumberOfGamesOwned, r.TotalPlayTime] for r in train])
    y = np.array([float(r.NetWorth) for r in train])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    terms = dict(tuple(r) for r in q.spend_model_terms(spark, data_dir("sf0.01")).collect())
    got = [terms["intercept"], terms["NumberOfGroups"], terms["NumberOfGamesOwned"], terms["TotalPlayTime"]]
    assert np.allclose(got, beta, rtol=1e-6, atol=1e-6)
    test_rows = [r for r in complete if _bucket(r.steamid) >= 70]
    pred = {r.steamid: r.prediction for r in q.spend_model_holdout(spark, data_dir("sf0.01")).collect()}
    assert set(pred) == {r.steamid for r in test_rows}
    for r in test_rows:
        expect = beta[0] + beta[1] * r.NumberOfGroups + beta[2] * r.NumberOfGamesOwned + beta[3] * r.TotalPlayTime
        assert pred[r.steamid] == pytest.approx(expect, rel=1e-6, abs=1e-6)
    errors = {r.metric: r for r in q.spend_model_holdout_error(spark, data_dir("sf0.01")).collect()}
    e = np.array([float(r.NetWorth) - pred[r.steamid] for r in test_rows])
    yt = np.array([float(r.NetWorth) for r in test_rows])
    assert errors["rmse"].value == pytest.approx(math.sqrt(np.mean(e * e)), rel=1e-6)
    assert errors["mae"].value == pytest.approx(np.mean(np.abs(e)), rel=1e-6)
    assert errors["r2"].value == pytest.approx(1 - (e * e).sum() / ((yt - yt.mean()) ** 2).sum(), rel=1e-6)
    assert errors["r2"].n == len(test_rows)


def test_split_is_layout_independent(spark):
    ug = q.users_number_of_groups(spark, data_dir("sf0.01"))
    a = {tuple(r) for r in models.spend_model_split(ug).collect()}
    b = {tuple(r) for r in models.spend_model_split(ug.repartition(13)).collect()}
    assert a == b and all(bucket == _bucket(s) and train == (bucket < 70) for s, bucket, train in a)


def test_correlation_null_rules(spark):
    # made-up pairs (1, 2), (2, 4), (3, 7), (4, null) and a constant column
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0), (4.0, None, 5.0)], "x double, y double, c double")
    pairwise = stats.correlation_rows(df, [("x", "y"), ("x", "c")]).collect()
    assert pairwise[0].correlation == pytest.approx(0.993399, abs=1e-6) and pairwise[0].n == 3
    assert pairwise[1].correlation is None
    assert stats.correlation_rows(df, [("x", "y")], nulls="zero").first().correlation == pytest.approx(-0.129701, abs=1e-6)
    dropped = stats.correlation_rows(df, [("x", "y"), ("x", "c")], nulls="drop").collect()
    assert dropped[0].n == 3 and dropped[0].correlation == pytest.approx(0.993399, abs=1e-6)
    curve = models.spend_curve(df.selectExpr("x AS NumberOfGroups", "y AS NetWorth")).first()
    assert curve.slope == pytest.approx(2.5) and curve.intercept == pytest.approx(-2 / 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_disjoint_deciles_add_up_to_the_totals(spark, folder):
    accounts = q.account_table(spark, data_dir(folder))
    values = [r.NetWorth for r in accounts.select("NetWorth").collect() if r.NetWorth is not None]
    bands = q.concentration_deciles(spark, data_dir(folder)).collect()
    assert sum(b.NumberOfUsers for b in bands) == len(values)
    assert sum((b.TotalNetWorth or 0) for b in bands) == sum(values)
    assert sum(b.PercentOfNetWorth or 0 for b in bands) == pytest.approx(1.0)


def test_random_split_is_a_partition_of_the_rows(spark):
    ug = q.users_number_of_groups(spark, data_dir("sf0.01"))
    train, test = models.random_train_test(ug, seed=7)
    a, b = {r.steamid for r in train.collect()}, {r.steamid for r in test.collect()}
    assert not (a & b) and len(a) + len(b) == ug.count()
    assert 0.6 < len(a) / (len(a) + len(b)) < 0.8


def test_concentration_of_equal_values_with_nulls(spark):
    from spendscope.operators import concentration

    accounts = spark.createDataFrame([(i, Decimal(10) if i < 4 else None) for i in range(7)], "steamid bigint, NetWorth decimal(12,2)")
    assert {r.NumberOfUsers for r in concentration.concentration_tails(accounts).collect()} == {0}
    assert [r.NumberOfUsers for r in concentration.concentration_deciles(accounts).collect() if r.NumberOfUsers] == [4]
