"""Types found from values, firm names, daily summaries and the spend model's certainty."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendscope.operators import firms, models, periods
from spendscope.plans import queries as q
from spendscope.plans import written
from spendscope.schemas import RAW_TABLES
from spendscope.sources.files import read_csv, write_csv
from spendscope.sources.inference import column_types, read_csv_inferred
from spendscope.sources.tables import read_table
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def plain_type(values):
    filled = [x for x in values if x not in (None, "", "0000-00-00 00:00:00")]

    def is_time(x):
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", x, re.ASCII)) and bool(datetime.strptime(x, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return False

    fits = {
        "bigint": lambda x: re.fullmatch("-?[0-9]+", x) and -2**63 <= int(x) < 2**63,
        "double": lambda x: re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?", x), "timestamp": is_time,
    }
    return next((kind for kind, fit in fits.items() if filled and all(map(fit, filled))), "string"), len(filled)


def test_column_types(spark, tmp_path):
    columns = {
        "ids": ["76561197960265729", "-3", None], "big": ["9223372036854775808", "1", ""], "real": ["1.5", "-2e-3", "7"],
        "at": ["2019-02-28 23:59:59", "0000-00-00 00:00:00", None], "no_date": ["2019-02-30 00:00:00", None, None], "spaced": [" 5", "5", "5"],
        "line": ["5\n", "5", "5"], "null_text": ["NULL", "1", "1"], "none": [None, "", "0000-00-00 00:00:00"], "arabic": ["٣", "1", "1"],
        "point": ["1.", "1", "1"], "word": ["NaN", "1", "1"],
    }
    table = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{x} string" for x in columns))
    found = {r.column_name: (r.type, r.filled) for r in column_types(table).collect()}
    assert found == {name: plain_type(values) for name, values in columns.items()}
    assert {kind for kind, _ in found.values()} == {"bigint", "double", "timestamp", "string"}
    write_csv(table, str(tmp_path / "t"))
    typed = read_csv_inferred(spark, str(tmp_path / "t"))
    assert dict(typed.dtypes)["at"] == "timestamp_ntz" and sorted(r.ids for r in typed.where("ids IS NOT NULL").collect()) == [-3, 76561197960265729]
    assert {r.filled for r in column_types(table.limit(0)).collect()} == {0}


@pytest.mark.parametrize("folder", FOLDERS)
def test_types_of_a_converted_dump(spark, folder):
    records = defaultdict(list)
    for r in written.dump_to_csv(spark, data_dir(folder)).collect():
        records[r.table_name].append(r.fields)
    expected = {(name, at): plain_type(values) for name, rows in records.items() for at, values in enumerate(zip(*rows), start=1)}
    found = written.csv_column_types(spark, data_dir(folder)).collect()
    assert {(r.table_name, r.position): (r.type, r.filled) for r in found} == expected


def test_large_numeric_csv_is_split(spark, tmp_path):
    """One file without texts is read by several tasks; one with texts isn't."""
    rows = spark.range(40_000).selectExpr("id AS steamid", "id * 7 AS appid", "CAST(NULL AS long) AS playtime_2weeks", "id AS playtime_forever", "TIMESTAMP_NTZ '2019-05-01 10:00:00' AS dateretrieved")
    write_csv(rows, str(tmp_path / "owned_games.csv"), files=1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        for table in (read_csv(spark, str(tmp_path / "owned_games.csv"), RAW_TABLES["owned_games"]), read_table(spark, str(tmp_path), "owned_games")):
            assert table.rdd.getNumPartitions() > 4 and table.agg(F.sum("appid")).first()[0] == 7 * sum(range(40_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def distance_at_most_one(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a == b or len(b) - len(a) <= 1 and (a[at + 1:] == b[at + 1:] if len(a) == len(b) else a[at:] == b[at + 1:])


def plain_spellings(named):
    apps = defaultdict(set)
    for appid, name in named:
        if name is not None:
            apps[name].add(appid)
    core = {x: "".join(c for c in unicodedata.normalize("NFC", x).lower() if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd") for x in apps}
    names = sorted((x for x in apps if core[x]), key=str.encode)
    return {(a, b, int(core[a] != core[b]), len(apps[a]), len(apps[b])) for a, b in combinations(names, 2) if distance_at_most_one(core[a], core[b])}


def test_planted_spellings(spark):
    """Made-up firm names."""
    developers = [(1, "Blue Fox, Inc."), (2, "BLUE FOX INC"), (2, "BLUE FOX INC"), (3, "Blue Foxx Inc"), (4, "Blu Fox Inc"), (5, "™"), (6, None), (7, "Ünit 7"), (8, "U\u0308nit-7")]
    publishers = [(1, "Blue Fox, Inc."), (9, "Bluf Fox Inc"), (10, "A"), (11, "b"), (12, "Red Owl"), (13, "Rde Owl"), (14, "!"), (15, "unit 7")]
    found = firms.firm_spellings(spark.createDataFrame(developers, "appid long, developer string"), spark.createDataFrame(publishers, "appid long, publisher string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_spellings(developers + publishers))


@pytest.mark.parametrize("folder", FOLDERS)
def test_firm_spellings(spark, duck, folder):
    named = duck(folder).sql("SELECT appid, developer FROM app_developers UNION ALL SELECT appid, publisher FROM app_publishers").fetchall()
    found = [tuple(r) for r in q.firm_spellings(spark, data_dir(folder)).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_spellings(named)


def check_percentiles(rows, values):
    assert {(r.period, r.quantile) for r in rows} == {(period, p) for period in values for p in periods.QUANTILES}
    for r in rows:
        ordered = sorted(values[r.period])
        m = len(ordered)
        low, high = max(1, math.floor((r.quantile - 0.01) * m)), min(m, math.ceil((r.quantile + 0.01) * m))
        assert r.snapshots == m and r.value in ordered and ordered[low - 1] <= r.value <= ordered[high - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_percentiles_by_period(spark, duck, folder):
    values = defaultdict(list)
    for month, value in duck(folder).sql(
        "SELECT strftime(dateretrieved::DATE, '%Y-%m'), sum(price) FROM owned_games JOIN apps USING (appid) GROUP BY steamid, dateretrieved::DATE, 1 HAVING sum(price) IS NOT NULL"
    ).fetchall():
        values[month].append(value)
        values["all"].append(value)
    check_percentiles(q.value_percentiles_by_period(spark, data_dir(folder)).collect(), values)


def test_late_rows_replace_their_own_day(spark, tmp_path):
    """100,000 snapshots on one of three days, whose summary stays small, and late ones on another."""
    games = spark.range(100_200).selectExpr(
        "id AS steamid", "id % 977 AS appid", "CAST(date_add(DATE '2019-03-30', int(greatest(0, id - 99998) % 3)) AS timestamp_ntz) AS dateretrieved"
    )
    apps = spark.range(977).selectExpr("id AS appid", "CAST(id * id / 7 AS decimal(12,2)) AS price")
    path, late = str(tmp_path / "days"), F.col("steamid") % 2 == 1
    periods.write_daily_summaries(periods.daily_value_summaries(games.where(~late), apps), path)
    days = games.where(late & (F.col("dateretrieved") < "2019-03-31"))
    periods.write_daily_summaries(periods.daily_value_summaries(games.where("dateretrieved < '2019-03-31'"), apps), path)
    assert days.count() and spark.read.parquet(path).agg(F.max(F.length("sketch"))).first()[0] < 100_000
    values = defaultdict(list)
    for r in games.where(~late | (F.col("dateretrieved") < "2019-03-31")).join(apps, "appid").selectExpr("date_format(dateretrieved, 'yyyy-MM') AS month", "price").collect():
        values[r.month].append(r.price)
        values["all"].append(r.price)
    check_percentiles(periods.monthly_percentiles(spark, path).collect(), values)


@pytest.mark.parametrize("folder", FOLDERS)
def test_certainty_equals_the_formula(spark, folder):
    rows = models._model_frame(q.users_number_of_groups(spark, data_dir(folder)), 42, 70).where("is_train").toPandas()
    x = np.column_stack([np.ones(len(rows)), *(rows[name] for name in models.SPEND_FEATURES)])
    y = rows[models.SPEND_LABEL].to_numpy()
    inverse = np.linalg.inv(x.T @ x)
    estimate = np.linalg.lstsq(x, y, rcond=None)[0]
    e = y - x @ estimate
    error = np.sqrt(np.diag(inverse @ (x.T * e**2 @ x) @ inverse))
    found = {r.term: r for r in q.spend_model_certainty(spark, data_dir(folder)).collect()}
    for term, value, wanted in zip(["intercept", *models.SPEND_FEATURES], estimate, error):
        r = found[term]
        assert (r.estimate, r.standard_error) == pytest.approx((value, wanted), rel=1e-5)
        assert (r.lower, r.upper) == pytest.approx((r.estimate - 1.96 * r.standard_error, r.estimate + 1.96 * r.standard_error))


def test_intervals_hold_the_true_terms(spark):
    """In samples with known terms and errors that grow, about 95% of the intervals hold them."""
    draw, held = np.random.default_rng(3), []
    for _ in range(12):
        n = 3000
        x = np.column_stack([draw.integers(1, 30, n), draw.integers(1, 200, n), draw.integers(0, 90_000, n)])
        y = 5 + x @ [2.0, 10.0, 0.01] + draw.normal(size=n) * x[:, 1]
        rows = [(i, *map(int, a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
        sample = spark.createDataFrame(rows, "steamid long, NumberOfGroups long, NumberOfGamesOwned long, TotalPlayTime long, NetWorth double")
        terms = models.spend_model_certainty(sample, models.fit_spend_model(sample)).collect()
        held += [r.lower <= true <= r.upper for r, true in zip(terms, (5, 2.0, 10.0, 0.01))]
    assert sum(held) >= 0.85 * len(held)
