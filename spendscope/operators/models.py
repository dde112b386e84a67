"""Correlation reports and the linear models that relate library value to activity.

The spend model is ordinary least squares with an intercept and no penalty, fitted with
MLlib's ``LinearRegression`` (normal-equation solver: executors aggregate the Gram matrix,
the driver solves a 4x4 system).  The train/test split hashes the player id, so it does not
depend on partitioning or arrival order.  The one-feature curve is closed form
(``regr_slope`` / ``regr_intercept`` as sample covariance over sample variance), one
aggregate with no model object.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.functions.split import split_bucket
from spendscope.functions.stats import correlation_rows

GROUP_METRICS = [
    "NumberOfMembers", "AverageMemberNetWorth", "NetWorthOfGroup", "AverageNumberOfGames",
    "TotalNumberOfGames", "AverageTotalPlayTime", "TotalPlayTime",
]
SPEND_FEATURES = ["NumberOfGroups", "NumberOfGamesOwned", "TotalPlayTime"]
SPEND_LABEL = "NetWorth"
WHATIF_GROUP_COUNTS = [1, 5, 10, 20, 50, 100, 200, 500, 1000, 2000, 5000]


def complete_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in the given columns, all columns by default."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def group_correlations(group_stats: DataFrame) -> DataFrame:
    """Group size against average member value, games and play time, over complete groups."""
    pairs = [("NumberOfMembers", y) for y in ("AverageMemberNetWorth", "AverageNumberOfGames", "AverageTotalPlayTime")]
    return correlation_rows(complete_rows(group_stats), pairs)


def account_correlations(accounts: DataFrame, zero_filled: bool = False) -> DataFrame:
    """Play time against games owned and against value.

    Pairwise by default (rows where both values are present); ``zero_filled=True`` reads
    missing values as zero over all rows, as the legacy report did.
    """
    pairs = [("TotalPlayTime", "NumberOfGamesOwned"), ("TotalPlayTime", "NetWorth")]
    return correlation_rows(accounts, pairs, nulls="zero" if zero_filled else "pairwise")


def spend_feature_correlations(user_groups: DataFrame) -> DataFrame:
    """Value against each spend feature, over rows complete in label and features."""
    complete = complete_rows(user_groups, [SPEND_LABEL, *SPEND_FEATURES])
    return correlation_rows(complete, [(SPEND_LABEL, f) for f in SPEND_FEATURES], "label", "feature")


def spend_model_split(user_groups: DataFrame, seed: int = 42, train_percent: int = 70) -> DataFrame:
    """Every player's bucket and part; about ``train_percent`` percent train."""
    bucket = split_bucket(F.col("steamid"), seed)
    return user_groups.select(
        "steamid", bucket.alias("bucket"), (bucket < train_percent).alias("is_train")
    )


def random_train_test(user_groups: DataFrame, seed: int = 42, train_fraction: float = 0.7) -> tuple[DataFrame, DataFrame]:
    """Spark's seeded ``randomSplit`` into training and test parts.

    Reproducible only for the same partitioning and row order; ``spend_model_split`` gives an
    assignment that depends on the player id alone.
    """
    train, test = user_groups.randomSplit([train_fraction, 1 - train_fraction], seed)
    return train, test


def _model_frame(user_groups: DataFrame, seed: int, train_percent: int) -> DataFrame:
    complete = complete_rows(user_groups, [SPEND_LABEL, *SPEND_FEATURES])
    return complete.select(
        "steamid",
        *[F.col(c).cast("double").alias(c) for c in (SPEND_LABEL, *SPEND_FEATURES)],
        (split_bucket(F.col("steamid"), seed) < train_percent).alias("is_train"),
    )


def _assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SPEND_FEATURES, outputCol="features").transform(df)


def fit_spend_model(user_groups: DataFrame, seed: int = 42, train_percent: int = 70) -> LinearRegressionModel:
    """Least-squares fit of value on the spend features over complete training rows."""
    train = _model_frame(user_groups, seed, train_percent).where("is_train")
    estimator = LinearRegression(
        featuresCol="features", labelCol=SPEND_LABEL, regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False, solver="normal",
    )
    return estimator.fit(_assemble(train))


def save_spend_model(model: LinearRegressionModel, path: str) -> None:
    """Keep a fitted spend model for later scoring (MLlib's own format, replacing earlier)."""
    model.write().overwrite().save(path)


def load_spend_model(path: str) -> LinearRegressionModel:
    """A spend model kept by ``save_spend_model``."""
    return LinearRegressionModel.load(path)


def model_terms(model: LinearRegressionModel, spark) -> DataFrame:
    """Intercept and coefficients as (term, estimate) rows."""
    rows = [("intercept", float(model.intercept))] + [
        (name, float(value)) for name, value in zip(SPEND_FEATURES, model.coefficients.toArray())
    ]
    return spark.createDataFrame(rows, "term string, estimate double")


def spend_model_certainty(
    user_groups: DataFrame, model: LinearRegressionModel, seed: int = 42, train_percent: int = 70
) -> DataFrame:
    """How certain each term is: ``term, estimate, standard_error, lower, upper`` with a 95% interval.

    Errors may grow with the library, so the variances are the robust ones of White (1980).  The
    sums are taken on the executors; the driver solves a 4x4 system.  Where the features don't
    determine the terms, the last three columns are null.
    """
    train = _assemble(_model_frame(user_groups, seed, train_percent).where("is_train"))
    error = F.col(SPEND_LABEL) - F.col("prediction")
    values = [F.lit(1.0), *map(F.col, SPEND_FEATURES)]
    cells = [(i, j) for i in range(len(values)) for j in range(len(values))]
    sums = model.transform(train).agg(
        *(F.sum(values[i] * values[j]).alias(f"a{i}{j}") for i, j in cells), *(F.sum(error * error * values[i] * values[j]).alias(f"b{i}{j}") for i, j in cells)
    ).first()
    a, b = (np.array([sums[f"{side}{i}{j}"] for i, j in cells], float).reshape(len(values), -1) for side in "ab")
    terms = [("intercept", float(model.intercept)), *zip(SPEND_FEATURES, map(float, model.coefficients))]
    scale = np.sqrt(np.diag(a))
    try:
        inverse = np.linalg.inv(a / np.outer(scale, scale))
        errors = (np.sqrt(np.diag(inverse @ (b / np.outer(scale, scale)) @ inverse)) / scale).tolist()
    except np.linalg.LinAlgError:
        errors = [None] * len(terms)
    rows = [(term, value, e, *((None, None) if e is None else (value - 1.96 * e, value + 1.96 * e))) for (term, value), e in zip(terms, errors)]
    return user_groups.sparkSession.createDataFrame(rows, "term string, estimate double, standard_error double, lower double, upper double")


def spend_model_holdout(
    user_groups: DataFrame, model: LinearRegressionModel, seed: int = 42, train_percent: int = 70
) -> DataFrame:
    """Complete test rows with actual value beside the model's prediction."""
    test = _model_frame(user_groups, seed, train_percent).where(~F.col("is_train"))
    return model.transform(_assemble(test)).select("steamid", SPEND_LABEL, "prediction")


def holdout_error(holdout: DataFrame) -> DataFrame:
    """RMSE, MAE and R squared of the hold-out predictions, with the row count."""
    e = F.col(SPEND_LABEL) - F.col("prediction")
    agg = holdout.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(e * e).alias("sse"),
        # total sum of squares about the mean, as n times the population variance
        (F.var_pop(SPEND_LABEL) * F.count(SPEND_LABEL)).alias("sst"),
    )
    r2 = F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst"))
    rows = [
        F.struct(F.lit(name).alias("metric"), value.alias("value"), F.col("n").alias("n"))
        for name, value in (("rmse", F.col("rmse")), ("mae", F.col("mae")), ("r2", r2))
    ]
    return agg.select(F.inline(F.array(*rows)))


def spend_curve(user_groups: DataFrame) -> DataFrame:
    """One row: ``intercept`` and ``slope`` of value on group count (nulls if undetermined)."""
    x = F.col("NumberOfGroups").cast("double")
    y = F.col(SPEND_LABEL).cast("double")
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x), F.when(both, y)
    slope = F.try_divide(F.covar_samp(xs, ys), F.var_samp(xs))
    agg = user_groups.agg(slope.alias("slope"), F.avg(xs).alias("mx"), F.avg(ys).alias("my"))
    return agg.select((F.col("my") - F.col("slope") * F.col("mx")).alias("intercept"), "slope")


def spend_curve_terms(user_groups: DataFrame) -> DataFrame:
    """The one-feature curve as (term, estimate) rows: intercept and NumberOfGroups slope."""
    curve = spend_curve(user_groups)
    return curve.select(F.inline(F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("estimate")),
        F.struct(F.lit("NumberOfGroups").alias("term"), F.col("slope").alias("estimate")),
    )))


def spend_curve_whatif(user_groups: DataFrame, group_counts: Sequence[int] = WHATIF_GROUP_COUNTS) -> DataFrame:
    """Predicted value at fixed group counts from the one-feature curve."""
    curve = spend_curve(user_groups)
    rows = [
        F.struct(
            F.lit(int(g)).cast("long").alias("NumberOfGroups"),
            (F.col("intercept") + F.col("slope") * F.lit(float(g))).alias("prediction"),
        )
        for g in group_counts
    ]
    return curve.select(F.inline(F.array(*rows)))


_USER_GROUPS_CTE = """
t AS (
  SELECT o.steamid, count(*) AS games, sum(a.price) AS networth, sum(o.playtime_forever) AS playtime
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.* FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries)),
ug AS (SELECT m.steamid, count(*)::DOUBLE AS NumberOfGroups, any_value(acc.games)::DOUBLE AS NumberOfGamesOwned,
              any_value(acc.playtime)::DOUBLE AS TotalPlayTime, any_value(acc.networth)::DOUBLE AS NetWorth
       FROM group_members m JOIN acc ON acc.steamid = m.steamid GROUP BY m.steamid)
"""

SPEND_MODEL_SPLIT_SQL = """
WITH """ + _USER_GROUPS_CTE + """
SELECT steamid, (('0x' || substr(md5('42:' || steamid::VARCHAR), 1, 8))::BIGINT % 100)::INTEGER AS bucket,
       (('0x' || substr(md5('42:' || steamid::VARCHAR), 1, 8))::BIGINT % 100) < 70 AS is_train
FROM ug
"""

SPEND_FEATURE_CORRELATIONS_SQL = """
WITH """ + _USER_GROUPS_CTE + """,
c AS (SELECT * FROM ug WHERE NetWorth IS NOT NULL AND NumberOfGroups IS NOT NULL
      AND NumberOfGamesOwned IS NOT NULL AND TotalPlayTime IS NOT NULL)
SELECT 'NetWorth' AS label, 'NumberOfGroups' AS feature,
       covar_samp(NetWorth, NumberOfGroups) / nullif(stddev_samp(NetWorth) * stddev_samp(NumberOfGroups), 0) AS correlation,
       count(*)::BIGINT AS n FROM c
UNION ALL SELECT 'NetWorth', 'NumberOfGamesOwned',
       covar_samp(NetWorth, NumberOfGamesOwned) / nullif(stddev_samp(NetWorth) * stddev_samp(NumberOfGamesOwned), 0),
       count(*) FROM c
UNION ALL SELECT 'NetWorth', 'TotalPlayTime',
       covar_samp(NetWorth, TotalPlayTime) / nullif(stddev_samp(NetWorth) * stddev_samp(TotalPlayTime), 0),
       count(*) FROM c
"""

SPEND_CURVE_TERMS_SQL = """
WITH """ + _USER_GROUPS_CTE + """,
c AS (SELECT NumberOfGroups AS x, NetWorth AS y FROM ug WHERE NumberOfGroups IS NOT NULL AND NetWorth IS NOT NULL),
f AS (SELECT covar_samp(x, y) / nullif(var_samp(x), 0) AS slope, avg(x) AS mx, avg(y) AS my FROM c)
SELECT 'intercept' AS term, my - slope * mx AS estimate FROM f
UNION ALL SELECT 'NumberOfGroups', slope FROM f
"""

SPEND_CURVE_WHATIF_SQL = """
WITH """ + _USER_GROUPS_CTE + """,
c AS (SELECT NumberOfGroups AS x, NetWorth AS y FROM ug WHERE NumberOfGroups IS NOT NULL AND NetWorth IS NOT NULL),
f AS (SELECT covar_samp(x, y) / nullif(var_samp(x), 0) AS slope, avg(x) AS mx, avg(y) AS my FROM c)
SELECT g.g::BIGINT AS NumberOfGroups, (my - slope * mx) + slope * g.g AS prediction
FROM f, (VALUES (1), (5), (10), (20), (50), (100), (200), (500), (1000), (2000), (5000)) g(g)
"""

_ACCOUNT_CTE = """
t AS (
  SELECT o.steamid, count(*) AS games, sum(a.price) AS networth, sum(o.playtime_forever) AS playtime
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
p AS (SELECT steamid, CAST(min(timecreated) AS DATE) AS timecreated FROM player_summaries GROUP BY steamid),
acc AS (SELECT t.games::DOUBLE AS NumberOfGamesOwned, t.networth::DOUBLE AS NetWorth,
               t.playtime::DOUBLE AS TotalPlayTime FROM t JOIN p ON p.steamid = t.steamid)
"""


def _pearson_sql(x: str, y: str, source: str, where: str = "TRUE") -> str:
    return (
        f"SELECT '{x}' AS x, '{y}' AS y, covar_samp({x}, {y}) / nullif(stddev_samp({x}) * stddev_samp({y}), 0) "
        f"AS correlation, count(*)::BIGINT AS n FROM {source} WHERE {where}"
    )


ACCOUNT_CORRELATIONS_SQL = "WITH " + _ACCOUNT_CTE + "\n" + "\nUNION ALL ".join(
    _pearson_sql("TotalPlayTime", y, "acc", f"TotalPlayTime IS NOT NULL AND {y} IS NOT NULL")
    for y in ("NumberOfGamesOwned", "NetWorth")
)

ACCOUNT_CORRELATIONS_ZERO_FILLED_SQL = "WITH " + _ACCOUNT_CTE + """,
z AS (SELECT coalesce(NumberOfGamesOwned, 0) AS NumberOfGamesOwned, coalesce(NetWorth, 0) AS NetWorth,
             coalesce(TotalPlayTime, 0) AS TotalPlayTime FROM acc)
""" + "\nUNION ALL ".join(_pearson_sql("TotalPlayTime", y, "z") for y in ("NumberOfGamesOwned", "NetWorth"))

GROUP_CORRELATIONS_SQL = """
WITH t AS (
  SELECT o.steamid, count(*) AS games, sum(a.price) AS networth, sum(o.playtime_forever) AS playtime
  FROM owned_games o JOIN apps a ON o.appid = a.appid GROUP BY o.steamid),
acc AS (SELECT t.* FROM t WHERE t.steamid IN (SELECT steamid FROM player_summaries)),
gs AS (SELECT m.groupid, count(*)::DOUBLE AS NumberOfMembers,
              sum(acc.networth)::DOUBLE / count(acc.networth) AS AverageMemberNetWorth,
              sum(acc.networth) AS NetWorthOfGroup, avg(acc.games) AS AverageNumberOfGames,
              sum(acc.games) AS TotalNumberOfGames, avg(acc.playtime) AS AverageTotalPlayTime,
              sum(acc.playtime) AS TotalPlayTime
       FROM group_members m JOIN acc ON acc.steamid = m.steamid GROUP BY m.groupid),
c AS (SELECT * FROM gs WHERE AverageMemberNetWorth IS NOT NULL AND NetWorthOfGroup IS NOT NULL
      AND AverageNumberOfGames IS NOT NULL AND TotalNumberOfGames IS NOT NULL
      AND AverageTotalPlayTime IS NOT NULL AND TotalPlayTime IS NOT NULL)
""" + "\nUNION ALL ".join(
    _pearson_sql("NumberOfMembers", y, "c") for y in ("AverageMemberNetWorth", "AverageNumberOfGames", "AverageTotalPlayTime")
)
