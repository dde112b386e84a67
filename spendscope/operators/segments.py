"""Segments of players with similar library size, value and play time."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialise

METRICS = ["NumberOfGamesOwned", "NetWorth", "TotalPlayTime"]
SEGMENTS = 4


def positions(accounts: DataFrame) -> DataFrame:
    """Per player with all three metrics, their logarithms scaled to mean 0 and deviation 1, and ``NetWorth``."""
    logs = accounts.dropna(subset=METRICS).select(
        "steamid", "NetWorth", *(F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(f"log_{m}") for m in METRICS)
    )
    scale = logs.agg(*(f(f"log_{m}").alias(f"{f.__name__}_{m}") for m in METRICS for f in (F.avg, F.stddev_samp)))
    return logs.crossJoin(F.broadcast(scale)).select("steamid", "NetWorth", *(
        F.coalesce(F.try_divide(F.col(f"log_{m}") - F.col(f"avg_{m}"), F.col(f"stddev_samp_{m}")), F.lit(0.0)).alias(m_at)
        for m, m_at in zip(METRICS, ("x", "y", "z"))
    ))


def player_segments(accounts: DataFrame, k: int = SEGMENTS, seed: int = 42) -> DataFrame:
    """``steamid, segment``: k-means clusters numbered by their players' mean value, ascending.

    Players at one position are clustered as one point with their number as its weight, so they
    share a segment.  With no more than ``k`` positions, each is a segment.
    """
    players = materialise(positions(accounts), "player-positions")
    points = materialise(
        players.groupBy("x", "y", "z").agg(F.count(F.lit(1)).cast("double").alias("weight")), "distinct-positions"
    )
    if points.limit(k + 1).count() <= k:
        clustered = points.withColumn("cluster", F.row_number().over(Window.orderBy("x", "y", "z")))
    else:
        vectors = VectorAssembler(inputCols=["x", "y", "z"], outputCol="at").transform(points)
        means = KMeans(k=k, seed=seed, featuresCol="at", weightCol="weight", predictionCol="cluster", maxIter=200, tol=1e-6, initSteps=5)
        clustered = means.fit(vectors).transform(vectors)
    clustered = materialise(clustered.select("x", "y", "z", "cluster"), "position-clusters")
    members = players.join(clustered, ["x", "y", "z"]).select("steamid", "NetWorth", "cluster")
    value = members.groupBy("cluster").agg(F.avg("NetWorth").alias("value"))
    numbered = value.select("cluster", F.row_number().over(Window.orderBy("value", "cluster")).alias("segment"))
    return members.join(F.broadcast(numbered), "cluster").select("steamid", "segment")
