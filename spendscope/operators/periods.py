"""Percentiles of library value for any period, from one small summary for each crawl day.

A *snapshot* is a player and a day on which their library was crawled, worth the summed prices of
that day's rows.  Each day's values are kept as a KLL sketch, which is the same size for any number
of players and can be merged with others.  So a period costs as much as it has days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators.valuation import counted_rows

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)

#: Size of a sketch; with this one, ranks are off by less than 0.3%.
SKETCH_SIZE = 2048


def daily_value_summaries(owned_games: DataFrame, apps: DataFrame) -> DataFrame:
    """``day, snapshots, sketch``: the number of that day's valued libraries, and their values in cents."""
    snapshots = counted_rows(owned_games, apps).groupBy(F.to_date("dateretrieved").alias("day"), "steamid").agg(F.sum("price").alias("value"))
    return snapshots.where("value IS NOT NULL").groupBy("day").agg(
        F.count(F.lit(1)).alias("snapshots"), F.kll_sketch_agg_bigint((F.col("value") * 100).cast("long"), F.lit(SKETCH_SIZE)).alias("sketch")
    )


def write_daily_summaries(summaries: DataFrame, path: str) -> None:
    """Store summaries by day; those of other days stay as they are.

    Late rows change one day: summarise all rows of that day again and write the result here.
    """
    summaries.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def value_percentiles(summaries: DataFrame, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """``period, quantile, snapshots, value`` of summaries with a ``period``, which may repeat a day."""
    merged = summaries.groupBy("period").agg(
        F.sum("snapshots").alias("snapshots"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    wanted = F.array(*(F.lit(float(p)) for p in quantiles))
    found = F.arrays_zip(wanted.alias("quantile"), F.kll_sketch_get_quantile_bigint("sketch", wanted).alias("cents"))
    return merged.select("period", "snapshots", F.explode(found).alias("at")).select(
        "period", "at.quantile", "snapshots", (F.col("at.cents").cast("decimal(24,0)") / 100).cast("decimal(22,2)").alias("value")
    )


def monthly_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Percentiles for each calendar month with snapshots and for all days, from the stored summaries alone."""
    stored = spark.read.parquet(path)
    months = F.array(F.date_format("day", "yyyy-MM"), F.lit("all"))
    return value_percentiles(stored.select(F.explode(months).alias("period"), "snapshots", "sketch"))
