"""Exact percentiles, descriptive summaries and correlations.

Percentiles here are *data values*: the value at 1-based rank ``ceil(p * m)`` of the ``m``
non-null values sorted ascending, never interpolated.  ``exact_percentiles`` computes them
without holding the data, or even its distinct values, in one task:

1. a histogram of distinct values with their multiplicities (``groupBy``, map-side combined,
   so a value held by a third of all rows costs one row per partition);
2. an order-preserving coarse bucket per distinct value: its position in the column's range
   on a log-scale grid, which spreads heavy tails and narrow ranges alike;
3. running counts inside each bucket (a window partitioned by bucket) plus the counts of
   the buckets before it (a window over the buckets alone);
4. one conditional ``min`` per probability: the smallest value whose running count reaches
   the rank.

Descriptive summaries and the concentration report aggregate the same ranked histogram, so
each makes one pass over its input.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_STATS = ["count", "mean", "stddev", "min", "25%", "50%", "75%", "max"]
EXTENDED_STATS = ["count", "mean", "stddev", "min", "max", "1%", "10%", "25%", "50%", "75%", "90%", "99%"]
EXTENDED_STATS_999 = EXTENDED_STATS + ["99.9%"]


def rank_of(probability: float | str | Decimal, m: Column) -> Column:
    """``ceil(p * m)`` computed in decimal arithmetic, so 0.93 * 100 is exactly 93."""
    p = Decimal(str(probability))
    return F.ceil(F.lit(p) * m.cast("decimal(20,0)")).cast("long")


def _percent_label(stat: str) -> Decimal | None:
    if stat.endswith("%"):
        return Decimal(stat[:-1]) / 100
    return None


def order_bucket(x: Column, low: Column, high: Column, per_octave: int = 64) -> Column:
    """An order-preserving coarse bucket of ``x`` within its column's range ``[low, high]``.

    The value's position in the range, scaled to ``[0, 2^50]``, is bucketed on a log grid
    of ``per_octave`` buckets per doubling.  The grid stays fine where a heavy tail thins out,
    and values packed into a narrow range (ids, timestamps) still spread: no bucket holds
    more than about 1/``per_octave`` of a uniform range.  Non-decreasing in ``x``, at most
    ``51 * per_octave`` buckets per column.  Nulls have no bucket.
    """
    span = (high.cast("double") - low.cast("double"))
    position = F.when(span > 0, (x.cast("double") - low.cast("double")) / span).when(x.isNotNull(), F.lit(0.0))
    return F.floor(F.log2(F.lit(1.0) + position * F.lit(float(2 ** 50))) * per_octave).cast("int")


def ranked_values(df: DataFrame, columns: Sequence[str], value_type: str | None = None) -> DataFrame:
    """The distinct values of several columns with their multiplicities and running counts.

    One row per column and distinct value: ``column``, ``v``, ``n`` (rows holding it),
    ``cum`` (non-null rows with a value <= v), ``m`` (non-null rows of the column) and
    ``mean``.  A column's nulls form one row with ``v``, ``cum`` and ``m`` null, so ``n`` sums
    to the row count.  Ranks answer every rank-based question in one aggregate: the value at
    rank r is the smallest ``v`` with ``cum >= r``; a value lies below it when ``cum < r`` and
    above it when ``cum - n >= r``.

    Plan: one shuffle builds the histogram (map-side combined, so a value held by a third of
    the rows is one row per partition); a window partitioned by an order-preserving bucket
    gives running counts inside buckets; the bucket totals, which reuse that partitioning,
    feed a window over buckets alone for the offsets; a broadcast of those offsets (bounded
    by the bucket grid, not by the data) completes the running counts.
    """
    columns = list(columns)
    if value_type is None:
        value_type = df.schema[columns[0]].dataType.simpleString()
    long_form = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast(value_type).alias("v")) for c in columns])
        ).alias("cell")
    ).select("cell.column", "cell.v")
    return ranked_long(long_form, broadcast_offsets=True)


def ranked_groups(df: DataFrame, group: str, value: str) -> DataFrame:
    """``ranked_values`` for one value column within each group: ``column`` holds the group.

    Rows with a null group are ignored.  The number of groups is not bounded, so the bucket
    offsets meet the histogram through a keyed join rather than a broadcast.
    """
    keyed = df.where(F.col(group).isNotNull()).select(F.col(group).alias("column"), F.col(value).alias("v"))
    return ranked_long(keyed, broadcast_offsets=False)


def ranked_long(long_form: DataFrame, broadcast_offsets: bool = False) -> DataFrame:
    """The ranked histogram of a long ``(column, v)`` table; see ``ranked_values``.

    ``broadcast_offsets`` may be set when the number of columns is a fixed handful: the
    offsets table then has at most ``51 * 64`` rows per column.
    """
    counted = long_form.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    ranges = counted.groupBy("column").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    hist = counted.join(ranges, "column").select(
        "column", "v", "n", order_bucket(F.col("v"), F.col("low"), F.col("high")).alias("bucket")
    )
    in_bucket = Window.partitionBy("column", "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    running = hist.withColumn("running", F.sum("n").over(in_bucket))
    bucket_totals = running.where(F.col("v").isNotNull()).groupBy("column", "bucket").agg(
        F.sum("n").alias("bucket_n"), F.sum(F.col("v").cast("double") * F.col("n")).alias("bucket_s")
    )
    before = Window.partitionBy("column").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("column")
    offsets = bucket_totals.select(
        "column", "bucket",
        F.coalesce(F.sum("bucket_n").over(before), F.lit(0)).alias("offset"),
        F.sum("bucket_n").over(whole).alias("m"),
        (F.sum("bucket_s").over(whole) / F.sum("bucket_n").over(whole)).alias("mean"),
    )
    offsets = F.broadcast(offsets) if broadcast_offsets else offsets
    return running.join(offsets, ["column", "bucket"], "left").select(
        "column", "v", "n", (F.col("offset") + F.col("running")).alias("cum"), "m", "mean"
    )


def value_at(probability, v: Column | None = None) -> Column:
    """Aggregate over ``ranked_values`` rows: the exact value at rank ``ceil(p * m)``."""
    v = F.col("v") if v is None else v
    return F.min(F.when(F.col("cum") >= rank_of(probability, F.col("m")), v))


def exact_percentiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float | str | Decimal],
    value_type: str | None = None,
) -> DataFrame:
    """Exact rank percentiles of several columns in one distributed plan.

    Returns one row per column with non-null values: ``column``, ``m`` and ``values``, an
    array aligned with ``probabilities``.  Values are converted to ``value_type`` (default:
    the type of the first column); a monotone conversion keeps ranks, so a double result
    equals the double of the exact value.
    """
    ranked = ranked_values(df, columns, value_type).where(F.col("v").isNotNull())
    return ranked.groupBy("column").agg(
        F.first("m").alias("m"), F.array(*[value_at(p) for p in probabilities]).alias("values")
    )


def summary(
    df: DataFrame,
    columns: Sequence[str],
    stats: Sequence[str] = SUMMARY_STATS,
) -> DataFrame:
    """Descriptive statistics as rows: ``summary`` then one double column per input column.

    Every statistic skips nulls: ``count`` (as a double), ``mean``, ``stddev`` (sample,
    two-pass about the exact mean; null below two values), ``min``, ``max`` and ``p%`` (exact
    rank percentile).  All come from one aggregate over ``ranked_values``.
    """
    columns = list(columns)
    stats = list(stats)
    ranked = ranked_values(df, columns, "double").where(F.col("v").isNotNull())
    dev = F.col("v") - F.col("mean")
    per_column = ranked.groupBy("column").agg(
        F.sum("n").cast("double").alias("count"),
        F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(dev * dev * F.col("n")), F.sum("n") - 1)).alias("stddev"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        *[value_at(_percent_label(s)).alias(s) for s in stats if _percent_label(s) is not None],
    )
    one_row = per_column.agg(*[
        F.max(F.when(F.col("column") == c, F.struct(*[F.col(f"`{s}`") for s in stats]))).alias(f"c{i}")
        for i, c in enumerate(columns)
    ])
    rows = []
    for stat in stats:
        cells = []
        for i, c in enumerate(columns):
            cell = F.col(f"c{i}").getField(stat)
            if stat == "count":
                cell = F.coalesce(cell, F.lit(0.0))
            cells.append(cell.alias(c))
        rows.append(F.struct(F.lit(stat).alias("summary"), *cells))
    return one_row.select(F.inline(F.array(*rows)))


def pearson(x: Column, y: Column) -> Column:
    """Pearson's r as an aggregate over the rows where both are non-null.

    Sample covariance over the product of sample standard deviations, taken over the same
    pairs; null with fewer than two pairs or when either side is constant.
    """
    both = x.isNotNull() & y.isNotNull()
    xs = F.when(both, x.cast("double"))
    ys = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def correlation_rows(
    df: DataFrame, pairs: Sequence[tuple[str, str]], x_name: str = "x", y_name: str = "y", nulls: str = "pairwise"
) -> DataFrame:
    """One row per (x, y) pair with ``correlation`` and the number ``n`` of pairs used.

    ``nulls`` chooses the rows: ``"pairwise"`` uses the rows where both values of a pair are
    present, ``"drop"`` only rows complete in every column of every pair, and ``"zero"``
    every row with missing values read as 0.
    """
    names = sorted({c for pair in pairs for c in pair})
    if nulls == "drop":
        df = df.dropna(how="any", subset=names)
    elif nulls == "zero":
        df = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in names])
    elif nulls != "pairwise":
        raise ValueError(f"nulls must be 'pairwise', 'drop' or 'zero', not {nulls!r}")
    exprs = []
    for i, (a, b) in enumerate(pairs):
        exprs.append(pearson(F.col(a), F.col(b)).alias(f"r{i}"))
        exprs.append(F.count_if(F.col(a).isNotNull() & F.col(b).isNotNull()).alias(f"n{i}"))
    agg = df.agg(*exprs)
    rows = [
        F.struct(
            F.lit(a).alias(x_name), F.lit(b).alias(y_name), F.col(f"r{i}").alias("correlation"),
            F.col(f"n{i}").cast("long").alias("n"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return agg.select(F.inline(F.array(*rows)))


def ranked_top(df: DataFrame, order: Sequence[Column], limit: int, rank_name: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with a 1-based rank column.

    A top-k (``TakeOrderedAndProject``), then the at most ``limit`` rows are sorted into one
    array and numbered by position, so no window without a partition is needed.  ``order``
    holds ascending sort keys (negate a measure, or flag its nulls, for descending order).
    """
    keys = [k.alias(f"_k{i}") for i, k in enumerate(order)]
    top = df.select(*keys, F.struct(*df.columns).alias("_row")).orderBy(*[f"_k{i}" for i in range(len(keys))]).limit(limit)
    ordered = top.agg(F.array_sort(F.collect_list(F.struct(*[f"_k{i}" for i in range(len(keys))], "_row"))).alias("_all"))
    exploded = ordered.select(F.posexplode("_all").alias("_pos", "_item"))
    return exploded.select((F.col("_pos") + 1).cast("int").alias(rank_name), "_item._row.*")


def descending(c: Column) -> list[Column]:
    """Sort keys putting ``c`` in descending order with nulls last."""
    return [c.isNull(), -c]
