"""The order of turns in conversations of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialise

#: Rows of a partition that are counted together, as a power of two.
STRETCH_BITS = 12


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, each one's place in its conversation from 0.

    Turns are ordered by their columns, of which ``conv_id`` and ``turn`` come first; nulls come
    before other values.  A conversation may lie in any number of partitions.
    """
    order = turns.columns
    rows = materialise(
        turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "ordered-turns"
    ).withColumn("stretch", F.shiftright("row", STRETCH_BITS))
    earlier = Window.partitionBy("conv").orderBy("of").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(F.col("conv_id").alias("conv"), F.col("stretch").alias("of")).agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    starts = counts.select("conv", "of", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    placed = rows.join(starts, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("stretch") == F.col("of")))
    return placed.select(*order, (F.col("row") + F.col("shift")).alias("at"))
