"""Keyed upsert tables fed by streaming aggregations.

A stateful aggregation in ``update`` mode emits, each micro-batch, the new totals of the
keys that batch touched.  ``upsert_writer`` appends those rows to a Parquet table together
with the batch id; ``read_current`` keeps, per key, the row of the greatest batch id.  The
table therefore holds every key's latest totals without rewriting old data, and a batch
replayed after a failure appends rows identical to the ones it may already have written,
which the read collapses: no loss and no double counting.  ``compact`` rewrites the
current rows as a plain table when the log grows long.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert_writer(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's updated rows under ``path``."""
    keys = list(keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={int(batch_id)}")

    return write


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key in an upsert table."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str], target: str) -> None:
    """Write the current rows of an upsert table as a plain Parquet table."""
    read_current(spark, path, keys).write.mode("overwrite").parquet(target)
