"""Session settings and shared working folders.

Jobs never pick a master.  ``build_session`` is a convenience for scripts and tests that
applies the settings the operators are designed around: adaptive execution (runtime
coalescing, skew-join splitting, broadcast conversion), a size-checked automatic broadcast
threshold and the UTC session time zone that keeps ``timestamp_ntz`` parsing exact.

Intermediate and streaming state lives under ``spark.checkpoint.dir``, the shared folder a
cluster names for lineage cuts.  It is read from the session; only a local session with no
setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on.  Shuffle partitions are left to the caller: size them so
# one partition fits an executor's memory at the target scale (AQE coalesces small ones).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # streaming state grows with keys (players, pairs); RocksDB keeps it off the JVM heap
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    app_name: str = "spendscope",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    Reads ``spark.checkpoint.dir``.  When it is unset on a local master (tests, laptops)
    a fresh folder is created and registered; on a cluster an unset value is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    folder = tempfile.mkdtemp(prefix="spendscope-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame as a new table in the shared working folder and read it back.

    This computes it once however often it is used, and cuts its lineage at files that
    outlive any executor.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialise_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """``materialise`` as a bucketed table: joins and groups on ``key`` then read it without a shuffle.

    It has as many buckets as the session has shuffle partitions.  A frame that isn't dealt out by
    ``key`` yet should be repartitioned first, or each of its tasks writes a file for every bucket.
    Only writing needs the catalog, so the table's entry there is dropped; its files stay.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, key).format("parquet").option("path", path).saveAsTable(table)
    written = spark.table(table)
    spark.sql(f"DROP TABLE {table}")
    return written


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local folders can be listed with ``os``."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
