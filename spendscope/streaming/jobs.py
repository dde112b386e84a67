"""Streaming jobs: account totals, group sizes, daily crawl volume, crawls of libraries, current
libraries and profiles, and dump ingest.

Every job takes a source folder, an output folder and a checkpoint folder, and returns the
started ``StreamingQuery`` (or queries).  ``trigger`` defaults to ``availableNow``: process
what has arrived, then stop; pass ``{"processingTime": "1 minute"}`` for a long-running
query.  None of the aggregations needs a watermark, because late rows must count however
late they are; state therefore grows with the number of keys (players, groups x players,
days x players), which the state store partitions by key across executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendscope.operators.quality import nulls_low, owned_order
from spendscope.schemas import RAW_TABLES
from spendscope.sources import dump
from spendscope.streaming.upsert import read_current, upsert_writer


def _source(spark: SparkSession, table: str, source_dir: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_TABLES[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _start(df: DataFrame, name: str, checkpoint: str, writer, trigger: dict | None) -> StreamingQuery:
    stream = df.writeStream.queryName(name).outputMode("update").option("checkpointLocation", checkpoint)
    stream = stream.trigger(**(trigger or {"availableNow": True}))
    return stream.foreachBatch(writer).start()


# -- running account totals --------------------------------------------------------------

def start_account_totals(
    spark: SparkSession, source_dir: str, apps: DataFrame, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Per player: counted rows, library value and play time, kept current as rows arrive.

    The catalog is static and joined to each batch (broadcast when small); rows of apps not
    in the catalog do not count.
    """
    owned = _source(spark, "owned_games", source_dir, max_files)
    counted = owned.join(apps.select("appid", "price"), "appid")
    totals = counted.groupBy("steamid").agg(
        F.count(F.lit(1)).alias("NumberOfGamesOwned"),
        F.sum("price").alias("NetWorth"),
        F.sum("playtime_forever").alias("TotalPlayTime"),
    )
    return _start(totals, "account_totals", checkpoint, upsert_writer(out_dir, ["steamid"]), trigger)


def read_account_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current per-player totals written by ``start_account_totals``."""
    return read_current(spark, out_dir, ["steamid"]).select(
        "steamid", "NumberOfGamesOwned", "NetWorth", "TotalPlayTime"
    )


# -- group sizes -------------------------------------------------------------------------

def start_group_sizes(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Membership rows per (group, player), kept current as rows arrive.

    Distinct members cannot be a streaming distinct aggregate, so the state is kept per
    (group, player) pair; ``read_group_sizes`` rolls the pairs up per group.  The pair key
    spreads the group holding a fifth of all rows over many state partitions.
    """
    members = _source(spark, "group_members", source_dir, max_files)
    pairs = members.groupBy("groupid", "steamid").agg(
        F.count(F.lit(1)).alias("rows"), F.max("dateretrieved").alias("last_retrieved")
    )
    return _start(pairs, "group_sizes", checkpoint, upsert_writer(out_dir, ["groupid", "steamid"]), trigger)


def read_group_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per group: membership rows, distinct members and latest crawl time, from the pair state."""
    pairs = read_current(spark, out_dir, ["groupid", "steamid"])
    return pairs.groupBy("groupid").agg(
        F.sum("rows").alias("member_rows"),
        F.count(F.lit(1)).alias("members"),
        F.max("last_retrieved").alias("last_retrieved"),
    )


# -- daily crawl volume ------------------------------------------------------------------

def start_daily_volume(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Ownership rows per (day window of ``dateretrieved``, player), late rows included.

    A row adds to its own day whenever it arrives: the day window's state is never
    dropped (no watermark), and each batch re-emits the windows it touched.
    """
    owned = _source(spark, "owned_games", source_dir, max_files)
    per_day = owned.groupBy(F.window("dateretrieved", "1 day").alias("w"), "steamid").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.to_date(F.col("w.start")).alias("day"), "steamid", "rows")
    return _start(per_day, "daily_volume", checkpoint, upsert_writer(out_dir, ["day", "steamid"]), trigger)


def read_daily_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per crawl day: ownership rows and distinct players, from the (day, player) state."""
    pairs = read_current(spark, out_dir, ["day", "steamid"])
    return pairs.groupBy("day").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("players"))


# -- crawls of libraries -----------------------------------------------------------------

def start_library_crawls(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """Ownership rows and apps per (player, half hour), the pieces that crawls are made of.

    Rows of one player in one half hour always belong to the same crawl, so a piece never has to
    be split however late further rows arrive; ``read_library_crawls`` joins the pieces.  A library
    is mostly read at once, so there are far fewer pieces than rows.  Rows without a crawl time
    belong to no crawl.
    """
    owned = _source(spark, "owned_games", source_dir, max_files)
    pieces = owned.groupBy("steamid", F.window("dateretrieved", "30 minutes").alias("w")).agg(
        F.min("dateretrieved").alias("first_row"), F.max("dateretrieved").alias("last_row"),
        F.count(F.lit(1)).alias("rows"), F.collect_set("appid").alias("appids"),
    ).select("steamid", F.col("w.start").alias("half_hour"), "first_row", "last_row", "rows", "appids")
    return _start(pieces, "library_crawls", checkpoint, upsert_writer(out_dir, ["steamid", "half_hour"]), trigger)


def read_library_crawls(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per crawl of a library: ``steamid, crawl_start, crawl_end, rows, apps``.

    A new crawl begins where more than 30 minutes lie between a player's row and the one before.
    A player has at most one piece per half hour here, each with at most the catalog's apps.
    """
    pieces = read_current(spark, out_dir, ["steamid", "half_hour"])
    in_time = Window.partitionBy("steamid").orderBy("half_hour")
    continues = F.col("first_row") <= F.lag("last_row").over(in_time) + F.expr("INTERVAL 30 MINUTES")
    numbered = pieces.withColumn("begins", F.when(continues, 0).otherwise(1)).withColumn("crawl", F.sum("begins").over(in_time))
    return numbered.groupBy("steamid", "crawl").agg(
        F.min("first_row").alias("crawl_start"), F.max("last_row").alias("crawl_end"), F.sum("rows").alias("rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("appids")))).cast("long").alias("apps"),
    ).drop("crawl")


# -- current libraries and profiles ------------------------------------------------------

def start_owned_current(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """The current row per (steamid, appid) as crawls arrive: latest crawl, then most play.

    The state keeps one row per pair, the maximum under ``quality.owned_order``, so an older
    or replayed crawl never replaces a newer row, whatever order files arrive in.
    """
    owned = _source(spark, "owned_games", source_dir, max_files)
    columns = [f.name for f in RAW_TABLES["owned_games"].fields]
    latest = owned.groupBy("steamid", "appid").agg(
        F.max_by(F.struct(*columns), owned_order()).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in columns])
    return _start(latest, "owned_current", checkpoint, upsert_writer(out_dir, ["steamid", "appid"]), trigger)


def read_owned_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current library rows written by ``start_owned_current``."""
    columns = [f.name for f in RAW_TABLES["owned_games"].fields]
    return read_current(spark, out_dir, ["steamid", "appid"]).select(*columns)


def start_profile_current(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> StreamingQuery:
    """The latest profile snapshot per player as snapshots arrive."""
    profiles = _source(spark, "player_summaries", source_dir, max_files)
    columns = [f.name for f in RAW_TABLES["player_summaries"].fields]
    latest = profiles.groupBy("steamid").agg(
        F.max_by(F.struct(*columns), F.struct(nulls_low("dateretrieved"))).alias("r")
    ).select(*[F.col(f"r.{c}").alias(c) for c in columns])
    return _start(latest, "profile_current", checkpoint, upsert_writer(out_dir, ["steamid"]), trigger)


def read_profile_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current profiles written by ``start_profile_current``."""
    columns = [f.name for f in RAW_TABLES["player_summaries"].fields]
    return read_current(spark, out_dir, ["steamid"]).select(*columns)


# -- dump ingest -------------------------------------------------------------------------

def start_dump_ingest(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    trigger: dict | None = None, max_files: int | None = None,
) -> list[StreamingQuery]:
    """Convert dump-line files as they arrive: tuples to ``<out>/tuples``, rejects to ``<out>/rejects``.

    Each file arrives whole, so lines are parsed without state.  Both outputs use Spark's
    Parquet file sink, whose commit log makes each batch's files visible exactly once;
    readers use ``spark.read.parquet`` on the output folders.
    """
    lines = _source(spark, "dump_lines", source_dir, max_files)
    outputs = {"tuples": dump.dump_tuples(lines), "rejects": dump.dump_rejects(lines)}
    started = []
    for name, df in outputs.items():
        stream = (
            df.writeStream.queryName(f"dump_{name}").outputMode("append").format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .trigger(**(trigger or {"availableNow": True}))
        )
        started.append(stream.start(f"{out_dir}/{name}"))
    return started
