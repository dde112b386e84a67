"""Load the raw tables of a crawl from a folder of Parquet or CSV tables.

A folder holds one ``<name>.parquet`` per table, or ``<name>.csv`` as ``sources.files`` writes
it with a header.  Reads project to the declared columns and
cast to the declared types, so later selections prune the scan and type drift in a source
file surfaces as nulls in one place rather than as errors deep in a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.schemas import RAW_TABLES
from spendscope.sources.files import read_csv_texts


def _stored(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    try:
        return spark.read.parquet(f"{path}.parquet")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        try:
            texts = schema is None or any(isinstance(field.dataType, T.StringType) for field in schema)
            return read_csv_texts(spark, f"{path}.csv", line_breaks=texts)
        except AnalysisException:
            raise missing


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared columns and types."""
    schema = RAW_TABLES.get(name)
    df = _stored(spark, f"{tables_dir.rstrip('/')}/{name}", schema)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            col = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                col = col.try_cast(field.dataType)
            cols.append(col.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy accessors for the raw tables of one folder.

    ``frames`` replaces individual tables, while the others still come from ``tables_dir``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.frames = dict(frames or {})

    def table(self, name: str) -> DataFrame:
        return self.frames[name] if name in self.frames else read_table(self.spark, self.tables_dir, name)

    @cached_property
    def apps(self) -> DataFrame:
        return self.table("apps")

    @cached_property
    def app_genres(self) -> DataFrame:
        return self.table("app_genres")

    @cached_property
    def app_developers(self) -> DataFrame:
        return self.table("app_developers")

    @cached_property
    def app_publishers(self) -> DataFrame:
        return self.table("app_publishers")

    @cached_property
    def achievement_percentages(self) -> DataFrame:
        return self.table("achievement_percentages")

    @cached_property
    def owned_games(self) -> DataFrame:
        return self.table("owned_games")

    @cached_property
    def player_summaries(self) -> DataFrame:
        return self.table("player_summaries")

    @cached_property
    def group_members(self) -> DataFrame:
        return self.table("group_members")

    @cached_property
    def friends(self) -> DataFrame:
        return self.table("friends")

    @cached_property
    def dump_lines(self) -> DataFrame:
        return self.table("dump_lines")

    @cached_property
    def full_dump_lines(self) -> DataFrame:
        return self.table("full_dump_lines")
