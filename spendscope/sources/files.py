"""CSV and Parquet sinks and readers for the derived tables.

Flat tables go to CSV with a header (a format analysts open directly); tables holding
arrays go to Parquet, since CSV cannot hold them.  Sinks replace earlier output with
Spark's overwrite mode.  A file cap is a shuffle into at most ``files`` partitions, by
range of ``key`` when one is given (each file then holds a sorted key range that later
scans can skip on).  A ``coalesce`` would add no shuffle, and so would cut the
aggregation upstream down to ``files`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard quoting, with white space inside texts kept.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _reader(spark: SparkSession, texts: bool) -> DataFrameReader:
    """Texts may hold line breaks.  Files without texts are read line by line, so that large ones are split."""
    return spark.read.options(**CSV_OPTIONS, multiLine=texts)


def _marked(df: DataFrame) -> DataFrame:
    """Texts as CSV holds them: an empty field is null, so empty text is written as a backslash.

    A text that starts with a backslash gets another one before it.
    """
    def mark(name: str) -> Column:
        text = F.col(f"`{name}`")
        return F.when((text == "") | text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text).alias(name)

    return df.select(*(mark(name) if kind == "string" else F.col(f"`{name}`") for name, kind in df.dtypes))


def _unmarked(df: DataFrame) -> DataFrame:
    return df.select(*(
        F.regexp_replace(f"`{name}`", r"^\\", "").alias(name) if kind == "string" else F.col(f"`{name}`") for name, kind in df.dtypes
    ))


def _capped(df: DataFrame, files: int | None, key: str | None) -> DataFrame:
    if not files:
        return df
    if key:
        return df.repartitionByRange(files, key).sortWithinPartitions(key)
    return df.repartition(files)


def write_csv(df: DataFrame, path: str, files: int | None = None, key: str | None = None) -> None:
    """Write a flat table as CSV with a header, replacing earlier output."""
    _marked(_capped(df, files, key)).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV table written by ``write_csv`` with its declared schema (no inference)."""
    split = _reader(spark, texts=False).schema(schema).csv(path)
    return _unmarked(_reader(spark, texts=True).schema(schema).csv(path)) if "string" in dict(split.dtypes).values() else split


def read_csv_texts(spark: SparkSession, path: str, line_breaks: bool = True) -> DataFrame:
    """Read a CSV table written by ``write_csv`` as texts, its columns named by the header.

    Without ``line_breaks`` inside values, large files are split between tasks.
    """
    return _unmarked(_reader(spark, line_breaks).csv(path))


def read_legacy_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV whose rows are SQL tuples copied verbatim: single quotes, backslash escapes
    and bare ``NULL`` for null, with a header line.

    The CSV reader cannot tell quoted ``'NULL'`` from bare ``NULL``, so both read as null;
    convert from the dump text (``sources.dump``) when that difference matters.
    """
    return (
        spark.read.option("header", True).option("quote", "'").option("escape", "\\")
        .option("nullValue", "NULL").option("mode", "PERMISSIVE").schema(schema).csv(path)
    )


def write_parquet(df: DataFrame, path: str, files: int | None = None, key: str | None = None) -> None:
    """Write a table as Parquet, replacing earlier output."""
    _capped(df, files, key).write.mode("overwrite").parquet(path)


def write_clustered(df: DataFrame, path: str, key: str, files: int | None = None, fmt: str = "parquet") -> None:
    """Write with all rows of one key in one file, files in key order, rows sorted by key.

    Range partitioning on the typed key (so 10 sorts after 9) gives each file a disjoint key
    range, which lets later scans skip files and row groups on key predicates.  Without a
    number of ``files``, adaptive execution sizes them by their data.
    """
    ranged = df.repartitionByRange(files, key) if files else df.repartitionByRange(key)
    clustered = ranged.sortWithinPartitions(key)
    if fmt == "csv":
        _marked(clustered).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    else:
        clustered.write.mode("overwrite").parquet(path)
