"""Turn SQL ``INSERT`` dump text into tuples, typed tables and a quarantine of rejects.

The input is one row per dump line (``file``, ``line_no``, ``line``), as ``spark.read.text``
or a table of lines provides.  Everything runs as built-in expressions inside whole-stage
code generation; there is no Python UDF and no shuffle until the typed table is clustered
for writing.

Rules:

* A *statement line* is a line whose trimmed text starts with ``INSERT INTO `X` VALUES (``.
  It is *terminated* when its quotes balance and it ends with ``);``, so the final ``);``
  lies outside any quoted string.  Other lines (comments, blanks, ``SET``/``LOCK``) give no
  rows; unterminated statement lines are quarantined whole.
* Tuples split only at ``),(`` outside quotes and fields at commas outside quotes.
* Unquoted ``NULL`` is null; quoted text is decoded left to right: ``\\'`` and ``''`` give a
  quote, ``\\\\`` a backslash, ``\\n`` newline, ``\\t`` tab, and the other MySQL escapes
  (``\\r``, ``\\0``, ``\\b``, ``\\Z``) their characters; ``'NULL'`` and ``''`` stay text.
* A tuple is accepted when its field count is that of its table (see
  ``schemas.DUMP_FIELD_COUNTS``); others are quarantined with the count they had.

Patterns use possessive quantifiers so that very long lines do not drive the JVM regex
engine into deep backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.schemas import DUMP_FIELD_COUNTS, DUMP_TABLES, RAW_TABLES

# A quoted SQL string: a quote, then runs of ordinary characters or backslash escapes.
_QUOTED = r"'(?:[^'\\]++|\\.)*+'"
STATEMENT_PREFIX = r"^INSERT INTO `([^`]*+)` VALUES (?=\()"
BALANCED = r"^(?:[^']++|" + _QUOTED + r")*+$"
# A tuple ends at a bracket before ",(" or at the statement's end, and may hold other brackets.
TUPLE = r"\(((?:[^')]++|" + _QUOTED + r"|\)(?!,\(|;$))*+)\)"
# Every field follows a comma once one is put before the tuple.
FIELD = r",((?:" + _QUOTED + r"|[^,']++)*+)"
SPACE = " \t\n\r\x0b\x0c"
ESCAPE_TOKEN = r"\\.|''|[^\\']++|'"

# MySQL escape sequences inside quoted strings and the characters they stand for.
ESCAPES = {
    "\\n": "\n", "\\t": "\t", "\\r": "\r", "\\0": "\x00", "\\b": "\b", "\\Z": "\x1a",
    "\\'": "'", "\\\\": "\\", '\\"': '"', "''": "'",
}


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``.sql`` dump files as ``(file, line_no, line)`` rows, splitting large files.

    Files are read as text in splits, in parallel.  A line's number is its position inside
    its split (a window per split, bounded by the split size) plus the lines of the file's
    earlier splits (a window over the file's splits, a handful per file).  The split start
    comes from the file scan's ``_metadata`` column, and rows keep their read order inside a
    split.  ``file`` is the base name.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
        F.regexp_replace(F.col("value"), "\r$", "").alias("line"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("pos")
    numbered = raw.withColumn("k", F.row_number().over(in_block))
    block_sizes = numbered.groupBy("path", "block").agg(F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = block_sizes.select("path", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return numbered.join(offsets, ["path", "block"]).select(
        "file", (F.col("before") + F.col("k")).cast("long").alias("line_no"), "line"
    )


def _decode_token(t: Column) -> Column:
    expr = None
    for code, char in ESCAPES.items():
        expr = F.when(t == code, F.lit(char)) if expr is None else expr.when(t == code, F.lit(char))
    # any other backslash escape stands for the escaped character itself
    return expr.when(t.startswith("\\"), F.substring(t, 2, 1)).otherwise(t)


def decode_field(f: Column) -> Column:
    """Decode one raw field text: ``NULL`` to null, quoted text unescaped, others as is."""
    inner = F.substring(f, F.lit(2), F.length(f) - 2)
    tokens = F.regexp_extract_all(inner, F.lit(ESCAPE_TOKEN), 0)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    quoted = f.startswith("'") & f.endswith("'") & (F.length(f) >= 2)
    return F.when(f == "NULL", F.lit(None).cast("string")).when(quoted, decoded).otherwise(f)


def statement_lines(lines: DataFrame) -> DataFrame:
    """Classify lines: ``table_name`` for INSERT lines, ``terminated``, and the tuple ``body``."""
    trimmed = F.btrim("line", F.lit(SPACE))
    name = F.regexp_extract(trimmed, STATEMENT_PREFIX, 1)
    prefix_len = F.length(F.regexp_extract(trimmed, STATEMENT_PREFIX, 0))
    body = F.substring(trimmed, prefix_len + 1, F.length(trimmed))
    is_statement = trimmed.rlike(STATEMENT_PREFIX)
    return lines.select(
        "file", "line_no",
        F.when(is_statement, name).alias("table_name"),
        trimmed.startswith("INSERT INTO").alias("is_insert"),
        (is_statement & body.endswith(");") & body.rlike(BALANCED)).alias("terminated"),
        F.when(is_statement, body).alias("body"),
    )


def all_tuples(lines: DataFrame, field_counts: dict[str, int] = DUMP_FIELD_COUNTS) -> DataFrame:
    """Every tuple of every terminated statement line, with its raw fields and whether it is accepted."""
    statements = statement_lines(lines).where(F.col("terminated"))
    tuples = statements.select(
        "file", "line_no", "table_name",
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(TUPLE), 1)).alias("pos", "tuple"),
    )
    expected = F.create_map(*[x for k, v in field_counts.items() for x in (F.lit(k), F.lit(v))])
    raw = F.regexp_extract_all(F.concat(F.lit(","), "tuple"), F.lit(FIELD), 1)
    return tuples.select(
        "file", "line_no", (F.col("pos") + 1).cast("int").alias("tuple_no"), "table_name",
        raw.alias("raw_fields"),
    ).withColumn("field_count", F.size("raw_fields").cast("int")).withColumn(
        "accepted", F.coalesce(F.col("field_count") == expected[F.col("table_name")], F.lit(False))
    )


def dump_tuples(lines: DataFrame, field_counts: dict[str, int] = DUMP_FIELD_COUNTS) -> DataFrame:
    """Accepted tuples with decoded fields: file, line_no, tuple_no, table_name, fields."""
    return all_tuples(lines, field_counts).where("accepted").select(
        "file", "line_no", "tuple_no", "table_name",
        F.transform("raw_fields", decode_field).alias("fields"),
    )


def dump_rejects(lines: DataFrame, field_counts: dict[str, int] = DUMP_FIELD_COUNTS) -> DataFrame:
    """The quarantine: unterminated INSERT lines and tuples with the wrong field count."""
    unterminated = statement_lines(lines).where(
        F.col("table_name").isNotNull() & ~F.col("terminated")
    ).select(
        "file", "line_no", F.lit(None).cast("int").alias("tuple_no"), "table_name",
        F.lit("unterminated").alias("reason"), F.lit(None).cast("int").alias("field_count"),
    )
    miscounted = all_tuples(lines, field_counts).where(~F.col("accepted")).select(
        "file", "line_no", "tuple_no", "table_name", F.lit("field_count").alias("reason"), "field_count",
    )
    return unterminated.unionByName(miscounted)


def conversion_audit(lines: DataFrame, field_counts: dict[str, int] = DUMP_FIELD_COUNTS) -> DataFrame:
    """Per file: lines, INSERT lines, accepted and rejected tuples, unterminated lines."""
    classified = statement_lines(lines)
    per_line_tuples = all_tuples(lines, field_counts).groupBy("file", "line_no").agg(
        F.count_if("accepted").alias("acc"), F.count_if(~F.col("accepted")).alias("rej")
    )
    per_file_lines = classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_insert").alias("insert_lines"),
        F.count_if(F.col("table_name").isNotNull() & ~F.col("terminated")).alias("unterminated_lines"),
    )
    per_file_tuples = per_line_tuples.groupBy("file").agg(
        F.sum("acc").alias("accepted_tuples"), F.sum("rej").alias("rejected_tuples")
    )
    return per_file_lines.join(per_file_tuples, "file", "left").select(
        "file", "lines", "insert_lines",
        F.coalesce("accepted_tuples", F.lit(0)).cast("long").alias("accepted_tuples"),
        F.coalesce("rejected_tuples", F.lit(0)).cast("long").alias("rejected_tuples"),
        F.col("unterminated_lines").cast("long").alias("unterminated_lines"),
    )


# -- typed conversion -------------------------------------------------------------------

_WHOLE = r"^[+-]?[0-9]+$"
_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def whole_number(f: Column, dtype: T.DataType) -> Column:
    """The field as an integer type when its text is a whole number in range, else null."""
    return F.when(f.rlike(_WHOLE), f.try_cast(dtype))


def dump_time(f: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` as a timestamp without time zone; null otherwise."""
    part = [F.regexp_extract(f, _TIME, i).cast("int") for i in range(1, 7)]
    return F.when(
        f.rlike(_TIME), F.try_make_timestamp_ntz(part[0], part[1], part[2], part[3], part[4], part[5])
    )


def typed_value(f: Column, dtype: T.DataType) -> Column:
    """A decoded field text as the declared column type, null where the text does not fit."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return whole_number(f, dtype)
    if isinstance(dtype, T.TimestampNTZType):
        return dump_time(f)
    if isinstance(dtype, T.DecimalType):
        return f.try_cast(dtype)
    if isinstance(dtype, T.DoubleType):
        return f.try_cast(dtype)
    return f


def typed_table(tuples: DataFrame, dump_table: str) -> DataFrame:
    """Accepted tuples of one dump table as typed rows, keeping their position columns."""
    schema = RAW_TABLES[DUMP_TABLES[dump_table]]
    rows = tuples.where(F.col("table_name") == dump_table)
    cols = [
        typed_value(F.get(F.col("fields"), i), field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)
    ]
    return rows.select("file", "line_no", "tuple_no", *cols)


def cluster_by_key(df: DataFrame, key: str, files: int | None = None) -> DataFrame:
    """Rows of one key in one file and files in key order, each sorted by the key."""
    parts = files or df.sparkSession.sparkContext.defaultParallelism
    return df.repartitionByRange(parts, F.col(key)).sortWithinPartitions(key, "file", "line_no", "tuple_no")

