"""Types of columns found from all their values, for tables that come without declared ones.

Spark's own inference looks at a sample or reads ids as doubles once one value doesn't fit.  Here a
column has the first type that every value fits: ``bigint``, ``double``, ``timestamp``, else ``string``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.sources.files import read_csv_texts

#: What dumps write for a missing time.
ZERO_TIME = "0000-00-00 00:00:00"

#: A whole value of each type, which Spark must be able to cast too.
TYPES = {
    "bigint": r"\A-?[0-9]+\z",
    "double": r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z",
    "timestamp": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}
_CASTS = {"bigint": "bigint", "double": "double", "timestamp": "timestamp_ntz"}


def _filled(column: Column) -> Column:
    return column.isNotNull() & ~column.isin("", ZERO_TIME)


def column_types(texts: DataFrame) -> DataFrame:
    """``position, column_name, type, filled`` of a table of texts, in one pass over it."""
    def counts(name: str, position: int) -> Column:
        value = F.col(f"`{name}`")
        misfits = [
            F.count_if(_filled(value) & ~(value.rlike(pattern) & value.try_cast(_CASTS[kind]).isNotNull())).alias(kind) for kind, pattern in TYPES.items()
        ]
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"), F.count_if(_filled(value)).alias("filled"), *misfits)

    rows = texts.agg(F.array(*(counts(name, at) for at, name in enumerate(texts.columns, start=1))).alias("rows")).select(F.inline("rows"))
    kind = reduce(lambda otherwise, x: F.when(F.col(x) == 0, x).otherwise(otherwise), reversed(TYPES), F.lit("string"))
    return rows.select("position", "column_name", F.when(F.col("filled") == 0, "string").otherwise(kind).alias("type"), "filled")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV table written by ``sources.files`` with the types found from its values.

    In columns that are not texts, empty values and zero times become null.
    """
    texts = read_csv_texts(spark, path)
    kinds = {row.column_name: row.type for row in column_types(texts).collect()}
    return texts.select(*(
        F.col(f"`{name}`") if kinds[name] == "string" else F.when(_filled(F.col(f"`{name}`")), F.col(f"`{name}`")).cast(_CASTS[kinds[name]]).alias(name)
        for name in texts.columns
    ))
