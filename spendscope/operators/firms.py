"""Developer and publisher names that probably mean the same firm.

Names are compared by their core: letters and digits only, in lower case.  Two cores that differ
by one inserted, deleted or replaced character have a form in common once each may lose one
character, so only names that share such a form are compared.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from spendscope.session import materialise


@F.pandas_udf(StringType())
def name_core(names: pd.Series) -> pd.Series:
    """The letters and decimal digits of a name in Unicode composed form and lower case."""
    return names.map(lambda name: "".join(x for x in unicodedata.normalize("NFC", name).lower() if x.isalpha() or x.isdecimal()))


def _shorter(core: Column) -> Column:
    """A core and all that remain of it without one character."""
    without = F.transform(F.sequence(F.lit(1), F.length(core)), lambda at: F.concat(F.substring(core, F.lit(1), at - 1), F.substring(core, at + 1, F.length(core))))
    return F.array_distinct(F.concat(F.array(core), without))


def firm_spellings(app_developers: DataFrame, app_publishers: DataFrame) -> DataFrame:
    """Pairs of different names whose cores differ by one character at most, for a person to check.

    ``name_a, name_b, difference, apps_a, apps_b`` with the number of apps of each name.
    """
    named = app_developers.select("appid", F.col("developer").alias("name")).unionByName(
        app_publishers.select("appid", F.col("publisher").alias("name"))
    ).where("name IS NOT NULL").distinct()
    firms = named.groupBy("name").agg(F.count("appid").alias("apps"))
    firms = materialise(firms.withColumn("core", name_core("name")).where("core != ''"), "firm-names")
    forms = firms.select("core").distinct().select("core", F.explode(_shorter(F.col("core"))).alias("form"))
    close = forms.join(forms.withColumnRenamed("core", "other"), "form").where("core <= other").select("core", "other").distinct().withColumn(
        "difference", F.levenshtein("core", "other")
    ).where("difference <= 1")
    sides = [firms.select(F.col("core").alias(core), F.struct("name", "apps").alias(side)) for core, side in (("core", "x"), ("other", "y"))]
    pairs = close.join(sides[0], "core").join(sides[1], "other").where("core != other OR x.name < y.name")
    return pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "difference").select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "difference", F.col("a.apps").alias("apps_a"), F.col("b.apps").alias("apps_b")
    )
