"""SQL access: register the raw tables and the main derived tables as temporary views.

After ``register_views(spark, tables_dir)`` analysts can query with ``spark.sql``; the
derived views are the same lazy plans the queries use, so filters written in SQL still
reach the Parquet scans.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from spendscope.operators import groups, valuation
from spendscope.schemas import RAW_TABLES
from spendscope.sources.tables import Tables


def register_views(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Create temp views for every raw table present and for ``accounts``, ``library_value``,
    ``group_stats`` and ``user_groups``; returns the view names."""
    t = Tables(spark, tables_dir)
    names = []
    for name in RAW_TABLES:
        try:
            df = t.table(name)
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                continue
            raise
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    accounts = valuation.account_table(t.owned_games, t.apps, t.player_summaries)
    derived = {
        "accounts": accounts,
        "library_value": valuation.library_value(t.owned_games, t.apps),
        "group_stats": groups.group_statistics(accounts, t.group_members),
        "user_groups": groups.users_number_of_groups(accounts, t.group_members),
    }
    for name, df in derived.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names
