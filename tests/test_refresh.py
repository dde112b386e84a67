"""Derived tables updated after a crawl, against a full rebuild and a plain comparison of both states."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from spendscope.plans import jobs, refresh
from spendscope.sources.tables import Tables
from tests.conftest import data_dir, rows_of, same_rows


def _states(spark, folder):
    """All rows, and those before and from August on."""
    t = Tables(spark, data_dir(folder))
    late = F.col("dateretrieved") >= F.lit("2019-08-01").cast("timestamp_ntz")
    rows = {name: t.table(name) for name in refresh.CRAWLED_TABLES}
    return t, *(Tables(spark, data_dir(folder), {n: r.where(part) for n, r in rows.items()}) for part in (~late, late))


def _close(a, b):
    return math.isclose(a, b, rel_tol=1e-9) if isinstance(a, float) and isinstance(b, float) else a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_updated_tables_equal_a_full_rebuild(spark, tmp_path, folder):
    whole, earlier, newer = _states(spark, folder)
    before, after, again, rebuilt = (str(tmp_path / name) for name in ("before", "after", "again", "rebuilt"))
    jobs.write_derived_tables(spark, earlier, before)
    refresh.update_derived_tables(spark, whole, newer, before, after)
    refresh.update_derived_tables(spark, whole, newer, after, again)
    jobs.write_derived_tables(spark, whole, rebuilt)
    report = {r.table_name: tuple(r)[1:] for r in refresh.change_report(spark, before, after).collect()}
    assert set(report) == set(jobs.DERIVED_TABLES)
    for name, key in refresh.KEYS.items():
        old, new, expected = (jobs.read_derived(spark, state, name) for state in (before, after, rebuilt))
        assert same_rows(rows_of(new), rows_of(expected)), name
        known = {r[key]: r for r in old.collect()}
        rows = new.collect()
        matched = [(r, known[r[key]]) for r in rows if r[key] in known]
        changed = sum(not all(_close(r[c], o[c]) for c in new.columns) for r, o in matched)
        assert len(matched) == len(known), f"{name} lost rows"
        assert report[name] == (len(rows), len(rows) - len(matched), changed), name
    # the same rows once more change nothing
    assert all(r.added == r.changed == 0 for r in refresh.change_report(spark, after, again).collect())
