"""Command line: run a query, rebuild the derived tables, convert dumps, look up a player.

Run with ``spark-submit`` on a cluster (the master comes from the submission) or with
``python -m spendscope`` locally::

    python -m spendscope query account_table --tables /data/crawl --out /data/reports/accounts
    python -m spendscope refresh --tables /data/crawl --out /data/derived
    python -m spendscope convert-dump --input /data/dumps --out /data/converted --csv
    python -m spendscope lookup --tables /data/crawl --steamid 76561197960265728
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from spendscope.plans import jobs
from spendscope.plans import queries as q
from spendscope.session import build_session
from spendscope.sources import dump
from spendscope.sources.files import write_csv, write_parquet


def query_names() -> list[str]:
    """Queries that take only a session and a tables folder."""
    names = []
    for name, fn in inspect.getmembers(q, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != q.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]:
            names.append(name)
    return sorted(names)


def parser() -> argparse.ArgumentParser:
    """The argument parser with one sub-command per job."""
    p = argparse.ArgumentParser(prog="spendscope", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)

    run = sub.add_parser("query", help="run one query and write its result")
    run.add_argument("name", choices=query_names())
    run.add_argument("--tables", required=True, help="folder with one <name>.parquet per raw table")
    run.add_argument("--out", required=True, help="output folder (replaced)")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    run.add_argument("--files", type=int, default=None, help="at most this many output files")

    refresh = sub.add_parser("refresh", help="rebuild the eight derived tables")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--out", required=True)

    convert = sub.add_parser("convert-dump", help="turn .sql dump files into typed tables")
    convert.add_argument("--input", required=True, help="a .sql file or a folder of them")
    convert.add_argument("--out", required=True)
    convert.add_argument("--csv", action="store_true", help="write CSV with a header instead of Parquet")
    convert.add_argument("--only", nargs="+", choices=list(jobs.CLUSTER_KEYS), help="dump tables to convert, by default all")

    lookup = sub.add_parser("lookup", help="print the account row of one player")
    lookup.add_argument("--tables", required=True)
    lookup.add_argument("--steamid", required=True, type=int)
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; a session can be passed in, otherwise one is created."""
    args = parser().parse_args(argv)
    spark = spark or build_session("spendscope")
    if args.command == "query":
        df = getattr(q, args.name)(spark, args.tables)
        writer = write_csv if args.format == "csv" else write_parquet
        writer(df, args.out, files=args.files)
    elif args.command == "refresh":
        jobs.full_refresh(spark, args.tables, args.out).show(truncate=False)
    elif args.command == "convert-dump":
        written = jobs.convert_dump(
            spark, dump.read_dump_files(spark, args.input), args.out, fmt="csv" if args.csv else "parquet", tables=args.only
        )
        for name, path in written.items():
            print(f"{name}\t{path}")
    elif args.command == "lookup":
        q.player_lookup(spark, args.tables, args.steamid).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
