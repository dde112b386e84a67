"""Streaming jobs on small made-up inputs: late rows, stops and restarts, upserts."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from spendscope.schemas import RAW_TABLES
from spendscope.streaming import jobs as S
from spendscope.streaming.upsert import compact, read_current
from tests.conftest import rows_of


def land(folder: str, name: str, table: str, rows: list[tuple]) -> None:
    """Write one file of ``rows`` into a landing folder (written aside, then renamed in)."""
    schema = RAW_TABLES[table]
    arrays = {f.name: [r[i] for r in rows] for i, f in enumerate(schema.fields)}
    types = {"bigint": pa.int64(), "timestamp_ntz": pa.timestamp("us"), "string": pa.string(), "int": pa.int32()}
    fields = [pa.field(f.name, types[f.dataType.simpleString()]) for f in schema.fields]
    os.makedirs(folder, exist_ok=True)
    staged = os.path.join(os.path.dirname(folder), f".{name}")
    pq.write_table(pa.table(arrays, schema=pa.schema(fields)), staged)
    os.replace(staged, os.path.join(folder, name))


def day(d: int, h: int = 12) -> datetime.datetime:
    return datetime.datetime(2019, 3, d, h)


def run(queries):
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        assert query.exception() is None


def test_daily_volume_counts_late_rows_in_their_own_day(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # made-up ownership rows: players 1 and 2 crawled on March 1 and 2
    land(src, "a.parquet", "owned_games", [(1, 10, None, 5, day(1)), (2, 10, None, 5, day(1)), (1, 20, None, 1, day(2))])
    run(S.start_daily_volume(spark, src, out, ckpt))
    # a row for March 1 arrives weeks later, plus an exact repeat and a new day
    land(src, "b.parquet", "owned_games", [(3, 10, None, 5, day(1, 23)), (1, 20, None, 1, day(2)), (4, 30, None, 0, day(20))])
    run(S.start_daily_volume(spark, src, out, ckpt))
    got = {r.day: (r.rows, r.players) for r in S.read_daily_volume(spark, out).collect()}
    assert got == {
        datetime.date(2019, 3, 1): (3, 3),
        datetime.date(2019, 3, 2): (2, 1),
        datetime.date(2019, 3, 20): (1, 1),
    }


def test_late_rows_join_two_crawls_into_one(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def at(hour, minute, second=0):
        return datetime.datetime(2019, 3, 1, hour, minute, second)

    # made-up rows: exactly 30 minutes apart is one crawl, a second more is two
    land(src, "a.parquet", "owned_games", [
        (1, 10, None, 5, at(9, 0)), (1, 20, None, 5, at(9, 30)), (1, 10, None, 5, at(10, 20)),
        (2, 10, None, 5, at(9, 0)), (2, 10, None, 5, at(9, 30, 1)), (2, 10, None, 5, at(9, 30, 1)),
    ])
    run(S.start_library_crawls(spark, src, out, ckpt))
    before = sorted(rows_of(S.read_library_crawls(spark, out)))
    assert before == [
        (1, at(9, 0), at(9, 30), 2, 2), (1, at(10, 20), at(10, 20), 1, 1),
        (2, at(9, 0), at(9, 0), 1, 1), (2, at(9, 30, 1), at(9, 30, 1), 2, 1),
    ]
    # a late row closes the gap of player 1; a restart without new files changes nothing
    land(src, "b.parquet", "owned_games", [(1, 30, None, 5, at(9, 55))])
    run(S.start_library_crawls(spark, src, out, ckpt))
    run(S.start_library_crawls(spark, src, out, ckpt))
    assert sorted(rows_of(S.read_library_crawls(spark, out))) == [(1, at(9, 0), at(10, 20), 4, 3), *before[2:]]


def test_a_library_read_at_once_is_one_piece_of_a_crawl(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # made-up rows: 50 games of one player, all read in the same minute
    land(src, "a.parquet", "owned_games", [(1, appid, None, 5, day(1)) for appid in range(50)])
    run(S.start_library_crawls(spark, src, out, ckpt))
    assert spark.read.parquet(out).count() == 1
    assert rows_of(S.read_library_crawls(spark, out)) == [(1, day(1), day(1), 50, 50)]


def test_account_totals_restart_without_double_counting(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    apps = spark.createDataFrame(
        [(10, Decimal("9.99")), (20, None)], "appid long, price decimal(12,2)"
    )
    land(src, "a.parquet", "owned_games", [(1, 10, None, 5, day(1)), (1, 20, None, None, day(1)), (2, 99, None, 7, day(1))])
    run(S.start_account_totals(spark, src, apps, out, ckpt))
    # restarting with nothing new must change nothing
    run(S.start_account_totals(spark, src, apps, out, ckpt))
    land(src, "b.parquet", "owned_games", [(1, 10, None, 3, day(9)), (2, 20, None, None, day(9))])
    run(S.start_account_totals(spark, src, apps, out, ckpt))
    got = {r.steamid: (r.NumberOfGamesOwned, r.NetWorth, r.TotalPlayTime) for r in S.read_account_totals(spark, out).collect()}
    assert got == {1: (3, Decimal("19.98"), 8), 2: (1, None, None)}


def test_group_sizes_count_distinct_members_across_batches(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    land(src, "a.parquet", "group_members", [(1, 100, day(1)), (2, 100, day(2)), (1, 200, day(3))])
    run(S.start_group_sizes(spark, src, out, ckpt, max_files=1))
    land(src, "b.parquet", "group_members", [(1, 100, day(5)), (3, 200, day(1))])
    run(S.start_group_sizes(spark, src, out, ckpt, max_files=1))
    got = {r.groupid: (r.member_rows, r.members, r.last_retrieved) for r in S.read_group_sizes(spark, out).collect()}
    assert got == {100: (3, 2, day(5)), 200: (2, 2, day(3))}


def test_dump_ingest_appends_each_file_once(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(src)
    schema = pa.schema([pa.field("file", pa.string()), pa.field("line_no", pa.int64()), pa.field("line", pa.string())])

    def land_lines(name, lines):
        table = pa.table({"file": [name] * len(lines), "line_no": list(range(1, len(lines) + 1)), "line": lines}, schema=schema)
        staged = str(tmp_path / f".{name}")
        pq.write_table(table, staged)
        os.replace(staged, os.path.join(src, f"{name}.parquet"))

    # made-up dump files: one complete, one with a short tuple and a cut-off last line
    land_lines("g1.sql", ["-- x", "INSERT INTO `Groups` VALUES (1,100,'2019-03-01 00:00:00'),(2,100,NULL);"])
    run(S.start_dump_ingest(spark, src, out, ckpt))
    land_lines("g2.sql", ["INSERT INTO `Groups` VALUES (3,200,'2019-03-02 00:00:00'),(4,200);", "INSERT INTO `Groups` VALUES (5,"])
    run(S.start_dump_ingest(spark, src, out, ckpt))
    run(S.start_dump_ingest(spark, src, out, ckpt))
    tuples = sorted((r.file, r.line_no, r.tuple_no, r.fields[0]) for r in spark.read.parquet(f"{out}/tuples").collect())
    assert tuples == [("g1.sql", 2, 1, "1"), ("g1.sql", 2, 2, "2"), ("g2.sql", 1, 1, "3")]
    rejects = sorted((r.file, r.line_no, r.tuple_no, r.reason) for r in spark.read.parquet(f"{out}/rejects").collect())
    assert rejects == [("g2.sql", 1, 2, "field_count"), ("g2.sql", 2, None, "unterminated")]


def test_upsert_log_compacts_to_latest_rows(spark, tmp_path):
    from spendscope.streaming.upsert import upsert_writer

    path, target = str(tmp_path / "log"), str(tmp_path / "compact")
    write = upsert_writer(path, ["k"])
    write(spark.createDataFrame([(1, 10), (2, 20)], "k long, v long"), 0)
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    # a replayed batch appends the same rows again; reading collapses them
    write(spark.createDataFrame([(1, 11)], "k long, v long"), 1)
    assert sorted(rows_of(read_current(spark, path, ["k"]))) == [(1, 11), (2, 20)]
    compact(spark, path, ["k"], target)
    assert sorted(rows_of(spark.read.parquet(target))) == [(1, 11), (2, 20)]


def test_owned_current_never_lets_an_older_crawl_win(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # made-up crawls of one library: the newer crawl arrives first, the older one later
    land(src, "new.parquet", "owned_games", [(1, 10, None, 90, day(9)), (1, 20, 5, 5, day(9))])
    run(S.start_owned_current(spark, src, out, ckpt))
    land(src, "old.parquet", "owned_games", [(1, 10, None, 50, day(2)), (1, 30, None, 1, day(2)), (1, 20, 7, 7, day(9))])
    run(S.start_owned_current(spark, src, out, ckpt))
    run(S.start_owned_current(spark, src, out, ckpt))
    got = sorted(rows_of(S.read_owned_current(spark, out)))
    assert got == [(1, 10, None, 90, day(9)), (1, 20, 7, 7, day(9)), (1, 30, None, 1, day(2))]


def test_profile_current_keeps_the_latest_snapshot(spark, tmp_path):
    src, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    width = len(RAW_TABLES["player_summaries"].fields)

    def snapshot(steamid, name, when):
        # made-up profile: id, display name and crawl time; every other column empty
        row = [None] * width
        row[0], row[1], row[-1] = steamid, name, when
        return tuple(row)

    land(src, "a.parquet", "player_summaries", [snapshot(1, "late", day(9)), snapshot(2, "only", day(3))])
    run(S.start_profile_current(spark, src, out, ckpt))
    land(src, "b.parquet", "player_summaries", [snapshot(1, "early", day(1))])
    run(S.start_profile_current(spark, src, out, ckpt))
    got = {r.steamid: r.personaname for r in S.read_profile_current(spark, out).collect()}
    assert got == {1: "late", 2: "only"}
