"""SQL dump conversion against a character-by-character parser written for the test."""

from __future__ import annotations

import datetime
import decimal
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendscope.schemas import DUMP_FIELD_COUNTS
from spendscope.sources import dump
from spendscope.sources.tables import read_table
from tests.conftest import data_dir, rows_of, same_rows

PREFIX = re.compile(r"^INSERT INTO `([^`]*)` VALUES (?=\()")
UNESCAPE = {"n": "\n", "t": "\t", "r": "\r", "0": "\x00", "b": "\b", "Z": "\x1a"}


def scan(body: str):
    """Split a statement body into tuples of raw field texts; None when unterminated."""
    tuples, fields, field, depth, i, quoted = [], [], "", 0, 0, False
    while i < len(body):
        ch = body[i]
        if quoted:
            field += ch
            if ch == "\\" and i + 1 < len(body):
                field += body[i + 1]
                i += 1
            elif ch == "'":
                quoted = False
        elif ch == "'":
            quoted = True
            field += ch
        elif ch == "(" and depth == 0:
            depth, fields, field = 1, [], ""
        elif ch == ")" and depth == 1:
            fields.append(field)
            tuples.append(fields)
            depth = 0
        elif ch == "," and depth == 1:
            fields.append(field)
            field = ""
        elif depth == 1:
            field += ch
        i += 1
    if quoted or not body.endswith(");"):
        return None
    return tuples


def decode(raw: str):
    if raw == "NULL":
        return None
    if len(raw) >= 2 and raw[0] == "'" and raw[-1] == "'":
        inner, out, i = raw[1:-1], [], 0
        while i < len(inner):
            ch = inner[i]
            if ch == "\\" and i + 1 < len(inner):
                nxt = inner[i + 1]
                out.append(UNESCAPE.get(nxt, nxt))
                i += 2
            elif ch == "'" and i + 1 < len(inner) and inner[i + 1] == "'":
                out.append("'")
                i += 2
            else:
                out.append(ch)
                i += 1
        return "".join(out)
    return raw


def brute_force(lines, counts=DUMP_FIELD_COUNTS):
    accepted, rejects = [], []
    for file, line_no, line in lines:
        text = line.strip()
        m = PREFIX.match(text)
        if not m:
            continue
        name, body = m.group(1), text[m.end():]
        tuples = scan(body)
        if tuples is None:
            rejects.append((file, line_no, None, name, "unterminated", None))
            continue
        for k, raw in enumerate(tuples, start=1):
            if len(raw) == counts.get(name, -1):
                accepted.append((file, line_no, k, name, [decode(f) for f in raw]))
            else:
                rejects.append((file, line_no, k, name, "field_count", len(raw)))
    return accepted, rejects


# Made-up dump text for the test: quoted separators, escapes, a short tuple, a cut-off line.
FIXTURE = [
    "-- comment",
    "",
    r"""INSERT INTO `T` VALUES (1,'a),(b',NULL,1.5),(2,'it\'s, ok','NULL',2),(3,'x VALUES (y','',3),(4,'l1\nl2 \\','d''e',4);""",
    r"""INSERT INTO `T` VALUES (5,'short');""",
    r"""INSERT INTO `T` VALUES (6,'cut off here""",
]


def test_fixture_tuples(spark):
    lines = spark.createDataFrame([("f.sql", i + 1, s) for i, s in enumerate(FIXTURE)], "file string, line_no long, line string")
    got = {r.tuple_no: r.fields for r in dump.dump_tuples(lines, {"T": 4}).collect()}
    assert got == {
        1: ["1", "a),(b", None, "1.5"],
        2: ["2", "it's, ok", "NULL", "2"],
        3: ["3", "x VALUES (y", "", "3"],
        4: ["4", "l1\nl2 \\", "d'e", "4"],
    }
    rejects = sorted(rows_of(dump.dump_rejects(lines, {"T": 4})), key=lambda r: r[1])
    assert rejects == [("f.sql", 4, 1, "T", "field_count", 2), ("f.sql", 5, None, "T", "unterminated", None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tuples_and_rejects_match_brute_force(spark, folder):
    lines_df = read_table(spark, data_dir(folder), "dump_lines")
    accepted, rejects = brute_force(rows_of(lines_df))
    assert same_rows(rows_of(dump.dump_tuples(lines_df)), accepted)
    assert same_rows(rows_of(dump.dump_rejects(lines_df)), rejects)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_law(spark, folder):
    lines_df = read_table(spark, data_dir(folder), "dump_lines")
    accepted, rejects = brute_force(rows_of(lines_df))
    audit = {r.file: r for r in dump.conversion_audit(lines_df).collect()}
    for file, row in audit.items():
        assert row.accepted_tuples == sum(1 for a in accepted if a[0] == file)
        assert row.rejected_tuples == sum(1 for r in rejects if r[0] == file and r[4] == "field_count")
        assert row.unterminated_lines == sum(1 for r in rejects if r[0] == file and r[4] == "unterminated")


def _typed(raw, kind):
    if raw is None:
        return None
    if kind in ("long", "int"):
        if not re.fullmatch(r"[+-]?[0-9]+", raw):
            return None
        value, bits = int(raw), 63 if kind == "long" else 31
        return value if -(2**bits) <= value < 2**bits else None
    if kind == "ts":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", raw):
            return None
        try:
            return datetime.datetime.strptime(raw, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    if kind == "money":
        try:
            value = decimal.Decimal(raw.strip())
        except decimal.InvalidOperation:
            return None
        if not value.is_finite():
            return None
        value = value.quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
        return value if abs(value) < decimal.Decimal(10) ** 10 else None
    return raw


KINDS = {
    "Games": ["long", "long", "long", "long", "ts"],
    "Groups": ["long", "long", "ts"],
    "Friends": ["long", "long", "str", "ts", "ts", "str"],
    "App_ID_Info": ["long", "str", "str", "money", "ts", "int", "int", "int"],
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("table", sorted(KINDS))
def test_typed_tables(spark, folder, table):
    lines_df = read_table(spark, data_dir(folder), "dump_lines")
    accepted, _ = brute_force(rows_of(lines_df))
    expected = [
        (f, n, k, *[_typed(v, kind) for v, kind in zip(fields, KINDS[table])])
        for f, n, k, name, fields in accepted if name == table
    ]
    got = rows_of(dump.typed_table(dump.dump_tuples(lines_df), table))
    assert same_rows(got, expected)


def test_apps_price_parsing(spark):
    # made-up catalog tuples: quoted, empty and non-numeric prices, a zero date
    text = (
        "INSERT INTO `App_ID_Info` VALUES (10,'A','game','9.99','2019-01-01 00:00:00',1,0,0),"
        "(20,'B','game','',NULL,-1,0,1),(30,'C','game',4.5,'0000-00-00 00:00:00',2,0,0),"
        "(40,'  D ','dlc','abc','2019-02-30 00:00:00',x,0,0);"
    )
    lines = spark.createDataFrame([("a.sql", 1, text)], "file string, line_no long, line string")
    got = {r.appid: r for r in dump.typed_table(dump.dump_tuples(lines), "App_ID_Info").collect()}
    assert str(got[10].price) == "9.99" and got[10].release_date == datetime.datetime(2019, 1, 1)
    assert got[20].price is None and got[20].rating == -1
    assert str(got[30].price) == "4.50" and got[30].release_date is None
    assert got[40].price is None and got[40].release_date is None and got[40].rating is None
    assert got[40].title == "  D "


def test_parsing_needs_no_python(spark, capsys):
    lines_df = read_table(spark, data_dir("sf0.001"), "dump_lines")
    dump.dump_tuples(lines_df).select(F.size("fields")).explain()
    plan = capsys.readouterr().out
    assert "WholeStageCodegen" in plan or "*(" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dump_files_read_back_as_lines(spark, tmp_path):
    lines_df = read_table(spark, data_dir("odd"), "dump_lines")
    rows = sorted(rows_of(lines_df), key=lambda r: (r[0], r[1]))
    by_file = {}
    for file, line_no, line in rows:
        by_file.setdefault(file, []).append(line)
    for file, texts in by_file.items():
        (tmp_path / file).write_text("\n".join(texts) + "\n", encoding="utf-8")
    back = dump.read_dump_files(spark, str(tmp_path))
    assert same_rows(rows_of(back), rows)


def test_legacy_csv_reads_sql_literals(spark, tmp_path):
    from spendscope.schemas import RAW_TABLES
    from spendscope.sources.files import read_legacy_csv

    # made-up export rows in the legacy layout: SQL tuples copied verbatim under a header
    text = (
        "appid,title,type,price,release_date,rating,required_age,is_multiplayer\n"
        "10,'Bob\\'s, Day','game',9.99,'2019-01-02 03:04:05',1,0,0\n"
        "20,NULL,'dlc',NULL,NULL,-1,0,1\n"
    )
    (tmp_path / "apps.csv").write_text(text, encoding="utf-8")
    got = {r.appid: r for r in read_legacy_csv(spark, str(tmp_path), RAW_TABLES["apps"]).collect()}
    assert got[10].title == "Bob's, Day" and str(got[10].price) == "9.99" and got[10].rating == 1
    assert got[20].title is None and got[20].price is None and got[20].is_multiplayer == 1


def test_very_long_lines_parse_without_exhausting_the_regex_engine(spark):
    # made-up lines: 8,000 tuples with quoted fields, and one title holding 20,000 escapes
    tuples = ",".join(
        f"(7656119796{i:07d},7656119797{i:07d},'friend','2011-01-20 13:09:42','2019-05-30 13:09:42',NULL)"
        for i in range(8000)
    )
    title = "a\\'" * 20000
    lines = spark.createDataFrame(
        [("big.sql", 1, f"INSERT INTO `Friends` VALUES {tuples};"),
         ("big.sql", 2, f"INSERT INTO `App_ID_Info` VALUES (1,'{title}','game',1.00,NULL,1,0,0);")],
        "file string, line_no long, line string",
    )
    got = {(r.line_no, r.tuple_no): r.fields for r in dump.dump_tuples(lines).collect()}
    assert len(got) == 8001
    assert got[(2, 1)][1] == "a'" * 20000
    assert dump.dump_rejects(lines).count() == 0


def test_large_dump_files_are_read_in_numbered_splits(spark, tmp_path):
    # made-up dump text: two files of 2,000 lines each, read in splits of about 4 KB
    texts = {}
    for name in ("a.sql", "b.sql"):
        texts[name] = [f"INSERT INTO `Groups` VALUES ({i},{i * 7},NULL);" if i % 3 else f"-- line {i} {'x' * (i % 40)}" for i in range(1, 2001)]
        (tmp_path / name).write_text("\n".join(texts[name]) + "\n", encoding="utf-8")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = rows_of(dump.read_dump_files(spark, str(tmp_path)))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    expected = [(name, i + 1, line) for name, lines in texts.items() for i, line in enumerate(lines)]
    assert sorted(got) == sorted(expected)


def render_field(value) -> str:
    """SQL literal of a value as a dump writes it: NULL bare, text quoted and escaped."""
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t")
    return f"'{escaped}'"


PIECES = list("ab ,'()\\\n\t;`") + ["),(", "VALUES (", "NULL", "é", "🎮", "''"]
TEXT = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
ROW = st.tuples(st.integers(-10**18, 10**18), st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ROW, min_size=1, max_size=6), min_size=1, max_size=4))
def test_rows_to_dump_to_rows_is_the_identity(spark, statements):
    # made-up rows rendered as INSERT lines of a three-column table
    lines = [
        ("p.sql", i + 1, "INSERT INTO `T` VALUES " + ",".join("(" + ",".join(render_field(v) for v in row) + ")" for row in rows) + ";")
        for i, rows in enumerate(statements)
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = {(r.line_no, r.tuple_no): r.fields for r in dump.dump_tuples(df, {"T": 3}).collect()}
    expected = {
        (i + 1, k + 1): [str(row[0]), row[1], row[2]]
        for i, rows in enumerate(statements)
        for k, row in enumerate(rows)
    }
    assert got == expected
    assert dump.dump_rejects(df, {"T": 3}).count() == 0


def test_tabs_empty_fields_and_inner_brackets(spark):
    lines = ["\tINSERT INTO `Groups` VALUES (,2,NULL),(1,(2),NULL),(3,'a),(b',4);\t\r", "INSERT INTO `Groups` VALUES (5,6,7)); "]
    df = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], "file string, line_no bigint, line string")
    found = [r.fields for r in dump.dump_tuples(df).orderBy("line_no", "tuple_no").collect()]
    assert found == [["", "2", None], ["1", "(2)", None], ["3", "a),(b", "4"], ["5", "6", "7)"]]
