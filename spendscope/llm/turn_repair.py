"""Cheapest repairs of conversations whose turns are missing, empty, repeated, cut off or in the wrong order.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn.  Every turn is marked with its role and its fault, so a conversation is a short
string.  What a stretch of such a string costs depends only on which turn came before it and
which one it ends with: a 4 by 4 matrix.  Matrices of neighbours are combined by adding costs
and keeping the least, and each entry remembers its edits as a rope, two shared parts each.

Conversations resemble each other, so their strings are compressed together by Re-Pair (Larsson
and Moffat, 1999): the most frequent pairs of neighbours become new symbols until no pair
repeats.  Each symbol's matrix is computed once, from those of its two parts, and serves all
conversations that contain it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.turns import numbered_turns
from spendscope.session import materialise

SPACE = " \t\n\x0b\x0c\r"
STOPS = ".!?"
#: Roles that may follow each other.
FOLLOWING = {("system", "user"), ("user", "assistant"), ("assistant", "user")}

#: Costs of edits; a turn that stays although its text is cut off costs ``TRUNCATED`` more.
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

ROLES, FAULTS = ("system", "user", "assistant", None), (None, "truncated", "blank", "duplicate")

#: Marks of one stretch of a conversation while it is put together.
STRETCH = 4096

#: Marks that are compressed together.
BATCH_MARKS = 2_000_000

# What came before: nothing, the system turn, a user turn, an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def _letters(rope: Rope) -> Iterator[str]:
    stack = [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            yield part
        else:
            stack += (part[1], part[0])


def _lesser(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper one; of equal costs, the one whose edits come first in ASCII order."""
    if a is None or b is None:
        return b if a is None else a
    if a[0] != b[0] or a[1] is b[1]:
        return a if a[0] <= b[0] else b
    for x, y in zip(chain.from_iterable(_letters(a[1])), chain.from_iterable(_letters(b[1]))):
        if x != y:
            return a if x < y else b
    return a


def combined(first: Matrix, second: Matrix) -> Matrix:
    """The matrix of two stretches in a row."""
    out: Matrix = [[None] * 4 for _ in first]
    for i, row in enumerate(first):
        for k, a in enumerate(row):
            for j, b in enumerate(second[k]) if a else ():
                if b:
                    out[i][j] = _lesser(out[i][j], (a[0] + b[0], (a[1], b[1]) if a[1] and b[1] else a[1] or b[1]))
    return out


def _inserted() -> Matrix:
    """Up to two new turns between others; more never pay."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        to = state
        for n in range(3):
            out[state][to] = _lesser(out[state][to], (n * INSERT, "I" * n))
            to = _NEXT[to]
    return out


def _turn(role: str | None, fault: str | None) -> Matrix:
    """One turn: deleted, or kept or given another role if it has a text of its own."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        out[state][state] = (DELETE, "D")
        if fault in (None, "truncated"):
            more, to = TRUNCATED if fault else 0, _NEXT[state]
            out[state][to] = (REROLE + more, "R")
            if role == ROLES[to - 1]:
                out[state][to] = (more, "K")
            if role == "system" and state == _START:
                out[state][_SYSTEM] = (more, "K")
    return out


def compress(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: rules for the symbols from ``symbols`` on, and the sequences written with them.

    Each round replaces the most frequent pairs that have no symbol in common, so none overlap.
    """
    line = np.concatenate([np.append(x, -1) for x in sequences]).astype(np.int64) if sequences else np.zeros(0, np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        size = symbols + len(rules)
        pairs = np.where((line[:-1] >= 0) & (line[1:] >= 0), line[:-1] * size + line[1:], -1)
        found, counts = np.unique(pairs[pairs >= 0], return_counts=True)
        used: set[int] = set()
        replaced = False
        gone = np.zeros(len(line), bool)
        for pair in found[np.argsort(-counts, kind="stable")][:np.count_nonzero(counts > 1)].tolist():
            left, right = divmod(pair, size)
            if left in used or right in used:
                continue
            used |= {left, right}
            at = np.flatnonzero(pairs == pair)
            if left == right:  # every other one of a run
                starts = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
                at = at[(at - starts) % 2 == 0]
            if len(at) > 1:
                line[at], gone[at + 1], replaced = symbols + len(rules), True, True
                rules.append((left, right))
            if len(used) > 64:
                break
        if not replaced:
            break
        line = line[~gone]
    return rules, np.split(line[line >= 0], np.cumsum(np.diff(np.flatnonzero(line < 0), prepend=-1) - 1)[:-1]) if sequences else []


def cheapest_edits(marks: list[str]) -> list[tuple[int, str]]:
    """Cost and edits of each marked conversation: K(eep), R(erole), D(elete) a turn or I(nsert) one before it."""
    between = _inserted()
    matrices = [combined(between, _turn(role, fault)) for role in ROLES for fault in FAULTS]
    rules, short = compress([np.frombuffer(x.encode(), np.uint8) - ord("A") for x in marks], len(matrices))
    for left, right in rules:
        matrices.append(combined(matrices[left], matrices[right]))
    out = []
    for sequence in short:
        so_far: Matrix = [[(0, ""), None, None, None]]
        for symbol in sequence.tolist():
            so_far = combined(so_far, matrices[symbol])
        ends = combined(so_far, between)[0]
        cost, rope = _lesser(ends[_START], ends[_ASSISTANT])
        out.append((cost, "".join(_letters(rope))))
    return out


def _illegal(marks: str) -> int:
    """Neighbours whose roles must not follow each other."""
    roles = [(ord(mark) - ord("A")) // len(FAULTS) for mark in marks]
    return sum((ROLES[a], ROLES[b]) not in FOLLOWING for a, b in zip(roles, roles[1:]))


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def planned(ids: list, marks: list[str]) -> pa.RecordBatch:
        distinct = sorted(set(marks))
        found = {x: (_illegal(x), *edits) for x, edits in zip(distinct, cheapest_edits(distinct))}
        return pa.record_batch([
            pa.array(ids, pa.int64()), pa.array(marks, pa.string()),
            *(pa.array([found[x][i] for x in marks], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))),
        ], ["conv_id", "marks", "illegal", "cost", "audit"])

    ids, marks, size = [], [], 0
    for batch in batches:
        for conv_id, found in zip(batch["conv_id"].to_pylist(), batch["marks"].to_pylist()):
            ids.append(conv_id)
            marks.append(found)
            size += len(found)
            if size >= BATCH_MARKS:
                yield planned(ids, marks)
                ids, marks, size = [], [], 0
    if ids:
        yield planned(ids, marks)


def _marked(rows: DataFrame) -> DataFrame:
    """``conv_id, marks``: a letter for the role and the first fault of each turn."""
    rows = rows.withColumns({"h1": F.xxhash64("role", "text"), "h2": F.hash("text", "role")})
    first = rows.groupBy(F.col("conv_id").alias("conv"), F.col("h1").alias("g1"), F.col("h2").alias("g2")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    same = F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("h1") == F.col("g1")) & (F.col("h2") == F.col("g2"))
    text, initial = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), F.substring("role", 1, 1)
    fault = F.when(text == "", 2).when(F.col("at") > F.col("first"), 3).when(F.right(text, F.lit(1)).isin(*STOPS), 0).otherwise(1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marks = rows.join(first, same, "left").select("conv_id", "at", F.char(F.lit(ord("A")) + len(FAULTS) * role + fault).alias("mark"))

    def joined(table: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
        parts = F.array_sort(F.collect_list(F.struct(order, value)))
        return table.groupBy(*keys).agg(F.array_join(parts[value], "").alias(value))

    stretches = joined(marks.withColumn("stretch", F.floor(F.col("at") / STRETCH)), ["conv_id", "stretch"], "at", "mark")
    return joined(stretches, ["conv_id"], "stretch", "mark").withColumnRenamed("mark", "marks")


def _count(fault: str) -> Column:
    letters = "".join(chr(ord("A") + len(FAULTS) * role + FAULTS.index(fault)) for role in range(len(ROLES)))
    return F.length(F.regexp_replace("marks", f"[^{letters}]", "")).cast("long").alias(fault)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each turn that a repaired conversation has."""
    for batch in batches:
        for conv_id, marks, audit in zip(*(batch[x].to_pylist() for x in ("conv_id", "marks", "audit"))):
            state, at, rows = _START, 0, []
            for step, edit in enumerate(audit):
                if edit != "D":
                    system = edit == "K" and marks[at] < chr(ord("A") + len(FAULTS))
                    state = _SYSTEM if system else _NEXT[state]
                    rows.append((conv_id, step, edit, None if edit == "I" else at, None if edit == "K" else ROLES[state - 1]))
                at += edit != "I"
            for start in range(0, len(rows), 100_000):
                yield pa.record_batch(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows[start:start + 100_000]), (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()))],
                    ["conv", "step", "edit", "place", "new_role"],
                )


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    The first table has ``conv_id``, the number of turns with each fault (``blank``, ``duplicate``
    of an earlier turn, ``truncated`` before the end of a sentence; the first of these counts),
    ``illegal`` pairs of neighbours, the repair's ``cost`` and its edits as ``audit``.  The second
    has ``conv_id, step, edit, turn, role, text`` of every turn that stays or is new, ``step``
    being the edit's place in ``audit``; new turns have an empty text and no number.

    Null texts are blank and null roles belong to nobody.  Rows with a null ``conv_id`` are one conversation.
    Repeated rows are duplicates, other columns are ignored, and an empty table gives no rows.
    """
    types = {"conv_id": "long", "turn": "long", "role": "string", "text": "string"}
    rows = materialise(numbered_turns(turns.select(*(F.col(x).cast(kind).alias(x) for x, kind in types.items()))), "numbered-turns")
    plans = materialise(_marked(rows).mapInArrow(_planned, "conv_id long, marks string, illegal long, cost long, audit string"), "repairs")
    report = plans.select(
        "conv_id", *map(_count, ("blank", "duplicate", "truncated")),
        "illegal", "cost", "audit",
    )
    edits = plans.mapInArrow(_edits, "conv long, step long, edit string, place long, new_role string")
    repaired = edits.join(rows, F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("place") == F.col("at")), "left").select(
        F.col("conv").alias("conv_id"), "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
    )
    return report, repaired
