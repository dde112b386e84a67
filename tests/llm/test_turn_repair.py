"""Repairs of conversations against trying every edit."""

import heapq
import random

import numpy as np
import pytest

from spendscope.llm.turn_repair import FAULTS, ROLES, cheapest_edits, compress, repair_conversations


def exhaustive(turns):
    """Cheapest cost and least edits for turns of ``(role initial, fault)``, trying edits in order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last, edits) in done:
            continue
        done.add((at, last, edits))
        new = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, edits + "I", at, new))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 4, edits + "D", at + 1, last))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(heap, (cost + 3 + more, edits + "R", at + 1, new))
                if last + role in ("u", "s", "su", "ua", "au"):
                    heapq.heappush(heap, (cost + more, edits + "K", at + 1, role))
    raise AssertionError


def marks(turns):
    initials = [None if x is None else x[0] for x in ROLES]
    return "".join(chr(65 + 4 * (initials.index(role) if role in initials else 3) + FAULTS.index(fault)) for role, fault in turns)


def test_edits_are_the_cheapest():
    draw = random.Random(4)
    some = [[(draw.choice("suuaaax"), draw.choice([None] * 5 + ["truncated", "blank", "duplicate"])) for _ in range(draw.randrange(7))] for _ in range(400)]
    assert cheapest_edits([marks(x) for x in some]) == [exhaustive(x) for x in some]


def test_compressed_sequences_unfold():
    draw = random.Random(5)
    sequences = [np.array(draw.choices(range(4), k=draw.randrange(60))) for _ in range(200)] + [np.zeros(33, int), np.zeros(0, int)]
    rules, short = compress(sequences, 4)

    def unfold(symbol):
        return [symbol] if symbol < 4 else [y for x in rules[symbol - 4] for y in unfold(x)]

    assert [[y for x in s.tolist() for y in unfold(x)] for s in short] == [x.tolist() for x in sequences]
    assert sum(map(len, short)) < sum(map(len, sequences)) / 2


@pytest.fixture(scope="module")
def broken(spark):
    """Made-up conversations with every fault."""
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "Two, and"), (2, 4, "assistant", "  "),
        (3, None, "assistant", "First."), (3, 1, None, "Who?"), (3, 2, "user", None),
        (None, 1, "user", "Nobody's."), (None, 2, "assistant", "Indeed."),
    ]
    return spark.createDataFrame([(*row, 1, "x") for row in rows], "conv_id long, turn int, role string, text string, at int, step string")


def test_odd_conversations(broken):
    report, repaired = repair_conversations(broken.repartition(5))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 2, 11, "KDKD"), 3: (1, 0, 0, 2, 10, "RRD"), None: (0, 0, 0, 0, 0, "KK"),
    }
    turns = {}
    for r in sorted(repaired.collect(), key=lambda r: r.step):
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    assert turns[2] == [(0, "user", "One."), (3, "assistant", "Two, and")]
    assert turns[3] == [(None, "user", "First."), (1, "assistant", "Who?")]
    assert repair_conversations(broken.where("false"))[0].count() == 0


def test_a_long_conversation(spark):
    """One conversation with nearly all rows, over many partitions."""
    rows = spark.range(30_000).selectExpr(
        "IF(id < 100, id, -1) AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text"
    )
    report, repaired = repair_conversations(rows.where("id != 20001"))
    long = report.where("conv_id = -1").first()
    assert (long.illegal, long.cost) == (1, 3) and long.audit == "K" * 19901 + "I" + "K" * 9998
    whole = repaired.where("conv_id = -1").orderBy("step").collect()
    assert [r.role for r in whole] == ["user", "assistant"] * 14950 and whole[19901].text == ""
