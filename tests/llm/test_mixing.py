"""Packing by source mixture."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.llm.mixing import Turns, pack_mixture, schedule
from tests.llm.conftest import odd_texts
from tests.llm.test_tokens import plain_ids


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 30_000), min_size=1, max_size=12), st.booleans(), st.data())
def test_every_token_has_one_place(sizes, by_target, data):
    """All queues cut into stretches anywhere: their pieces fill sequences without gaps or overlaps."""
    targets = np.array(data.draw(st.lists(st.integers(1, 9), min_size=len(sizes), max_size=len(sizes))), float) if by_target else None
    tokens = np.array(sizes, np.int64)
    stages = schedule(tokens, None if targets is None else targets / targets.sum(), size=256)
    held = defaultdict(list)
    for stage in stages:
        for queue in np.flatnonzero(stage.begin < stage.end):
            low, high = int(stage.begin[queue]), int(stage.end[queue])
            cuts = sorted({low, high, *data.draw(st.lists(st.integers(low, high), max_size=3))})
            stretch = np.array(cuts[:-1]), np.array(cuts[1:])
            row, a, b, sequence, offset = stage.pieces(np.full(len(cuts) - 1, queue), *stretch)
            assert (a < b).all() and a[0] == low and b[-1] == high and (a[1:] == b[:-1]).all()
            for s, o, n in zip(sequence.tolist(), offset.tolist(), (b - a).tolist()):
                held[s].append((o, n))
    lengths = []
    for sequence in range(len(held)):
        at = 0
        for offset, n in sorted(held[sequence]):
            assert offset == at
            at += n
        lengths.append(at)
    assert sum(lengths) == sum(sizes) and all(x == 256 or x.bit_count() == 1 for x in lengths)


def test_windows_keep_the_targets_until_a_source_runs_out():
    """Against deficit round robin played window by window."""
    tokens, shares = np.array([900_000, 500_000, 700_000]), np.array([0.61, 0.27, 0.12])
    by_target, by_rest = (x for x in schedule(tokens, shares) if isinstance(x, Turns))
    assert by_target.windows == int(900_000 / 0.61 / 2048) - 1 and by_rest.first == by_target.windows
    windows = np.arange(by_target.windows)
    for queue, share in enumerate(shares):
        queues = np.full(len(windows), queue)
        given = by_target.given(windows + 1, queues) - by_target.given(windows, queues)
        deficit = 0.0
        for n in given.tolist():
            deficit += share * 2048 - n
            assert abs(deficit) < 1


def _check(rows, texts):
    """Every document's ids come back from its pieces, and sequences have no gaps."""
    ids, held = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        piece = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, r.length) == (len(ids[r.doc_id]), len(piece))
        ids[r.doc_id] += piece
        held[r.sequence_id].append((r.offset, r.length))
    assert ids == {doc_id: [*plain_ids(text), 1] for doc_id, text in texts.items()}
    assert all(r.doc_tokens == len(ids[r.doc_id]) for r in rows)
    for pieces in held.values():
        at = 0
        for offset, n in sorted(pieces):
            assert offset == at
            at += n
        assert at == 2048 or at.bit_count() == 1


def test_odd_documents(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("lang", "source")  # three sources, one of them null
    texts = {i * 3: text for i, text in enumerate(odd_texts())}
    _check(pack_mixture(docs).collect(), texts)
    _check(pack_mixture(docs, {"en": 0.5, "de": 0.3}).collect(), texts)
    assert pack_mixture(no_docs.withColumnRenamed("lang", "source")).count() == 0
    with pytest.raises(ValueError):
        pack_mixture(docs, {"en": 0.9, "de": 0.3})


def test_repeated_rows_and_null_ids(spark):
    rows = [(None, "a b c", "x")] * 3 + [(5, "d e", "x")] * 2 + [(6, None, None)]
    pieces = pack_mixture(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sum(r.length for r in pieces) == 3 * 4 + 2 * 3 + 1
    assert len({(r.sequence_id, r.offset) for r in pieces}) == len(pieces)


def test_sources_are_spread_evenly(spark):
    """A source with a third of all tokens and some too small for a queue of their own."""
    rows = [(i, "word " * (50 + i % 40), f"s{i % 5}" if i % 3 else "hot") for i in range(6000)]
    rows += [(10_000 + i, "word " * 50, f"rare{i}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)
    found = docs.select("doc_id", "source").join(pack_mixture(docs), "doc_id").groupBy("sequence_id", "source").sum("length").collect()
    hot = [r["sum(length)"] for r in found if r.source == "hot"]
    # all but the last windows, which take what is left
    usual = Counter(hot).most_common(1)[0][0]
    assert sum(abs(n - usual) <= 1 for n in hot) >= len({r.sequence_id for r in found}) - 14
