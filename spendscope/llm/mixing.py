"""Documents packed into training windows that each hold the same mixture of sources.

Every source is a queue of tokens, served by deficit round robin (Shreedhar and Varghese,
1995).  Each window credits a queue with its target share of the window's tokens.  The queue
gives the whole tokens of its credit and carries the rest, its deficit, to the next window.  So
no window strays from the targets by more than a token of any source, and none has padding.

After any number of windows, what a queue was credited and has given follows from that number
alone.  A task therefore knows the deficits that earlier partitions have left, and needs only
the number of tokens that lie before its own in each queue.  Documents are encoded once and
never sorted or gathered.

The targets hold until a source runs out.  What is left then is mixed in its own proportions,
and last come the few tokens that don't fill a window with all sources.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.tokens import encoder, tokenizer_path
from spendscope.session import materialise

WINDOW_TOKENS = 2048

#: Sources below this share of all tokens have one queue together, so there are 128 others at most.
OWN_QUEUE = 1 / 128

#: A queue must be due two tokens of a window to take part in it.
LEAST_TOKENS = 2

TOKENS_SCHEMA = "part int, source string, at long, doc_id long, n_tokens long, ids binary"
PIECES_SCHEMA = "doc_id long, start long, length int, doc_tokens long, sequence_id long, offset int, ids binary"


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The whole numbers from ``first`` to ``last`` of each row, and which row each belongs to."""
    n = last - first + 1
    row = np.repeat(np.arange(len(n)), n)
    return first[row] + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n), row


@dataclass
class Turns:
    """Successive windows filled from all queues in fixed shares."""

    first: int  # number of the first window
    windows: int
    begin: np.ndarray  # tokens that each queue gave before
    shares: np.ndarray  # adding up to 1
    size: int

    def credited(self, windows: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Whole tokens credited to all queues before each of ``queues`` in so many windows."""
        before = np.append(0.0, np.cumsum(self.shares))
        before[np.flatnonzero(self.shares)[-1] + 1:] = 1.0
        return np.floor(windows * self.size * before[queues]).astype(np.int64)

    def given(self, windows: np.ndarray, queues: np.ndarray) -> np.ndarray:
        """Tokens that each queue has given after so many windows, with those from before."""
        return self.begin[queues] + self.credited(windows, queues + 1) - self.credited(windows, queues)

    @property
    def end(self) -> np.ndarray:
        queues = np.arange(len(self.begin))
        return self.given(np.full(len(queues), self.windows), queues)

    def _window(self, queue: np.ndarray, token: np.ndarray) -> np.ndarray:
        """The window that takes each token."""
        window = ((token - self.begin[queue]) / (self.shares[queue] * self.size)).astype(np.int64)
        while (late := self.given(window, queue) > token).any():
            window -= late
        while (early := self.given(window + 1, queue) <= token).any():
            window += early
        return window

    def pieces(self, queue: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, start, end, sequence and offset of each piece of stretches of the queues."""
        window, row = _expand(self._window(queue, start), self._window(queue, end - 1))
        queue = queue[row]
        low, high = self.given(window, queue), self.given(window + 1, queue)
        a, b = np.maximum(start[row], low), np.minimum(end[row], high)
        return row, a, b, self.first + window, self.credited(window + 1, queue) - self.credited(window, queue) + a - low


@dataclass
class Rest:
    """The last tokens of all queues one after another, in whole windows and then in ever smaller powers of two."""

    first: int
    begin: np.ndarray
    end: np.ndarray
    size: int

    def pieces(self, queue: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        left = self.end - self.begin
        shift = (np.cumsum(left) - left - self.begin)[queue]
        whole, odd = divmod(int(left.sum()), self.size)
        powers = [1 << bit for bit in reversed(range(odd.bit_length())) if odd >> bit & 1]
        short = whole * self.size + np.cumsum([0, *powers])

        def sequence(at: np.ndarray) -> np.ndarray:
            return np.where(at < short[0], at // self.size, whole - 1 + np.searchsorted(short, at, "right"))

        def begins(sequences: np.ndarray) -> np.ndarray:
            return np.where(sequences < whole, sequences * self.size, short[np.clip(sequences - whole, 0, len(powers))])

        number, row = _expand(sequence(start + shift), sequence(end - 1 + shift))
        low, high, shift = begins(number), begins(number + 1), shift[row]
        a, b = np.maximum(start[row] + shift, low), np.minimum(end[row] + shift, high)
        return row, a - shift, b - shift, self.first + number, a - low


def schedule(tokens: np.ndarray, targets: np.ndarray | None, size: int = WINDOW_TOKENS) -> list[Turns | Rest]:
    """Which tokens of each queue go where: windows by ``targets``, then by what is left, then the rest."""
    given, first, stages = np.zeros_like(tokens), 0, []
    for wanted in ([] if targets is None else [targets]) + [None]:
        left = tokens - given
        weights = left / max(1, left.sum()) if wanted is None else wanted
        weights = np.where((weights * size >= LEAST_TOKENS) & (left > 0), weights, 0.0)
        if not weights.any():
            continue
        shares = weights / weights.sum()
        taking = shares > 0
        windows = int((left[taking] / shares[taking]).min() / size) - 1  # so that no rounding takes what isn't there
        if windows > 0:
            stages.append(Turns(first, windows, given, shares, size))
            given, first = stages[-1].end, first + windows
    return [*stages, Rest(first, given, tokens, size)]


def _encoded(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encode = encoder(tokenizer)
    end, width, part = np.array([end_id], encode.dtype).tobytes(), encode.dtype.itemsize, TaskContext.get().partitionId()
    before: Counter[str] = Counter()
    for batch in batches:
        for start in range(0, batch.num_rows, 2000):
            some = batch.slice(start, 2000)
            ids = [x + end for x in encode.encode(some["text"].to_pylist())]
            sizes, at = [len(x) // width for x in ids], []
            for source, size in zip(some["source"].to_pylist(), sizes):
                at.append(before[source])
                before[source] += size
            yield pa.record_batch({
                "part": pa.array([part] * len(ids), pa.int32()), "source": some["source"], "at": pa.array(at, pa.int64()),
                "doc_id": some["doc_id"], "n_tokens": pa.array(sizes, pa.int64()), "ids": pa.array(ids, pa.binary()),
            })


def _cut(batches: Iterator[pa.RecordBatch], stages: list[Turns | Rest], dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queue, begin, size = (batch[x].to_numpy().astype(np.int64) for x in ("queue", "begin", "n_tokens"))
        ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), dtype).astype("<u4").tobytes()
        first_id = np.cumsum(size) - size - begin
        for stage in stages:
            start = np.maximum(begin, stage.begin[queue])
            end = np.minimum(begin + size, stage.end[queue])
            rows = np.flatnonzero(start < end)
            if not len(rows):
                continue
            row, a, b, sequence, offset = stage.pieces(queue[rows], start[rows], end[rows])
            row = rows[row]
            places = zip((4 * (a + first_id[row])).tolist(), (4 * (b + first_id[row])).tolist())
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(row)), "start": a - begin[row], "length": (b - a).astype(np.int32),
                "doc_tokens": size[row], "sequence_id": sequence, "offset": offset.astype(np.int32),
                "ids": pa.array([ids[x:y] for x, y in places], pa.binary()),
            })


def _queue_starts(tokens: DataFrame, queues: dict[str, int]) -> DataFrame:
    """``part, source, queue, before``: the tokens of a source's queue that lie before its own in a partition."""
    numbered = tokens.sparkSession.createDataFrame(list(queues.items()), "source string, queue int")
    sizes = tokens.groupBy("part", "source").agg(F.sum("n_tokens").alias("n")).join(F.broadcast(numbered), "source", "left").fillna(
        {"queue": len(queues)}
    )

    def before(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
        earlier = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(name, F.coalesce(F.sum("n").over(earlier), F.lit(0)))

    parts = before(sizes.groupBy("queue", "part").agg(F.sum("n").alias("n")), ["queue"], "part", "earlier").drop("n")
    return before(sizes, ["queue", "part"], "source", "within").join(parts, ["queue", "part"]).select(
        "part", "source", "queue", (F.col("earlier") + F.col("within")).alias("before")
    )


def pack_mixture(
    docs: DataFrame, targets: dict[str, float] | None = None, tokenizer: str | None = None, end_id: int = 1,
    size: int = WINDOW_TOKENS,
) -> DataFrame:
    """The pieces of all documents in windows of ``size`` tokens, a power of two: see ``PIECES_SCHEMA``.

    ``docs`` has ``doc_id, text, source``.  ``targets`` gives sources their shares of each
    window; other sources share what is left to 1.  Without it, windows mirror all documents.  A
    piece starts at token ``start`` of its document and at ``offset`` of its sequence, and
    ``ids`` are little-endian unsigned 32-bit integers.

    ``end_id`` follows each document, so one with null or empty text has that id alone.  A null
    source counts as an empty one.  Repeated rows and null ids are packed like others, other columns are
    ignored, and an empty table gives no rows.
    """
    targets = targets or {}
    if any(share * size < LEAST_TOKENS for share in targets.values()) or sum(targets.values()) > 1 + 1e-9:
        raise ValueError(f"targets must be {LEAST_TOKENS / size} or more each, and 1 together at most")
    path = tokenizer or tokenizer_path()
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
    )
    tokens = materialise(texts.mapInArrow(partial(_encoded, tokenizer=path, end_id=end_id), TOKENS_SCHEMA), "mixture-tokens")
    sizes = materialise(tokens.groupBy("source").agg(F.sum("n_tokens").alias("n")), "source-tokens")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    own = F.col("source").isin(list(targets)) if targets else F.col("n") >= total * OWN_QUEUE
    large = {row.source: row.n for row in sizes.where(own).orderBy("source").collect()}
    held = np.array([*large.values(), total - sum(large.values())], np.int64)
    shares = np.array([*(targets[x] for x in large), max(0.0, 1 - sum(targets.values()))]) if targets else None
    starts = _queue_starts(tokens, {source: at for at, source in enumerate(large)})
    placed = tokens.join(starts, ["part", "source"]).select(
        "doc_id", "queue", (F.col("before") + F.col("at")).alias("begin"), "n_tokens", "ids"
    )
    return placed.mapInArrow(partial(_cut, stages=schedule(held, shares, size), dtype=encoder(path).dtype), PIECES_SCHEMA)
