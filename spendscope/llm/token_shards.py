"""Token ids of documents in compressed files that answer queries without being unpacked.

A shard is one wavelet matrix (Claude, Navarro and Ordonez, "The Wavelet Matrix", 2015): the
ids' bits, highest first, as one bit-plane each, where every plane stably sorts the ids by
the bit before.  With running counts of ones beside each plane, a shard gives the id at a
position, counts an id within a range and finds its occurrences, each in one step per plane.

Spark writes each shard as one row of a zstd-compressed Parquet file of its own.  So the
files are committed all or none, a lost executor repeats only its own, and any store that
Spark reaches will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from spendscope.llm.tokens import encoder, tokenizer_path
from spendscope.session import materialise

#: A shard is closed at this many ids, so it holds fewer than this plus one document's.
SHARD_TOKENS = 2**22

#: Bits between two running counts of ones.
RANK_BITS = 512

SHARD_SCHEMA = """
    part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>,
    planes array<binary>, ranks array<binary>
"""


class WaveletMatrix:
    """A sequence of ids as bit-planes.  Positions start at 0 and ranges exclude their end."""

    def __init__(self, size: int, planes: list[bytes], ranks: list[bytes]):
        self.size = size
        self.planes = [np.frombuffer(x, np.uint8) for x in planes]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]
        self.zeros = [size - self._ones(level, size) for level in range(len(planes))]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, ranks = [], []
        for bit in reversed(range(8 * ids.dtype.itemsize)):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            plane = np.packbits(ones)
            steps = np.arange(0, len(plane), RANK_BITS // 8)
            blocks = np.add.reduceat(np.bitwise_count(plane), steps, dtype="<u4") if len(plane) else steps
            planes.append(plane.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
            ids = np.concatenate([ids.take(np.flatnonzero(x)) for x in (~ones, ones)])  # faster than masks
        return cls(len(ids), planes, ranks)

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the planes' sorts from the last to the first."""
        ids = np.zeros(self.size, "<u2" if len(self.planes) <= 16 else "<u4")
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.size).astype(bool)
            n_zeros = self.zeros[len(self.planes) - 1 - bit]
            before = np.empty_like(ids)
            before[np.flatnonzero(~ones)] = ids[:n_zeros]
            before[np.flatnonzero(ones)] = ids[n_zeros:] | ids.dtype.type(1 << bit)
            ids = before
        return ids.astype("<u4")

    def _ones(self, level: int, end: int) -> int:
        """Ones in the first ``end`` bits of a plane."""
        block = end // RANK_BITS
        rest = self.planes[level][block * RANK_BITS // 8:(end + 7) // 8]
        extra = int(rest[-1] & (0xFF >> end % 8)).bit_count() if end % 8 else 0
        return int(self.ranks[level][block]) + int(np.bitwise_count(rest).sum(dtype=np.int64)) - extra

    def _bit(self, token: int, level: int) -> int:
        return token >> (len(self.planes) - 1 - level) & 1

    def __getitem__(self, at: int) -> int:
        token = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the last plane's order holds the occurrences of an id within a range."""
        for level in range(len(self.planes)):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if self._bit(token, level) else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often an id occurs within a range."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def find(self, token: int, occurrence: int) -> int:
        """The position of an id's occurrence, the first being 0."""
        start, end = self._range(token, 0, self.size)
        if not 0 <= occurrence < end - start:
            raise IndexError(occurrence)
        at = start + occurrence
        for level in reversed(range(len(self.planes))):
            bit = self._bit(token, level)
            wanted, low, high = at - (self.zeros[level] if bit else 0), 0, self.size
            while low < high:  # the smallest position with more than ``wanted`` such bits up to it
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                if (ones if bit else middle + 1 - ones) > wanted:
                    high = middle
                else:
                    low = middle + 1
            at = low
        return at


def _build_shards(batches: Iterator[pd.DataFrame], tokenizer: str, end_id: int, shard_tokens: int) -> Iterator[pd.DataFrame]:
    encode = encoder(tokenizer)
    end = np.array([end_id], encode.dtype).tobytes()
    part, shard, docs, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

    def closed() -> pd.DataFrame:
        ids = np.frombuffer(b"".join(texts), encode.dtype)
        matrix = WaveletMatrix.build(ids)
        row = (
            part, shard, len(ids), docs, [len(x) // encode.dtype.itemsize for x in texts],
            [x.tobytes() for x in matrix.planes], [x.tobytes() for x in matrix.ranks],
        )
        return pd.DataFrame([row], columns=["part", "shard", "n_tokens", "doc_ids", "doc_tokens", "planes", "ranks"])

    for batch in batches:
        for start in range(0, len(batch), 2000):
            some = batch.iloc[start:start + 2000]
            for doc_id, ids in zip(some["doc_id"], encode.encode(some["text"].tolist())):
                docs.append(None if pd.isna(doc_id) else int(doc_id))
                texts.append(ids + end)
                size += len(texts[-1])
                if size >= shard_tokens * encode.dtype.itemsize:
                    yield closed()
                    shard, docs, texts, size = shard + 1, [], [], 0
    if docs:
        yield closed()


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0, shard_tokens: int = SHARD_TOKENS
) -> None:
    """Encode ``text`` of every document and write the ids as shards in ascending ``doc_id`` order.

    ``end_id`` follows each document, so one with null or empty text has that id alone.  Rows
    repeated under one ``doc_id`` are stored each, side by side; a null ``doc_id`` comes first.
    Other columns are ignored.  ``path`` must be new.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(
        partial(_build_shards, tokenizer=tokenizer or tokenizer_path(), end_id=end_id, shard_tokens=shard_tokens),
        SHARD_SCHEMA,
    )
    shards.write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            ids = WaveletMatrix(row.n_tokens, row.planes, row.ranks).ids()
            ends = np.cumsum(row.doc_tokens)
            starts = ends - row.doc_tokens
            for at in range(0, len(ends), 512):
                part = slice(at, at + 512)
                yield pd.DataFrame({
                    "part": row.part, "shard": row.shard, "doc_id": pd.array(row.doc_ids[part], "Int64"),
                    "at": starts[part], "n_tokens": row.doc_tokens[part],
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts[part], ends[part])],
                })


def _sum_before(column: str, order: WindowSpec) -> Column:
    return F.coalesce(F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written shards: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before, and ``ids`` are little-endian unsigned
    32-bit integers.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    before_part = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", _sum_before("n", Window.orderBy("part")).alias("before_part")
    )
    before_shard = _sum_before("n_tokens", Window.partitionBy("part").orderBy("shard"))
    offsets = materialise(
        sizes.select("part", "shard", before_shard.alias("in_part")).join(before_part, "part")
        .select("part", "shard", (F.col("before_part") + F.col("in_part")).alias("before")),
        "shard-offsets",
    )
    docs = shards.mapInPandas(_documents, "part int, shard int, doc_id long, at long, n_tokens long, ids binary")
    return docs.join(offsets, ["part", "shard"]).select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids")
