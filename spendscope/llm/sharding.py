"""Documents in shards of near-equal bytes by histogram sort.

Documents are ordered by a hash of their text, so shards are mixed but copies of a text lie
together.  To find the boundaries, each round counts the exact bytes below a few candidate
keys for every boundary and keeps the interval that must hold it, until the boundary is
within tolerance (Solomonik and Kale, "Highly Scalable Parallel Sorting", 2010).  Only then
do documents move, once.

Every shard is cut further into pieces of bounded size, each sorted by one task.  So neither
a large shard nor a text copied into a third of all rows has to fit anywhere whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialise

#: Bytes counted for a document besides its text.
OVERHEAD = 16

#: A boundary may miss its ideal place by this share of a piece.
TOLERANCE = 0.001

PIECE_BYTES = 256 * 2**20
PROBES = 16

#: The upper bits of a key come from the text, the rest from the id, so that many copies can be divided.
_KEY = "shiftleft(shiftrightunsigned(xxhash64(coalesce(text, '')), 22), 20) | shiftrightunsigned(xxhash64(doc_id), 44)"
_KEY_BITS = 62


def _count_below(batches: Iterator[pd.DataFrame], probes: np.ndarray) -> Iterator[pd.DataFrame]:
    """Bytes and rows of a partition between each probe and the one before."""
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for batch in batches:
        at = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
        np.add.at(size, at, batch["size"].to_numpy())
        rows += np.bincount(at, minlength=len(rows))
    found = np.flatnonzero(rows)
    yield pd.DataFrame({"at": found, "size": size[found], "n": rows[found]})


def _histogram(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows in each interval between sorted probes, summed over all partitions."""
    counts = (
        keys.mapInPandas(lambda batches: _count_below(batches, probes), "at int, size long, n long")
        .groupBy("at").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).toPandas()
    )
    size, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    size[counts["at"]], rows[counts["at"]] = counts["size"], counts["n"]
    return size, rows


def find_splitters(keys: DataFrame, pieces: int, total: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """The ``pieces - 1`` keys at which the pieces after the first begin.

    ``keys`` has ``key`` and ``size``.  A boundary is final when the bytes below it are near
    enough to its share of ``total``, or when no other key lies in its interval.
    """
    wanted = np.arange(1, pieces) * (total / pieces)
    low, high = np.zeros(pieces - 1, np.int64), np.full(pieces - 1, 2**_KEY_BITS)
    below_low, below_high = np.zeros(pieces - 1), np.full(pieces - 1, float(total))
    while True:
        miss = np.minimum(wanted - below_low, below_high - wanted)
        rough = np.flatnonzero((miss > tolerance * total / pieces) & (high - low > 1))
        if not len(rough):
            return np.where(wanted - below_low < below_high - wanted, low, high)
        step = np.maximum((high - low)[rough] // (PROBES + 1), 1)
        probes = low[rough, None] + step[:, None] * np.arange(1, PROBES + 1)
        probes = np.unique(np.minimum(probes, high[rough, None] - 1))
        below = np.cumsum(_histogram(keys, probes)[0])[:-1]
        after = np.searchsorted(below, wanted)  # the first probe with enough bytes below it
        for i in rough:
            if after[i] > 0 and probes[after[i] - 1] > low[i]:
                low[i], below_low[i] = probes[after[i] - 1], below[after[i] - 1]
            if after[i] < len(probes) and probes[after[i]] < high[i]:
                high[i], below_high[i] = probes[after[i]], below[after[i]]


def shard_documents(docs: DataFrame, shards: int = 40, tolerance: float = TOLERANCE) -> DataFrame:
    """``doc_id, text`` of every document with its ``size``, its ``shard`` and its ``slot`` there.

    Shards are near-equal in bytes: the UTF-8 bytes of the text and a fixed overhead.  Slots
    count from 0 without gaps.  Null texts count as empty and stay null; null and repeated ids
    are placed like others.  Other columns are left out, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).select(
        "*", F.expr(_KEY).alias("key"), (F.coalesce(F.octet_length("text"), F.lit(0)) + OVERHEAD).cast("long").alias("size")
    )
    keys = materialise(docs.select("key", "size"), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * PIECE_BYTES)))
    splitters = find_splitters(keys, shards * per_shard, total, tolerance)
    rows = _histogram(keys, splitters)[1]
    before = np.concatenate([[0], np.cumsum(rows)[:-1]])
    first_slot = before - before[np.arange(len(before)) // per_shard * per_shard]

    @F.pandas_udf("piece int, first_slot long")
    def place(key: pd.Series) -> pd.DataFrame:
        piece = np.searchsorted(splitters, key.to_numpy(), side="right")
        return pd.DataFrame({"piece": piece, "first_slot": first_slot[piece]})

    return docs.select("*", place("key").alias("at")).select("doc_id", "text", "size", "key", "at.*").withColumn(
        "slot", F.expr("first_slot + row_number() OVER (PARTITION BY piece ORDER BY key, doc_id, text) - 1")
    ).select("doc_id", "text", "size", (F.col("piece") / per_shard).cast("int").alias("shard"), "slot")
