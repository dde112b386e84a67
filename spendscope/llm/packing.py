"""Documents packed into training sequences of several permitted lengths by best fit.

Pieces are placed from the longest to the shortest.  Each goes into the open sequence that it
fills most closely; if none has room, the length opened is the one that costs least for each
token it can still be given, so all permitted lengths are weighed together.  At the end every
sequence shrinks to the shortest permitted length that holds its contents.

The cost of a sequence is that of training on it: attention makes a long one dearer for each
token, and a fixed part makes a short one dearer.

Documents are packed in blocks of bounded size as tasks read them, which needs no shuffle.  A
block leaves only its last few sequences partly empty, and those shrink.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.tokens import encoder, tokenizer_path

LENGTHS = (512, 1024, 2048, 4096, 8192)

#: Documents of one block; only their ids and token counts are kept in memory.
BLOCK = 50_000


def sequence_cost(length: int, fixed: int = 256, attention: int = 32_768) -> float:
    """Cost of a sequence in tokens' worth of work, quadratic in attention."""
    return fixed + length + length**2 / attention


def best_fit(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and its offset there, and for each sequence its length.

    No piece may be longer than the longest permitted length.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]  # open sequences by free tokens
    free = 0  # bit r is set if some open sequence has r free tokens
    left = int(sizes.sum())
    for piece, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            to = room[space].pop()
            if not room[space]:
                free ^= 1 << space
        else:
            space = min((x for x in lengths if x >= size), key=lambda x: sequence_cost(x) / min(x, left))
            to = len(used)
            used.append(0)
        sequence[piece], offset[piece] = to, used[to]
        used[to] += size
        left -= size
        if space > size:
            room[space - size].append(to)
            free |= 1 << (space - size)
    return sequence, offset, np.array(lengths)[np.searchsorted(lengths, used)]


def _packed(doc_ids: list, tokens: list[int], lengths: tuple[int, ...], first: int) -> pd.DataFrame:
    """The pieces of one block; sequences are numbered from ``first``."""
    size = np.array(tokens, np.int64)
    longest = max(lengths)
    pieces = -(-size // longest)
    doc = np.repeat(np.arange(len(size)), pieces)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    held = np.minimum(size[doc] - piece * longest, longest)
    sequence, offset, length = best_fit(held, lengths)
    return pd.DataFrame({
        "doc_id": pd.array(doc_ids, "Int64")[doc], "piece": piece, "start": piece * longest, "n_tokens": held,
        "sequence_id": first + sequence, "position": offset, "sequence_length": length[sequence],
    })


def _pack(batches: Iterator[pd.DataFrame], tokenizer: str, lengths: tuple[int, ...]) -> Iterator[pd.DataFrame]:
    encode = encoder(tokenizer)
    doc_ids, tokens, first = [], [], TaskContext.get().partitionId() << 40
    for batch in batches:
        for start in range(0, len(batch), 2000):
            some = batch.iloc[start:start + 2000]
            doc_ids += [None if pd.isna(x) else int(x) for x in some["doc_id"]]
            tokens += [x + 1 for x in encode.lengths(some["text"].tolist())]
            if len(doc_ids) >= BLOCK:
                yield (out := _packed(doc_ids, tokens, lengths, first))
                doc_ids, tokens, first = [], [], int(out["sequence_id"].max()) + 1
    if doc_ids:
        yield _packed(doc_ids, tokens, lengths, first)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id, piece, start, n_tokens, sequence_id, position, sequence_length``: the
    piece starts at token ``start`` of its document and at ``position`` of its sequence.  Every
    document ends with one end token, so one with null or empty text has that token alone, and
    only documents longer than the longest length are cut.  Rows repeated under one ``doc_id``
    and a null ``doc_id`` are packed like others.  Other columns are ignored, and an empty table
    gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInPandas(
        partial(_pack, tokenizer=tokenizer or tokenizer_path(), lengths=tuple(lengths)),
        "doc_id long, piece int, start long, n_tokens int, sequence_id long, position int, sequence_length int",
    )
