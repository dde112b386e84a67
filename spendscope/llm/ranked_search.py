"""The best documents for each of many queries, by exact ranked search over range-maximum indexes.

Documents are indexed in blocks of bounded size, each sorted by id.  A block has one posting
list for each term with the term's impact on each document's score, and a sparse table that
gives the greatest impact within any stretch of the list in two lookups.  The sum of these
maxima over a query's terms bounds the score of all documents in an interval of ids.

A search keeps intervals by their bounds.  It takes the most promising ones first and splits
each at the document of greatest impact, whose score it computes.  Short intervals are scored
whole.  It ends when no interval can hold a better document than those found, so nothing is
missed.  What a task has found in one block narrows its search in the next.

Scores are those of BM25 with k1 = 0.8 and b = 0.75, in integers, so they do not depend on
the order of additions.  A term weighs 1000 times the logarithm of how rare it is.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.session import materialise

TOP = 10

#: Documents and words of one block.
BLOCK_DOCS = 8192
BLOCK_WORDS = 8_000_000

#: Intervals of so few documents are scored whole, and so many intervals are taken at a time.
SHORT = 256
TAKEN = 32

#: Characters of the queries that are searched for together.
QUERY_CHARS = 4_000_000

INDEX_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<int>, doc_freqs array<long>, docs binary, counts binary"

#: Lower-cases A-Z and makes a space of all other ASCII characters but digits and letters.
_TO_TERMS = bytes(ord(chr(x).lower()) if x > 127 or chr(x).isalnum() else 32 for x in range(128)) + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a whole text in order: runs of digits, letters and all characters beyond ASCII."""
    return text.encode().translate(_TO_TERMS).split() if text else []


def _indexed(batches: Iterator[pa.RecordBatch], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Posting lists of the vocabulary's terms for each block of documents."""
    ids, lengths, found, size = [], [], [], 0

    def block() -> pa.RecordBatch:
        order = np.array(sorted(range(len(ids)), key=lambda i: (ids[i] is None, ids[i])), np.int64)
        held = np.concatenate([found[i] for i in order])
        doc = np.repeat(np.arange(len(order)), [len(found[i]) for i in order])
        postings, counts = np.unique(held * BLOCK_DOCS + doc, return_counts=True)
        term, freq = np.unique(postings // BLOCK_DOCS, return_counts=True)
        return pa.record_batch([
            pa.array([[ids[i] for i in order]], pa.list_(pa.int64())), pa.array([[lengths[i] for i in order]], pa.list_(pa.int64())),
            pa.array([term.astype(np.int32)]), pa.array([freq]),
            pa.array([(postings % BLOCK_DOCS).astype("<i4").tobytes()], pa.binary()), pa.array([counts.astype("<i4").tobytes()], pa.binary()),
        ], ["doc_ids", "lengths", "terms", "doc_freqs", "docs", "counts"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            words = terms(text.as_py())
            if not words:
                continue
            numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
            ids.append(doc_id)
            lengths.append(len(words))
            found.append(numbers[numbers >= 0])
            size += len(found[-1])
            if len(ids) == BLOCK_DOCS or size >= BLOCK_WORDS:
                yield block()
                ids, lengths, found, size = [], [], [], 0
    if ids:
        yield block()


class BlockIndex:
    """The posting lists of a block with their impacts and sparse tables."""

    def __init__(self, row: dict, weights: np.ndarray, n_docs: int, n_words: int):
        self.doc_ids, self.size = row["doc_ids"], len(row["doc_ids"])
        self.docs = np.frombuffer(row["docs"], "<i4").astype(np.int64)
        counts = np.frombuffer(row["counts"], "<i4").astype(np.int64)
        ends = np.cumsum(row["doc_freqs"], dtype=np.int64)
        self.lists = dict(zip(row["terms"], zip((ends - row["doc_freqs"]).tolist(), ends.tolist())))
        term = np.repeat(np.array(row["terms"], np.int64), row["doc_freqs"])
        self.keys = term * BLOCK_DOCS + self.docs
        length = 25 + 75 * np.array(row["lengths"], np.int64) * n_docs // n_words
        self.impact = weights[term] * (1_000_000_000 * counts // (1000 * counts + 8 * length[self.docs]))

        # postings ranked by impact, equal ones at random, so that splits at maxima are even
        self.by_rank = np.lexsort((np.random.default_rng(0).random(len(term)), self.impact))
        ranks = np.empty(len(term), np.int32)
        ranks[self.by_rank] = np.arange(len(term), dtype=np.int32)
        self.maxima = [ranks]
        for level in range(max(row["doc_freqs"], default=1).bit_length() - 1):
            last, half = self.maxima[-1], 1 << level
            wider = last.copy()
            np.maximum(last[:-half], last[half:], out=wider[:-half])
            self.maxima.append(wider)
        self.maxima = np.stack(self.maxima)

    def _bounds(self, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For stretches of posting lists, one row for each interval: the sum of the greatest impacts, and where the greatest of all is."""
        size = high - low
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = np.where(some, low, 0)
        rank = np.maximum(self.maxima[level, start], self.maxima[level, np.where(some, high - (1 << level), 0)])
        at = self.by_rank[rank]
        impact = np.where(some, self.impact[at] * times, 0)
        return impact.sum(axis=1), self.docs[at[np.arange(len(at)), impact.argmax(axis=1)]]

    def _whole(self, low: np.ndarray, high: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every document with postings in these stretches, and its score."""
        size = (high - low).ravel()
        at = np.repeat(low.ravel() - np.cumsum(size) + size, size) + np.arange(size.sum())
        scores = np.bincount(self.docs[at], self.impact[at] * np.repeat(np.broadcast_to(times, low.shape).ravel(), size), self.size)
        found = np.flatnonzero(scores)
        return found, scores[found].astype(np.int64)

    def search(self, query: dict[int, int], best: list[tuple], top: int = TOP) -> list[tuple]:
        """``best`` with this block's documents: ``(-score, no id, id)`` of the ``top`` best, in order.

        ``query`` gives the number of times that each term is asked for.
        """
        held = [term for term in query if term in self.lists]
        if not held:
            return best
        times = np.array([query[x] for x in held], np.int64)
        base = np.array(held, np.int64) * BLOCK_DOCS
        low, high = (np.array([x], np.int64) for x in zip(*(self.lists[x] for x in held)))
        first, last = np.array([0]), np.array([self.size])
        bound, split = self._bounds(low, high, times)
        while len(bound):
            least = -best[-1][0] if len(best) == top else 1
            hopeful = np.flatnonzero(bound >= least)
            hopeful = hopeful[np.argsort(-bound[hopeful], kind="stable")]
            low, high, first, last, bound, split = (x[hopeful] for x in (low, high, first, last, bound, split))
            now = slice(0, TAKEN)
            short = last[now] - first[now] <= SHORT
            docs, scores = self._whole(low[now][short], high[now][short], times)

            a, b, start, end, at = (x[now][~short] for x in (low, high, first, last, split))
            wanted = base + at[:, None]
            middle = np.searchsorted(self.keys, wanted)
            here = (middle < b) & (self.keys[np.minimum(middle, len(self.keys) - 1)] == wanted)
            own = np.where(here, self.impact[np.minimum(middle, len(self.keys) - 1)] * times, 0).sum(axis=1)
            docs, scores = np.append(docs, at), np.append(scores, own)
            good = np.flatnonzero(scores >= least)
            if len(good) > top:
                good = good[scores[good] >= np.partition(scores[good], -top)[-top]]
            new = [(-score, self.doc_ids[doc] is None, self.doc_ids[doc]) for doc, score in zip(docs[good].tolist(), scores[good].tolist())]
            best = sorted(best + new, key=lambda x: (x[0], x[1], x[2] or 0))[:top]

            lower, upper = np.concatenate([a, middle + here]), np.concatenate([middle, b])
            begin, stop = np.concatenate([start, at + 1]), np.concatenate([at, end])
            more, where = self._bounds(lower, upper, times) if len(lower) else (bound[:0], split[:0])
            rest = slice(TAKEN, None)
            low, high = np.concatenate([low[rest], lower]), np.concatenate([high[rest], upper])
            first, last = np.concatenate([first[rest], begin]), np.concatenate([last[rest], stop])
            bound, split = np.concatenate([bound[rest], more]), np.concatenate([split[rest], where])
        return best


def _searched(
    batches: Iterator[pa.RecordBatch], queries: list[dict[int, int]], weights: np.ndarray, n_docs: int, n_words: int, top: int
) -> Iterator[pa.RecordBatch]:
    best: list[list[tuple]] = [[] for _ in queries]
    for batch in batches:
        for row in batch.to_pylist():
            index = BlockIndex(row, weights, n_docs, n_words)
            best = [index.search(query, found, top) for query, found in zip(queries, best)]
    rows = [(query, doc_id, -score) for query, found in enumerate(best) for score, _, doc_id in found]
    columns = list(zip(*rows)) or [[], [], []]
    yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])


def _best_of_all(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(texts: DataFrame, asked: list[tuple[int | None, Counter]], top: int) -> DataFrame:
    """The ranking for queries that fit one task together."""
    vocabulary = {term: at for at, term in enumerate(sorted(set().union(*(words for _, words in asked))))}
    index = materialise(texts.mapInArrow(partial(_indexed, vocabulary=vocabulary), INDEX_SCHEMA), "search-index")
    n_docs, n_words = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    freqs = np.zeros(len(vocabulary), np.int64)
    pairs = index.select(F.explode(F.arrays_zip("terms", "doc_freqs")).alias("x")).groupBy("x.terms").agg(F.sum("x.doc_freqs"))
    for term, freq in pairs.collect():
        freqs[term] = freq
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * df + 1))) for df in freqs.tolist()], np.int64)
    queries = [{vocabulary[term]: n for term, n in words.items()} for _, words in asked]
    found = index.mapInArrow(
        partial(_searched, queries=queries, weights=weights, n_docs=n_docs, n_words=n_words, top=top), "query int, doc_id long, score long"
    )
    numbered = texts.sparkSession.createDataFrame([(at, item_id) for at, (item_id, _) in enumerate(asked)], "query int, item_id long")
    return _best_of_all(found, top).join(F.broadcast(numbered), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``top`` best documents for each query.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``.  Only documents that
    hold a term of the query are returned, equal scores by ascending ``doc_id``, a null one last.
    Terms asked for repeatedly count each time.  Null and empty texts have no terms.  Repeated documents are
    ranked each, repeated queries once.  Other columns are ignored, and empty tables give no rows.
    Documents are read once for every 4 million characters of queries.
    """
    texts, items = (
        table.select(F.col(key).cast("long").alias(key), F.col("text").cast("string").alias("text")).where(F.length("text") > 0)
        for table, key in ((docs, "doc_id"), (queries, "item_id"))
    )
    items = items.distinct()
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS)
    found = []
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        if asked := [(row.item_id, words) for row in rows if (words := Counter(terms(row.text)))]:
            found.append(_search(texts, asked, top))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
