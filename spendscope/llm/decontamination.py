"""Benchmark passages in training documents, found also where some words were changed.

Spaced seeds (Ma, Tromp and Li, "PatternHunter", 2002) hash the words of a window at fixed
positions and ignore the others, so a changed word at an ignored position does no harm.
Several masks ignore different positions.  Where a window of a document and one of a
benchmark item have the same hash, the two texts are laid side by side at that place, and a
leak is confirmed if enough of 13 successive words agree.

The benchmark is cut into blocks of bounded size.  Each block's hashes go to all tasks, which
read the documents once for it, so documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.llm.shingles import mix, words

#: 1 marks a word that counts, 0 one that is ignored.
MASKS = ("111111", "1101011001", "110010010111", "1010110000111")

#: Words laid side by side, and how many of them must agree.
SPAN = 13
AGREEING = 11

#: Items with fewer words than a seed counts have no spaced seeds.  They prove little when found.
SEEDED = 6

#: Places compared at a time.
PORTION = 2_000_000

#: Words of one block of benchmark items, on average.
BLOCK_WORDS = 1_000_000


class BenchmarkIndex:
    """The spaced-seed hashes of some benchmark items, with the items' words as numbers."""

    def __init__(self, item_ids: list, texts: list[str | None]):
        self.vocabulary: dict[bytes, int] = {}
        split = [words(x) for x in texts]
        numbers = [[self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in x] for x in split]
        self.item_ids = item_ids
        self.ends = np.cumsum([len(x) for x in numbers], dtype=np.int64)
        self.words = np.array([w for x in numbers for w in x], np.int64)
        owner = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers])
        self.seeds = []
        sizes = np.diff(self.ends, prepend=0)
        short = sorted({int(x) for x in sizes if 0 < x < SEEDED})
        self.masks = [*MASKS, *("1" * size for size in short)]  # short items are found whole
        for mask in self.masks:
            at, hashes = self._hashes(self.words, mask)
            inside = owner[at] == owner[at + len(mask) - 1]
            if len(mask) < SEEDED:
                inside &= sizes[owner[at]] == len(mask)
            order = np.argsort(hashes[inside], kind="stable")
            self.seeds.append((hashes[inside][order], at[inside][order]))

    @staticmethod
    def _hashes(numbers: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the windows whose counted words are all known, and their hashes."""
        offsets, count = [i for i, x in enumerate(mask) if x == "1"], len(numbers) - len(mask) + 1
        if count <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        known = numbers > 0
        at = np.flatnonzero(reduce(np.logical_and, (known[i:i + count] for i in offsets)))
        hashes = np.zeros(len(at), np.uint64)
        for i in offsets:
            hashes = mix(hashes + numbers[at + i].astype(np.uint64))
        return at, hashes

    def _seeded(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items and shifts at which a document and an item share a seed, each pair once.

        A word repeated many times gives the same shift again and again, so places are expanded in
        bounded portions and reduced to distinct ones.
        """
        pairs = [np.zeros(0, np.int64)]
        width = len(numbers) + len(self.words) + 1  # shifts lie between -len(numbers) and len(self.words)
        for mask, (hashes, positions) in zip(self.masks, self.seeds):
            at, own = self._hashes(numbers, mask)
            first, last = np.searchsorted(hashes, own, "left"), np.searchsorted(hashes, own, "right")
            hit = np.flatnonzero(last > first)
            at, first, size = at[hit], first[hit], (last - first)[hit]
            portions = np.cumsum(size) // PORTION
            for portion in np.unique(portions):
                some = portions == portion
                row = np.repeat(np.arange(some.sum()), size[some])
                place = positions[first[some][row] + np.arange(len(row)) - (np.cumsum(size[some]) - size[some])[row]]
                item = np.searchsorted(self.ends, place, "right")
                pairs.append(np.unique(item * width + place - at[some][row] + len(numbers)))
        found = np.unique(np.concatenate(pairs))
        return found // width, found % width - len(numbers)

    def _best_stretch(self, numbers: np.ndarray, item: int, shifts: np.ndarray) -> tuple[int, int, int, int] | None:
        """The agreeing stretch with most agreeing words, the item's words lying ``shifts`` further on."""
        start, end = (int(self.ends[item - 1]) if item else 0), int(self.ends[item])
        span = min(SPAN, end - start)
        wanted, places = AGREEING if span == SPAN else span, np.arange(start, end)
        best = None
        for portion in np.array_split(shifts, -(-len(shifts) * len(places) // PORTION)):
            at = places - portion[:, None]
            inside = (at >= 0) & (at < len(numbers))
            equal = inside & (numbers[np.where(inside, at, 0)] == self.words[start:end])
            sums = np.cumsum(np.pad(equal, ((0, 0), (1, 0))), axis=1)
            good = (sums[:, span:] - sums[:, :-span] >= wanted) & inside[:, :len(places) - span + 1] & inside[:, span - 1:]
            rows = np.flatnonzero(good.any(axis=1))
            if len(rows):
                first, last = good[rows].argmax(axis=1), len(places) - good[rows, ::-1].argmax(axis=1)
                agreeing = sums[rows, last] - sums[rows, first]
                top = int(agreeing.argmax())
                if best is None or agreeing[top] > best[3]:
                    best = int(at[rows[top], first[top]]), int(first[top]), int(last[top] - first[top]), int(agreeing[top])
        return best

    def leaks(self, text: str | None) -> list[tuple]:
        """``item_id, doc_start, item_start, n_words, n_agreeing`` of each item found, counted in words.

        Of an item that occurs several times, the stretch with most agreeing words is returned.
        """
        found = words(text)
        numbers = np.fromiter(map(self.vocabulary.get, found, repeat(0)), np.int64, len(found))
        items, shifts = self._seeded(numbers)
        different, starts = np.unique(items, return_index=True)
        stretches = zip(different.tolist(), np.split(shifts, starts[1:]))
        return [(self.item_ids[item], *best) for item, some in stretches if (best := self._best_stretch(numbers, item, some))]


def benchmark_indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """One index for each block of items; null and empty items are left out."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where(
        F.length("text") > 0
    )
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        part = part.sort_values(["item_id", "text"])
        yield BenchmarkIndex([None if pd.isna(x) else int(x) for x in part["item_id"]], part["text"].tolist())


def _leaks(batches: Iterator[pd.DataFrame], index: BenchmarkIndex) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "item_id", "doc_start", "item_start", "n_words", "n_agreeing"]
    for batch in batches:
        found = [(doc_id, *leak) for doc_id, text in zip(batch["doc_id"], batch["text"]) for leak in index.leaks(text)]
        yield pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64", "item_id": "Int64"})


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each benchmark item found in a document.

    Columns: ``doc_id, item_id, doc_start, item_start, n_words, n_agreeing``, the places counted
    in words from 0.  Items of up to 12 words must agree whole; ``n_words`` tells the shortest ones,
    which also occur by chance.  Null and empty texts leak nothing, repeated rows give their leaks each, and null ids are returned as null.
    Without documents or items there are no rows.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, doc_start int, item_start int, n_words int, n_agreeing int"
    parts = [texts.mapInPandas(partial(_leaks, index=index), schema) for index in benchmark_indexes(benchmark)]
    return reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)


def _is_clean(index: BenchmarkIndex, min_words: int) -> Callable[[Column], Column]:
    @F.pandas_udf("boolean")
    def clean(text: pd.Series) -> pd.Series:
        return text.map(lambda x: all(leak[3] < min_words for leak in index.leaks(x))).astype(bool)

    return clean


def without_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = SEEDED) -> DataFrame:
    """``docs`` without those that hold a benchmark item, of which ``min_words`` words or more were found."""
    for index in benchmark_indexes(benchmark):
        docs = docs.where(_is_clean(index, min_words)(F.col("text").cast("string")))
    return docs
