"""Groups of near-equal documents: circulant MinHash, banding and exact Jaccard similarity.

A document is the set of its distinct five-word shingles.  Two documents are linked when
their sets' Jaccard similarity is at least the threshold; a group is a connected component
of links.

Circulant MinHash (Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation", 2022) needs two permutations however long the signature is.  The first
scatters the shingles over a circle of 2^32 places; the second, shifted by k places, ranks
them for coordinate k.

The work is done in these steps:

1. Documents with equal sets collapse into one representative, so a text copied a billion
   times costs one row afterwards.
2. Representatives with equal coordinates in some band share a bucket.  Each is compared
   with its bucket's smallest one, on full sets, and links found so are merged.
3. Buckets whose members are still in different groups are compared exhaustively, but only
   across groups, in blocks of bounded size.  Usually few are left.

With 32 bands of 4 coordinates, a pair of similarity 0.75 shares a bucket with a chance of
0.999995, and closer pairs with a higher one.  No step caps the members of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.shingles import mix, overlap, shingles
from spendscope.operators.graph import component_stars
from spendscope.session import materialise

BANDS = 32
ROWS = 4
THRESHOLD_PERCENT = 75

#: Members of one block of an exhaustively compared bucket, on average.
BLOCK = 256


def _rank(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit integers."""
    x = (x ^ (x >> np.uint32(16))) * np.uint32(0x85EBCA6B)
    x = (x ^ (x >> np.uint32(13))) * np.uint32(0xC2B2AE35)
    return x ^ (x >> np.uint32(16))


def signature(hashes: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash coordinates of a non-empty set of shingle hashes.

    The hashes come from a bijection, whose upper half is each shingle's place on the circle.
    """
    places = (hashes >> np.uint64(32)).astype(np.uint32)
    shifts = np.arange(size, dtype=np.uint32)[:, None]
    lowest = np.full(size, 2**32 - 1, np.uint32)
    for start in range(0, len(places), 2048):
        np.minimum(lowest, _rank(places[start:start + 2048] - shifts).min(axis=1), out=lowest)
    return lowest


def band_keys(coordinates: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One 64-bit key for each band of coordinates; equal keys mean equal bands."""
    rows = coordinates.reshape(bands, -1).astype(np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketches(batches: Iterator[pd.DataFrame], bands: int, rows: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingles(text)
            if len(found):
                both = found.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(found + np.uint64(1)))
                keys = band_keys(signature(found, bands * rows), bands)
                out.append((doc_id, len(found), *(int(x.view(np.int64)) for x in both), keys))
            else:
                out.append((doc_id, 0, None, None, None))
        yield pd.DataFrame(out, columns=["doc_id", "n_shingles", "sum_hash", "xor_hash", "bands"])


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingles(x).tobytes() for x in batch["text"]]})


def _similar(common, a_size, b_size, percent: int):
    return 100 * common >= percent * (a_size + b_size - common)


def _confirmed(batches: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for left, right in zip(batch["a_set"], batch["b_set"]):
            a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            keep.append(_similar(overlap(a, b), len(a), len(b), percent))
        yield batch.loc[np.array(keep, bool), ["a", "b"]]


def _compare_blocks(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Components that similar pairs within one block, or between two, join together.

    Intersections of all sets at once are a matrix product over columns of shingles.  Each
    component is returned with the smallest one it is joined to, not with every partner.
    """
    group = group.drop_duplicates("doc_id")
    component = group["component"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    order = np.argsort(column, kind="stable")
    order = order[shared[column[order]]]
    owner, column = owner[order], (np.cumsum(shared) - 1)[column[order]]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, (start, start + 4096)))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[part], column[part] - start] = 1
        common += held @ held.T
    found = _similar(common.astype(np.int64), sizes[:, None], sizes[None, :], percent)
    joined = found | (component[:, None] == component[None, :])
    lowest = component
    while not np.array_equal(lowest, lower := np.where(joined, lowest, 2**63 - 1).min(axis=1)):
        lowest = lower
    return pd.DataFrame({"a": lowest, "b": component})[lowest != component].drop_duplicates()


def _labels(ids: DataFrame, stars: DataFrame) -> DataFrame:
    """``ids`` with the component each belongs to, its own id if it has no link."""
    return ids.join(stars.withColumnRenamed("member", "doc_id"), "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id")
    )


def _open_blocks(members: DataFrame) -> DataFrame:
    """Members of buckets with several components, once for each pair of blocks to compare.

    Members outside their hub's component are dealt into blocks that meet every block of the
    bucket; the others' blocks need not meet each other.
    """
    apart = F.col("component") != F.col("hub_component")
    counts = materialise(
        members.groupBy("bucket").agg(F.count_if(apart).alias("n_apart"), F.count_if(~apart).alias("n_with"))
        .where("n_apart > 0")
        .selectExpr("bucket", f"ceil(n_apart / {BLOCK}) AS apart_blocks", f"ceil(n_with / {BLOCK}) AS with_blocks"),
        "open-buckets",
    )
    dealt = members.join(counts, "bucket").withColumn(
        "block",
        F.when(apart, F.expr("pmod(xxhash64(doc_id), apart_blocks)"))
        .otherwise(F.expr("apart_blocks + pmod(xxhash64(doc_id), with_blocks)")),
    )
    return dealt.select(
        "bucket", "doc_id", "component",
        F.explode(F.expr("""
            transform(sequence(0L, if(block < apart_blocks, apart_blocks + with_blocks, apart_blocks) - 1),
                      other -> struct(least(block, other) AS low, greatest(block, other) AS high))
        """)).alias("pair"),
    )


def near_duplicates(
    docs: DataFrame, bands: int = BANDS, rows: int = ROWS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id, kept``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included, and ``kept`` marks the document that has this id.  Documents without words, or
    with null text, are linked with nothing and kept.  Rows repeated under one ``doc_id`` give
    one row each.  Rows with a null ``doc_id`` cannot be linked: they get a null component and
    are kept.  Other columns are ignored, and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known = docs.where("doc_id IS NOT NULL")
    sketches = materialise(
        docs.mapInPandas(
            partial(_sketches, bands=bands, rows=rows),
            "doc_id long, n_shingles long, sum_hash long, xor_hash long, bands array<long>",
        ),
        "sketches",
    )
    fingerprint = ["n_shingles", "sum_hash", "xor_hash"]
    linkable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialise(
        linkable.groupBy(*fingerprint).agg(F.min_by("bands", "doc_id").alias("bands"), F.min("doc_id").alias("class_id")),
        "classes",
    )

    in_buckets = classes.select(F.col("class_id").alias("doc_id"), F.explode("bands").alias("bucket"))
    hubs = materialise(
        in_buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").drop("n"),
        "hubs",
    )
    members = materialise(in_buckets.join(hubs, "bucket"), "bucket-members")
    involved = members.select("doc_id").distinct()
    sets = materialise(
        known.join(involved, "doc_id", "left_semi").mapInPandas(_sets, "doc_id long, shingles binary")
        .dropDuplicates(["doc_id"]),
        "shingle-sets",
    )
    with_hub = members.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialise(
        with_hub.join(sets.toDF("b", "b_set"), "b").join(sets.toDF("a", "a_set"), "a")
        .mapInPandas(partial(_confirmed, percent=percent), "a long, b long"),
        "hub-links",
    )
    stars = component_stars(links)

    labelled = materialise(_labels(involved, stars), "bucket-labels")
    sorted_out = members.join(labelled, "doc_id").join(
        labelled.toDF("hub", "hub_component"), "hub"
    )
    rest = (
        _open_blocks(materialise(sorted_out, "labelled-members")).join(sets, "doc_id")
        .groupBy("bucket", "pair")
        .applyInPandas(lambda group: _compare_blocks(group, percent), "a long, b long")
    )
    stars = component_stars(stars.toDF("a", "b").unionByName(rest))

    of_class = materialise(
        _labels(classes.withColumnRenamed("class_id", "doc_id").drop("bands"), stars).drop("doc_id"), "class-labels"
    )
    found = linkable.select("doc_id", *fingerprint).join(of_class, fingerprint)
    alone = sketches.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component")
    )
    return found.select("doc_id", "n_shingles", "component").unionByName(alone).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        F.expr("doc_id IS NULL OR doc_id = component").alias("kept"),
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest ``doc_id``."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
