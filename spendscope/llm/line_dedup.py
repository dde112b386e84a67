"""Lines that many documents share, kept only in the last document that holds them.

What is known about lines lives in sorted runs, as in a log-structured merge tree.  Documents
arrive in batches from the largest ids to the smallest.  A batch is reduced to one row for
each of its lines, and merge-anti-joined with the runs' settled lines: those already found in
enough documents, about which nothing more has to be known.  The rest becomes a new run.
When a level holds ``FANOUT`` runs, they are merged into one run of the next level, so a line
is rewritten only a logarithmic number of times.

As ids fall, a line's last document is in the first run that holds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope.session import materialise

SPACE = " \t\n\x0b\x0c\r"
MIN_CHARS = 20
MIN_DOCS = 3
FANOUT = 4
BATCHES = 8

#: Two hashes of a line, 96 bits together.
KEY = ["h1", "h2"]

#: What tells texts apart, also where several have one id.
TEXT_KEY = ["doc_id", "text_hash"]


def _text_hash() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id, text_hash, line_no, h1, h2`` of the lines long enough to count, numbered from 0.

    Lines are equal if they are so after stripping white space at both ends and lower-casing A-Z.
    """
    capitals = "".join(map(chr, range(65, 91)))
    lines = docs.select("doc_id", _text_hash(), F.posexplode(_lines(F.col("text"))).alias("line_no", "line"))
    keyed = lines.select(
        *TEXT_KEY, "line_no", F.translate(F.btrim("line", F.lit(SPACE)), capitals, capitals.lower()).alias("key")
    )
    return keyed.where(F.length("key") >= min_chars).select(
        *TEXT_KEY, "line_no", F.xxhash64("key").alias("h1"), F.hash("key").alias("h2")
    )


class LineRuns:
    """Levels of sorted runs of ``h1, h2, n_docs, last_doc``."""

    def __init__(self, min_docs: int = MIN_DOCS, fanout: int = FANOUT):
        self.min_docs, self.fanout = min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*KEY).agg(
            F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")
        )

    def shared(self) -> DataFrame:
        """The lines found in enough documents so far."""
        return self._merged([run for level in self.levels for run in level]).where(F.col("n_docs") >= self.min_docs)

    def add(self, keys: DataFrame) -> None:
        """Add a batch of ``line_keys`` whose document ids are below those of all earlier batches."""
        batch = keys.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")
        )
        if self.levels:
            batch = batch.join(self.shared().select(*KEY), KEY, "left_anti")
        self._put(batch, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(materialise(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(runs), level + 1)


def _id_batches(keys: DataFrame, batches: int) -> list[DataFrame]:
    """Line keys in batches of falling document ids."""
    cuts = keys.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    edges = [None, *sorted({int(x) for x in cuts}, reverse=True), None]
    out = []
    for high, low in zip(edges, edges[1:]):
        part = keys
        if high is not None:
            part = part.where(F.col("doc_id") < high)
        if low is not None:
            part = part.where(F.col("doc_id") >= low)
        out.append(part)
    return out


def shared_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """``doc_id, text_hash`` and the numbers ``dropped`` of the lines that text loses; only texts that lose some."""
    keys = materialise(line_keys(docs.where("doc_id IS NOT NULL")), "line-keys")
    runs = LineRuns()
    for batch in _id_batches(keys, batches):
        runs.add(batch)
    shared = materialise(runs.shared().select(*KEY, "last_doc"), "shared-lines")
    return keys.join(shared, KEY).where("doc_id != last_doc").groupBy(*TEXT_KEY).agg(
        F.collect_set("line_no").alias("dropped")
    )


def deduplicated_lines(docs: DataFrame, keep: list[str], batches: int = BATCHES) -> DataFrame:
    """Every document's remaining ``text``, its ``n_lines`` before and ``n_dropped``.

    The columns to keep come as the struct ``row``.  A line of at least 20 characters found in 3
    documents or more stays only in the largest ``doc_id`` that holds it, there with all its
    repeats.  A null text counts as one empty line and becomes empty.  Documents with a null
    ``doc_id`` stay whole and don't count.  Rows under one ``doc_id`` count as one
    document, but each text loses only its own shared lines.  An empty table gives no rows.
    """
    docs = docs.select(
        F.struct(*keep).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    joined = docs.withColumn("text_hash", _text_hash()).join(shared_lines(docs, batches), TEXT_KEY, "left")
    rest = F.transform(F.array(_lines(F.col("text"))), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda at: F.get(lines, at)
    ), "\n"))[0]
    untouched = F.col("dropped").isNull()
    return joined.select(
        "row", "doc_id",
        F.when(untouched, F.coalesce("text", F.lit(""))).otherwise(rest).alias("text"),
        F.size(_lines(F.col("text"))).cast("long").alias("n_lines"),
        F.when(untouched, 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
    )


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the remaining lines as their ``text``."""
    columns = [F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]
    return deduplicated_lines(docs, docs.columns).select(*columns)
