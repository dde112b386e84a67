"""The corpus operators applied to a folder of tables.

Each function reads ``<folder>/<table>.parquet`` and returns one row per document, page,
conversation or finding.  Those that return digests do so to let a reader compare texts and
token ids without moving them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.llm import chat, decontamination, extraction, licences, line_dedup, mixing, near_duplicates, packing, quality, ranked_search
from spendscope.llm import sharding, token_shards, turn_repair
from spendscope.session import fresh_dir


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extraction.extract_main_text(_read(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def byte_balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    return sharding.shard_documents(_read(spark, tables_dir, "documents"), shards=40).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices and texts in all documents."""
    return licences.find_licences(_read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 512 to 8192 tokens."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"))


def mixed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048 that mirror the sources of all documents."""
    pieces = mixing.pack_mixture(_read(spark, tables_dir, "documents"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    verdicts = quality.quality_verdicts(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "labels"), keep=["doc_id"])
    return verdicts.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "severity", "cutoff"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, and where."""
    return decontamination.benchmark_leaks(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token shards and describe each document as read back from them."""
    path = fresh_dir(spark, "token-shards")
    token_shards.write_token_shards(_read(spark, tables_dir, "documents"), path)
    return token_shards.read_token_shards(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of lines, how many it loses as shared ones, and a digest of the rest."""
    return line_dedup.deduplicated_lines(_read(spark, tables_dir, "documents"), keep=["doc_id"]).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates and whether it is the one kept."""
    return near_duplicates.near_duplicates(_read(spark, tables_dir, "documents"))


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    """Turns and learned text per conversation, whose segments come one after another."""
    rows = (row for batch in batches for row in zip(*(batch[x] for x in ("conv_id", "text", "loss_spans"))))
    for conv_id, segments in groupby(rows, key=lambda row: row[0]):
        turns_hash, loss_hash, n_turns, loss_chars, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
        for _, text, spans in segments:
            for role, content in chat.read_turns(text):
                turns_hash.update(f"{role}\n{content}\n".encode())
                n_turns += 1
            for span in spans:
                learned = chat.unescape(text[span["start"]:span["end"]])
                loss_hash.update(learned.encode())
                loss_chars += len(learned)
            n_chars += len(text)
        yield {
            "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns_hash.hexdigest(), "loss_chars": loss_chars,
            "loss_sha256": loss_hash.hexdigest(), "formatted_chars": n_chars,
        }


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts, and digest what is read back from each."""
    formatted = chat.format_conversations(turns.withColumn("parts", chat.text_parts(F.col("text"))))
    return formatted.select("conv_id", "segment", "text", "loss_spans").repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    ).mapInPandas(
        lambda batches: (pd.DataFrame(some) for some in batched(_digests(batches), 1000)),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def _repaired_digests(batches: Iterator[pd.DataFrame]) -> Iterator[dict]:
    """The digest of each repaired conversation, whose turns come one after another."""
    rows = (row for batch in batches for row in zip(batch["conv_id"], batch["role"], batch["text"]))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        digest, between = hashlib.sha256(), ""
        for _, role, text in turns:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
        yield {"conv_id": conv_id, "repaired_sha256": digest.hexdigest()}


def conversation_repairs(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, its cheapest repair and a digest of the repaired turns."""
    report, repaired = turn_repair.repair_conversations(turns)
    digests = repaired.select("conv_id", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "step").mapInPandas(
        lambda batches: (pd.DataFrame(some) for some in batched(_repaired_digests(batches), 1000)), "conv_id long, repaired_sha256 string"
    )
    numbers = turns.select("conv_id", "turn").distinct().groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    return report.join(numbers, "conv_id").join(digests, "conv_id", "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))
    )
