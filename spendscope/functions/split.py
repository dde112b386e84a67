"""Reproducible train/test assignment from a hash of the key.

``randomSplit`` depends on partitioning and on the order rows arrive in; a hash of a seed
and the key does not, and any engine with MD5 can reproduce it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """First 8 hex digits of ``md5('<seed>:<key>')`` as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")


def is_train(key: Column, seed: int = 42, train_percent: int = 70) -> Column:
    """Whether the key falls in the training part (bucket below ``train_percent``)."""
    return split_bucket(key, seed) < train_percent
