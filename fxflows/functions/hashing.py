"""Reproducible draws from text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_interval(seed: int, key: Column) -> Column:
    """Map a key to [0, 1): the first 8 hex digits of md5('<seed>:<key>') / 2^32.

    Unlike ``rand``, the value depends only on the key, never on partitioning,
    so a rerun or a retried task draws the same value.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head.cast("double") / F.lit(4294967296.0)


def uniform(seed: int, draw: str, key: Column) -> Column:
    """An even draw from [0, 1) for a key, with 53 bits; draws of different names
    are independent of each other."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(draw), key), 11)
    return bits.cast("double") / F.lit(float(1 << 53))
