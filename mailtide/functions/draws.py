"""Deterministic pseudorandom numbers.

``rand`` and ``randomSplit`` depend on partitioning, so a task retry or a different file layout
would change the result. These functions use a seeded hash of the row key instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def draw(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a pseudorandom 64-bit integer. Collision-free for a single ``bigint`` key."""
    return xxhash64(lit(seed), *keys)


def uniform(*keys: Column | str, seed: int = 0) -> Column:
    """Hash the keys to a uniformly distributed number in the open interval (0, 1)."""
    return (shiftrightunsigned(draw(*keys, seed=seed), 12) + 0.5) / float(2**52)
