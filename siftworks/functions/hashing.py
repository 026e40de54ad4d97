"""Deterministic hash-based randomness: values depend only on the row's key, never on partitioning or retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def hash_fraction(key: Column, salt: str) -> Column:
    """Map a key to a number in [0, 1] using the first 32 bits of ``md5(concat(key, salt))``."""
    digest = F.md5(F.concat(key.cast("string"), F.lit(salt)))
    return F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") / 0xFFFFFFFF


def shuffle_key(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a sort key that orders rows pseudorandomly; each ``salt`` gives an independent order."""
    return F.xxhash64(F.lit(salt), F.lit(seed), *key_columns)
