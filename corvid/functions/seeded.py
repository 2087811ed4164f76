"""Seeded, partition-independent ordering.

``seeded_hash(seed, x) = md5(seed || ':' || x)`` depends only on the seed and
the value, never on partitioning, input order or task retries, so every
sample, shuffle and split built on it is repeatable.  Ties (never seen in
practice) are broken by the id itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hex digits of the hash used as a bucket when ranking (16**3 buckets).
HASH_BUCKET_DIGITS = 3


def seeded_hash(seed: int, col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.md5(F.concat(F.lit(f"{int(seed)}:"), c.cast("string")))


def hash_bucket(hash_col: Column | str) -> Column:
    """Leading hex digits of an md5 as an int: ordered the same way as the hash."""
    c = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    return F.conv(F.substring(c, 1, HASH_BUCKET_DIGITS), 16, 10).cast("int")
