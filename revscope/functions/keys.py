"""Reproducible membership by key: the train/test split and the sample.

A row belongs to a share when the first eight hex digits of
md5('<seed>:<key>') sort below a bound. Membership depends only on the key and
the seed, never on partitioning or row order, so it survives recomputation of
lost partitions and reruns.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_fraction_bound(fraction: float) -> str:
    """Eight lower-case hex digits of ceil(fraction * 2^32)."""
    return format(min(math.ceil(fraction * 2**32), 2**32 - 1), "08x")


def in_keyed_share(key, fraction: float, seed: int = 42) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return F.substring(digest, 1, 8) < F.lit(keyed_fraction_bound(fraction))
