"""Deterministic pseudo-random values derived from a row's key columns.

Unlike `rand` and `randn`, these do not depend on partitioning, so a retried task or a larger
cluster produces the same data.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64


def uniform(salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1). Different salts give independent samples."""
    top_bits = shiftrightunsigned(xxhash64(lit(salt), *key_cols), 12)
    return (top_bits + 0.5) / 2.0**52


def standard_normal(salt: str, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform (1958)."""
    radius = sqrt(-2 * log(uniform(f"{salt} radius", *key_cols)))
    return radius * cos(math.tau * uniform(f"{salt} angle", *key_cols))
