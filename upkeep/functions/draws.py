"""Deterministic pseudo-random values generated by hashing a row's key.

Unlike `rand()`, they do not depend on row order or partitioning, so a task retried after an
executor failure produces exactly the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42


def random_bits(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return F.xxhash64(F.xxhash64(*keys), F.lit(f"{salt}:{seed}"))


def uniform(salt: str, *keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return F.shiftrightunsigned(random_bits(salt, *keys, seed=seed), 11) / float(2**53)


def random_index(
    count: Column | int, salt: str, *keys: Column | str, seed: int = SEED
) -> Column:
    """Return a uniformly distributed integer from 0 to `count - 1`."""
    return F.pmod(random_bits(salt, *keys, seed=seed), F.lit(count))
