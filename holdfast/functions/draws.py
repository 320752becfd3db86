"""Deterministic pseudo-random numbers.

Each value is a hash of the row's key. Unlike ``rand`` and ``sample``, it does not depend on
partitioning, so results are reproducible across task retries, batch replays and cluster sizes.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def uniform(key: Column, salt: str, seed: int | Column = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1). Different salts produce independent values."""
    key_hash = F.xxhash64(key, F.lit(salt), F.lit(seed))
    return F.shiftrightunsigned(key_hash, 64 - _MANTISSA_BITS) / float(
        2**_MANTISSA_BITS
    )


def uniform_to_integer(uniform_value: Column, min_value: int, max_value: int) -> Column:
    """Map a uniform value to an integer between ``min_value`` and ``max_value``, inclusive."""
    return (F.floor(uniform_value * (max_value - min_value + 1)) + min_value).cast(
        "int"
    )


def uniform_to_choice(uniform_value: Column, choices: Sequence[str]) -> Column:
    """Map a uniform value to one of ``choices``."""
    return F.element_at(
        F.lit(list(choices)), uniform_to_integer(uniform_value, 1, len(choices))
    )
