"""Deterministic pseudo-random values derived from a seed and a row's key.

Unlike ``rand``, hashing the key gives the same value regardless of partitioning or task retries.
Use a different ``salt`` for each independent value drawn for the same row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def random_integer(
    bounds: tuple[int, int], seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed integer within the inclusive bounds."""
    low, high = bounds
    return (low + pmod(random_bits(seed, salt, *key_cols), high - low + 1)).cast("int")


def random_double(
    bounds: tuple[float, float], seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Return a uniformly distributed double between the bounds."""
    low, high = bounds
    bits = shiftrightunsigned(random_bits(seed, salt, *key_cols), 64 - _MANTISSA_BITS)
    return low + bits * ((high - low) / 2**_MANTISSA_BITS)


def random_choice(
    choices: tuple, seed: int, salt: str, *key_cols: Column | str
) -> Column:
    """Pick one of ``choices`` uniformly at random."""
    return lit(list(choices))[
        random_integer((0, len(choices) - 1), seed, salt, *key_cols)
    ]
