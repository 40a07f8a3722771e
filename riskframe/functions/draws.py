"""Deterministic hash-based sampling.

A row's pseudo-random value is a hash of its key. Unlike ``rand``, ``sample`` and ``randomSplit``, it does not
depend on partitioning or row order, so it is stable across task retries, reruns and appends.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.schema import ROW_ID

DEFAULT_SEED = 42
_HASH_RANGE = 2**32


def draw(
    salt: str | None = None,
    seed: int = DEFAULT_SEED,
    key_columns: tuple[str, ...] = (ROW_ID,),
) -> Column:
    """Return the hex MD5 of ``<key>:<seed>[:<salt>]``. Different salts produce independent hashes."""
    suffix = f"{seed}:{salt}" if salt else str(seed)
    return F.md5(
        F.concat_ws(
            ":", *(F.col(name).cast("string") for name in key_columns), F.lit(suffix)
        )
    )


def is_in_sample(row_hash: Column, fraction: float) -> Column:
    """Check whether a hash falls in the lowest ``fraction`` of the hash range."""
    if not 0 <= fraction <= 1:
        raise InputError(f"A share must be from 0 to 1, not {fraction}.")
    return (
        F.lit(True)
        if fraction == 1
        else row_hash < f"{int(fraction * _HASH_RANGE):08x}"
    )


def hash_to_integer(row_hash: Column) -> Column:
    """Convert the first eight hex digits of a hash to an unsigned integer."""
    return F.conv(F.substring(row_hash, 1, 8), 16, 10).cast("bigint")


def hash_to_uniform(row_hash: Column) -> Column:
    """Map a hash to a uniformly distributed value in the open interval (0, 1)."""
    return (hash_to_integer(row_hash) + 0.5) / _HASH_RANGE
