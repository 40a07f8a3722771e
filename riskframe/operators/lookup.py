"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.runtime import checkpoint

logger = logging.getLogger(__name__)

BROADCAST_THRESHOLD_BYTES = 64 * 2**20
ROWS_PER_SALT = 1_000_000
MAX_SALTED_KEYS = 50_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    *,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` (inner or left) to ``lookup_df``, which must have one row per join key.

    The lookup table's size is estimated first. A small table is broadcast to avoid shuffling ``df``.
    Otherwise both sides are shuffled, and hot keys are salted in proportion to their row counts.
    Streaming input is joined without salting because its keys cannot be counted in advance.
    """
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return df.join(F.broadcast(lookup_df), join_key, how)
    if df.isStreaming:
        return df.join(lookup_df, join_key, how)
    logger.info(
        "The table keyed by %s has about %d bytes, too many to broadcast",
        join_key,
        size_bytes,
    )
    return _salted_join(df, lookup_df, join_key, how, rows_per_salt)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str, rows_per_salt: int
) -> DataFrame:
    # Store hot keys as hashes to bound the broadcast size. Any key cut off by the limit is joined without
    # salting and accounts for less than 1/MAX_SALTED_KEYS of the rows.
    key_counts = (
        df.groupBy(F.xxhash64(join_key).alias("_hot_key"))
        .count()
        .filter(F.col("count") > rows_per_salt)
    )
    top_keys = key_counts.orderBy(F.desc("count"), "_hot_key").limit(MAX_SALTED_KEYS)
    hot_keys = checkpoint(
        top_keys.select(
            "_hot_key", F.ceil(F.col("count") / rows_per_salt).alias("_salts")
        )
    )

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        joined = side_df.join(
            F.broadcast(hot_keys), F.xxhash64(join_key) == F.col("_hot_key"), "left"
        )
        return joined.drop("_hot_key").fillna({"_salts": 1})

    # Use a row hash as a deterministic salt so that a retried task sends each row to the same partition.
    salted = with_salt_count(df).withColumn("_salt", F.pmod(F.xxhash64("*"), "_salts"))
    replicated = with_salt_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
