"""Exact-size sampling of the rows with the lowest sample hashes, without a single-partition sort.

``row_number`` over a class, or ``orderBy().limit()``, would send the whole class to a single task. Instead,
rows are bucketed by hash prefix and counted; only the boundary bucket, where the quota is reached, is
counted again with a longer prefix. The result is a cutoff that every task can apply independently.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.schema import ROW_ID

SAMPLE_HASH = "_draw"
DIGITS_PER_PASS = 3

_HASH_DIGITS = 32


@dataclass(frozen=True)
class _HashBucket:
    """A bucket of ``count`` rows whose hashes start with ``prefix``, or a single row if ``row_id`` is set."""

    prefix: str = ""
    row_id: int | None = None
    count: int | None = None

    def parts(self) -> Column:
        """Return the sub-bucket key for each row in this bucket."""
        is_small = self.count is not None and self.count <= 16**DIGITS_PER_PASS
        if is_small or len(self.prefix) == _HASH_DIGITS:
            return F.struct(
                F.col(SAMPLE_HASH).alias("prefix"), F.col(ROW_ID).alias(ROW_ID)
            )
        longer_prefix = F.substring(SAMPLE_HASH, 1, len(self.prefix) + DIGITS_PER_PASS)
        return F.struct(longer_prefix.alias("prefix"), F.lit(None).alias(ROW_ID))

    def up_to_here(self) -> Column:
        """Return a predicate matching rows in this bucket or any preceding bucket."""
        sample_hash = F.col(SAMPLE_HASH)
        if self.row_id is None:
            return F.substring(sample_hash, 1, len(self.prefix)) <= self.prefix
        return (sample_hash < self.prefix) | (
            (sample_hash == self.prefix) & (F.col(ROW_ID) <= self.row_id)
        )


def build_quota_filter(
    df: DataFrame, stratum: Column, quota_fn: Callable[[int, int], int]
) -> Column:
    """Build a predicate selecting the ``quota_fn(stratum, size)`` rows with the lowest hashes in each stratum.

    ``df`` must have the ``SAMPLE_HASH`` column and ``row_id``, which breaks ties. Each 4096-fold increase in
    its size costs one more scan. ``stratum`` must be a low-cardinality integer column, such as the class label.
    """
    buckets = _count_by_bucket(df, stratum, _HashBucket().parts())
    sizes = {
        key: sum(bucket.count for bucket in stratum_buckets)
        for key, stratum_buckets in buckets.items()
    }
    quotas = {key: quota_fn(key, size) for key, size in sizes.items()}
    predicates = [stratum == key for key in sizes if quotas[key] >= sizes[key]]
    remaining = {key: quotas[key] for key in sizes if 0 < quotas[key] < sizes[key]}
    while remaining:
        boundaries = {
            key: _find_boundary_bucket(buckets[key], quota)
            for key, quota in remaining.items()
        }
        predicates += [
            (stratum == key) & bucket.up_to_here()
            for key, (bucket, n) in boundaries.items()
            if not n
        ]
        remaining = {key: n for key, (_, n) in boundaries.items() if n}
        if remaining:
            buckets = _count_by_bucket(
                df,
                stratum,
                _sub_bucket_key(
                    stratum, {key: boundaries[key][0] for key in remaining}
                ),
            )
    return reduce(or_, predicates, F.lit(False))


def _find_boundary_bucket(
    buckets: list[_HashBucket], quota: int
) -> tuple[_HashBucket, int]:
    """Return the bucket where the quota is reached and the number of rows to take from it (0 for all)."""
    for bucket in buckets:
        if quota <= bucket.count:
            break
        quota -= bucket.count
    return bucket, 0 if quota == bucket.count or bucket.row_id is not None else quota


def _sub_bucket_key(stratum: Column, buckets: Mapping[int, _HashBucket]) -> Column:
    key_exprs = (
        F.when(
            (stratum == key) & F.col(SAMPLE_HASH).startswith(bucket.prefix),
            bucket.parts(),
        )
        for key, bucket in buckets.items()
    )
    return F.coalesce(*key_exprs)


def _count_by_bucket(
    df: DataFrame, stratum: Column, bucket_key: Column
) -> dict[int, list[_HashBucket]]:
    bucketed = (
        df.select(stratum.alias("stratum"), bucket_key.alias("cell"))
        .dropna()
        .select("stratum", "cell.*")
    )
    buckets = defaultdict(list)
    for key, *bucket_fields in sorted(
        bucketed.groupBy(*bucketed.columns).count().collect()
    ):
        buckets[key].append(_HashBucket(*bucket_fields))
    return buckets
