"""Handle class imbalance with class weights or oversampling."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.errors import SingleClassError
from riskframe.functions.draws import DEFAULT_SEED, hash_to_uniform, draw
from riskframe.functions.labels import lookup_by_class, is_fraud
from riskframe.schema import ROW_ID

COPY_NO = "copy_no"
COPIES_PER_BLOCK = 10_000
COPIES_PER_TASK = 5_000_000


@dataclass(frozen=True)
class ClassCounts:
    """Fraud and non-fraud row counts for a dataset."""

    frauds: int
    non_frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        """Count both classes in one pass."""
        return cls(*df.agg(F.count_if(is_fraud()), F.count_if(~is_fraud())).first())

    @property
    def total(self) -> int:
        return self.frauds + self.non_frauds

    def require_both(self) -> "ClassCounts":
        """Return the counts, or raise an error if a class is absent."""
        if not (self.frauds and self.non_frauds):
            raise SingleClassError(
                "The rows must contain both fraud and non-fraud examples, "
                f"but there are {self.frauds:,} frauds and {self.non_frauds:,} non-frauds."
            )
        return self


def ratio_weight(counts: ClassCounts) -> Column:
    """Return a weight column: ``non_frauds / frauds`` for fraud rows and 1 for non-fraud rows."""
    return lookup_by_class(
        {0: 1.0, 1: counts.require_both().non_frauds / counts.frauds}
    )


def balanced_weight(counts: ClassCounts) -> Column:
    """Return a weight column in which each class's weights sum to half the total row count."""
    class_sizes = {0: counts.non_frauds, 1: counts.frauds}
    return lookup_by_class(
        {
            label: counts.total / (2 * size)
            for label, size in class_sizes.items()
            if size
        }
    )


def oversample(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Oversample fraud rows to roughly match the non-fraud count, numbering each row's copies in ``copy_no``.

    With r non-frauds per fraud, each fraud gets floor(r) copies, plus one with probability r - floor(r). The mean
    is r, as in sampling with replacement, but the variance is lower. ``df`` is scanned more than once.
    """
    counts = ClassCounts.of(df).require_both()
    base_copies, extra_probability = divmod(counts.non_frauds / counts.frauds, 1)
    extra_copy = (hash_to_uniform(draw("copies", seed)) < extra_probability).cast("int")
    n_copies = F.when(is_fraud(), int(base_copies) + extra_copy).otherwise(1)
    if base_copies < COPIES_PER_BLOCK:
        return df.withColumn(
            COPY_NO, F.explode(F.when(n_copies > 0, F.sequence(F.lit(1), n_copies)))
        )

    # With very rare fraud, a row has too many copies for one task, so repartition them in blocks first to avoid skew.
    start = F.col("_first_copy")
    blocks_df = df.filter(is_fraud()).withColumn(
        "_first_copy",
        F.explode(F.sequence(F.lit(1), n_copies, F.lit(COPIES_PER_BLOCK))),
    )
    partitioned_df = blocks_df.repartition(
        math.ceil(counts.non_frauds / COPIES_PER_TASK), ROW_ID, start
    )
    fraud_df = partitioned_df.withColumn(
        COPY_NO,
        F.explode(F.sequence(start, F.least(start + COPIES_PER_BLOCK - 1, n_copies))),
    )
    return (
        df.filter(~is_fraud())
        .withColumn(COPY_NO, F.lit(1))
        .unionByName(fraud_df.drop(start))
    )
