"""Two bucketing strategies for ordering scores without sorting all of a model's rows in one task.

Exact metrics split the scores into range buckets of roughly equal size, compute within each bucket and then
combine the bucket totals. Approximate metrics bucket each row against a short list of cutoffs and count.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.labels import is_fraud
from riskframe.operators.quantiles import SKETCH_ACCURACY
from riskframe.runtime import SHUFFLE_PARTITIONS_KEY, checkpoint
from riskframe.schema import MODEL, PROBABILITY

SCORE_BUCKET = "slice"
CUTOFFS = "cutoffs"
CUTOFFS_REACHED = "reached"

BUCKETS_PER_PARTITION = 8
MAX_SCORE_BUCKETS = 20_000


def aggregate_by_score(
    scored: DataFrame, keys: Sequence[str], agg_exprs: Sequence[Column]
) -> DataFrame:
    """Aggregate by ``keys`` and distinct score, and add ``slice``, the score's bucket index in ascending order.

    Bucket boundaries are score quantiles, so buckets stay balanced even when the distribution is skewed.
    A score shared by many rows collapses to a single row per group.
    """
    num_partitions = int(scored.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    num_buckets = min(num_partitions * BUCKETS_PER_PARTITION, MAX_SCORE_BUCKETS)
    splits = scored.approxQuantile(
        PROBABILITY, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted({0.0, *splits}), math.inf],
        inputCol=PROBABILITY,
        outputCol=SCORE_BUCKET,
    )
    return bucketizer.transform(scored.groupBy(*keys, PROBABILITY).agg(*agg_exprs))


def estimate_fraud_score_cutoffs(
    scored: DataFrame, quantile_levels: Sequence[float]
) -> DataFrame:
    """Estimate each model's fraud score quantiles at the ascending ``quantile_levels``, as the array ``cutoffs``."""
    levels_array = F.expr(
        f"array({', '.join(f'{level}D' for level in quantile_levels)})"
    )
    quantiles = F.percentile_approx(PROBABILITY, levels_array, SKETCH_ACCURACY)
    return checkpoint(
        scored.filter(is_fraud()).groupBy(MODEL).agg(quantiles.alias(CUTOFFS))
    )


def bucketize_by_cutoffs(scored: DataFrame, size: int) -> DataFrame:
    """Add ``reached``: how many of the row's ``size`` ascending ``cutoffs`` its score meets or exceeds.

    This is a binary search, unrolled into projections because Spark has no codegen for array lambdas.
    """
    bucketed = scored.withColumn(CUTOFFS_REACHED, F.lit(0))
    for power in reversed(range(size.bit_length())):
        candidate = F.col(CUTOFFS_REACHED) + 2**power
        meets_cutoff = F.get(CUTOFFS, candidate - 1) <= F.col(PROBABILITY)
        bucketed = bucketed.withColumn(
            CUTOFFS_REACHED,
            F.when(meets_cutoff, candidate).otherwise(F.col(CUTOFFS_REACHED)),
        )
    return bucketed
