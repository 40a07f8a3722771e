"""Deterministic sampling and train/test splits for labelled rows that have a ``row_id``."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.draws import DEFAULT_SEED, hash_to_integer, draw, is_in_sample
from riskframe.functions.labels import is_fraud
from riskframe.operators.balancing import ClassCounts
from riskframe.operators.cleaning import (
    clean_payments,
    is_feature_table,
    get_labelled_payments,
)
from riskframe.operators.lookup import lookup_join
from riskframe.operators.quotas import SAMPLE_HASH, build_quota_filter
from riskframe.runtime import materialize
from riskframe.schema import LABEL, PAYMENT_COLUMNS, ROW_ID, require_columns

SPLIT = "split"
FOLD = "fold"

# Sampling fractions for non-fraud rows, and the fraction of rows held out for testing.
UNDERSAMPLE_SHARE = 0.05
EXPLORATION_SHARE = 0.01
EXPLORATION_LIMIT = 30_000
TEST_SHARE = 0.2

# Size of the Bloom filter of sampled payments, in 64-bit words. False positives only send extra rows to cleaning.
FILTER_WORDS = 2**20


def sample(rows: DataFrame, share: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample about ``share`` of the rows. A smaller fraction yields a subset of a larger one."""
    return rows.filter(is_in_sample(draw(seed=seed), share))


def undersample(
    rows: DataFrame, share: float = UNDERSAMPLE_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep all fraud rows and about ``share`` of the other rows."""
    return rows.filter(is_fraud() | is_in_sample(draw(seed=seed), share))


def undersample_log(
    log: DataFrame, share: float = UNDERSAMPLE_SHARE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Undersample the labelled payments of a raw log or a feature table, shuffling only candidate rows."""
    candidates = (
        log if is_feature_table(log) else _prefilter_sample_candidates(log, share, seed)
    )
    return undersample(get_labelled_payments(candidates), share, seed)


def _prefilter_sample_candidates(log: DataFrame, share: float, seed: int) -> DataFrame:
    """Keep fraud rows, sampled rows and a few Bloom filter false positives, each with all of its duplicates.

    The set of sampled payments grows with the log, so the lookup uses a Bloom filter, which can always be broadcast.
    """
    hashed = require_columns(log, (ROW_ID, *PAYMENT_COLUMNS)).withColumn(
        "_payment", F.xxhash64(*PAYMENT_COLUMNS)
    )
    bitmask = F.expr(
        "shiftleft(1L, int(_payment & 63)) | shiftleft(1L, int(shiftright(_payment, 6) & 63))"
    )
    with_word_index = hashed.withColumn(
        "_word", F.pmod(F.shiftright("_payment", 12), F.lit(FILTER_WORDS))
    )
    bloom_filter = (
        sample(with_word_index, share, seed)
        .groupBy("_word")
        .agg(F.bit_or(bitmask).alias("_drawn"))
    )
    might_contain = F.col("_drawn").bitwiseAND(bitmask) == bitmask
    return with_word_index.join(F.broadcast(bloom_filter), "_word", "left").filter(
        is_fraud() | might_contain
    )


def sample_for_exploration(
    rows: DataFrame,
    share: float = EXPLORATION_SHARE,
    limit: int = EXPLORATION_LIMIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all fraud rows and about ``share`` of the rest, capping the latter at the ``limit`` lowest hashes."""
    sampled = materialize(
        undersample(rows, share, seed).withColumn(SAMPLE_HASH, draw(seed=seed))
    )
    within_quota = build_quota_filter(
        sampled, F.col(LABEL), lambda label, size: size if label == 1 else limit
    )
    return sampled.filter(within_quota).drop(SAMPLE_HASH)


def sample_log(
    log: DataFrame,
    share: float = EXPLORATION_SHARE,
    limit: int = EXPLORATION_LIMIT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the exploration sample of a raw log's clean payments, without cleaning all of a large log.

    When the limit is reached, only the lowest hashes are selected. Cleaning just those rows, their duplicates and
    the fraud rows yields the same sample and avoids shuffling the rest. If too few rows remain after
    cleaning, sampling is retried with a larger fraction.
    """
    trial_share = (
        2
        * (limit + 1)
        / max(require_columns(log, (ROW_ID, *PAYMENT_COLUMNS)).count(), 1)
    )
    while trial_share < share:
        sampled = sample_for_exploration(
            clean_payments(_undersample_with_duplicates(log, trial_share, seed)),
            trial_share,
            limit,
            seed,
        )
        if ClassCounts.of(sampled).non_frauds == limit:
            return sampled
        trial_share *= 4
    return sample_for_exploration(clean_payments(log), share, limit, seed)


def _undersample_with_duplicates(log: DataFrame, share: float, seed: int) -> DataFrame:
    """Return the rows that ``undersample`` selects plus their potential duplicates. Extra rows are harmless."""
    hashed = log.withColumn("_payment", F.xxhash64(*PAYMENT_COLUMNS))
    sampled_keys = materialize(
        sample(hashed, share, seed)
        .select("_payment", F.lit(True).alias("_drawn"))
        .distinct()
    )
    return lookup_join(hashed, sampled_keys, "_payment", "left").filter(
        is_fraud() | F.col("_drawn")
    )


def split_by_hash(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    key: tuple[str, ...] = (ROW_ID,),
) -> DataFrame:
    """Add ``split`` based only on the hash of ``key``: 'test' for about ``test_share`` of the rows, else 'train'."""
    return rows.withColumn(
        SPLIT, _split_label(is_in_sample(draw(SPLIT, seed, key), test_share))
    )


def split_stratified(
    rows: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = DEFAULT_SEED,
    pool_lone_row: bool = True,
) -> DataFrame:
    """Add ``split``: 'test' for exactly ``test_share`` of each class, rounded to the nearest row, else 'train'.

    A single-row class cannot be in both splits. In that case, ``pool_lone_row`` falls back to an unstratified split.
    """
    hashed = materialize(rows.withColumn(SAMPLE_HASH, draw(SPLIT, seed)))
    stratum = F.col(LABEL)
    if pool_lone_row:
        counts = ClassCounts.of(hashed)
        stratum = F.lit(0) if 1 in (counts.frauds, counts.non_frauds) else stratum
    is_test = build_quota_filter(
        hashed, stratum, lambda _, size: math.floor(size * test_share + 0.5)
    )
    return hashed.withColumn(SPLIT, _split_label(is_test)).drop(SAMPLE_HASH)


def _split_label(is_test: Column) -> Column:
    return F.when(is_test, "test").otherwise("train")


def separate_train_test(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames according to the ``split`` column, which is dropped."""
    return rows.filter(F.col(SPLIT) == "train").drop(SPLIT), rows.filter(
        F.col(SPLIT) == "test"
    ).drop(SPLIT)


def assign_folds(
    rows: DataFrame, num_folds: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``, for cross-validation."""
    return rows.withColumn(
        FOLD, (hash_to_integer(draw(FOLD, seed)) % num_folds).cast("int")
    )


def summarize_sampling_stages(rows: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Report row counts and class balance for the input, both samples and the train and test sets, in one pass."""
    hashed = rows.select(
        LABEL, draw(seed=seed).alias(SAMPLE_HASH), draw(SPLIT, seed).alias(SPLIT)
    )
    is_test = is_in_sample(F.col(SPLIT), TEST_SHARE)
    fraud, non_fraud = is_fraud(), ~is_fraud()

    def count_sampled(share: float) -> Column:
        return F.count_if(non_fraud & is_in_sample(F.col(SAMPLE_HASH), share))

    stages = {
        "clean": (F.count_if(fraud), F.count_if(non_fraud)),
        "undersample": (F.count_if(fraud), count_sampled(UNDERSAMPLE_SHARE)),
        "exploration_sample": (
            F.count_if(fraud),
            F.least(count_sampled(EXPLORATION_SHARE), F.lit(EXPLORATION_LIMIT)),
        ),
        "train": (F.count_if(fraud & ~is_test), F.count_if(non_fraud & ~is_test)),
        "test": (F.count_if(fraud & is_test), F.count_if(non_fraud & is_test)),
    }
    stage_structs = [
        F.struct(
            F.lit(stage).alias("stage"),
            (frauds + non_frauds).alias("n_rows"),
            frauds.alias("frauds"),
            non_frauds.alias("non_frauds"),
            F.try_divide(non_frauds, frauds).alias("class_ratio"),
        )
        for stage, (frauds, non_frauds) in stages.items()
    ]
    return hashed.agg(F.array(*stage_structs).alias("stages")).select(
        F.inline("stages")
    )
