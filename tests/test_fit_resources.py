"""Tests for how model fits share executor memory and cores."""

import time
from unittest.mock import Mock

import pytest

from riskframe.ml import recipes
from riskframe.ml.requests import PaymentRequest, train_and_score_request
from riskframe.ml.training import TrainingSet, fit_models, choose_num_partitions
from riskframe.operators import cleaning
from riskframe.operators.balancing import ClassCounts
from riskframe.plans import scoring, training
from riskframe.runtime import CACHE_FRACTION, CacheBudget
from riskframe.sources.readers import read_table
from tests.support import payment_log


def make_training_set(spark, n_rows):
    """Create a two-row training set that is partitioned and scheduled as if it had ``n_rows`` rows."""
    training_set = TrainingSet.plain(
        payment_log(spark, [{"isFraud": 0}, {"isFraud": 1}])
    )
    training_set.counts = ClassCounts(1, n_rows - 1)
    return training_set


@pytest.mark.parametrize("n_rows, expected", [(1_000, 2), (2_000_000, 1)])
def test_forests_train_concurrently_only_if_cached_data_fits_in_memory(
    spark, monkeypatch, n_rows, expected
):
    active_fits, concurrency_levels = [], []

    def fake_fit(training_set, recipe, vectors):
        active_fits.append(training_set)
        concurrency_levels.append(len(active_fits))
        deadline = time.monotonic() + (10 if expected > 1 else 1)
        while max(concurrency_levels) < 2 and time.monotonic() < deadline:
            time.sleep(0.01)
        active_fits.remove(training_set)

    monkeypatch.setattr(TrainingSet, "_fit", fake_fit)
    fit_models(
        {
            make_training_set(spark, n_rows): {name: recipes.BALANCED_RANDOM_FOREST}
            for name in "ab"
        }
    )
    assert (len(concurrency_levels), max(concurrency_levels)) == (2, expected)


def test_feature_vectors_are_persisted_to_disk_only(spark, monkeypatch):
    monkeypatch.setattr(
        TrainingSet, "_fit", lambda training_set, recipe, vectors: vectors.storageLevel
    )
    storage_level = make_training_set(spark, 2).fit(recipes.RANDOM_FOREST)
    assert storage_level.useDisk and not storage_level.useMemory


@pytest.mark.parametrize(
    "sizes, total", [([50], 50), ([10, 100, 100, 100], 300), ([900, 100, 100], 200)]
)
def test_cache_budget_counts_executor_memory_and_is_released_on_failure(sizes, total):
    mock_spark = Mock()
    tracker = mock_spark.sparkContext._jsc.sc().statusTracker()
    tracker.getExecutorInfos.return_value = [
        Mock(**{"totalOnHeapStorageMemory.return_value": n}) for n in sizes
    ]
    budget = CacheBudget.of(mock_spark)
    with pytest.raises(MemoryError), budget.reserve(10 * total):
        raise MemoryError
    assert budget._free == int(CACHE_FRACTION * total)


@pytest.mark.parametrize("n_rows", [300_000, 3_000_000, 20_000_000, 10**9])
def test_large_forest_has_bounded_rows_per_partition(n_rows):
    assert (
        n_rows
        / choose_num_partitions(n_rows, recipes.BALANCED_RANDOM_FOREST.visits_per_row)
        <= 100_000
    )


def answer_a_request(spark, data_dir):
    training_df = read_table(spark, data_dir, "training_rows")
    scoring_df = read_table(spark, data_dir, "scoring_rows")
    # The payment is synthetic test data.
    return train_and_score_request(
        training_df, scoring_df, PaymentRequest("TRANSFER", 10, 10, 0, 0, 10)
    )


FOREST_ENTRY_POINTS = {
    "scores": training.balanced_forest_scores,
    "ranking": training.train_and_rank_from_upload,
    "request": answer_a_request,
    "best": scoring.score_upload_with_best_model,
}


@pytest.mark.parametrize("use", FOREST_ENTRY_POINTS)
def test_large_upload_is_repartitioned_for_forest_training(
    spark, sample_dir, monkeypatch, use
):
    class_counts = ClassCounts(100_000, 2_900_000)
    partition_counts = []

    def record_partitions_and_abort(training_set, recipe, vectors):
        if recipe is recipes.BALANCED_RANDOM_FOREST:
            partition_counts.append(vectors.rdd.getNumPartitions())
        raise InterruptedError

    monkeypatch.setattr(
        "riskframe.ml.training.ClassCounts", Mock(**{"of.return_value": class_counts})
    )
    monkeypatch.setattr(TrainingSet, "_fit", record_partitions_and_abort)
    with pytest.raises(InterruptedError):
        FOREST_ENTRY_POINTS[use](spark, sample_dir)
    assert class_counts.total / partition_counts[0] <= 100_000


def test_tune_boosting_rounds_shuffles_small_fraction_of_log(
    spark, tmp_path, monkeypatch
):
    payments_df = payment_log(
        spark,
        [{"amount": float(n), "isFraud": int(n % 100 == 0)} for n in range(2_000)],
    )
    payments_df.write.parquet(f"{tmp_path}/payment_log.parquet")
    dedup_spy = Mock(wraps=cleaning.distinct_payments)
    monkeypatch.setattr(cleaning, "distinct_payments", dedup_spy)
    monkeypatch.setattr(TrainingSet, "_fit", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        training.tune_boosting_rounds(spark, str(tmp_path))
    assert dedup_spy.call_args.args[0].count() < 200
