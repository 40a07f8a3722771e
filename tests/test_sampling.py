"""Tests for sampling, train/test splits and class balancing."""

import math
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from riskframe.errors import SingleClassError
from riskframe.ml.training import Holdout
from riskframe.operators import cleaning, sampling
from riskframe.operators.balancing import (
    ClassCounts,
    balanced_weight,
    oversample,
    ratio_weight,
)
from riskframe.operators.quotas import SAMPLE_HASH, build_quota_filter
from riskframe.operators.sampling import (
    sample,
    sample_for_exploration,
    sample_log,
    split_stratified,
    split_by_hash,
)
from riskframe.plans.sampling import oversample_fraud
from riskframe.schema import ACCOUNT_COLUMNS, FEATURES
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_column,
    payment_log,
    records,
    read_input_table,
)


def labelled(spark, frauds, non_frauds):
    return spark.range(frauds + non_frauds).selectExpr(
        "id AS row_id", f"int(id < {frauds}) AS isFraud"
    )


def ids(rows):
    return sorted(row["row_id"] for row in rows)


def exploration_sample(clean_rows, limit):
    non_fraud_rows = sorted(
        (row for row in clean_rows if not row["isFraud"]), key=brute_force.draw
    )
    return [row for row in clean_rows if row["isFraud"]] + non_fraud_rows[:limit]


def test_smaller_sample_is_subset_of_larger_sample(spark):
    df = labelled(spark, 0, 20_000)
    small_ids, large_ids = (
        set(collect_column(sample(df, fraction), "row_id")) for fraction in (0.01, 0.05)
    )
    assert small_ids < large_ids
    assert len(large_ids) == pytest.approx(1_000, abs=4 * math.sqrt(950))
    assert set(collect_column(sample(df, 0.01, seed=7), "row_id")) != small_ids


def test_hash_split_assignment_is_stable_as_log_grows(spark):
    overlap_df = split_by_hash(labelled(spark, 10, 990).repartition(5)).filter(
        "row_id < 500"
    )
    assert_same_rows(overlap_df, split_by_hash(labelled(spark, 10, 490)))


def test_sample_limit_keeps_lowest_hashes_and_all_frauds(spark):
    df = labelled(spark, 300, 30_000)
    actual = records(sample_for_exploration(df, share=0.5, limit=123))
    assert ids(actual) == ids(exploration_sample(records(df), 123))


@pytest.mark.parametrize("copies", [1, 2, 12])
def test_sampling_raw_log_matches_sampling_cleaned_log(spark, copies):
    payments = [
        {"amount": None if n % 9 == 0 else float(n), "isFraud": int(n % 50 == 1)}
        for n in range(600)
    ]
    overrides = [
        payment | {"oldbalanceDest": -0.0 if copy_index else 0.0}
        for copy_index in range(copies)
        for payment in payments
    ]
    log_df = payment_log(spark, overrides)
    expected = exploration_sample(brute_force.clean(records(log_df)), 20)
    assert ids(records(sample_log(log_df, share=0.5, limit=20))) == ids(expected)


def test_stratified_split_holds_out_20_percent_of_each_class(spark):
    df = labelled(spark, 13, 60_002)
    _, expected = brute_force.stratified_split(records(df))
    assert ids(
        records(split_stratified(df.repartition(3)).filter("split = 'test'"))
    ) == ids(expected)


def test_stratified_split_pools_single_fraud_with_majority_class(spark):
    df = labelled(spark, 1, 12)
    lowest_hash_rows = sorted(
        records(df), key=lambda row: brute_force.draw(row, ":split")
    )[:3]
    assert ids(records(split_stratified(df).filter("split = 'test'"))) == ids(
        lowest_hash_rows
    )
    assert (
        split_stratified(df, pool_lone_row=False).filter("split = 'test'").count() == 2
    )


def test_quota_filter_breaks_hash_ties_by_row_id(spark):
    df = labelled(spark, 0, 5_000).withColumn(
        SAMPLE_HASH, F.repeat((F.col("row_id") < 10).cast("int"), 32)
    )
    sampled_df = df.filter(build_quota_filter(df, F.col("isFraud"), lambda *_: 4))
    assert ids(records(sampled_df)) == [10, 11, 12, 13]


@pytest.mark.parametrize("weight", [ratio_weight, balanced_weight])
def test_both_classes_have_equal_total_weight(spark, weight):
    df = labelled(spark, 7, 93)
    first_total, second_total = collect_column(
        df.groupBy("isFraud").agg(F.sum(weight(ClassCounts.of(df))).alias("total")),
        "total",
    )
    assert first_total == pytest.approx(second_total)


@pytest.mark.parametrize("frauds, non_frauds", [(0, 5), (5, 0), (0, 0)])
def test_oversampling_requires_both_classes(spark, frauds, non_frauds):
    with pytest.raises(SingleClassError, match="both fraud and non-fraud"):
        oversample(labelled(spark, frauds, non_frauds))


def assert_balanced(copies, source_rows):
    class_counts = Counter(row["isFraud"] for row in source_rows)
    ratio = class_counts[0] / class_counts[1]
    copies_by_id = brute_force.group_by(copies, "row_id")
    assert set(copies_by_id) <= set(ids(source_rows))
    for source in source_rows:
        row_copies = copies_by_id[source["row_id"]]
        assert len(row_copies) in (
            (math.floor(ratio), math.ceil(ratio)) if source["isFraud"] else (1,)
        )
        assert sorted(row.pop("copy_no") for row in row_copies) == list(
            range(1, len(row_copies) + 1)
        )
        assert all(row.items() <= source.items() for row in row_copies)
    assert brute_force.count_frauds(copies) == pytest.approx(
        class_counts[0], abs=3 * math.sqrt(class_counts[0])
    )


@pytest.mark.parametrize(
    "frauds, non_frauds",
    [(900, 100), (2, 45_001)],
    ids=["mostly fraud", "very rare fraud"],
)
def test_oversampling_balances_any_class_ratio(spark, frauds, non_frauds):
    df = labelled(spark, frauds, non_frauds)
    assert_balanced(records(oversample(df)), records(df))


def test_oversampled_log_is_balanced_and_deterministic(spark, data_dir):
    oversampled = oversample_fraud(spark, data_dir).toArrow()
    assert_balanced(
        records(oversampled),
        brute_force.clean(read_input_table(data_dir, "payment_log")),
    )
    assert_same_rows(oversample_fraud(spark, data_dir), oversampled)


def test_undersampled_holdout_prefilters_rows_before_deduplication_shuffle(
    spark, monkeypatch
):
    log_df = payment_log(
        spark,
        [{"amount": float(n), "isFraud": int(n % 100 == 0)} for n in range(2_000)],
    )
    distinct_spy = Mock(wraps=cleaning.distinct_payments)
    monkeypatch.setattr(cleaning, "distinct_payments", distinct_spy)
    holdout = Holdout.of_undersampled_log(log_df)
    train, test = brute_force.stratified_split(
        brute_force.undersample(brute_force.clean(records(log_df)))
    )
    assert (ids(records(holdout.training.rows)), ids(records(holdout.test))) == (
        ids(train),
        ids(test),
    )
    assert distinct_spy.call_args.args[0].count() < 200


@pytest.mark.parametrize("words", [1, 2**20])
def test_undersampling_uses_first_duplicate_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sampling, "FILTER_WORDS", words)
    payments = [{"amount": float(n), "isFraud": int(n % 100 == 0)} for n in range(600)]
    variants = [
        {},
        {"oldbalanceDest": -0.0},
        {"type": None},
        {"amount": math.nan},
        {},
        {"nameOrig": "C2"},
    ]
    log_df = payment_log(
        spark, [payment | variant for variant in variants for payment in payments]
    )
    expected = brute_force.undersample(brute_force.clean(records(log_df)))
    assert ids(records(sampling.undersample_log(log_df))) == ids(expected)


def test_undersampling_does_not_deduplicate_feature_table(spark):
    log_df = payment_log(spark, [{}] * 400).drop(*ACCOUNT_COLUMNS)
    features_df = log_df.withColumns({name: F.lit(0.0) for name in FEATURES})
    assert ids(records(sampling.undersample_log(features_df))) == ids(
        brute_force.undersample(records(features_df))
    )
