"""Tests for evaluation metrics and curves, checked against brute-force pair counts and MLlib's evaluators."""

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.operators.curves import (
    approx_precision_recall_curve,
    find_thresholds_for_recall,
    roc_curve,
)
from riskframe.operators.evaluation import (
    to_scored_rows,
    compute_approx_metrics,
    compute_metrics,
)
from riskframe.operators.score_levels import SCORE_BUCKET, aggregate_by_score
from riskframe.operators.selection import get_best_model_name, rank_models
from riskframe.plans import evaluation
from riskframe.runtime import create_small_df
from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    collect_column,
    records,
    read_input_table,
)


@pytest.fixture(scope="module")
def crowded(spark):
    """Return many distinct scores skewed toward 0, as a model produces when fraud is rare."""
    labels_df = spark.range(60_000, numPartitions=4).selectExpr(
        "'m' AS model", "int(id % 5 = 0) AS isFraud"
    )
    return to_scored_rows(
        labels_df.withColumn(
            "score", F.pow(F.rand(1), 9 - 6 * F.col("isFraud")) * 1e-4
        ),
        "score",
    )


def test_metrics_match_mllib(spark, odd_dir):
    scored_df = to_scored_rows(
        spark.read.parquet(f"{odd_dir}/holdout_scores.parquet").filter(
            "model = 'coarse'"
        ),
        "score",
    )
    (actual,) = records(compute_metrics(scored_df))
    predictions_df = scored_df.selectExpr(
        "isFraud AS label",
        "fraud_probability AS rawPrediction",
        "double(fraud_prediction) AS prediction",
    )
    assert actual["auc"] == pytest.approx(
        BinaryClassificationEvaluator(numBins=0).evaluate(predictions_df)
    )
    for name, mllib_metric in {
        "accuracy": "accuracy",
        "f1_weighted": "f1",
        "f1": "fMeasureByLabel",
    }.items():
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_metric, metricLabel=1
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(predictions_df))


def test_skewed_scores_are_bucketed_evenly(crowded):
    bucket_sizes = collect_column(
        aggregate_by_score(crowded, ["model"], [F.count("*")])
        .groupBy(SCORE_BUCKET)
        .count(),
        "count",
    )
    assert max(bucket_sizes) < sum(bucket_sizes) / 10


def test_roc_curve_is_independent_of_shuffle_partition_count(configure, crowded):
    expected = roc_curve(crowded).toArrow()
    configure("spark.sql.shuffle.partitions", "50")
    assert_same_rows(roc_curve(crowded), expected)


def test_approx_auc_is_accurate_for_skewed_scores(crowded):
    assert compute_approx_metrics(crowded).first().auc == pytest.approx(
        compute_metrics(crowded).first().auc, abs=0.002
    )


def test_approx_auc_is_close_to_pairwise_auc(spark, data_dir):
    rows_by_model = brute_force.group_by(
        brute_force.filter_valid_scores(read_input_table(data_dir, "holdout_scores")),
        "model",
    )
    actual = index_by_key(evaluation.roc_area_approx(spark, data_dir), "model")
    assert actual.keys() == rows_by_model.keys()
    for name, rows in rows_by_model.items():
        n_frauds = brute_force.count_frauds(rows)
        assert (actual[name]["frauds"], actual[name]["non_frauds"]) == (
            n_frauds,
            len(rows) - n_frauds,
        )
        assert actual[name]["auc"] == pytest.approx(
            brute_force.roc_auc(rows, "score"), abs=0.002
        )


def assert_compact_curve(points, rows, score_column):
    fraud_scores, non_fraud_scores = (
        [row[score_column] for row in rows if row["isFraud"] == label]
        for label in (1, 0)
    )
    points = sorted(points, key=lambda point: point["recall_pct"])
    thresholds = [point["threshold"] for point in points]
    assert [(point["recall_pct"], point["frauds"]) for point in points] == [
        (n, len(fraud_scores)) for n in range(1, 101)
    ]
    assert thresholds == sorted(thresholds, reverse=True)
    assert set(thresholds) <= set(fraud_scores)
    for point in points:
        tp, fp = (
            sum(score >= point["threshold"] for score in scores)
            for scores in (fraud_scores, non_fraud_scores)
        )
        assert brute_force.is_near_quantile(
            point["threshold"], fraud_scores, 1 - point["recall_pct"] / 100
        )
        assert (point["precision"], point["recall"]) == pytest.approx(
            (tp / (tp + fp), tp / len(fraud_scores))
        )


def test_compact_curves_are_exact_at_their_thresholds(spark, data_dir):
    rows_by_model = brute_force.group_by(
        brute_force.filter_valid_scores(read_input_table(data_dir, "holdout_scores")),
        "model",
    )
    curves = brute_force.group_by(
        records(evaluation.precision_recall_compact(spark, data_dir)), "model"
    )
    assert curves.keys() == {
        name for name, rows in rows_by_model.items() if brute_force.count_frauds(rows)
    }
    for name, points in curves.items():
        assert_compact_curve(points, rows_by_model[name], "score")


def test_compact_curve_is_accurate_when_fraud_count_exceeds_sketch_size(crowded):
    assert_compact_curve(
        records(approx_precision_recall_curve(crowded)),
        records(crowded),
        "fraud_probability",
    )


def test_recall_targets_can_be_unsorted_but_must_be_in_range(spark):
    rows = [("m", 1, 0.9), ("m", 0, 0.9), ("m", 0, 0.5), ("m", 1, 0.2), ("m", 0, 0.1)]
    scored_df = to_scored_rows(
        create_small_df(spark, rows, "model string, isFraud int, score double"), "score"
    )
    thresholds_df = find_thresholds_for_recall(scored_df, [51, 100, 50]).select(
        "target_pct", "cutoff", "tp", "fp"
    )
    assert sorted(thresholds_df.collect()) == [
        (50, 0.9, 1, 1),
        (51, 0.2, 2, 2),
        (100, 0.2, 2, 2),
    ]
    with pytest.raises(InputError):
        find_thresholds_for_recall(scored_df, [101])


def test_auc_for_inverted_constant_and_perfect_scores(spark):
    scores = {"wrong": (0.1, 0.9), "constant": (0.4, 0.4), "right": (0.9, 0.1)}
    rows = [
        (name, label, score)
        for name, pair in scores.items()
        for label, score in zip((1, 0), pair)
    ]
    metrics_df = compute_metrics(
        to_scored_rows(
            create_small_df(spark, rows, "model string, isFraud int, score double"),
            "score",
        )
    )
    assert dict(metrics_df.select("model", "auc").collect()) == {
        "wrong": 0,
        "constant": 0.5,
        "right": 1,
    }


def test_null_auc_ranks_last_and_model_name_breaks_ties(spark):
    rows = [
        ("b", 0.9, 0.5, 0.4),
        ("B", 0.9, 0.5, 0.4),
        ("none", None, 1.0, 1.0),
        ("zero", 0.0, 0.0, 0.0),
    ]
    metrics_df = create_small_df(
        spark, rows, "model string, auc double, f1 double, recall double"
    )
    assert collect_column(rank_models(metrics_df).orderBy("place"), "model") == [
        "B",
        "b",
        "zero",
        "none",
    ]
    assert (
        get_best_model_name(metrics_df),
        get_best_model_name(metrics_df, "recall"),
    ) == ("B", "none")
