"""Tests for queries that fit large ensembles, trained at full size and evaluated on holdout data."""

from functools import partial
from statistics import fmean

import pytest

from riskframe.ml.model import FraudModel
from riskframe.plans import scoring, training
from riskframe.runtime import run_concurrently
from riskframe.sources.readers import read_table
from tests import brute_force
from tests.support import (
    assert_held_out_scores,
    index_by_key,
    read_csv_export,
    recorded_fits,
    records,
    read_input_table,
)

pytestmark = pytest.mark.slow


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("ensembles")


@pytest.fixture(scope="module")
def fits():
    with recorded_fits() as recorded:
        yield recorded


@pytest.fixture(scope="module")
def results(spark, sample_dir, output, fits):
    """Run all queries concurrently, since fits on small tables mostly wait on many short Spark jobs."""
    queries = {
        "boosted": partial(
            training.train_boosted_on_undersample, output=f"{output}/boosted"
        ),
        "ranking": partial(
            training.train_and_rank_from_upload, output=f"{output}/ranking"
        ),
        "search": partial(training.advanced_model_search, output=f"{output}/search"),
        "best": partial(scoring.score_upload_with_best_model, output=f"{output}/best"),
        "losses": training.tune_boosting_rounds,
        "subsampled": training.subsampled_boosting_scores,
        "leaf_limited": training.leaf_limited_boosting_scores,
        "shallow": training.shallow_boosting_scores,
        "forest": training.balanced_forest_scores,
    }
    result_dfs = run_concurrently(
        spark,
        {name: partial(query, spark, sample_dir) for name, query in queries.items()},
    )
    return {name: records(df) for name, df in result_dfs.items()}


@pytest.fixture(scope="module")
def undersampled(sample_dir):
    return brute_force.stratified_split(
        brute_force.undersample(
            brute_force.clean(read_input_table(sample_dir, "payment_log"))
        )
    )


@pytest.fixture(scope="module")
def upload(sample_dir):
    return brute_force.stratified_split(
        brute_force.labelled(read_input_table(sample_dir, "training_rows"))
    )


def score_with_saved_model(spark, model_path, df, test_rows):
    scores = index_by_key(FraudModel.load(spark, str(model_path)).score(df), "row_id")
    return [scores[row["row_id"]] | {"isFraud": row["isFraud"]} for row in test_rows]


@pytest.mark.usefixtures("results")
@pytest.mark.parametrize(
    "queries, trees, depth, weights, others",
    [
        (
            2,
            300,
            5,
            "balanced",
            {"stepSize": 0.05, "subsamplingRate": 1, "featureSubsetStrategy": "all"},
        ),
        (
            3,
            300,
            6,
            "ratio",
            {"stepSize": 0.05, "subsamplingRate": 0.8, "featureSubsetStrategy": "0.8"},
        ),
        (
            3,
            100,
            3,
            None,
            {"stepSize": 0.1, "subsamplingRate": 1, "featureSubsetStrategy": "all"},
        ),
        (
            3,
            160,
            12,
            "balanced",
            {"kind": "RandomForestClassifier", "minInstancesPerNode": 2},
        ),
    ],
    ids=["leaf_limited", "subsampled", "shallow", "forest"],
)
def test_queries_fit_ensembles_with_expected_hyperparameters(
    fits, queries, trees, depth, weights, others
):
    expected_params = {
        "trees": trees,
        "maxDepth": depth,
        "weights": weights,
        "seed": 42,
        **others,
    }
    assert sum(fit.items() >= expected_params.items() for fit in fits) == queries


def test_search_separates_model_gain_from_feature_gain(results):
    recalls = {row["model"]: row["recall"] for row in results["search"]}
    baseline_models = [row["model"] for row in results["search"] if row["is_present"]]
    plain_recall, rich_recall = (
        max(recalls[name + suffix] for name in baseline_models)
        for suffix in ("", "_rich_input")
    )
    for row in results["search"]:
        assert row["gain_over_present"] == row["recall"] - plain_recall
        assert row["gain_on_same_input"] == row["recall"] - (
            rich_recall if row["rich_input"] else plain_recall
        )


@pytest.mark.parametrize("name", ["leaf_limited", "subsampled"])
def test_boosted_trees_detect_holdout_fraud(results, undersampled, name):
    assert_held_out_scores(results[name], undersampled[1], least_area=0.75)


@pytest.mark.parametrize("name", ["shallow", "forest"])
def test_upload_ensembles_detect_holdout_fraud(results, upload, name):
    assert_held_out_scores(results[name], upload[1], least_area=0.8)


def test_boosted_comparison_matches_individual_fits(results, undersampled):
    for row in results["boosted"]:
        scores = results[row["model"]]
        assert (row["train_rows"], row["test_rows"]) == tuple(map(len, undersampled))
        assert row.items() >= brute_force.confusion_counts(scores).items()
        assert row["auc"] == pytest.approx(brute_force.roc_auc(scores))


def test_boosted_model_with_highest_recall_is_saved(
    spark, sample_dir, output, results, undersampled
):
    best = min(
        results["boosted"], key=lambda row: (-row["recall"], -row["auc"], row["model"])
    )
    assert [row for row in results["boosted"] if row["selected"]] == [best]
    payments_df = read_table(spark, sample_dir, "payment_log")
    rescored = score_with_saved_model(
        spark, output / "boosted/model", payments_df, undersampled[1]
    )
    assert brute_force.roc_auc(rescored) == pytest.approx(best["auc"])
    for table_name in ("class_reports", "confusion_counts", "precision_recall"):
        assert (
            spark.read.parquet(f"{output}/boosted/{table_name}")
            .select("model")
            .distinct()
            .count()
            == 2
        )


def test_final_staged_loss_matches_full_model_loss(results):
    curve = results["losses"]
    scores = results["subsampled"]
    assert [row["rounds"] for row in curve] == list(range(10, 301, 10))
    assert curve[-1]["train_loss"] < min(curve[0]["train_loss"], 0.5)
    assert [row for row in curve if row["is_best"]] == [
        min(curve, key=lambda row: row["test_loss"])
    ]
    log_odds = brute_force.logit([row["fraud_probability"] for row in scores])
    assert curve[-1]["test_loss"] == pytest.approx(
        brute_force.balanced_log_loss(log_odds, brute_force.labels(scores))
    )


def test_ranking_metrics_match_saved_models(spark, sample_dir, output, results, upload):
    ranking = sorted(
        results["ranking"], key=lambda row: (-row["auc"], -row["f1"], row["model"])
    )
    assert [row["place"] for row in ranking] == [1, 2, 3]
    training_df = read_table(spark, sample_dir, "training_rows")
    for row in ranking:
        rescored = score_with_saved_model(
            spark, output / "ranking/models" / row["model"], training_df, upload[1]
        )
        assert row["auc"] == pytest.approx(brute_force.roc_auc(rescored))
        assert row["recall"] == pytest.approx(
            brute_force.confusion_counts(rescored)["tp"]
            / brute_force.count_frauds(rescored)
        )


def test_top_ranked_model_scores_and_exports_all_rows(sample_dir, output, results):
    (best_model_name,) = (
        row["model"] for row in results["ranking"] if row["place"] == 1
    )
    inputs_by_id = {
        row["row_id"]: row for row in read_input_table(sample_dir, "scoring_rows")
    }
    assert (
        len(results["best"])
        == len(read_csv_export(output / "best/fraud_predictions"))
        == len(inputs_by_id)
    )
    scores_by_account_emptied = {True: [], False: []}
    for row in results["best"]:
        assert (
            row.items()
            >= (inputs_by_id[row["row_id"]] | {"model": best_model_name}).items()
        )
        amount = brute_force.number(row["amount"]) or 0
        balance = brute_force.number(row["oldbalanceOrg"])
        scores_by_account_emptied[0 < amount == balance].append(
            row["fraud_probability"]
        )
    assert fmean(scores_by_account_emptied[True]) > 2 * fmean(
        scores_by_account_emptied[False]
    )


def test_search_saves_best_model_within_false_positive_budget(
    spark, sample_dir, output, results
):
    (best,) = (row for row in results["search"] if row["selected"])
    assert best["validation_recall"] == max(
        row["validation_recall"] for row in results["search"]
    )
    assert sum(row["is_present"] for row in results["search"]) == 3
    assert all(row["fp"] / (row["fp"] + row["tn"]) < 0.02 for row in results["search"])

    _, test_rows = brute_force.split_by_fraction(
        brute_force.clean(read_input_table(sample_dir, "payment_log"))
    )
    rescored = score_with_saved_model(
        spark,
        output / "search/model",
        read_table(spark, sample_dir, "payment_log"),
        test_rows,
    )
    assert best.items() >= brute_force.confusion_counts(rescored).items()
    assert best["auc"] > 0.75
