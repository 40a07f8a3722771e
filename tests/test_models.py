"""Tests that evaluate trained models on holdout data and against independent reference fits."""

import json
import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskframe.errors import InputError, SingleClassError
from riskframe.ml import recipes
from riskframe.ml.model import FraudModel, vectorize
from riskframe.ml.portable import to_pipeline_model, export_pipeline
from riskframe.ml.requests import PaymentRequest, train_and_score_request
from riskframe.ml.training import (
    Comparison,
    Holdout,
    TrainingSet,
    fit_models,
    choose_num_partitions,
)
from riskframe.ml.walk_forward import retrain_weekly
from riskframe.operators.cleaning import coerce_labelled_upload
from riskframe.operators.preprocessing import Preprocessor
from riskframe.plans import scoring, training
from riskframe.sources.readers import read_table
from tests import brute_force
from tests.support import (
    SMALL_UPLOAD_MODELS,
    assert_held_out_scores,
    assert_same_rows,
    index_by_key,
    collect_column,
    payment_log,
    recorded_fits,
    records,
    read_input_table,
)


@pytest.fixture(scope="module")
def log_split(data_dir):
    return brute_force.split_by_fraction(
        brute_force.clean(read_input_table(data_dir, "payment_log"))
    )


@pytest.fixture(scope="module")
def odd_log(spark, odd_dir):
    return read_table(spark, odd_dir, "payment_log")


@pytest.fixture(scope="module")
def stump(odd_log):
    return Holdout.of_log(odd_log).training.fit(
        recipes.WEIGHTED_TREE.with_settings(maxDepth=1)
    )


def split_training_upload(data_dir):
    return brute_force.stratified_split(
        brute_force.labelled(read_input_table(data_dir, "training_rows"))
    )


def test_weighted_tree_meets_min_holdout_auc(spark, data_dir, log_split):
    assert_held_out_scores(
        records(training.weighted_tree_scores(spark, data_dir)),
        log_split[1],
        least_area=0.65,
    )


def test_random_forest_meets_min_holdout_auc(spark, data_dir, log_split):
    assert_held_out_scores(
        records(training.forest_scores(spark, data_dir)), log_split[1], least_area=0.75
    )


def test_weighted_logistic_meets_min_holdout_auc_and_recall(spark, data_dir, log_split):
    scores = records(training.weighted_logistic_scores(spark, data_dir))
    assert_held_out_scores(scores, log_split[1], least_area=0.75, threshold=0.3)
    assert (
        sum(row["fraud_prediction"] for row in scores if row["isFraud"])
        > brute_force.count_frauds(scores) / 2
    )


TREE_PARAMS = {"kind": "DecisionTreeClassifier", "maxDepth": 10, "weights": "ratio"}
FOREST_PARAMS = {
    "kind": "RandomForestClassifier",
    "trees": 50,
    "maxDepth": 5,
    "subsamplingRate": 1,
    "weights": None,
}
LOGISTIC_PARAMS = {
    "kind": "LogisticRegression",
    "regParam": 0,
    "fitIntercept": True,
    "weights": "ratio",
}


@pytest.mark.parametrize(
    "query, expected",
    [
        (training.weighted_tree_scores, [TREE_PARAMS]),
        (training.forest_scores, [FOREST_PARAMS]),
        (training.weighted_logistic_scores, [LOGISTIC_PARAMS]),
        (
            training.train_and_compare_classifiers,
            [TREE_PARAMS, LOGISTIC_PARAMS, FOREST_PARAMS],
        ),
    ],
)
def test_models_are_fitted_with_expected_hyperparameters(
    spark, odd_dir, query, expected
):
    with recorded_fits() as fits:
        query(spark, odd_dir)
    for fit, params in zip(
        sorted(fits, key=lambda fit: fit["kind"]), expected, strict=True
    ):
        assert fit.items() >= (params | {"features": 9}).items()


def test_reported_coefficients_minimize_log_loss(spark, data_dir, log_split):
    train, _ = log_split
    terms = records(training.weighted_logistic_coefficients(spark, data_dir))
    *weights, intercept = (row["coefficient"] for row in terms)
    features = brute_force.build_feature_matrix(train, train)
    labels = brute_force.labels(train)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    min_loss = brute_force.balanced_log_loss(
        brute_force.fit_logistic(scaled, labels, c=1e12)(scaled), labels
    )

    assert terms[-1]["term"] == "intercept"
    assert terms[0]["mean_amount"] == pytest.approx(features[:, 0].mean())
    assert terms[0]["log_loss"] == pytest.approx(
        brute_force.balanced_log_loss(features @ weights + intercept, labels)
    )
    assert terms[0]["log_loss"] == pytest.approx(min_loss, abs=0.001)


def test_penalized_logistic_matches_reference_fit(spark, data_dir):
    train, test = split_training_upload(data_dir)
    predict_log_odds = brute_force.fit_logistic(
        brute_force.preprocess(train, train), brute_force.labels(train), c=1
    )
    expected = brute_force.sigmoid(
        predict_log_odds(brute_force.preprocess(test, train))
    )
    scores = index_by_key(training.penalized_logistic_scores(spark, data_dir), "row_id")
    assert_held_out_scores(list(scores.values()), test, least_area=0.8)
    assert [
        scores[row["row_id"]]["fraud_probability"] for row in test
    ] == pytest.approx(list(expected), abs=0.001)


def test_penalty_tuning_losses_match_reference_fits(spark, odd_dir):
    train, test = split_training_upload(odd_dir)
    metrics_by_c = index_by_key(training.tune_logistic_penalty(spark, odd_dir), "c")
    assert list(metrics_by_c) == [0.01, 0.1, 1, 10]
    for c, row in metrics_by_c.items():
        predict_log_odds = brute_force.fit_logistic(
            brute_force.preprocess(train, train), brute_force.labels(train), c
        )
        for metric, rows in (("train_loss", train), ("test_loss", test)):
            scores = predict_log_odds(brute_force.preprocess(rows, train))
            assert row[metric] == pytest.approx(
                brute_force.balanced_log_loss(scores, brute_force.labels(rows)),
                rel=1e-3,
            )
    assert [c for c in metrics_by_c if metrics_by_c[c]["is_best"]] == [
        min(metrics_by_c, key=lambda c: metrics_by_c[c]["test_loss"])
    ]


def test_cross_validation_evaluates_every_depth_on_every_fold(spark, odd_dir):
    clean_rows = brute_force.clean(read_input_table(odd_dir, "payment_log"))
    metrics_by_depth = brute_force.group_by(
        records(training.tune_tree_depth(spark, odd_dir)), "max_depth"
    )
    mean_aucs = {
        depth: np.mean([row["auc"] for row in rows])
        for depth, rows in metrics_by_depth.items()
    }
    assert list(metrics_by_depth) == [3, 5, 10, 12]
    for depth, rows in metrics_by_depth.items():
        assert [row["fold"] for row in rows] == [0, 1, 2]
        for row in rows:
            fold_rows = [
                payment
                for payment in clean_rows
                if int(brute_force.draw(payment, ":fold")[:8], 16) % 3 == row["fold"]
            ]
            assert (row["test_rows"], row["test_frauds"]) == (
                len(fold_rows),
                brute_force.count_frauds(fold_rows),
            )
            assert row["auc"] > 0.65
            assert row["mean_auc"] == pytest.approx(mean_aucs[depth])
            assert row["is_best"] == (depth == max(mean_aucs, key=mean_aucs.get))


def test_imbalance_strategies_are_evaluated_on_same_test_set(spark, odd_dir):
    train, test = brute_force.split_by_fraction(
        brute_force.clean(read_input_table(odd_dir, "payment_log"))
    )
    metrics_by_strategy = index_by_key(
        training.compare_imbalance_remedies(spark, odd_dir), "remedy"
    )
    fraud_count = brute_force.count_frauds(train)
    assert metrics_by_strategy.keys() == {
        "none",
        "weighted",
        "undersampled",
        "oversampled",
    }
    for strategy, row in metrics_by_strategy.items():
        expected_train = (
            brute_force.undersample(train) if strategy == "undersampled" else train
        )
        assert (row["train_frauds"], row["train_non_frauds"]) == (
            fraud_count,
            len(expected_train) - fraud_count,
        )
        assert (
            row["tp"] + row["fn"]
            == row["test_frauds"]
            == brute_force.count_frauds(test)
        )
        assert (
            row["fp"] + row["tn"] + row["test_frauds"] == row["test_rows"] == len(test)
        )
        assert row["auc"] > 0.6


def test_oversampling_leak_check_counts_train_test_overlap(spark, sample_dir):
    sample_rows = brute_force.undersample(
        brute_force.clean(read_input_table(sample_dir, "payment_log")), below="028f5c28"
    )
    fraud_count = brute_force.count_frauds(sample_rows)
    base_copies, extra_copy_prob = divmod(
        (len(sample_rows) - fraud_count) / fraud_count, 1
    )
    oversampled_rows = []
    for row in sample_rows:
        has_extra_copy = (
            int(brute_force.draw(row, ":copies")[:8], 16) / 2**32 < extra_copy_prob
        )
        copy_numbers = (
            range(1, int(base_copies) + has_extra_copy + 1) if row["isFraud"] else [1]
        )
        oversampled_rows += [
            row | {"row_id": f"{row['row_id']}:{copy_no}", "source": row["row_id"]}
            for copy_no in copy_numbers
        ]
    train, test = brute_force.split_by_fraction(oversampled_rows)
    train_source_ids = {row["source"] for row in train}

    (report,) = records(training.oversampling_leak_check(spark, sample_dir))
    assert (report["sample_frauds"], report["drawn_frauds"]) == (
        fraud_count,
        brute_force.count_frauds(oversampled_rows),
    )
    assert (report["train_rows"], report["test_rows"]) == (len(train), len(test))
    assert (
        report["leaked_rows"]
        == sum(row["source"] in train_source_ids for row in test)
        > 0
    )
    assert report["auc"] > 0.65


def test_reloaded_model_matches_original_scores_on_raw_log(
    spark, odd_dir, tmp_path, stump
):
    stump.save(spark, f"{tmp_path}/model")
    scores = index_by_key(
        scoring.saved_model_reload(spark, odd_dir, str(tmp_path)), "row_id"
    )
    log_rows = read_input_table(odd_dir, "payment_log")
    assert len(scores) == len(log_rows)
    for payment in log_rows:
        row = scores[payment["row_id"]]
        assert row["scorable"] == (
            not any(
                brute_force.is_missing(payment[name])
                for name in brute_force.MONEY_COLUMNS
            )
        )
        assert row["fraud_probability"] == row["probability_before"]
        assert row["fraud_prediction"] == (
            row["fraud_probability"] > 0.3 if row["scorable"] else None
        )


def test_load_rejects_missing_or_partially_saved_model(spark, odd_log, tmp_path, stump):
    with pytest.raises(InputError, match="no saved model"):
        FraudModel.load(spark, str(tmp_path))
    stump.save(spark, str(tmp_path))
    other_model = Holdout.of_log(odd_log).training.fit(
        recipes.UNWEIGHTED_TREE.with_settings(maxDepth=1)
    )
    other_model.classifier.write().overwrite().save(f"{tmp_path}/classifier")
    with pytest.raises(InputError, match="interrupted"):
        FraudModel.load(spark, str(tmp_path))


@pytest.mark.parametrize(
    "recipe",
    [
        recipes.RANDOM_FOREST.with_settings(numTrees=5),
        recipes.SUBSAMPLED_GBT.with_settings(maxIter=3, maxDepth=3),
    ],
    ids=["forest", "boosting"],
)
def test_model_is_independent_of_partitioning_and_test_rows(odd_log, configure, recipe):
    def fit_and_score(log_df):
        return index_by_key(
            Holdout.of_log(log_df).training.fit(recipe).score(deduplicated_df), "row_id"
        )

    deduplicated_df = (
        odd_log.filter("nameOrig != 'C1'")
        .dropna()
        .dropDuplicates(["amount"])
        .checkpoint()
    )
    expected = fit_and_score(deduplicated_df)
    configure("spark.sql.shuffle.partitions", "3")
    perturbed_amount = F.expr(
        "if(md5(concat(row_id, ':42:split')) < '33333333', amount * 1000, amount)"
    )
    assert (
        fit_and_score(
            deduplicated_df.withColumn("amount", perturbed_amount).repartition(7)
        )
        == expected
    )


@pytest.mark.parametrize(
    "hold_out", [Holdout.of_log, Holdout.of_undersampled_log, Holdout.of_upload]
)
@pytest.mark.parametrize("label", [0, 1, None])
def test_training_requires_both_classes(spark, hold_out, label):
    with pytest.raises(SingleClassError):
        hold_out(
            payment_log(
                spark, [{"amount": float(n), "isFraud": label} for n in range(20)]
            )
        )


def test_training_succeeds_on_upload_with_single_fraud(spark):
    upload_df = payment_log(
        spark, [{"amount": float(n), "isFraud": int(n == 0)} for n in range(20)]
    )
    metrics = records(Holdout.of_upload(upload_df).compare(SMALL_UPLOAD_MODELS).quality)
    assert [(row["train_rows"], row["test_rows"], row["auc"]) for row in metrics] == [
        (16, 4, None)
    ] * 3


def test_empty_test_set_yields_zero_counts_and_null_auc(odd_log, stump):
    (row,) = records(Comparison.of({"stump": stump}, odd_log.limit(0)).quality)
    assert (row["test_rows"], row["tp"], row["accuracy"], row["auc"]) == (0, 0, 0, None)


def test_scoring_preserves_columns_that_collide_with_mllib_names(odd_log, stump):
    input_df = odd_log.withColumns(
        {
            name: F.lit("mine")
            for name in ("features", "probability", "prediction", "a.b")
        }
    )
    scored_df = stump.score(stump.score(input_df))
    assert scored_df.columns == [
        *input_df.columns,
        "fraud_prediction",
        "fraud_probability",
    ]
    assert set(collect_column(scored_df, "probability")) == {"mine"}


def test_logistic_scores_match_mllib_with_high_cardinality_types(spark, sample_dir):
    upload_df = read_table(spark, sample_dir, "training_rows").withColumn(
        "type", F.expr("string(row_id % 2500)")
    )
    holdout = Holdout.of_upload(upload_df)
    model = holdout.training.fit(recipes.PENALIZED_LOGISTIC.with_settings(maxIter=2))
    scored_df = model.classifier.transform(
        vectorize(model.score(holdout.test), model.preprocessor)
    )
    abs_diff = F.abs(
        vector_to_array(model.classifier.getProbabilityCol())[1]
        - F.col("fraud_probability")
    )
    assert scored_df.agg(F.max(abs_diff)).first()[0] < 1e-12


def test_high_cardinality_model_uses_sparse_vectors_and_round_trips(
    spark, many_types_dir, tmp_path
):
    holdout = Holdout.of_upload(read_table(spark, many_types_dir, "training_rows"))
    model = holdout.training.fit(recipes.PENALIZED_LOGISTIC)
    scored_df = model.score(holdout.test)
    assert_held_out_scores(
        records(scored_df), split_training_upload(many_types_dir)[1], least_area=0.8
    )
    vector = vectorize(holdout.training.rows, model.preprocessor).first()["_vector"]
    assert (
        vector.size == model.preprocessor.width > 15_000 and len(vector.indices) <= 10
    )

    model.save(spark, str(tmp_path))
    FraudModel.load(spark, str(tmp_path)).save(spark, str(tmp_path))
    assert_same_rows(
        FraudModel.load(spark, str(tmp_path)).score(holdout.test), scored_df
    )
    assert_same_rows(to_pipeline_model(spark, model).transform(holdout.test), scored_df)


@pytest.mark.parametrize(
    "name, reconcile", [("random_forest", False), ("gradient_boosting", True)]
)
def test_exported_pipeline_matches_model_scores_on_raw_rows(
    spark, odd_dir, tmp_path, name, reconcile
):
    # The most frequent type is the imputation value, and this one would break a SQL statement if embedded unescaped.
    upload_df = read_table(spark, odd_dir, "training_rows").replace(
        "CASH_OUT", "it's \\ __THIS__ ${x}", "type"
    )
    train_df = coerce_labelled_upload(upload_df)
    model = TrainingSet(train_df, Preprocessor.fit_full(train_df, reconcile)).fit(
        SMALL_UPLOAD_MODELS[name]
    )
    for _ in range(2):
        export_pipeline(spark, model, str(tmp_path))
    pipeline = PipelineModel.load(str(tmp_path))
    for raw_df in (
        read_table(spark, odd_dir, table) for table in ("scoring_rows", "payment_log")
    ):
        actual_df = pipeline.transform(raw_df)
        expected_df = model.score(raw_df)
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(
            actual_df.drop(*brute_force.MONEY_COLUMNS),
            expected_df.drop(*brute_force.MONEY_COLUMNS),
        )


def test_exported_models_match_original_scores(spark, odd_dir, tmp_path):
    scores_by_model = brute_force.group_by(
        records(scoring.export_portable_models(spark, odd_dir, str(tmp_path))), "model"
    )
    upload_rows = read_input_table(odd_dir, "scoring_rows")
    incomplete_ids = {
        row["row_id"]
        for row in upload_rows
        if any(
            brute_force.number(row[name]) is None for name in brute_force.MONEY_COLUMNS
        )
    }
    for name, threshold, unscored_ids in [
        ("log", 0.3, incomplete_ids),
        ("upload", 0.5, set()),
    ]:
        assert len(scores_by_model[name]) == len(upload_rows)
        assert {
            row["row_id"]
            for row in scores_by_model[name]
            if row["fraud_prediction"] is None
        } == unscored_ids
        for row in scores_by_model[name]:
            assert row["fraud_probability"] == pytest.approx(
                row["probability_before"], abs=1e-9
            )
            assert row["row_id"] in unscored_ids or row["fraud_prediction"] == (
                row["fraud_probability"] > threshold
            )
    class_names = [
        json.loads(path.read_text())["class"]
        for path in tmp_path.glob("**/metadata/part-*")
    ]
    assert class_names and all(
        name.startswith("org.apache.spark.ml.") for name in class_names
    )


def test_weekly_retraining_trains_on_prior_weeks_only(spark, sample_dir):
    clean_rows = [
        row | {"week": (row["step"] - 1) // 168}
        for row in brute_force.clean(read_input_table(sample_dir, "payment_log"))
    ]
    metrics_by_week = index_by_key(
        training.walk_forward_retraining(spark, sample_dir), "week"
    )
    assert sorted(metrics_by_week) == sorted({row["week"] for row in clean_rows})[1:]
    for week, row in metrics_by_week.items():
        train = [r for r in clean_rows if r["week"] < week]
        test = [r for r in clean_rows if r["week"] == week]
        assert (row["train_rows"], row["train_frauds"]) == (
            len(train),
            brute_force.count_frauds(train),
        )
        assert (
            row["tp"] + row["fn"]
            == row["test_frauds"]
            == brute_force.count_frauds(test)
        )
        assert (
            row["fp"] + row["tn"] + row["test_frauds"] == row["test_rows"] == len(test)
        )

        features = brute_force.build_feature_matrix(train, train)
        labels = brute_force.labels(train)
        scaled = (features - features.mean(axis=0)) / features.std(axis=0)
        min_loss = brute_force.balanced_log_loss(
            brute_force.fit_logistic(scaled, labels, c=1e12)(scaled), labels
        )
        assert row["mean_amount"] == pytest.approx(features[:, 0].mean())
        assert (
            row["train_loss"] == pytest.approx(min_loss, abs=0.005)
            and row["auc"] > 0.75
        )


def test_week_with_single_class_history_has_counts_but_null_metrics(spark):
    log_df = payment_log(
        spark,
        [
            {"step": -(2**31)},
            {"step": 168, "isFraud": 1, "amount": 30.0},
            {"step": 169},
        ],
    )
    first, second = (tuple(row.values()) for row in records(retrain_weekly(log_df)))
    assert first == (0, 1, 0, 1, 1, 10, *[None] * 6)
    assert second == (1, 2, 1, 1, 0, 20, pytest.approx(0, abs=0.001), 0, 0, 0, 1, None)


def test_large_fits_run_sequentially_and_release_cache(spark, odd_log, monkeypatch):
    monkeypatch.setattr("riskframe.ml.training.CACHED_ROWS_PER_CORE", 1)
    training_set = Holdout.of_log(odd_log).training
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    models = fit_models(
        {
            training_set: {
                depth: recipes.UNWEIGHTED_TREE.with_settings(maxDepth=depth)
                for depth in (0, 1)
            }
        }
    )
    assert training_set.room_for_fits == 1
    assert {depth: model.classifier.depth for depth, model in models.items()} == {
        0: 0,
        1: 1,
    }
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_training_partitions_scale_with_row_count():
    assert choose_num_partitions(10) > 1
    assert 10**11 / choose_num_partitions(10**11) < 5_000_000


def test_single_request_score_matches_batch_score(spark, odd_dir):
    upload_df = read_table(spark, odd_dir, "training_rows")
    batch_df = read_table(spark, odd_dir, "scoring_rows")
    request = PaymentRequest("TRANSFER", 9e5, 9e5, 0, 0, 0)
    scores_by_model = index_by_key(
        train_and_score_request(upload_df, batch_df, request, SMALL_UPLOAD_MODELS),
        "model",
    )
    assert scores_by_model.keys() == SMALL_UPLOAD_MODELS.keys()
    assert sum(row["is_default"] for row in scores_by_model.values()) == 1
    for row in scores_by_model.values():
        assert row["fraud_probability"] == row["batch_probability"]
        assert row["probability_text"] == f"{row['fraud_probability']:.2%}"


@pytest.mark.parametrize(
    "kind, amount",
    [("transfer", 1), ("DEBIT", -0.01), ("DEBIT", math.nan), ("DEBIT", math.inf)],
)
def test_invalid_request_is_rejected(kind, amount):
    with pytest.raises(InputError):
        PaymentRequest(kind, amount, 0, 0, 0, 0)
