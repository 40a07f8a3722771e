"""Queries that score payments with trained and stored models."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.jobs.scoring import score_with_newest_scorecard, train_and_score
from riskframe.ml.model import FraudModel
from riskframe.ml.portable import export_pipeline
from riskframe.ml.recipes import PENALIZED_LOGISTIC, WEIGHTED_LOGISTIC, Recipe
from riskframe.ml.training import Holdout
from riskframe.operators.scorecards import Scorecard, backtest
from riskframe.operators.uploads import UPLOAD_ID, get_scoring_records
from riskframe.plans.inputs import read_clean_log, read_raw_log, read_uploads_and_lines
from riskframe.runtime import new_run_dir, run_concurrently
from riskframe.schema import LABEL, MODEL, PREDICTION, PROBABILITY, ROW_ID
from riskframe.sources.readers import read_table, get_table_path


def score_upload_with_best_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Train on the labelled upload, apply the best or specified model to the scoring upload and export the results."""
    training_path = get_table_path(data_dir, "training_rows")
    scoring_path = get_table_path(data_dir, "scoring_rows")
    return train_and_score(
        spark, training_path, scoring_path, output or new_run_dir(spark), model
    )


def score_upload_with_scorecard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the upload with the latest stored scorecard, without training, and export the predictions."""
    scoring_path = get_table_path(data_dir, "scoring_rows")
    scorecards_path = get_table_path(data_dir, "scorecards")
    return score_with_newest_scorecard(
        spark, scoring_path, scorecards_path, output or new_run_dir(spark)
    )


def score_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every parseable record in the files uploaded for prediction, using the latest stored scorecard."""
    scorecard = Scorecard.newest(read_table(spark, data_dir, "scorecards"))
    scored_df = scorecard.score(
        get_scoring_records(*read_uploads_and_lines(spark, data_dir))
    )
    return scored_df.select("line_id", UPLOAD_ID, PREDICTION, PROBABILITY)


def backtest_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full cleaned log with every stored scorecard and evaluate the predictions against the labels."""
    return backtest(
        read_clean_log(spark, data_dir), read_table(spark, data_dir, "scorecards")
    )


def saved_model_reload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save and reload the logistic model, and score the full raw log with both the original and reloaded models."""
    log_df = read_raw_log(spark, data_dir)
    original_model = Holdout.of_log(log_df).training.fit(WEIGHTED_LOGISTIC)
    model_path = f"{output or new_run_dir(spark)}/model"
    original_model.save(spark, model_path)

    baseline_df = original_model.score(log_df.drop(LABEL)).withColumnRenamed(
        PROBABILITY, "probability_before"
    )
    is_scorable = F.col(PROBABILITY).isNotNull().alias("scorable")
    scored_df = FraudModel.load(spark, model_path).score(baseline_df)
    return scored_df.select(
        ROW_ID, is_scorable, PREDICTION, PROBABILITY, "probability_before"
    )


def export_portable_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export both logistic models as standard Spark ML pipelines and score the raw upload before and after export."""
    output, scoring_df = output or new_run_dir(spark), read_table(
        spark, data_dir, "scoring_rows"
    )
    train_df = read_table(spark, data_dir, "training_rows")

    def export_and_score(
        name: str, build_holdout: Callable[[], Holdout], recipe: Recipe
    ) -> DataFrame:
        original_model = build_holdout().training.fit(recipe)
        export_pipeline(spark, original_model, f"{output}/{name}")
        baseline_df = (
            original_model.score(scoring_df)
            .withColumnRenamed(PROBABILITY, "probability_before")
            .drop(PREDICTION)
        )
        scored_df = PipelineModel.load(f"{output}/{name}").transform(baseline_df)
        return scored_df.select(
            F.lit(name).alias(MODEL),
            ROW_ID,
            PREDICTION,
            PROBABILITY,
            "probability_before",
        )

    model_specs = {
        "log": (
            partial(Holdout.of_log, read_raw_log(spark, data_dir)),
            WEIGHTED_LOGISTIC,
        ),
        "upload": (
            partial(Holdout.of_upload, train_df, pool_lone_row=False),
            PENALIZED_LOGISTIC,
        ),
    }
    export_tasks = {
        name: partial(export_and_score, name, *spec)
        for name, spec in model_specs.items()
    }
    return reduce(DataFrame.union, run_concurrently(spark, export_tasks).values())
