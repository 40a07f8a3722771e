"""Scoring jobs for uploads and single payments. The rows to be scored do not need labels."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.ml.model import FraudModel
from riskframe.ml.portable import export_pipeline
from riskframe.ml.recipes import UPLOAD_MODELS, Recipe, only
from riskframe.ml.requests import PaymentRequest, answer
from riskframe.ml.training import Holdout
from riskframe.operators.scorecards import Scorecard
from riskframe.runtime import scratch_tables, create_small_df
from riskframe.schema import (
    INPUT_COLUMNS,
    MODEL,
    PREDICTION,
    PROBABILITY,
    quoted_column_names,
)
from riskframe.sources.readers import (
    get_quarantine_path,
    read_training_upload,
    read_upload,
)
from riskframe.sources.writers import write_csv, write_table

EXPORT_NAME = "fraud_predictions"


def _export_scores(scored: DataFrame, output: str) -> DataFrame:
    """Write the ``scores`` table and reuse it for the CSV export and the return value, so scoring runs only once."""
    materialized = write_table(scored, f"{output}/scores")
    write_csv(materialized, f"{output}/{EXPORT_NAME}")
    return materialized


@scratch_tables()
def score_with_saved_model(
    spark: SparkSession, source: str, model: str, output: str
) -> DataFrame:
    """Score an upload with a saved model; write its columns and the predictions as CSV, and return them."""
    saved_model = FraudModel.load(spark, model)
    return _export_scores(
        saved_model.score(
            read_upload(
                spark,
                source,
                get_quarantine_path(output),
                saved_model.preprocessor.inputs,
            )
        ),
        output,
    )


@scratch_tables()
def score_with_newest_scorecard(
    spark: SparkSession, source: str, scorecards: str, output: str
) -> DataFrame:
    """Score an upload with the latest scorecard; write its columns and the predictions as CSV, and return them."""
    scorecard = Scorecard.newest(spark.read.parquet(scorecards))
    return _export_scores(
        scorecard.score(
            read_upload(spark, source, get_quarantine_path(output), INPUT_COLUMNS)
        ),
        output,
    )


@scratch_tables()
def train_and_score(
    spark: SparkSession,
    training: str,
    source: str,
    output: str,
    model: str | None = None,
    recipes: Mapping[str, Recipe] = UPLOAD_MODELS,
) -> DataFrame:
    """Train on a labelled upload and score another with the specified model, defaulting to the best one.

    Writes the upload's columns and the predictions as CSV, and returns them with the model name.
    """
    upload = read_upload(spark, source, get_quarantine_path(output), INPUT_COLUMNS)
    candidates = only(recipes, model) if model else recipes
    training_df = read_training_upload(
        spark, training, quarantine=get_quarantine_path(f"{output}/training")
    )
    comparison = Holdout.of_upload(training_df).compare(candidates)
    model_name = comparison.best()
    scored = _export_scores(comparison.models[model_name].score(upload), output)
    input_columns = quoted_column_names(scored.drop(PREDICTION, PROBABILITY))
    return scored.select(
        *input_columns, F.lit(model_name).alias(MODEL), PREDICTION, PROBABILITY
    )


def score_request(
    spark: SparkSession, run_dir: str, request: PaymentRequest, model: str | None = None
) -> DataFrame:
    """Score a request with a model from the output of ``rank_upload_models``, defaulting to the best one."""
    model_name = (
        model
        or spark.read.parquet(f"{run_dir}/ranking")
        .filter(F.col("place") == 1)
        .first()[MODEL]
    )
    return answer(
        spark,
        {model_name: FraudModel.load(spark, f"{run_dir}/models/{model_name}")},
        request,
    )


@scratch_tables()
def export_saved_model(spark: SparkSession, model: str, output: str) -> DataFrame:
    """Export a saved model as ``pipeline``, which any Spark job can load and apply, and list its stages."""
    pipeline = export_pipeline(
        spark, FraudModel.load(spark, model), f"{output}/pipeline"
    )
    return create_small_df(
        spark, [(type(stage).__name__,) for stage in pipeline.stages], "stage string"
    )
