"""Streaming jobs that ingest exports and score the live feed.

Each function builds a job that stores its tables and checkpoint under ``output``. Run it with ``start`` or
``catch_up``; rerunning with the same ``output`` resumes from the checkpoint. Redelivered payments are
deduplicated, and results do not depend on delivery order or micro-batch boundaries.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskframe.functions.times import DAY_COLUMN
from riskframe.locations import exists
from riskframe.ml.model import FraudModel
from riskframe.ml.recipes import WEIGHTED_LOGISTIC
from riskframe.ml.training import fit_on_full_log
from riskframe.operators.exports import parse_valid_payments
from riskframe.operators.profiling import STEPS_PER_DAY
from riskframe.operators.scorecards import Scorecard
from riskframe.runtime import scratch_tables
from riskframe.schema import MONEY_COLUMNS, PAYMENT_COLUMNS, PREDICTION, PROBABILITY
from riskframe.sources.readers import get_quarantine_path, read_payment_log
from riskframe.streaming.sources import (
    EVENT_KEY,
    select_with_key_and_day,
    read_export_lines,
    read_feed,
)
from riskframe.streaming.tables import DeduplicatingSink, get_checkpoint_path

DAYS_PER_MONTH = 31


def export_loader(spark: SparkSession, source: str, output: str) -> DeduplicatingSink:
    """Build a job that appends complete, deduplicated payments from incoming CSV exports to ``payments``."""
    payments = parse_valid_payments(read_export_lines(spark, source)).dropna()
    day_of_month = (
        F.pmod(F.ceil(F.col("step") / STEPS_PER_DAY) - 1, DAYS_PER_MONTH).cast("int")
        + 1
    )
    # Deduplicate on a digest so each batch reads two narrow columns of the existing table instead of eleven.
    # Adding 0.0 normalizes -0.0 to 0.0.
    record = F.struct(
        *(
            (F.col(name) + 0.0).alias(name) if name in MONEY_COLUMNS else name
            for name in PAYMENT_COLUMNS
        )
    )
    keyed = payments.withColumns(
        {"step_day": day_of_month, "digest": F.unhex(F.sha2(F.to_json(record), 224))}
    )
    return DeduplicatingSink(
        keyed, output, "payments", ["step", "digest"], "step_day", hidden=["digest"]
    )


def scorecard_scorer(
    spark: SparkSession, source: str, scorecards: str, output: str
) -> DeduplicatingSink:
    """Build a job that scores live payments with the latest scorecard and appends them to ``scores``."""
    scorecard = Scorecard.newest(spark.read.parquet(scorecards))
    model_id = F.lit(scorecard.model_id).cast("bigint").alias("model_id")
    scored = select_with_key_and_day(
        scorecard.score(read_feed(spark, source)),
        "event_time",
        model_id,
        PREDICTION,
        PROBABILITY,
    )
    return DeduplicatingSink(scored, output, "scores", EVENT_KEY, DAY_COLUMN)


def model_scorer(
    spark: SparkSession, source: str, model: str, output: str
) -> DeduplicatingSink:
    """Build a job that scores live payments with a saved model and appends them to ``scores``.

    Payments whose inputs cannot be scored are kept, with ``scorable`` set to false.
    """
    scored = FraudModel.load(spark, model).score(read_feed(spark, source))
    scorable = F.col(PROBABILITY).isNotNull().alias("scorable")
    return DeduplicatingSink(
        select_with_key_and_day(scored, scorable, PREDICTION, PROBABILITY),
        output,
        "scores",
        EVENT_KEY,
        DAY_COLUMN,
    )


def trained_model_scorer(
    spark: SparkSession, source: str, log: str, output: str
) -> DeduplicatingSink:
    """Train logistic regression on the full log, save it to ``<output>/model`` and build a job to score the feed.

    If a checkpoint already exists, training is skipped and the job resumes with its original model.
    """
    model_path = f"{output}/model"
    if not exists(spark, get_checkpoint_path(output)):
        with scratch_tables():
            payments = read_payment_log(spark, log, get_quarantine_path(output))
            fit_on_full_log(payments, WEIGHTED_LOGISTIC).save(spark, model_path)
    return model_scorer(spark, source, model_path, output)
