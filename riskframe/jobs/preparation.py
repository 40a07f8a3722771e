"""Feature engineering and preprocessing jobs that feed exploration and training."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.cleaning import clean_payments, coerce_money_columns
from riskframe.operators.features import feature_table
from riskframe.operators.preprocessing import Preprocessor
from riskframe.runtime import materialize, scratch_tables
from riskframe.schema import INPUT_COLUMNS, require_columns
from riskframe.sources.preprocessors import load_preprocessor, save_preprocessor
from riskframe.sources.readers import get_quarantine_path, read_payment_log, read_upload
from riskframe.sources.writers import write_table


@scratch_tables()
def build_feature_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean the log, derive the features and the type index, and write and return ``features``."""
    cleaned = materialize(
        clean_payments(read_payment_log(spark, source, get_quarantine_path(output)))
    )
    return write_table(feature_table(cleaned), f"{output}/features")


def fit_upload_preprocessor(upload: DataFrame) -> Preprocessor:
    """Fit the mean amount, imputation values, scaling and type categories on all upload rows, labelled or not."""
    inputs = require_columns(upload, INPUT_COLUMNS).select(*INPUT_COLUMNS)
    return Preprocessor.fit_full(materialize(coerce_money_columns(inputs)))


@scratch_tables()
def build_preprocessor(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit a preprocessor on an upload, save it as ``preprocessor`` and return a description of its feature vector."""
    preprocessor = fit_upload_preprocessor(
        read_upload(spark, source, get_quarantine_path(output), INPUT_COLUMNS)
    )
    return save_preprocessor(spark, preprocessor, f"{output}/preprocessor").describe(
        spark
    )


@scratch_tables()
def apply_preprocessor(
    spark: SparkSession, source: str, preprocessor: str, output: str
) -> DataFrame:
    """Add ``features`` to an upload using a saved preprocessor, and write and return ``model_input``."""
    fitted_preprocessor, _ = load_preprocessor(spark, preprocessor)
    upload = read_upload(spark, source, get_quarantine_path(output), INPUT_COLUMNS)
    return write_table(fitted_preprocessor.transform(upload), f"{output}/model_input")
