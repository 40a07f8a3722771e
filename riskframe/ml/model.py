"""Feature assembly, scoring and persistence for trained fraud models."""

import json
import logging
from dataclasses import dataclass

from pyspark.ml import classification
from pyspark.ml.feature import OneHotEncoder, OneHotEncoderModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import InputError
from riskframe.functions.barriers import with_pushdown_barrier
from riskframe.functions.labels import predict_label
from riskframe.functions.numbers import sigmoid, sql_double
from riskframe.locations import exists, require_replaceable
from riskframe.operators.encoding import POSITION
from riskframe.operators.preprocessing import SLOTS, Preprocessor
from riskframe.schema import DEFAULT_THRESHOLD, PREDICTION, PROBABILITY
from riskframe.sources.preprocessors import load_preprocessor, save_preprocessor

logger = logging.getLogger(__name__)

# Temporary columns, prefixed with an underscore to avoid collisions with input columns.
FEATURE_VECTOR = "_vector"
TYPE_VECTOR = "_type_vector"
CLASSIFIER_COLUMNS = {
    "featuresCol": FEATURE_VECTOR,
    "rawPredictionCol": "_margins",
    "probabilityCol": "_probabilities",
    "predictionCol": "_class",
}
_NUMERIC_VECTOR = "_numbers"
_SCORE = "_score"


def build_type_encoder(spark: SparkSession, num_types: int) -> OneHotEncoderModel:
    """Build a one-hot encoder from ``POSITION`` to a sparse ``TYPE_VECTOR``. Index ``num_types`` maps to all zeros."""
    # Declaring the category count in the metadata lets the encoder fit without scanning any rows.
    index_col = F.lit(0.0).alias(
        POSITION, metadata={"ml_attr": {"type": "nominal", "num_vals": num_types + 1}}
    )
    return OneHotEncoder(inputCol=POSITION, outputCol=TYPE_VECTOR).fit(
        spark.range(0).select(index_col)
    )


def assemble_features(prepared_df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add ``FEATURE_VECTOR`` to preprocessed rows. It is sparse when that saves space, e.g. with many types.

    Classifiers fail on null input, so the numeric features of rows that cannot be scored are filled with zeros.
    """
    num_numeric = len(preprocessor.numeric_features)
    num_types = preprocessor.types.size
    numeric_vector = array_to_vector(
        F.coalesce(SLOTS, F.array_repeat(F.lit(0.0), num_numeric))
    )
    if not num_types:
        return prepared_df.select(
            "*",
            numeric_vector.alias(
                FEATURE_VECTOR, metadata=_vector_size_metadata(num_numeric)
            ),
        )
    indexed_df = prepared_df.withColumn(
        POSITION, F.coalesce(POSITION, F.lit(num_types))
    )
    encoded_df = build_type_encoder(prepared_df.sparkSession, num_types).transform(
        indexed_df
    )
    vectors_df = encoded_df.select(
        "*",
        numeric_vector.alias(
            _NUMERIC_VECTOR, metadata=_vector_size_metadata(num_numeric)
        ),
    )
    assembled_df = VectorAssembler(
        inputCols=[_NUMERIC_VECTOR, TYPE_VECTOR], outputCol=FEATURE_VECTOR
    ).transform(vectors_df)
    return assembled_df.withMetadata(
        FEATURE_VECTOR, _vector_size_metadata(num_numeric + num_types)
    ).drop(_NUMERIC_VECTOR, TYPE_VECTOR)


def _vector_size_metadata(size: int) -> dict:
    """Return column metadata declaring the vector size, so MLlib does not read rows to infer it."""
    return {"ml_attr": {"num_attrs": size}}


def vectorize(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Preprocess raw rows and add ``FEATURE_VECTOR``."""
    return assemble_features(preprocessor.prepare(df), preprocessor)


@dataclass(frozen=True)
class FraudModel:
    """A fitted preprocessor, an MLlib classifier and the probability threshold above which fraud is predicted."""

    preprocessor: Preprocessor
    classifier: classification.ProbabilisticClassificationModel
    threshold: float = DEFAULT_THRESHOLD

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_prediction`` and ``fraud_probability`` to a batch or streaming DataFrame.

        Both are null for rows with a missing value the preprocessor cannot impute. Monetary columns may be strings.
        """
        prepared_df, probability = self._prepare(df.drop(PREDICTION, PROBABILITY))
        return (
            prepared_df.withColumn(_SCORE, with_pushdown_barrier(probability))
            .withColumns(
                {
                    PREDICTION: predict_label(F.col(_SCORE), self.threshold),
                    PROBABILITY: F.col(_SCORE),
                }
            )
            .drop(_SCORE, SLOTS, POSITION, *CLASSIFIER_COLUMNS.values())
        )

    def _prepare(self, df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the DataFrame with temporary columns added, and the fraud probability expression over them."""
        if isinstance(self.classifier, classification.LogisticRegressionModel):
            # A native expression uses Spark's codegen, whereas MLlib would allocate several vectors per row.
            return self.preprocessor.prepare(df), sigmoid(self.log_odds())
        predictions_df = self.classifier.transform(vectorize(df, self.preprocessor))
        probability = vector_to_array(F.col(CLASSIFIER_COLUMNS["probabilityCol"]))[1]
        return predictions_df, F.when(F.isnotnull(SLOTS), probability)

    def log_odds(self) -> Column:
        """Return a logistic regression model's fraud log-odds as an expression over preprocessed rows.

        The type is one-hot encoded, so its weight is looked up by index instead of computing a dot product.
        """
        weights = self.classifier.coefficients.toArray().tolist()
        num_numeric = len(self.preprocessor.numeric_features)
        terms = (
            f"{SLOTS}[{i}] * {sql_double(weight)}"
            for i, weight in enumerate(weights[:num_numeric])
        )
        type_weight = F.zeroifnull(
            F.get(
                F.from_json(F.lit(json.dumps(weights[num_numeric:])), "array<double>"),
                POSITION,
            )
        )
        return F.expr(" + ".join(terms)) + type_weight + self.classifier.intercept

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the classifier (in MLlib format) and its preprocessor, overwriting any existing model."""
        self.classifier.write().session(spark).overwrite().save(
            require_replaceable(spark, f"{location}/classifier")
        )
        classifier_metadata = {
            "class": type(self.classifier).__name__,
            "uid": self.classifier.uid,
        }
        save_preprocessor(
            spark,
            self.preprocessor,
            location,
            classifier=classifier_metadata,
            threshold=self.threshold,
        )
        logger.info("Saved %s as %s", self.classifier.uid, location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "FraudModel":
        """Load a saved model."""
        if not exists(spark, f"{location}/settings"):
            raise InputError(f"There is no saved model at {location}.")
        preprocessor, settings = load_preprocessor(spark, location)
        reader = getattr(classification, settings["classifier"]["class"]).read()
        classifier = reader.session(spark).load(f"{location}/classifier")
        if classifier.uid != settings["classifier"]["uid"]:
            raise InputError(
                f"The parts of {location} belong to different models; saving was interrupted."
            )
        return cls(preprocessor, classifier, settings["threshold"])
