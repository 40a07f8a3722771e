"""Export a trained model as a standard MLlib pipeline that any Spark job can load and apply without this library."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import SparkSession

from riskframe.functions.features import build_feature_formulas
from riskframe.functions.numbers import DECIMAL_PATTERN, sql_double
from riskframe.locations import require_replaceable
from riskframe.ml.model import (
    CLASSIFIER_COLUMNS,
    TYPE_VECTOR,
    FEATURE_VECTOR,
    FraudModel,
    build_type_encoder,
)
from riskframe.operators.encoding import POSITION
from riskframe.operators.preprocessing import Preprocessor
from riskframe.schema import MONEY_COLUMNS, PREDICTION, PROBABILITY, TYPE


def to_pipeline_model(spark: SparkSession, model: FraudModel) -> PipelineModel:
    """Build a pipeline of built-in stages that adds ``fraud_prediction`` and ``fraud_probability`` to raw rows.

    The output matches ``model.score``. MLlib's imputer and scaler would fit different values, so the fitted values
    are embedded in SQL stages. MLlib stores all type names in the model alongside their weights, so they must fit
    in the memory of any job that loads it.
    """
    preprocessor = model.preprocessor
    feature_cols = [f"_{name}" for name in preprocessor.numeric_features]
    stages = [SQLTransformer(statement=_build_preprocessing_sql(preprocessor))]
    temp_cols = ["_complete", *feature_cols]
    if preprocessor.types.size:
        # Prefix the labels because a type may be an empty string, which MLlib rejects.
        labels = [f"={name}" for name in preprocessor.types.names()]
        stages.append(
            StringIndexerModel.from_labels(
                labels, f"_{TYPE}", POSITION, handleInvalid="keep"
            )
        )
        stages.append(build_type_encoder(spark, len(labels)))
        feature_cols.append(TYPE_VECTOR)
        temp_cols += [f"_{TYPE}", POSITION, TYPE_VECTOR]
    prediction_stage = SQLTransformer(
        statement=_build_prediction_sql(
            model.threshold, [*temp_cols, *CLASSIFIER_COLUMNS.values()]
        )
    )
    return PipelineModel(
        [
            *stages,
            VectorAssembler(inputCols=feature_cols, outputCol=FEATURE_VECTOR),
            model.classifier,
            prediction_stage,
        ]
    )


def export_pipeline(
    spark: SparkSession, model: FraudModel, location: str
) -> PipelineModel:
    """Save the model for ``PipelineModel.load``, overwriting any previous export, and return the pipeline."""
    pipeline = to_pipeline_model(spark, model)
    pipeline.write().session(spark).overwrite().save(
        require_replaceable(spark, location)
    )
    return pipeline


def _build_preprocessing_sql(preprocessor: Preprocessor) -> str:
    """Build the SQL that adds each model feature as a column prefixed with an underscore."""
    cast_exprs = {
        name: f"if(string({name}) RLIKE r'{DECIMAL_PATTERN}', "
        f"nanvl(try_cast({name} AS double) % double('inf'), NULL), NULL)"
        for name in MONEY_COLUMNS
    }
    statement = "SELECT * FROM __THIS__"
    for step in (
        cast_exprs,
        *build_feature_formulas(
            preprocessor.mean_amount, preprocessor.reconcile, prefix="_"
        ),
    ):
        statement = f"SELECT *, {', '.join(f'{sql} AS _{name}' for name, sql in step.items())} FROM ({statement})"

    fill_values = {
        name: sql_double(preprocessor.fills.get(name))
        for name in preprocessor.numeric_features
    }
    imputed = {
        name: f"nvl(_{name}, {fill_value})" for name, fill_value in fill_values.items()
    }
    select_exprs = [
        f"{' AND '.join(f'{imputed[name]} IS NOT NULL' for name in MONEY_COLUMNS)} AS _complete"
    ]
    for name, value in imputed.items():
        center, scale = map(sql_double, preprocessor.scaling.get(name, (0, 1)))
        select_exprs.append(f"nvl(({value} - {center}) / {scale}, 0D) AS _{name}")
    if preprocessor.types.size:
        # Hex-encode the type so that it cannot be interpreted as SQL.
        fill_value = f"string(X'{preprocessor.fills[TYPE].encode().hex()}')"
        select_exprs.append(f"'=' || nvl(string({TYPE}), {fill_value}) AS _{TYPE}")
    return f"SELECT * EXCEPT ({', '.join(f'_{name}' for name in imputed)}), {', '.join(select_exprs)} FROM ({statement})"


def _build_prediction_sql(threshold: float, temp_cols: list[str]) -> str:
    """Build the SQL that adds the prediction and probability and drops the temporary columns.

    Spark SQL cannot index an MLlib vector, so the probability vector is cast to a string and parsed as JSON.
    """
    probability = f"if(_complete, from_json(string({CLASSIFIER_COLUMNS['probabilityCol']}), 'array<double>')[1], NULL)"
    return f"""SELECT * EXCEPT ({", ".join(temp_cols)}, _score),
        int(_score > {sql_double(threshold)}) AS {PREDICTION}, _score AS {PROBABILITY}
        FROM (SELECT *, {probability} AS _score FROM __THIS__)"""
