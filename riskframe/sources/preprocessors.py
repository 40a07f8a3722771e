"""Save and load fitted preprocessors as JSON. A table-backed type index is stored separately as Parquet."""

from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from riskframe.operators.encoding import Numbering
from riskframe.operators.preprocessing import Preprocessor
from riskframe.runtime import materialize
from riskframe.sources.readers import read_settings
from riskframe.sources.writers import write_settings, write_table


def save_preprocessor(
    spark: SparkSession, preprocessor: Preprocessor, location: str, **metadata: Any
) -> Preprocessor:
    """Save a preprocessor and return a copy backed by the saved data.

    A table-backed type index is written to ``types``. ``settings``, which includes ``metadata``, is written last.
    """
    type_index = preprocessor.types
    if type_index.is_table:
        type_index = replace(
            type_index, types=write_table(type_index.types, f"{location}/types")
        )
    type_settings = {
        "size": type_index.size,
        "types": None if type_index.is_table else type_index.types,
    }
    fitted_params = {
        name: getattr(preprocessor, name)
        for name in ("mean_amount", "fills", "scaling", "reconcile")
    }
    write_settings(
        spark,
        {"preprocessor": fitted_params, "types": type_settings, **metadata},
        f"{location}/settings",
    )
    return replace(preprocessor, types=type_index)


def load_preprocessor(
    spark: SparkSession, location: str
) -> tuple[Preprocessor, dict[str, Any]]:
    """Load a preprocessor and its metadata. Any ``types`` table is copied, so ``location`` is safe to overwrite."""
    metadata = read_settings(spark, f"{location}/settings")
    type_index = Numbering(**metadata.pop("types"))
    if type_index.types is None:
        type_index = replace(
            type_index, types=materialize(spark.read.parquet(f"{location}/types"))
        )
    return Preprocessor(**metadata.pop("preprocessor"), types=type_index), metadata
