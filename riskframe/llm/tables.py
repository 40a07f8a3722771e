"""Readers for the corpus tables."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.locations import size_in_bytes
from riskframe.sources.readers import get_table_path

# Below this size a Parquet table is often a single row group, which only one task can read.
SMALL_TABLE_BYTES = 24 * 2**20


def read_texts(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "documents",
    id_column: str = "doc_id",
) -> DataFrame:
    """Read a text table. Small tables are repartitioned across all cores, as processing costs far more than reading."""
    path = get_table_path(data_dir, table_name)
    df = spark.read.parquet(path)
    if size_in_bytes(spark, path) > SMALL_TABLE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, id_column)
