"""Pipeline that turns raw documents into token ids for training.

Each stage takes a Spark session, the output of the previous stage, and the table directory. All stages except the
last preserve their input columns.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import to_continuation_items, drop_leaking_documents
from riskframe.llm.jaccard_join import drop_near_duplicates
from riskframe.llm.language import filter_by_language, train_language_model
from riskframe.llm.line_dedup import deduplicate_lines
from riskframe.llm.segmentation import encode, load_vocabulary
from riskframe.llm.tables import read_texts
from riskframe.locations import size_in_bytes
from riskframe.runtime import (
    get_session,
    materialize,
    scratch_tables,
    tune_shuffle_partitions,
)
from riskframe.schema import quoted_column_names
from riskframe.sources.readers import read_table, get_table_path
from riskframe.sources.writers import write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on ``lang`` and drop documents where no language covers half of the words.

    Null texts and texts without letters are also dropped. If there are no training languages, only those are dropped.
    """
    model = train_language_model(docs)
    return (
        filter_by_language(docs, model)
        if model.languages
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line in its first document only, drop documents left blank and update ``n_chars``."""
    deduped = deduplicate_lines(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others"))
    )
    flattened = deduped.filter(F.col("text").rlike(r"\S")).select("others.*", "text")
    return flattened.withColumn("n_chars", F.length("text").cast("long")).select(
        quoted_column_names(docs)
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each cluster of exact and near duplicates. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that leak a passage from the ``benchmark`` table. Texts without words are kept."""
    return drop_leaking_documents(
        docs, to_continuation_items(read_table(spark, sf_dir, "benchmark"))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id`` with its best SentencePiece encodings. Null or empty text yields no token ids."""
    return encode(docs.select("doc_id", "text"), load_vocabulary()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_shared_lines),
    ("jaccard_join", keep_one_per_class),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_texts(spark, sf_dir)
    with scratch_tables():
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = materialize(
                stage(spark, docs, sf_dir), outlive_block=stage_number == len(STAGES)
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline on a directory of tables and write the encoded documents."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="location of the Parquet table to write")
    args = parser.parse_args(argv)
    spark = get_session()
    tune_shuffle_partitions(
        spark, size_in_bytes(spark, get_table_path(args.tables, "documents"))
    )
    with scratch_tables():
        write_table(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()
