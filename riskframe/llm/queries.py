"""Query entry points for the corpus operators, each taking a SparkSession and a data directory.

The input tables are ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.decontamination import to_continuation_items, find_leaks
from riskframe.llm.deobfuscation import train_character_model
from riskframe.llm.examples import sample_labelled_documents
from riskframe.llm.extraction import extract_main_text
from riskframe.llm.jaccard_join import cluster_near_duplicates
from riskframe.llm.language import identify_languages, train_language_model
from riskframe.llm.line_dedup import deduplicate_lines
from riskframe.llm.neighbours import GraphIndex
from riskframe.llm.quality import score_quality, train_quality_model
from riskframe.llm.segmentation import encode, load_vocabulary
from riskframe.llm.substring_dedup import remove_repeated_passages
from riskframe.llm.tables import read_texts
from riskframe.llm.toxicity import score_toxicity, train_toxicity_model
from riskframe.sources.readers import read_table

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
DECISION_THRESHOLD = 0.3


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    neighbours = GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted_df = extract_main_text(
        read_texts(spark, data_dir, "pages", "page_id").select("page_id", "url", "html")
    )
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's total and dropped line counts and a hash of the remaining text."""
    deduped_df = deduplicate_lines(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return each document's total and removed word counts and a hash of the result."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and the number of documents similar to it."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "n_links"
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the n-best encodings of each document and check that the best one decodes to the original text."""
    return encode(_read_documents(spark, data_dir), load_vocabulary()).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each document with every benchmark item that it leaks."""
    return find_leaks(
        _read_documents(spark, data_dir),
        to_continuation_items(read_table(spark, data_dir, "benchmark")),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict the language of every document."""
    held_out = _is_in_fold(2, of=4)
    model = train_language_model(
        read_table(spark, data_dir, "documents").filter(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    examples = sample_labelled_documents(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "toxic"
    )
    return _select_predictions(
        score_toxicity(
            docs, train_toxicity_model(examples, train_character_model(docs))
        ),
        held_out,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    docs = _read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    examples = sample_labelled_documents(
        docs, read_table(spark, data_dir, "labels").filter(~held_out), "quality"
    )
    return _select_predictions(
        score_quality(docs, train_quality_model(examples)), held_out
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_texts(spark, data_dir).select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _select_predictions(scored_df: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= DECISION_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
