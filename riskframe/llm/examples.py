"""Sample labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import select_texts_with_id

SAMPLE_ROWS = 20_000


def uniform_hash(column: str) -> Column:
    """Hash a column to a deterministic, uniformly distributed value between 0 and 1."""
    return F.xxhash64(column) / 2.0**64 + 0.5


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    sample_rows: int = SAMPLE_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``sample_rows`` labelled documents, sampled by id hash.

    Labels other than 0 and 1 are dropped. Texts are deduplicated, keeping the maximum label, so that heavily
    duplicated documents do not bias training. Only the sampled labels are broadcast; other documents are not shuffled.
    """
    typed_labels = labels.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("double").alias("label"),
    )
    valid_labels = typed_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    sample_key = uniform_hash("id")
    # Pre-filter so that, with many partitions, each task does not contribute a full sample to the global limit.
    candidate_labels = valid_labels.filter(
        sample_key <= (2 * sample_rows + 100) / max(valid_labels.count(), 1)
    )
    sampled_labels = (
        candidate_labels.distinct()
        .orderBy(sample_key, "id", "label")
        .limit(sample_rows)
    )
    examples = select_texts_with_id(docs, id_column, text_column).join(
        F.broadcast(sampled_labels), "id"
    )
    return examples.groupBy("text").agg(F.max("label").cast("int").alias("label"))
