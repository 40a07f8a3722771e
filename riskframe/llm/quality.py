"""Quality scoring with logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan et al., 2013).

In each epoch, every shard starts from the same state and applies per-example updates, then the shard states are
averaged. L1 regularisation keeps most weights at exactly zero, so scoring is a dot product of two sparse vectors.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    sigmoid,
    sums,
)
from riskframe.llm.frames import (
    Columns,
    add_text_annotations,
    text_or_empty,
    slice_by_bytes,
)
from riskframe.llm.phases import in_phases
from riskframe.llm.words import hash_ngrams, is_letter_or_digit, split_words
from riskframe.runtime import materialize

FEATURE_HASH_BITS = 20
NGRAM_WORDS = (1, 2)
SHARD_BYTES = 8 * 2**20
STATE_PARTITIONS = 64

# Value of the three features added alongside a text's n-grams: bias, length bucket and repetitiveness bucket.
_SHAPE_FEATURE_VALUE = 0.5


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-weight learning rate is ``alpha / (beta + sqrt(n))``, where ``n`` is the running sum of squared gradients.
    """

    alpha: float = 8.0
    beta: float = 1.0
    l1: float = 0.2
    l2: float = 0.01
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative regularised loss, given the accumulators ``z`` and ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityModel:
    """Non-zero model weights, indexed by hashed feature id."""

    weights: pd.Series


def train_quality_model(
    examples: DataFrame,
    settings: FtrlSettings = FtrlSettings(),
    shard_bytes: int = SHARD_BYTES,
) -> QualityModel:
    """Fit a model on ``text`` and ``label`` from all rows, such as the output of ``sample_labelled_documents``.

    Null text is treated as empty, rows whose label is not 0 or 1 are dropped, and rows are deduplicated. Shard
    assignment and example order are derived from content hashes, so the model does not depend on the input
    partitioning. With no training rows, every text scores 0.5.
    """
    state = np.zeros((2, 2**FEATURE_HASH_BITS), np.float32)
    valid_df = examples.where("label IN (0, 1)").select(
        F.make_valid_utf8(text_or_empty("text")).alias("text"), "label"
    )
    with in_phases(examples.sparkSession):
        train_df = materialize(valid_df.distinct())
        n_shards = (
            1
            + (train_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // shard_bytes
        )
        train_df = train_df.withColumn(
            "shard", F.pmod(F.xxhash64("text"), F.lit(n_shards)).cast("int")
        )
        for epoch in range(settings.epochs):
            epoch_df = train_df.withColumn(
                "turn", F.xxhash64(F.lit(epoch), "text", "label")
            )
            state = _train_and_average_shards(
                epoch_df.repartitionById(n_shards, "shard"), state, settings
            )
    weights = pd.Series(settings.weights(*state.astype(np.float64)))
    return QualityModel(weights[weights != 0])


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability of label 1 given the full text.

    All rows are preserved, including duplicates, and null text is treated as empty. An existing ``score`` column is
    overwritten; other columns pass through.
    """

    def score_batch(texts: pa.Array) -> Columns:
        feature_ids, values, counts = _extract_features(texts)
        return [
            sigmoid(
                sums(
                    model.weights.reindex(feature_ids, fill_value=0.0).to_numpy()
                    * values,
                    counts,
                )
            )
        ]

    return add_text_annotations(docs, text_column, score_batch, "score double")


def _token_kind(character: str) -> int:
    """Classify a character for tokenisation. Punctuation runs form tokens because they are a strong quality signal."""
    return 0 if character.isspace() else 1 if is_letter_or_digit(character) else 2


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as flattened feature ids, flattened values and the feature count per text.

    An n-gram's value is the square root of its relative frequency in the text, so every text has the same norm.
    """
    words = split_words(texts, _token_kind)
    hashes = words.hashes()
    row_indices = np.arange(len(texts))
    ngrams = [hash_ngrams(hashes, words.counts, size) for size in NGRAM_WORDS]
    keys = np.concatenate(
        [
            _pack_feature_keys(get_parent_indices(counts), ngram_hashes)
            for ngram_hashes, counts in ngrams
        ]
    )
    keys, frequencies = np.unique(keys, return_counts=True)
    text_indices = keys >> FEATURE_HASH_BITS
    totals = sum(counts for _, counts in ngrams)

    distinct_ratio = np.bincount(text_indices, minlength=len(texts)) / np.maximum(
        totals, 1
    )
    shape_features = (
        np.zeros(len(texts)),
        2 * np.log2(words.counts + 1),
        10 * distinct_ratio,
    )
    shape_keys = [
        _pack_feature_keys(
            row_indices, mix64(feature.astype(int) * len(shape_features) + i)
        )
        for i, feature in enumerate(shape_features)
    ]
    shape_keys = np.sort(np.concatenate(shape_keys))
    insert_at = np.searchsorted(keys, shape_keys)
    values = np.sqrt(frequencies / totals[text_indices])
    keys = np.insert(keys, insert_at, shape_keys)
    values = np.insert(values, insert_at, _SHAPE_FEATURE_VALUE)
    return (
        keys & 2**FEATURE_HASH_BITS - 1,
        values,
        np.bincount(keys >> FEATURE_HASH_BITS),
    )


def _pack_feature_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return text_indices << FEATURE_HASH_BITS | (hashes >> 64 - FEATURE_HASH_BITS).view(
        np.int64
    )


def _train_and_average_shards(
    df: DataFrame, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Train one epoch per shard and average the states. States are shuffled in chunks, each averaged by one task."""

    def train_shard(shard: pa.Table) -> pa.Table:
        chunks = matrix_to_lists(
            _run_epoch(shard, state, settings)
            .astype(np.float32)
            .reshape(STATE_PARTITIONS, -1)
        )
        return pa.table(
            {
                "part": range(STATE_PARTITIONS),
                "shard": [shard["shard"][0]] * STATE_PARTITIONS,
                "values": chunks,
            }
        )

    def average_chunks(chunks: pa.Table) -> pa.Table:
        values = lists_to_matrix(chunks.sort_by("shard")["values"].combine_chunks())
        return pa.table(
            {
                "part": chunks["part"][:1],
                "values": matrix_to_lists(values.mean(axis=0, keepdims=True)),
            }
        )

    chunks_df = df.groupBy("shard").applyInArrow(
        train_shard, "part long, shard int, values array<float>"
    )
    means = (
        chunks_df.groupBy("part")
        .applyInArrow(average_chunks, "part long, values array<float>")
        .toArrow()
        .sort_by("part")
    )
    return (
        lists_to_matrix(means["values"].combine_chunks()).reshape(state.shape)
        if len(means)
        else state
    )


def _run_epoch(
    shard: pa.Table, state: np.ndarray, settings: FtrlSettings
) -> np.ndarray:
    """Apply one FTRL update per example in the shard and return the new state, with rows ``z`` and ``n``."""
    z, n = state = state.astype(np.float64)
    shard = shard.sort_by("turn")
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    for batch_slice in slice_by_bytes(texts):
        batch_feature_ids, batch_values, counts = _extract_features(texts[batch_slice])
        for label, (start, end) in zip(
            labels[batch_slice], pairwise(lengths_to_offsets(counts))
        ):
            feature_ids = batch_feature_ids[start:end]
            values = batch_values[start:end]
            old_z, old_n = z[feature_ids], n[feature_ids]
            weights = settings.weights(old_z, old_n)
            gradient = (sigmoid(weights @ values) - label) * values
            n[feature_ids] = new_n = old_n + gradient**2
            z[feature_ids] = (
                old_z
                + gradient
                - weights * (np.sqrt(new_n) - np.sqrt(old_n)) / settings.alpha
            )
    return state
