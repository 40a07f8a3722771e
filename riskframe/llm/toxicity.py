"""Toxicity scoring that is robust to obfuscated spellings.

Texts are first normalised by ``deobfuscation``. Training builds a lexicon of words and prefixes associated with toxic
examples, then fits a logistic regression on each term's presence and density. A word that never occurs in clean
texts therefore contributes regardless of text length. Weights are non-negative, so no word can offset another.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    from_list_array,
    get_parent_indices,
    sigmoid,
    sums,
    to_list_array,
)
from riskframe.llm.deobfuscation import (
    CharacterModel,
    deobfuscate_batch,
    deobfuscate_texts,
)
from riskframe.llm.frames import Columns, add_text_annotations, map_text_batches
from riskframe.llm.words import hash_bytes, is_letter, split_words
from riskframe.runtime import materialize, scratch_tables

# Prefixes approximate a word's stem, so the model generalises across inflections.
STEM_BYTES = (4, 6, 8)
# Maximum lexicon size; the terms most strongly associated with toxicity are selected. A term's relative document
# frequency must be at least MIN_LIFT times as high in toxic examples as in the rest, and its G-test statistic must
# reach MIN_G_STATISTIC.
LEXICON_TERMS = 4_096
MIN_LIFT = 2
MIN_G_STATISTIC = 6
# Density is measured per this many words. The same number is added to each text's length to smooth short texts.
DENSITY_WORDS = 100

# Regularisation strengths. Long texts contain many words by chance, so presence is penalised heavily. Its penalty is
# divided by the term's document frequency, and drops below the density penalty beyond 200 examples.
PRESENCE_PENALTY = 10
DENSITY_PENALTY = 0.05
L2_PENALTY = 0.01
FIT_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """Character model for deobfuscation, presence and density weights per lexicon term, and the intercept."""

    characters: CharacterModel
    weights: pd.DataFrame
    intercept: float


def train_toxicity_model(
    examples: DataFrame, character_model: CharacterModel
) -> ToxicityModel:
    """Fit a model on ``text`` and ``label`` from a bounded sample, such as the output of ``sample_labelled_documents``.

    Only the examples' lexicon features are collected to the driver. Null text is treated as empty, and rows whose
    label is not 0 or 1 are dropped. If either class is missing, the lexicon is empty and all texts get the same
    score (0.5 if there are no training rows).
    """
    with scratch_tables():
        train_df = deobfuscate_texts(examples.where("label IN (0, 1)"), character_model)
        train_df = materialize(
            train_df.select(F.col("restored").alias("text"), F.col("label").cast("int"))
        )
        lexicon = _learn_lexicon(train_df)

        def extract_features(texts: pa.Array) -> Columns:
            terms, densities, counts = _compute_term_densities(texts, lexicon)
            return to_list_array(terms, counts), to_list_array(densities, counts)

        features_df = add_text_annotations(
            train_df,
            "text",
            extract_features,
            "terms array<int>, densities array<double>",
        )
        table = features_df.select(
            F.xxhash64("text", "label").alias("turn"), "label", "terms", "densities"
        ).toArrow()

    table = table.sort_by("turn")
    (terms, counts), (densities, _) = (
        from_list_array(table[name].combine_chunks()) for name in ("terms", "densities")
    )
    weights, intercept = _fit(
        terms, densities, counts, table["label"].to_numpy(), len(lexicon)
    )
    return ToxicityModel(
        character_model, pd.DataFrame(weights, lexicon)[weights.any(axis=1)], intercept
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability that the full deobfuscated text is toxic.

    All rows are preserved, including duplicates. Null or empty text gets the model's lowest score. An existing
    ``score`` column is overwritten; other columns pass through.
    """

    def score_batch(texts: pa.Array) -> Columns:
        terms, densities, counts = _compute_term_densities(
            deobfuscate_batch(texts, model.characters), model.weights.index
        )
        return [
            _probabilities(
                model.weights.to_numpy(), model.intercept, terms, densities, counts
            )
        ]

    return add_text_annotations(docs, text_column, score_batch, "score double")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and stem, and the word count per text."""
    words = split_words(texts, is_letter)
    hashes = [words.hashes()]
    text_indices = [get_parent_indices(words.counts)]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(words.lengths >= size)
        hashes.append(
            hash_bytes(
                words.data, words.starts[eligible], np.full(len(eligible), size), seed=1
            )
        )
        text_indices.append(text_indices[0][eligible])
    return (
        np.concatenate(hashes).view(np.int64),
        np.concatenate(text_indices),
        words.counts,
    )


def _learn_lexicon(train_df: DataFrame) -> pd.Index:
    """Select the terms that are overrepresented in toxic examples, ranked by G-test statistic."""

    def count_doc_frequencies(batch: pa.RecordBatch) -> Columns:
        hashes, text_indices, _ = _extract_terms(batch["text"])
        codes, terms = pd.factorize(hashes)
        text_indices, codes = np.divmod(
            pd.unique(text_indices * len(terms) + codes), max(len(terms), 1)
        )
        return (
            terms,
            np.bincount(codes),
            np.bincount(codes, batch["label"].to_numpy()[text_indices]).astype(int),
        )

    n_rows, n_toxic = train_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if not 0 < n_toxic < n_rows:
        return pd.Index([], dtype=np.int64)

    def g_component(observed: Column, total: Column, class_rate: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (total * class_rate))
        ).otherwise(0)

    doc_freq = F.sum("holders")
    toxic_freq = F.sum("toxic")
    toxic_rate = n_toxic / n_rows
    contingency = ((doc_freq, toxic_freq), (n_rows - doc_freq, n_toxic - toxic_freq))
    g_statistic = sum(
        g_component(positives, total, toxic_rate)
        + g_component(total - positives, total, 1 - toxic_rate)
        for total, positives in contingency
    )
    meets_min_lift = toxic_freq / n_toxic >= MIN_LIFT * (doc_freq - toxic_freq) / (
        n_rows - n_toxic
    )
    ranked_df = (
        map_text_batches(
            train_df, count_doc_frequencies, "term long, holders long, toxic long"
        )
        .groupBy("term")
        .agg(F.when(meets_min_lift, g_statistic).alias("statistic"))
        .where(F.col("statistic") >= MIN_G_STATISTIC)
        .orderBy(F.desc("statistic"), "term")
    )
    return pd.Index([row.term for row in ranked_df.take(LEXICON_TERMS)], dtype=np.int64)


def _compute_term_densities(
    texts: pa.Array, lexicon: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse feature vectors as flattened lexicon indices, flattened densities and the feature count per text."""
    hashes, text_indices, word_counts = _extract_terms(texts)
    terms = lexicon.get_indexer(hashes)
    keys, frequencies = np.unique(
        text_indices[terms >= 0] << 32 | terms[terms >= 0], return_counts=True
    )
    text_indices = keys >> 32
    return (
        keys & 0xFFFFFFFF,
        frequencies / (1 + word_counts[text_indices] / DENSITY_WORDS),
        np.bincount(text_indices, minlength=len(texts)),
    )


def _probabilities(
    weights: np.ndarray,
    intercept: float,
    terms: np.ndarray,
    densities: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    presence_weights, density_weights = weights.T
    return sigmoid(
        intercept
        + sums(presence_weights[terms] + density_weights[terms] * densities, counts)
    )


def _fit(
    terms: np.ndarray,
    densities: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    size: int,
) -> tuple[np.ndarray, float]:
    """Minimise regularised log loss by adaptive gradient descent, keeping all weights but the intercept non-negative."""
    params = np.zeros(2 * size + 1)
    squared_gradients = np.full(2 * size + 1, 1e-6)
    weights = params[:-1].reshape(size, 2)
    penalties = np.column_stack(
        [
            PRESENCE_PENALTY / np.bincount(terms, minlength=size),
            [DENSITY_PENALTY] * size,
        ]
    )
    for _ in range(FIT_STEPS):
        errors = _probabilities(weights, params[-1], terms, densities, counts) - labels
        term_gradients = np.column_stack(
            [
                np.bincount(terms, errors.repeat(counts) * x, size)
                for x in (1, densities)
            ]
        )
        gradient = np.append(
            term_gradients + penalties + L2_PENALTY * weights, errors.sum()
        )
        squared_gradients = 0.99 * squared_gradients + gradient**2
        params -= gradient / np.sqrt(squared_gradients)
        weights.clip(min=0, out=weights)
    return weights, float(params[-1])
