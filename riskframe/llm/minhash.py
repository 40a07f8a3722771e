"""Shingling, MinHash signatures and pairwise comparison of two blocks of sketches.

Pairs that collide in an LSH band become candidates. Additional MinHash values are then compared in rounds, and
a pair is pruned as soon as the posterior probability that it meets the threshold falls below a tolerance
(BayesLSH-Lite: Satuluri and Parthasarathy, 2012). The remaining pairs are verified by exact Jaccard similarity.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskframe.llm.arrays import (
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    mark_run_starts,
)
from riskframe.llm.words import hash_ngrams, lower_case, split_words

# Maximum number of cells in an intermediate matrix, chosen to fit in the CPU cache.
_MAX_MATRIX_CELLS = 2**19


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for matching texts whose ``shingle_words``-word shingle sets have Jaccard similarity >= ``threshold``.

    ``tolerance`` bounds the probability that a pair at the threshold shares no band, and is also the posterior
    cutoff for pruning a candidate. Pruning runs for ``looks`` rounds of ``hashes_per_look`` new values each.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    looks: int = 4
    hashes_per_look: int = 32

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.tolerance < 1
            and self.shingle_words > 0
        ):
            raise ValueError(
                "The threshold and the tolerance must lie between 0 and 1, and a shingle needs words."
            )

    def band_rows(self) -> int:
        """Return the largest band size up to 8 with collision probability >= 1/4 at the threshold, or else 1."""
        return max(
            rows for rows in range(1, 9) if rows == 1 or self.threshold**rows >= 1 / 4
        )

    def bands(self) -> int:
        """Return the number of bands needed to keep the false negative rate within the tolerance."""
        miss_probability = 1 - self.threshold ** self.band_rows()
        return (
            math.ceil(math.log(self.tolerance, miss_probability))
            if miss_probability
            else 1
        )

    def posterior(self, matches: int, num_compared: int) -> float:
        """Return the posterior probability that a pair meets the threshold, given a uniform prior on its similarity.

        This is the upper tail of Beta(matches + 1, misses + 1), written as a binomial sum.
        """
        trials, p = num_compared + 1, self.threshold
        return sum(
            math.comb(trials, n) * p**n * (1 - p) ** (trials - n)
            for n in range(matches + 1)
        )

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative match count a candidate needs to pass each pruning round."""
        sizes = [
            self.hashes_per_look * (round_index + 1)
            for round_index in range(self.looks)
        ]
        return [
            next(
                (n for n in range(size) if self.posterior(n, size) >= self.tolerance),
                size,
            )
            for size in sizes
        ]


@dataclass(frozen=True)
class Sketches:
    """Flattened shingle sets and their ``sizes``, with one row of band hashes and one of pruning values per set."""

    shingles: np.ndarray
    sizes: np.ndarray
    bands: np.ndarray
    values: np.ndarray


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct 64-bit shingle hashes, and the count per text."""
    words = split_words(lower_case(texts))
    shingles, counts = hash_ngrams(
        words.hashes(), words.counts, shingle_words, keep_short=True
    )
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    text_indices = get_parent_indices(counts)
    is_first = mark_run_starts(text_indices, shingles)
    return shingles[is_first], np.bincount(text_indices[is_first], minlength=len(texts))


def band_hashes(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Return one row of LSH band hashes per non-empty set. Equal hashes indicate equal values in the same band."""
    num_bands = similarity.bands()
    rows_per_band = similarity.band_rows()
    seeds = np.arange(num_bands * rows_per_band)
    values = mix64(_compute_minhashes(shingles, sizes, seeds) + (seeds << 32))
    return (
        values.reshape(len(sizes), num_bands, rows_per_band).sum(axis=2).view(np.int64)
    )


def pruning_values(
    shingles: np.ndarray, sizes: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Return MinHash values for pruning, using different seeds from candidate generation to avoid selection bias."""
    return _compute_minhashes(
        shingles, sizes, -1 - np.arange(similarity.looks * similarity.hashes_per_look)
    ).view(np.int32)


def find_similar_pairs(
    left: Sketches,
    right: Sketches,
    pair_mask: np.ndarray,
    similarity: SimilaritySettings,
    least_matches: list[int],
) -> np.ndarray:
    """Return a left-by-right boolean matrix marking the similar pairs among those selected by ``pair_mask``."""
    candidates = pair_mask & (_count_matches(left.bands, right.bands) > 0)
    candidates = prune_candidates(
        left.values, right.values, candidates, similarity.hashes_per_look, least_matches
    )
    rows = candidates.any(axis=1)
    columns = candidates.any(axis=0)
    if rows.any():
        intersection_sizes = _count_shared_shingles(left, rows, right, columns)
        union_sizes = left.sizes[rows, None] + right.sizes[columns] - intersection_sizes
        candidates[np.ix_(rows, columns)] &= (
            intersection_sizes / union_sizes >= similarity.threshold
        )
    return candidates


def prune_candidates(
    left: np.ndarray,
    right: np.ndarray,
    candidates: np.ndarray,
    step: int,
    least_matches: list[int],
) -> np.ndarray:
    """Prune pairs with too few matches, comparing ``step`` more values per round for sets with candidates left."""
    matches = np.zeros(candidates.shape, np.uint16)
    for i, min_matches in enumerate(least_matches):
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        hash_slice = slice(i * step, (i + 1) * step)
        if not rows.any():
            break
        matches[np.ix_(rows, columns)] += _count_matches(
            left[rows, hash_slice], right[columns, hash_slice]
        )
        candidates = candidates & (matches >= min_matches)
    return candidates


def _compute_minhashes(
    shingles: np.ndarray, sizes: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Compute one MinHash value per set and seed. Each hash function is a product of odd 32-bit integers."""
    odd_hashes = (shingles >> 32).astype(np.uint32) | 1
    multipliers = mix64(mix64(seeds) + 1).astype(np.uint32) | 1
    batch_size = max(1, _MAX_MATRIX_CELLS // max(len(odd_hashes), 1))
    starts = lengths_to_offsets(sizes)[:-1]
    batches = (
        multipliers[offset : offset + batch_size, None]
        for offset in range(0, len(multipliers), batch_size)
    )
    return np.concatenate(
        [np.minimum.reduceat(batch * odd_hashes, starts, axis=1) for batch in batches]
    ).T


def _count_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching columns for every pair of left and right rows."""
    left = np.ascontiguousarray(left.T)
    right = np.ascontiguousarray(right.T)
    return (left[:, :, None] == right[:, None, :]).sum(axis=0, dtype=np.uint16)


def _count_shared_shingles(
    left: Sketches, left_mask: np.ndarray, right: Sketches, right_mask: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes of the selected sets as a product of binary incidence matrices.

    Only shingles present on both sides get a column, and the product is computed in batches of columns.
    """
    shingles = np.concatenate(
        [
            left.shingles[left_mask.repeat(left.sizes)],
            right.shingles[right_mask.repeat(right.sizes)],
        ]
    )
    sizes = np.concatenate([left.sizes[left_mask], right.sizes[right_mask]])
    order = np.argsort(shingles)
    set_ids = get_parent_indices(sizes)[order]
    starts = np.flatnonzero(mark_run_starts(shingles[order]))
    frequencies = np.diff(starts, append=len(order))
    num_left = left_mask.sum()
    is_shared = (np.minimum.reduceat(set_ids, starts) < num_left) & (
        np.maximum.reduceat(set_ids, starts) >= num_left
    )
    set_ids = set_ids[is_shared.repeat(frequencies)]
    frequencies = frequencies[is_shared]

    intersection_sizes = np.zeros((num_left, len(sizes) - num_left))
    batch_size = max(1, _MAX_MATRIX_CELLS // len(sizes))
    offsets = lengths_to_offsets(frequencies)
    for start in range(0, len(frequencies), batch_size):
        batch = frequencies[start : start + batch_size]
        incidence = np.zeros((len(sizes), len(batch)), np.float32)
        incidence[
            set_ids[offsets[start] : offsets[start + len(batch)]],
            get_parent_indices(batch),
        ] = 1
        intersection_sizes += incidence[:num_left] @ incidence[num_left:].T
    return intersection_sizes
