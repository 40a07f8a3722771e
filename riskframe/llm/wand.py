"""Inverted index with threshold retrieval using block-max WAND (Ding and Suel, 2011)."""

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd

from riskframe.llm.arrays import cut, lengths_to_offsets

POSTINGS_PER_BLOCK = 32


class InvertedIndex:
    """Index of ``(term, entry, impact)`` postings. An entry's score is the sum of its impacts for the query terms.

    Each posting list is sorted by entry and split into blocks. The maximum impact per term and per block
    gives an upper bound on the term's score contribution, so most postings are skipped without being read.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = POSTINGS_PER_BLOCK,
    ):
        order = np.lexsort((entries, terms))
        unique_terms, posting_counts = np.unique(terms, return_counts=True)
        self.terms = pd.Index(unique_terms)
        self.offsets = lengths_to_offsets(posting_counts)
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.term_maxima = np.maximum.reduceat(self.impacts, self.offsets[:-1])

        block_term_ids, block_starts, block_lengths = cut(posting_counts, block_size)
        self.block_offsets = lengths_to_offsets(np.bincount(block_term_ids))
        self.block_lasts = self.entries[block_starts + block_lengths - 1]
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)

    def numbers_of(self, terms: np.ndarray) -> np.ndarray:
        """Return the ID of each term, or -1 if it is not in the index."""
        return self.terms.get_indexer(terms)

    def retrieve(
        self,
        term_ids: Iterable[int],
        threshold: float,
        start: int = 0,
        stop: float = math.inf,
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry, score)`` for every entry that scores at least ``threshold`` for the query terms.

        ``term_ids`` must be distinct. Only entries in the range ``[start, stop)`` are searched.
        """
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        for cursor in cursors:
            if cursor.entry < start:
                cursor.seek(start)
        while True:
            cursors.sort(key=lambda cursor: cursor.entry)
            if (pivot := _find_pivot(cursors, threshold)) >= stop:
                return
            active_cursors = [cursor for cursor in cursors if cursor.entry <= pivot]
            last_entries, max_impacts = zip(
                *(cursor.block_around(pivot) for cursor in active_cursors)
            )
            if sum(max_impacts) < threshold:
                next_entry = (
                    cursors[len(active_cursors)].entry
                    if len(active_cursors) < len(cursors)
                    else math.inf
                )
                target = min(min(last_entries) + 1, next_entry)
            elif active_cursors[0].entry < pivot:
                target = pivot
            else:
                if (
                    score := math.fsum(
                        self.impacts[cursor.position] for cursor in active_cursors
                    )
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            for cursor in active_cursors:
                cursor.seek(target)


class _PostingCursor:
    """Cursor over one term's posting list. ``entry`` is infinity once the list is exhausted."""

    def __init__(self, index: InvertedIndex, term_id: int):
        self.index = index
        self.maximum = float(index.term_maxima[term_id])
        self.position, self.end = index.offsets[term_id : term_id + 2].tolist()
        self.block, self.block_end = index.block_offsets[term_id : term_id + 2].tolist()
        self.entry = int(index.entries[self.position])

    def seek(self, entry: float) -> None:
        self.position = bisect_left(self.index.entries, entry, self.position, self.end)
        self.entry = (
            int(self.index.entries[self.position])
            if self.position < self.end
            else math.inf
        )

    def block_around(self, entry: int) -> tuple[float, float]:
        """Advance to the block that would contain ``entry`` and return its last entry and maximum impact."""
        self.block = bisect_left(
            self.index.block_lasts, entry, self.block, self.block_end
        )
        if self.block == self.block_end:
            return math.inf, 0.0
        return int(self.index.block_lasts[self.block]), float(
            self.index.block_maxima[self.block]
        )


def _find_pivot(cursors: list[_PostingCursor], threshold: float) -> float:
    """Return the first entry whose score upper bound reaches the threshold. Cursors must be sorted by entry."""
    upper_bound = 0.0
    for cursor in cursors:
        upper_bound += cursor.maximum
        if upper_bound >= threshold:
            return cursor.entry
    return math.inf
