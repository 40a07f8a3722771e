"""SentencePiece vocabulary and the lattice of all possible segmentations of each word.

All operations use UTF-8 bytes, with the vocabulary's whitespace marker replaced by a literal space. Text that
contains the marker itself therefore survives a round trip.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from riskframe.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    sums,
    to_list_array,
)

# Sentinel that terminates each word in a lattice; this byte never occurs in valid UTF-8.
_END_OF_WORD = 0xFF


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and a trie for the pieces of a SentencePiece model.

    ``surfaces`` and ``scores`` are indexed by piece id. ``ids`` maps regular pieces to their ids, and ``byte_ids``
    maps byte values to their fallback ids.

    Trie node ``i + 1`` is reached by the transition ``trie_steps[i]``, encoded as ``256 * parent + byte``.
    ``trie_pieces[i]`` is the id of the piece that ends at that node, or -1 if there is none.
    """

    surfaces: pa.Array
    scores: np.ndarray
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    unknown_id: int
    adds_leading_space: bool
    trie_steps: pd.Index
    trie_pieces: np.ndarray

    def occurrences(
        self, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and id of every matching piece, traversing the trie from all characters at once."""
        starts = np.flatnonzero(data & 0xC0 != 0x80)
        stops = starts
        nodes = np.zeros(len(starts), np.int64)
        matches = [(starts[:0],) * 3]
        while len(starts):
            transitions = self.trie_steps.get_indexer(nodes << 8 | data[stops])
            active = np.flatnonzero(transitions >= 0)
            starts = starts[active]
            stops = stops[active] + 1
            nodes = transitions[active] + 1
            piece_ids = self.trie_pieces[nodes - 1]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[terminal], stops[terminal], piece_ids[terminal]))
        return tuple(np.concatenate(column) for column in zip(*matches))


class Lattice:
    """Concatenated segmentation lattices for a batch of words, after the Viterbi forward pass.

    ``forward`` holds the best score from the start of the word to each position. ``best_ids`` and ``best_scores``
    describe each word's best path, and ``regrets`` is the score gap between its best and second-best paths.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = from_binary(words)
        data = np.insert(data, offsets[1:], _END_OF_WORD)
        node_counts = np.diff(offsets) + 1
        self.vocabulary = vocabulary
        self.data = data.tobytes()
        self.firsts = lengths_to_offsets(node_counts)[:-1]
        self.lasts = lengths_to_offsets(node_counts)[1:] - 1

        starts, stops, piece_ids = self._edges(data)
        self.longest = int((stops - starts).max(initial=0))
        scores = vocabulary.scores[piece_ids]
        self.forward = self._forward_scores(
            starts, stops, scores, concat_ranges(0, node_counts)[stops]
        )

        # An edge's loss is its score gap to the best path into the same node. Ties at zero go to the last edge listed.
        losses = self.forward[stops] - (self.forward[starts] + scores)
        optimal_edges = np.flatnonzero(losses == 0)
        best_edge = np.full(len(data), -1)
        np.maximum.at(best_edge, stops[optimal_edges], optimal_edges)
        losses[best_edge[best_edge >= 0]] = np.inf
        min_loss = np.full(len(data), np.inf)
        np.minimum.at(min_loss, stops, losses)

        on_path = np.zeros(len(data), bool)
        nodes = self.lasts
        while len(nodes := nodes[best_edge[nodes] >= 0]):
            on_path[nodes] = True
            nodes = starts[best_edge[nodes]]

        self.best_ids = to_list_array(
            piece_ids[best_edge[on_path]].astype(np.int32),
            sums(on_path.astype(int), node_counts),
        )
        self.best_scores = self.forward[self.lasts]
        self.regrets = np.minimum.reduceat(
            np.where(on_path, min_loss, np.inf), self.firsts
        )

    def paths(self, word_index: int) -> Iterator[tuple[float, list[int]]]:
        """Yield all segmentations of a word, best first, each with its score gap to the best.

        Runs A* backward from the end of the word. The forward score is an exact heuristic, so no partial path is
        expanded unnecessarily. Ties go to the path closest to the start of the word.
        """
        word_start = int(self.firsts[word_index])
        frontier = [(0.0, int(self.lasts[word_index]), 0, None)]
        push_count = 0
        while frontier:
            loss, stop, _, suffix = heapq.heappop(frontier)
            if stop == word_start:
                yield loss, list(_iter_linked_list(suffix))
            for start, piece_id in self._edges_into(word_start, stop):
                edge_loss = self.forward[stop] - (
                    self.forward[start] + self.vocabulary.scores[piece_id]
                )
                heapq.heappush(
                    frontier,
                    (
                        loss + float(edge_loss),
                        start,
                        push_count := push_count + 1,
                        (piece_id, suffix),
                    ),
                )

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return edges for all matching pieces, plus byte-fallback edges for characters with no piece of their own."""
        starts, stops, piece_ids = self.vocabulary.occurrences(data)
        char_indices = np.cumsum(data & 0xC0 != 0x80)
        is_piece = np.zeros(len(data) + 1, bool)
        is_piece[
            char_indices[starts[char_indices[starts] == char_indices[stops - 1]]]
        ] = True
        self.falls_back = ~is_piece[char_indices] & (data != _END_OF_WORD)
        fallback_starts = np.flatnonzero(self.falls_back)
        fallback_edges = (
            fallback_starts,
            fallback_starts + 1,
            self.vocabulary.byte_ids[data[fallback_starts]],
        )
        return tuple(
            np.concatenate(column)
            for column in zip(fallback_edges, (starts, stops, piece_ids))
        )

    def _forward_scores(
        self,
        starts: np.ndarray,
        stops: np.ndarray,
        scores: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Run the Viterbi forward pass for all words at once, processing edges by end offset within the word."""
        forward = np.full(len(self.data), -np.inf)
        forward[self.firsts] = 0
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        bounds = lengths_to_offsets(np.bincount(depths))
        for start, end in zip(bounds, bounds[1:]):
            edges = order[start:end]
            np.maximum.at(forward, stops[edges], forward[starts[edges]] + scores[edges])
        return forward

    def _edges_into(self, word_start: int, stop: int) -> Iterator[tuple[int, int]]:
        for start in range(max(word_start, stop - self.longest), stop):
            if (piece_id := self.vocabulary.ids.get(self.data[start:stop])) is not None:
                yield start, piece_id
        if stop > word_start and self.falls_back[stop - 1]:
            yield stop - 1, int(self.vocabulary.byte_ids[self.data[stop - 1]])


def _iter_linked_list(node: tuple | None) -> Iterator[int]:
    while node:
        piece_id, node = node
        yield piece_id
