"""N-best SentencePiece encoding and decoding of full texts.

An encoding's score is the sum of its piece scores. Pieces never extend from a word into the following space, so a
text's lattice is a chain of word lattices, and each distinct word is segmented once per batch. The n best encodings
can differ from the best one only in the n - 1 words with the smallest score gap to their second-best segmentation;
those words are searched with backward A*.
"""

import heapq
import os
from collections.abc import Callable
from functools import cache, partial
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskframe.errors import InputError
from riskframe.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    sums,
    to_binary,
    to_list_array,
)
from riskframe.llm.frames import SLICE_BYTES, Columns, add_text_annotations
from riskframe.llm.pieces import Lattice, Vocabulary

MODEL_FILE = "piece_bpe_32k.model"
N_BEST = 4

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# SentencePiece scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10

# A lattice has several edges per input byte, so use smaller batches than the default.
_SLICE_BYTES = SLICE_BYTES // 2
_ENCODING_SCHEMA = """ids array<int>, score double, lossless boolean,
    alternatives array<struct<score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>>>"""


def load_vocabulary(
    model_file: str | None = None, keep_ranks: bool = False
) -> Vocabulary:
    """Load a SentencePiece model, defaulting to ``MODEL_FILE`` in the ``TOKENIZER_DIR`` directory.

    The model must be lossless: byte fallback enabled and normalisation disabled. Unigram models score pieces by
    log-probability. BPE models store merge ranks instead, whose sums favour many short pieces, so the ranks are
    converted to log-probabilities using Zipf's law unless ``keep_ranks`` is set.
    """
    if not (model_file or "TOKENIZER_DIR" in os.environ):
        raise InputError(
            "Give the path of a SentencePiece model, or set TOKENIZER_DIR."
        )
    model = SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    )
    all_ids = range(model.get_piece_size())
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    regular_ids = [
        piece_id
        for piece_id in all_ids
        if not any(is_special(piece_id) for is_special in special_checks)
    ]
    ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode(): piece_id
        for piece_id in regular_ids
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]

    probe = "A  \N{LATIN SMALL LIGATURE FI}\n"
    normalised = model.normalize(probe).replace(SPACE_MARK, " ")
    if (
        model.unk_id() in byte_ids
        or not normalised.endswith(probe)
        or any(b" " in piece.lstrip(b" ") for piece in ids)
    ):
        raise InputError(
            "The model must fall back to bytes, leave text unchanged and have no piece that spans words."
        )

    surfaces = {piece_id: piece for piece, piece_id in ids.items()} | {
        byte_id: bytes([byte]) for byte, byte_id in enumerate(byte_ids)
    }
    surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
    scores = np.array([model.get_score(piece_id) for piece_id in all_ids])
    if not keep_ranks and np.all(scores % 1 == 0):
        scores[regular_ids] = _zipf_log_probabilities(scores[regular_ids])
    # Apply the full penalty to a character's leading byte; continuation bytes score zero.
    scores[byte_ids] = np.where(
        np.arange(256) & 0xC0 == 0x80, 0, scores[regular_ids].min() - UNKNOWN_PENALTY
    )

    prefixes = sorted(
        {piece[:length] for piece in ids for length in range(len(piece) + 1)}
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    return Vocabulary(
        surfaces=pa.array(
            [surfaces.get(piece_id, b"") for piece_id in all_ids], pa.large_binary()
        ),
        scores=scores,
        ids=ids,
        byte_ids=np.array(byte_ids),
        unknown_id=model.unk_id(),
        adds_leading_space=normalised != probe,
        trie_steps=pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ),
        trie_pieces=np.array([ids.get(prefix, -1) for prefix in prefixes[1:]]),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    n_best: int = N_BEST,
    text_column: str = "text",
) -> DataFrame:
    """Add the best encoding's ``ids`` and ``score``, a ``lossless`` round-trip flag, and ``alternatives``.

    ``alternatives`` holds up to ``n_best - 1`` next-best encodings, best first. Each has a score and a list of edits
    to the best encoding, which ``apply_alternative_edits`` applies. Tie-breaking depends only on the text.

    All rows are preserved, including duplicates. Null or empty text has no ids, score 0 and no alternatives.
    Existing columns with the same names as the outputs are overwritten; other columns pass through.
    """
    if n_best < 1:
        raise InputError("Ask for at least one encoding.")
    return add_text_annotations(
        docs,
        text_column,
        partial(_encode, vocabulary=vocabulary, n_best=n_best),
        _ENCODING_SCHEMA,
        _SLICE_BYTES,
    )


def apply_alternative_edits(ids: Column, alternative: Column) -> Column:
    """Reconstruct the ids of one of the ``alternatives``. Each edit replaces the ids in ``[start, stop)``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        return F.concat(
            F.slice(acc, 1, edit.start),
            edit.ids,
            F.slice(acc, edit.stop + 1, F.size(acc)),
        )

    return F.aggregate(F.reverse(alternative.edits), ids, apply_edit)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text. A null or empty array decodes to an empty string.

    Control pieces produce no output, null or out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8
    sequences become U+FFFD.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoded = _decode(id_lists, vocabulary).cast(pa.binary())
        has_added_space = pc.and_(
            pc.starts_with(decoded, " "), vocabulary.adds_leading_space
        )
        return pc.if_else(
            has_added_space, pc.binary_replace_slice(decoded, 0, 1, b""), decoded
        )

    return F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")(ids).cast("string"))


def _zipf_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return log-probabilities under Zipf's law (p proportional to 1/rank), rounded to binary fractions for exact sums."""
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    return np.round(-np.log(ranks * np.sum(1 / ranks)) * 2**20) / 2**20


def _decode(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = np.where(
        (ids >= 0) & (ids < len(vocabulary.surfaces)), ids, vocabulary.unknown_id
    )
    data, offsets = from_binary(vocabulary.surfaces.take(valid_ids))
    return to_binary(
        data,
        offsets[lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())],
    )


def _encode(texts: pa.Array, vocabulary: Vocabulary, n_best: int) -> Columns:
    if vocabulary.adds_leading_space:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    distinct_words, word_indices, counts = _split_before_spaces(texts)
    lattice = Lattice(distinct_words, vocabulary)

    ids_per_word = lattice.best_ids.take(word_indices)
    piece_offsets = ids_per_word.offsets.to_numpy()
    word_offsets = lengths_to_offsets(counts)
    ids = to_list_array(ids_per_word.flatten(), np.diff(piece_offsets[word_offsets]))
    scores = sums(lattice.best_scores[word_indices], counts)
    score_gaps = lattice.regrets[word_indices]

    @cache
    def get_next_best(word_index: int) -> list[tuple[float, list[int]]]:
        best_ids = lattice.best_ids[word_index].as_py()
        return list(
            islice(
                (path for path in lattice.paths(word_index) if path[1] != best_ids),
                n_best - 1,
            )
        )

    alternatives = [
        _build_alternatives(
            score,
            word_indices[start:end],
            score_gaps[start:end],
            piece_offsets[start : end + 1],
            get_next_best,
            n_best,
        )
        for score, (start, end) in zip(scores, pairwise(word_offsets))
    ]
    return (
        ids,
        scores,
        pc.equal(_decode(ids, vocabulary), texts.cast(pa.large_binary())),
        alternatives,
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each run of spaces. Return the distinct words, dictionary indices and word count per text."""
    data, offsets = from_binary(texts)
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = to_binary(data, boundaries).dictionary_encode()
    return (
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def _build_alternatives(
    score: float,
    word_indices: np.ndarray,
    score_gaps: np.ndarray,
    offsets: np.ndarray,
    get_next_best: Callable,
    n_best: int,
) -> list[tuple[float, list]]:
    """Build a text's next-best encodings from alternative segmentations of the words with the smallest score gaps."""
    encodings = [(0.0, [])]
    for position in sorted(np.argsort(score_gaps, kind="stable")[: n_best - 1]):
        start, stop = (offsets[position : position + 2] - offsets[0]).tolist()
        candidates = [
            (loss + word_loss, [*edits, (start, stop, ids)])
            for loss, edits in encodings
            for word_loss, ids in get_next_best(word_indices[position])
        ]
        encodings = heapq.nsmallest(n_best, encodings + candidates)
    return [(score - loss, edits) for loss, edits in encodings[1:]]
