"""Normalise leetspeak, spaced-out letters and repeated letters with a noisy-channel model.

Each character has a set of candidate decodings: keep it, replace it with a similar-looking letter, or delete it.
Viterbi finds the most likely path through this lattice under the channel model and a character language model. Paths
merge wherever a full context window is unambiguous, so only the spans between those windows need decoding.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.arrays import (
    cut,
    from_binary,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    to_binary,
)
from riskframe.llm.frames import (
    add_text_annotations,
    prepare_text_for_arrow,
    slice_by_bytes,
)
from riskframe.llm.words import WHITE_SPACE, lower_case

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "!": "i",
    "|": "il",
}
# Homoglyphs treated as punctuation at the end of a word, and separators inserted between letters.
TRAILING_PUNCTUATION = "!|+"
SEPARATOR_CHARS = " .-_*"

# Channel model: the probability of a letter substitution, and of a character insertion in each context.
SUBSTITUTION_PROBABILITY = 0.05
INSERTION_PROBABILITIES = {
    "never": 0,
    "doubled": 0.002,
    "inside a word": 0.01,
    "stretched": 0.3,
    "between letters": 0.9,
}

# The language model predicts one of 32 symbols from the previous three. The symbols are whitespace, a to z, any
# digit, any other ASCII character, and three buckets for the rest of Unicode.
CONTEXT_LENGTH = 3
SYMBOL_BITS = 5
# Longer spans with no unambiguous context are decoded in chunks, each conditioned on the preceding characters.
CHUNK_CHARS = 256

_ALPHABET_SIZE = 2**SYMBOL_BITS
_DIGIT = 27
_SIGN = 28
_BEYOND_ASCII = (29, 30, 31)
_CONTEXT_PADDING = "\n" * CONTEXT_LENGTH
# Sentinel decodings for keeping or deleting a character. Any other value is a replacement letter.
_ITSELF, _NOTHING = 0, 1


@dataclass(frozen=True)
class CharacterModel:
    """Character n-gram language model storing the log-probability of each symbol given its context."""

    log_chances: np.ndarray


def train_character_model(docs: DataFrame, text_column: str = "text") -> CharacterModel:
    """Train a character n-gram model with Witten-Bell smoothing. Empty input yields a uniform distribution.

    Each task emits one count per distinct n-gram, bounded at about a million by the 32-symbol alphabet.
    """
    table_size = _ALPHABET_SIZE ** (CONTEXT_LENGTH + 1)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(table_size, np.int64)
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            symbols = (
                _build_symbol_table()
                .take(_code_points_to_bytes(_to_code_points(texts)[0]))
                .astype(np.int32)
            )
            ngrams = sum(
                np.roll(symbols, lag) << SYMBOL_BITS * lag
                for lag in range(CONTEXT_LENGTH + 1)
            )
            np.add.at(counts, ngrams[CONTEXT_LENGTH:], 1)
        yield pa.record_batch(
            {"gram": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    texts = docs.select(prepare_text_for_arrow(docs, text_column).alias("text"))
    totals = (
        texts.mapInArrow(count_ngrams, "gram long, count long")
        .groupBy("gram")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(table_size)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()

    probs = np.full((1, _ALPHABET_SIZE), 1 / _ALPHABET_SIZE)
    for context_length in range(CONTEXT_LENGTH + 1):
        ngram_counts = counts.reshape(
            -1, _ALPHABET_SIZE**context_length, _ALPHABET_SIZE
        ).sum(axis=0)
        type_counts = np.maximum(np.count_nonzero(ngram_counts, axis=1), 1)[:, None]
        backoff_probs = np.tile(probs, (len(ngram_counts) // len(probs), 1))
        probs = (ngram_counts + type_counts * backoff_probs) / (
            ngram_counts.sum(axis=1, keepdims=True) + type_counts
        )
    return CharacterModel(np.log(probs).astype(np.float32).ravel())


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``restored`` column with the most likely deobfuscated form of each full text, in lowercase.

    All rows are preserved, including duplicates, and null text yields an empty string. Other columns pass through;
    an existing ``restored`` column is overwritten.
    """
    return add_text_annotations(
        docs,
        text_column,
        lambda texts: [deobfuscate_batch(texts, model)],
        "restored string",
    )


def deobfuscate_batch(texts: pa.Array, model: CharacterModel) -> pa.Array:
    """Deobfuscate a batch of texts. Identical chunks with the same context are decoded only once."""
    code_points, lengths = _to_code_points(texts)
    observations = _encode_observations(code_points)
    ambiguous_positions = np.flatnonzero(observations > 0xFF)
    starts, stops = merge_spans(
        ambiguous_positions, ambiguous_positions + CONTEXT_LENGTH + 1
    )
    span_indices, flat_starts, sizes = cut(stops - starts, CHUNK_CHARS)
    starts = (
        flat_starts + (starts - lengths_to_offsets(stops - starts)[:-1])[span_indices]
    )

    offsets = lengths_to_offsets(sizes + CONTEXT_LENGTH)
    chunks = observations[
        concat_ranges(starts - CONTEXT_LENGTH, sizes + CONTEXT_LENGTH)
    ]
    chunks[offsets[:-1, None] + np.arange(CONTEXT_LENGTH)] &= 0xFF
    encoded = to_binary(chunks, offsets * chunks.itemsize).dictionary_encode()
    unique_chunks, offsets = from_binary(encoded.dictionary)
    offsets = offsets // chunks.itemsize
    decoded = _viterbi(unique_chunks.view(chunks.dtype), offsets, model)

    decoded = decoded[
        concat_ranges(offsets[encoded.indices.to_numpy()] + CONTEXT_LENGTH, sizes)
    ]
    positions = concat_ranges(starts, sizes)
    code_points[positions[decoded > _NOTHING]] = decoded[decoded > _NOTHING]
    deletions, bounds = positions[decoded == _NOTHING], lengths_to_offsets(
        lengths + CONTEXT_LENGTH
    )
    joined, bounds = np.delete(code_points, deletions).tobytes().decode(
        "utf-32-le"
    ), bounds - np.searchsorted(deletions, bounds)
    return pa.array(
        [
            joined[start + CONTEXT_LENGTH : stop]
            for start, stop in zip(bounds, bounds[1:])
        ],
        pa.string(),
    )


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts, each padded with whitespace, and their unpadded lengths."""
    lowercased = lower_case(texts).to_pylist()
    code_points = np.frombuffer(
        bytearray(_CONTEXT_PADDING.join(["", *lowercased, ""]), "utf-32-le"), np.uint32
    )
    return code_points, np.array([len(text) for text in lowercased], np.int64)


def _code_points_to_bytes(code_points: np.ndarray) -> np.ndarray:
    """Map code points to bytes, preserving ASCII and bucketing the rest into values from 128 upwards."""
    characters = code_points.astype(np.uint8)
    non_ascii = np.flatnonzero(code_points > 127)
    characters[non_ascii] = 128 + code_points[non_ascii] % len(_BEYOND_ASCII)
    return characters


def _build_symbol_table() -> np.ndarray:
    symbols = np.full(256, _SIGN, np.uint8)
    symbols[list(WHITE_SPACE.encode())] = 0
    symbols[list(string.ascii_lowercase.encode())] = range(1, 27)
    symbols[list(string.digits.encode())] = _DIGIT
    symbols[128:][: len(_BEYOND_ASCII)] = _BEYOND_ASCII
    return symbols


def _encode_observations(code_points: np.ndarray) -> np.ndarray:
    """Encode each character as its byte, plus 256 if it may be a substitution, plus 512 times its insertion type."""
    characters = _code_points_to_bytes(code_points)
    raw_bytes = characters.tobytes()

    def is_in(charset: str) -> np.ndarray:
        return np.frombuffer(
            raw_bytes.translate(bytes(chr(code) in charset for code in range(256))),
            bool,
        )

    def is_between(neighbours: np.ndarray) -> np.ndarray:
        return np.roll(neighbours, 1) & np.roll(neighbours, -1)

    is_letter = is_in(string.ascii_lowercase) | (characters > 127)
    is_homoglyph = is_in("".join(HOMOGLYPHS))
    is_punctuation = is_in(TRAILING_PUNCTUATION)
    is_separator = is_in(SEPARATOR_CHARS)
    is_homoglyph = is_homoglyph & ~is_punctuation | _filter_adjacent_runs(
        is_punctuation, is_letter | is_homoglyph, before=False
    )
    in_word = is_letter | is_homoglyph
    is_letter_gap = is_separator & is_between(in_word & is_between(~in_word))
    is_spaced = is_letter_gap & (np.roll(is_letter_gap, 2) | np.roll(is_letter_gap, -2))

    # Runs of homoglyphs with no adjacent letter, such as the digits of a number, are left unchanged.
    is_candidate = _filter_adjacent_runs(is_homoglyph | is_spaced, is_letter)
    is_repeated = (code_points == np.roll(code_points, 1)) & (
        is_letter | is_homoglyph & is_candidate
    )
    insertion_masks = {
        "doubled": is_repeated,
        "inside a word": is_separator
        & (characters != ord(" "))
        & is_between(is_letter | is_homoglyph & is_candidate),
        "stretched": is_repeated & (np.roll(is_repeated, 1) | np.roll(is_repeated, -1)),
        "between letters": is_spaced & is_candidate,
    }
    flags = np.zeros(len(code_points), np.uint16)
    for insertion_type, mask in insertion_masks.items():
        flags[mask] = list(INSERTION_PROBABILITIES).index(insertion_type) << 1
    return (flags | is_homoglyph & is_candidate) << 8 | characters


def _filter_adjacent_runs(
    mask: np.ndarray, neighbours: np.ndarray, before: bool = True
) -> np.ndarray:
    """Keep the runs in ``mask`` that are followed by a neighbour or, if ``before`` is true, preceded by one."""
    starts, stops = (np.flatnonzero(mask[1:] != mask[:-1]) + 1).reshape(-1, 2).T
    is_adjacent = neighbours[stops] | before & neighbours[starts - 1]
    filtered_mask = np.zeros(len(mask), bool)
    filtered_mask[concat_ranges(starts[is_adjacent], (stops - starts)[is_adjacent])] = (
        True
    )
    return filtered_mask


def _build_channel_model() -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate decodings and their channel probabilities for each ``_encode_observations`` value."""
    shape = (
        len(INSERTION_PROBABILITIES),
        2,
        256,
        2 + max(map(len, HOMOGLYPHS.values())),
    )
    candidates = np.full(shape, _ITSELF, np.uint8)
    probs = np.zeros(shape)
    probs[..., 0] = 1
    candidates[..., 1], probs[..., 1] = _NOTHING, np.reshape(
        list(INSERTION_PROBABILITIES.values()), (-1, 1, 1)
    )
    for homoglyph, letters in HOMOGLYPHS.items():
        # The model predicts only the class (digit or punctuation), so divide by its size unless the character repeats.
        probs[0, 1, ord(homoglyph), 0] = 1 / len(
            string.digits if homoglyph.isdigit() else string.punctuation
        )
        candidates[:, 1, ord(homoglyph), 2 : 2 + len(letters)] = list(letters.encode())
        probs[:, 1, ord(homoglyph), 2 : 2 + len(letters)] = SUBSTITUTION_PROBABILITY
    return candidates.reshape(-1, shape[-1]), probs.reshape(-1, shape[-1])


def _viterbi(
    observations: np.ndarray, offsets: np.ndarray, model: CharacterModel
) -> np.ndarray:
    """Return each character's decoding using batched Viterbi, keeping only the best path per chunk and context."""
    candidates, channel_probs = _build_channel_model()
    symbols = _build_symbol_table()
    n_contexts = _ALPHABET_SIZE**CONTEXT_LENGTH
    position, end = offsets[:-1], offsets[1:]
    context = np.zeros(len(position), np.int64)
    score = np.zeros(len(position))
    trellis = []

    while len(active := np.flatnonzero(position < end)):
        row, candidate_index = np.nonzero(channel_probs[observations[position[active]]])
        parent = active[row]
        position, end, observation = (
            position[parent],
            end[parent],
            observations[position[parent]],
        )
        candidate = candidates[observation, candidate_index]
        ngram = (
            context[parent] << SYMBOL_BITS
            | symbols[np.where(candidate == _ITSELF, observation & 0xFF, candidate)]
        )
        is_emitted = candidate != _NOTHING
        score = (
            score[parent]
            + np.log(channel_probs[observation, candidate_index])
            + is_emitted * model.log_chances[ngram]
        )
        context = np.where(is_emitted, ngram % n_contexts, context[parent]) * (
            position + 1 < end
        )

        order = np.lexsort((-score, position * n_contexts + context))
        best = order[mark_run_starts(position[order], context[order])]
        trellis.append(
            (
                position[best],
                candidate[best],
                parent[best],
                position[best] + 1 == end[best],
            )
        )
        position = position[best] + 1
        end = end[best]
        context = context[best]
        score = score[best]

    decoded = np.zeros(len(observations), np.uint8)
    backpointers = []
    for position, candidate, parent, on_path in reversed(trellis):
        on_path[backpointers] = True
        decoded[position[on_path]], backpointers = candidate[on_path], parent[on_path]
    return decoded
