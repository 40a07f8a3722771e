"""Vectorized tokenization and hashing of text batches, without creating a Python object per word."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskframe.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    sums,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# Must be odd to have a multiplicative inverse modulo 2**64.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def is_not_space(character: str) -> bool:
    """Return whether the character is anything other than ASCII whitespace."""
    return character not in WHITE_SPACE


def is_letter(character: str) -> bool:
    """Return whether the character is a letter or combining mark."""
    return unicodedata.category(character)[0] in "LM"


def is_letter_or_digit(character: str) -> bool:
    """Return whether the character is a letter, combining mark or number."""
    return unicodedata.category(character)[0] in "LMN"


@dataclass(frozen=True)
class WordSpans:
    """Words in a batch of texts, stored as UTF-8 byte spans. ``counts`` holds the word count per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.lengths, seed)


def lower_case(texts: pa.Array) -> pa.Array:
    """Convert texts to lowercase using Unicode case mapping."""
    return pc.utf8_lower(texts)


def split_words(
    texts: pa.Array, classify_char: Callable[[str], int] = is_not_space
) -> WordSpans:
    """Tokenize texts into maximal runs of the same character class. Class 0 characters are delimiters."""
    data, offsets = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    classes = _classify_bytes(data, classify_char)
    run_starts = np.flatnonzero(mark_run_starts(classes))
    word_indices = np.flatnonzero(classes[run_starts])
    starts = run_starts[word_indices]
    return WordSpans(
        data,
        starts,
        run_starts[word_indices + 1] - starts,
        np.diff(np.searchsorted(starts, offsets)),
    )


def _classify_bytes(
    data: np.ndarray, classify_char: Callable[[str], int]
) -> np.ndarray:
    """Return the character class of each byte, calling ``classify_char`` once per distinct character."""
    ascii_classes = bytes(classify_char(chr(code)) for code in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii = np.flatnonzero(data >= 128)
    codes = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_codes = np.unique(codes)
    code_classes = np.array(
        [classify_char(chr(code)) for code in unique_codes], np.uint8
    )
    classes[non_ascii] = np.repeat(
        code_classes[np.searchsorted(unique_codes, codes)],
        2 + (codes > 0x7FF) + (codes > 0xFFFF),
    )
    return classes


def hash_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    salt = np.uint64(_ROLLING_HASH_BASE * (seed + 1) % 2**64)
    hashes = mix64((windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + salt)

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, extra_chunks)
    remaining = np.repeat(lengths[long_spans], extra_chunks) - offsets
    chunks = (
        windows[np.repeat(starts[long_spans], extra_chunks) + offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes[long_spans] += sums(
        mix64(chunks + mix64(offsets.astype(np.uint64) + salt)), extra_chunks
    )
    return hashes + lengths.astype(np.uint64)


def hash_sequences(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit rolling hash of each word sequence. Prefix sums make the cost independent of its length."""
    powers = np.cumprod(np.full(len(hashes), _ROLLING_HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_ROLLING_HASH_BASE, -1, 2**64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


def hash_ngrams(
    hashes: np.ndarray, counts: np.ndarray, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all n-grams of ``size`` words within each text, and the n-gram count per text.

    With ``keep_short``, a text with at least one but fewer than ``size`` words is treated as a single n-gram.
    """
    sizes = np.clip(counts, 1, size) if keep_short else np.full(len(counts), size)
    ngram_counts = np.maximum(counts - sizes + 1, 0)
    return (
        hash_sequences(
            hashes,
            concat_ranges(lengths_to_offsets(counts)[:-1], ngram_counts),
            np.repeat(sizes, ngram_counts),
        ),
        ngram_counts,
    )
