"""Tokenize a batch of texts and hash the words without creating a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from callsift.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    positions_in_groups,
    segment_sums,
)

# Masks that select the lowest 0 to 8 bytes of a 64-bit value.
BYTE_MASKS = np.array([2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)

# The offset within a window is packed into the low bits of a hash.
MAX_WINDOW = 0xFFFF


def _build_byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Word byte classes: all but ASCII whitespace, or letters and non-ASCII with or without digits.
NON_SPACE = _build_byte_class(rb"\S")
ALPHANUMERIC = _build_byte_class(rb"[0-9A-Za-z\x80-\xff]")
LETTERS = _build_byte_class(rb"[A-Za-z\x80-\xff]")


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, as byte ranges of ``data``, the newline-terminated texts."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def texts_to_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as bytes, which need not be valid UTF-8. Nulls become empty bytes."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def split_words(
    texts: list[bytes], byte_class: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Split each text into maximal runs of ``byte_class``, lowercasing ASCII by default."""
    data = b"\n".join([*texts, b" " * 8])
    if fold_case:
        data = data.lower()
    is_word_byte = np.frombuffer(data.translate(byte_class), bool)
    starts, ends = (
        np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
    )
    offsets = np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        data, starts, ends, _hash_ranges(data, starts, ends - starts), offsets
    )


def pack_leading_bytes(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each range into a little-endian uint64."""
    strided_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return strided_view[starts] & BYTE_MASKS[np.minimum(lengths, 8)]


def _hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    hashes = (
        mix64(pack_leading_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    long_ranges = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_ranges] - 1) // 8
    range_indices = np.repeat(long_ranges, tail_block_counts)
    block_offsets = 8 * (positions_in_groups(tail_block_counts) + 1)
    tail_hashes = mix64(
        pack_leading_bytes(
            data,
            starts[range_indices] + block_offsets,
            lengths[range_indices] - block_offsets,
        )
    )
    hashes[long_ranges] += hash_groups(tail_hashes, tail_block_counts)
    return hashes


def hash_groups(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Combine each group of consecutive hashes into one order-sensitive hash."""
    positions = (positions_in_groups(sizes) + 1).astype(np.uint64)
    return segment_sums(
        mix64(hashes + positions * GOLDEN_GAMMA), sizes_to_offsets(sizes)
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of ``length`` hashes, including those that cross text boundaries."""
    num_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, length):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def is_within_one_text(text_indices: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the n-grams of ``length`` words that do not cross a text boundary."""
    return (
        text_indices[: max(len(text_indices) - length + 1, 0)]
        == text_indices[length - 1 :]
    )


def find_window_minima(
    hashes: np.ndarray, window_size: int, is_valid_start: np.ndarray
) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, taking the leftmost on ties.

    ``is_valid_start`` marks the positions at which a valid window of ``window_size`` hashes starts.
    """
    ranks = hashes & ~np.uint64(MAX_WINDOW)
    minima = ranks[: len(is_valid_start)].copy()
    for offset in range(1, window_size):
        np.minimum(
            minima,
            ranks[offset : offset + len(is_valid_start)] | np.uint64(offset),
            out=minima,
        )
    is_minimum = np.zeros(len(hashes), bool)
    is_minimum[
        np.flatnonzero(is_valid_start)
        + (minima[is_valid_start] & MAX_WINDOW).astype(np.intp)
    ] = True
    return np.flatnonzero(is_minimum)
