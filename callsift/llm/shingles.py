"""Build word shingle sets and their MinHash signatures."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from callsift.llm.arrays import sizes_to_offsets, mix64
from callsift.llm.words import ALPHANUMERIC, hash_ngrams, split_words


def shingle_sets(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``length`` words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
    A text with fewer than ``length`` words yields one shingle, hashed from its words or, if it has
    none, from its raw bytes. An empty text has no shingles.
    """
    words = split_words(texts, ALPHANUMERIC)
    ngram_hashes = hash_ngrams(words.hashes, length)
    sets = []
    for text, (start, end) in zip(texts, pairwise(words.bounds.tolist())):
        if end - start >= length:
            sorted_hashes = np.sort(ngram_hashes[start : end - length + 1])
            sets.append(
                sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
            )
        else:
            content = words.hashes[start:end].tobytes() or text
            sets.append(
                np.array([xxhash.xxh3_64_intdigest(content)] if text else [], np.uint64)
            )
    return sets


def minhash_signatures(sets: list[np.ndarray], num_perm: int) -> np.ndarray:
    """Return ``num_perm`` 32-bit MinHash values per shingle set. All sets must be non-empty.

    Two signatures match at a given position with probability equal to the sets' Jaccard similarity.
    """
    min_hashes = np.empty((num_perm, len(sets)), np.uint64)
    if sets:
        shingles = np.concatenate(sets)
        starts = sizes_to_offsets([len(hashes) for hashes in sets])[:-1]
        permuted = np.empty_like(shingles)
        for i, multiplier in enumerate(
            mix64(np.arange(1, num_perm + 1, dtype=np.uint64)) | 1
        ):
            min_hashes[i] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, permuted), starts
            )
    return mix64(min_hashes.T).astype(np.int32)
