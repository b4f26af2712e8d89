"""Encode batches of texts as token ids, tokenizing each distinct word once."""

from __future__ import annotations

from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from callsift.llm.arrays import (
    sizes_to_offsets,
    distinct,
    positions_in_groups,
    segment_sums,
)
from callsift.llm.words import NON_SPACE, TokenizedTexts, split_words

# The word cache is direct-mapped on the leading hash bits, so a collision evicts the old entry. It
# is cleared beyond MAX_REMEMBERED_IDS ids. The slots and ids are preallocated, about 50 MB in all.
SLOT_BITS = 21
MAX_REMEMBERED_IDS = 8_000_000

_WORDS_PER_CALL = 256
_SPACING_PROBE = " One two,  three\tfour's\n\n5 67 é \r\n\x0b\x0c!? "


def is_whitespace_invariant(tokenizer: Tokenizer) -> bool:
    """Check whether whole-text and per-word encoding match on a sample with varied whitespace."""
    text_encoding, *word_encodings = tokenizer.encode_batch(
        [_SPACING_PROBE, *_SPACING_PROBE.split()], add_special_tokens=False
    )
    return text_encoding.ids == [
        token for encoding in word_encodings for token in encoding.ids
    ]


class TextEncoder:
    """Encode texts using a ``tokenizers`` definition, without special tokens or truncation.

    Words repeat often enough that caching their ids is much faster than tokenizing whole texts.
    Whitespace-sensitive tokenizers bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = is_whitespace_invariant(self._tokenizer)
        self._slots = np.zeros(
            2**SLOT_BITS, [("hash", "u8"), ("start", "i4"), ("size", "i4")]
        )
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids = np.zeros(MAX_REMEMBERED_IDS, id_type)
        self._used = 0

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Invalid UTF-8 becomes U+FFFD."""
        if not self._by_word:
            decoded = [text.decode(errors="replace") for text in texts]
            results = self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in results), np.uint32
            )
            return ids, sizes_to_offsets([len(encoding) for encoding in results])

        if self._used > MAX_REMEMBERED_IDS:
            self._slots[:], self._used = 0, 0
        words = split_words(texts, NON_SPACE, fold_case=False)
        hashes, inverse = distinct(words.hashes)
        slot_indices = (hashes >> 64 - SLOT_BITS).astype(np.intp)
        results, word_indices = self._slots[slot_indices], np.empty(
            len(hashes), np.intp
        )
        word_indices[inverse] = np.arange(len(inverse))
        misses = np.flatnonzero(results["hash"] != hashes)
        self._slots[slot_indices[misses]] = results[misses] = self._learn(
            words, word_indices[misses]
        )

        starts = results["start"][inverse]
        sizes = results["size"][inverse]
        ids = self._ids[np.repeat(starts, sizes) + positions_in_groups(sizes)]
        return ids.astype(np.uint32), sizes_to_offsets(
            segment_sums(sizes, words.bounds)
        )

    def _learn(self, words: TokenizedTexts, indices: np.ndarray) -> np.ndarray:
        """Tokenize the words at ``indices``, cache their ids and return their cache entries."""
        decoded_words = [
            words.data[start:end].decode(errors="replace")
            for start, end in zip(
                words.starts[indices].tolist(), words.ends[indices].tolist()
            )
        ]
        ids = []
        entries = np.zeros(len(indices), self._slots.dtype)
        for start in range(0, len(decoded_words), _WORDS_PER_CALL):
            batch = decoded_words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            word_ids = np.array(encoding.word_ids, np.intp)
            entries["size"][start : start + len(batch)] = np.bincount(
                word_ids, minlength=len(batch)
            )

        offset, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.pad(self._ids, (0, self._used - len(self._ids)))
        self._ids[offset : self._used] = ids
        entries["hash"], entries["start"] = (
            words.hashes[indices],
            offset + sizes_to_offsets(entries["size"])[:-1],
        )
        return entries
