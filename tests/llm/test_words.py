"""Tests for vectorised word splitting and hashing against regex and loop-based references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from callsift.llm.arrays import iter_chunks, segment_sums
from callsift.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    hash_groups,
    split_words,
    find_window_minima,
)

PARTS = st.sampled_from(
    [b"a", b"A", b"abcdefgh", b"\0", b"\xff", b" ", b"\n", b"_", b"7"]
)
TEXTS = st.lists(st.lists(PARTS, max_size=30).map(b"".join), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    for word_bytes, pattern in (NON_SPACE, rb"\S+"), (
        ALPHANUMERIC,
        rb"[0-9a-z\x80-\xff]+",
    ):
        expected = [re.findall(pattern, text.lower()) for text in texts]
        result = split_words(texts, word_bytes)
        actual_words = [
            result.data[start:end] for start, end in zip(result.starts, result.ends)
        ]
        assert actual_words == [word for words in expected for word in words]
        assert result.counts.tolist() == list(map(len, expected))
        assert (
            len(set(actual_words))
            == len(set(result.hashes))
            == len(set(zip(actual_words, result.hashes)))
        )


def test_group_hash_depends_on_element_order_but_not_offset():
    hashes = hash_groups(np.array([1, 2, 2, 1, 1, 2], np.uint64), np.array([2, 2, 2]))
    assert hashes[0] == hashes[2] != hashes[1]


def test_selects_leftmost_minimum_of_each_window(rng):
    values = [rng.randrange(5) << 20 for _ in range(200)]
    expected = {start + np.argmin(values[start : start + 6]) for start in range(195)}
    assert (
        set(find_window_minima(np.array(values, np.uint64), 6, np.ones(195, bool)))
        == expected
    )


def test_empty_groups_sum_to_zero():
    sums = segment_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3]))
    assert sums.tolist() == [0, 3, 0, 4, 0]


def test_chunking_preserves_all_rows_without_splitting_texts():
    texts = ["aaaa", None, "", "b" * 50, "cc", "d"]
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk in iter_chunks([batch[:0], batch], 5)]
    assert chunks == [texts[:4], ["cc"], ["d"]]
