"""Lexicon and regex labeling functions for toxicity. Each fires or abstains; none is reliable alone.

The lexicons vote on every window that starts at an abusive word, and each text takes the votes of
its most toxic window. This keeps benign text from diluting a toxic passage, and keeps scattered
matches in a long text from accumulating. Patterns and courtesy words match anywhere in the text.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callsift.llm.arrays import (
    sizes_to_offsets,
    lookup_sorted,
    positions_in_groups,
    run_offsets,
    segment_sums,
)
from callsift.llm.lexicons import word_terms
from callsift.llm.words import ALPHANUMERIC, split_words, texts_to_bytes

# Abusive English words by category.
SEED_LEXICONS = {
    "insults": "idiot idiots moron morons imbecile cretin loser losers clown fool jerk dumbass",
    "contempt": "stupid dumb pathetic worthless disgusting repulsive vile brainless",
    "dehumanising": "scum trash filth vermin parasite parasites subhuman degenerate",
    "profanity": "fuck fucking fucked shit bullshit asshole bastard bitch",
}
# English second-person pronouns and courtesy words.
SECOND_PERSON = "you your yours yourself u ur"
COURTESY = "please thanks thank welcome sorry appreciate regards"

# Regexes for threats and dismissals, masked profanity, and consecutive all-caps words.
PATTERNS = {
    "threat": r"(?i)\b(kill|hurt|destroy) (you|yourself)\b|\b(go die|go to hell|shut up)\b",
    "masked_profanity": r"(?i)\b(f[*#@$%]+c?k|sh[*#@$!1]+t|b[*#@!1]+tch|a[*#@$]{2}hole)",
    "shouting": r"([A-Z]{2,}[ ,!]+){4}",
}

NUM_LEARNED_LEXICONS = 4
NUM_HASH_FEATURES = 2**16
WINDOW_WORDS = 200
# Minimum abusive words in a dense window, maximum distance in words between clustered matches, and
# maximum distance from a second-person pronoun to a following match.
DENSE_USES, CLOSE_WORDS, ADDRESS_WORDS = 3, 50, 3


class VotesAndFeatures(NamedTuple):
    """The ``votes`` by labeling function and the sparse classifier features for a batch of texts."""

    votes: dict[str, np.ndarray]
    indices: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


class LabelingFunctions:
    """Labeling functions from seed lexicons, learned terms split into extra lexicons, and regexes."""

    def __init__(
        self,
        learned_terms: np.ndarray,
        seed_lexicons: Mapping[str, str] = SEED_LEXICONS,
    ) -> None:
        lexicons = {name: _hash_words(words) for name, words in seed_lexicons.items()}
        for i in range(NUM_LEARNED_LEXICONS):
            lexicons[f"learnt_{i + 1}"] = learned_terms[i::NUM_LEARNED_LEXICONS]
        self._abusive = list(lexicons)
        lexicons |= {
            "second_person": _hash_words(SECOND_PERSON),
            "courtesy": _hash_words(COURTESY),
        }
        self._bits = {name: 1 << bit for bit, name in enumerate(lexicons)}
        self._terms = np.unique(np.concatenate(list(lexicons.values())))
        self._listings = sum(
            np.isin(self._terms, terms) * self._bits[name]
            for name, terms in lexicons.items()
        )
        self.names = list(self.read(pa.array([""])).votes)
        self.feature_count = len(self.names) + 2 + NUM_HASH_FEATURES

    def suspicion(self, votes: np.ndarray) -> np.ndarray:
        """Estimate a rough toxicity probability for each row, using only the lexicon votes."""
        return np.minimum(votes[:, : len(self._abusive)].sum(axis=1) / 2, 1)

    def read(self, texts: pa.Array) -> VotesAndFeatures:
        """Compute the votes and classifier features for each text.

        Features are the votes plus the abuse counts and hashed words of the most toxic window: the
        one with the most votes, with ties broken by most abusive words and then earliest position.
        A text without abusive words is treated as a single window.
        """
        words = split_words(texts_to_bytes(texts), ALPHANUMERIC)
        (terms, word_ids), text_indices = word_terms(words), words.owners()
        term_indices, is_known = lookup_sorted(self._terms, terms)
        bitmasks = np.bitwise_or.reduce(self._listings[term_indices] * is_known, axis=1)
        # Count each word only for its first matching lexicon, even if several of its stems match.
        bitmasks = (bitmasks & -bitmasks)[word_ids]
        matches = np.flatnonzero(bitmasks)

        def find_matches(*lexicons: str) -> np.ndarray:
            return matches[
                bitmasks[matches] & sum(self._bits[name] for name in lexicons) > 0
            ]

        abuse_indices = find_matches(*self._abusive)
        pronoun_indices = find_matches("second_person")
        window_ends = np.minimum(
            abuse_indices + WINDOW_WORDS, words.bounds[text_indices[abuse_indices] + 1]
        )
        match_ends = np.searchsorted(abuse_indices, window_ends)

        def count_per_window(mask: np.ndarray, skip: int = 0) -> np.ndarray:
            prefix_sums = sizes_to_offsets(mask)
            return (
                prefix_sums[match_ends]
                - prefix_sums[np.arange(len(abuse_indices)) + skip]
            )

        lookback_starts = np.maximum(
            abuse_indices - ADDRESS_WORDS, words.bounds[text_indices[abuse_indices]]
        )
        is_addressed = np.searchsorted(
            pronoun_indices, abuse_indices
        ) > np.searchsorted(pronoun_indices, lookback_starts)
        abuse_counts = match_ends - np.arange(len(abuse_indices))
        word_changes = count_per_window(
            np.diff(word_ids[abuse_indices], prepend=0) != 0, skip=1
        )
        signals = {
            name: count_per_window(bitmasks[abuse_indices] == self._bits[name])
            for name in self._abusive
        }
        signals["varied"], signals["dense"] = word_changes, abuse_counts >= DENSE_USES
        signals["clustered"] = count_per_window(
            np.diff(abuse_indices, prepend=0) <= CLOSE_WORDS, skip=1
        )
        signals["addressed"] = count_per_window(is_addressed)

        order = np.lexsort(
            (
                -abuse_counts,
                -sum(count > 0 for count in signals.values()),
                text_indices[abuse_indices],
            )
        )
        top_windows = order[run_offsets(text_indices[abuse_indices])[:-1]]

        def select_top_window(
            values: np.ndarray, default: np.ndarray | int = 0
        ) -> np.ndarray:
            per_text = np.full(len(texts), default)
            per_text[text_indices[abuse_indices[top_windows]]] = values[top_windows]
            return per_text

        votes = {name: select_top_window(count) > 0 for name, count in signals.items()}
        is_courteous = (
            np.bincount(text_indices[find_matches("courtesy")], minlength=len(texts))
            > 0
        )
        votes["courteous"] = is_courteous & (select_top_window(abuse_counts) == 0)
        for name, pattern in PATTERNS.items():
            votes[name] = np.asarray(
                pc.match_substring_regex(texts, pattern).fill_null(False)
            )

        starts = select_top_window(abuse_indices, words.bounds[:-1])
        lengths = select_top_window(window_ends, words.bounds[1:]) - starts
        word_indices = np.repeat(starts, lengths) + positions_in_groups(lengths)
        dense_features = np.stack(
            [
                *votes.values(),
                *np.log1p(
                    [select_top_window(word_changes), select_top_window(abuse_counts)]
                ),
            ],
            axis=1,
        )
        return VotesAndFeatures(
            votes,
            *_build_features(
                dense_features, words.hashes[word_indices], text_indices[word_indices]
            ),
        )


def _hash_words(words: str) -> np.ndarray:
    return split_words([words.encode()], ALPHANUMERIC).hashes


def _build_features(
    dense_features: np.ndarray, hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build a CSR row per text: its dense features, then its L2-normalised hashed word vector."""
    num_features = dense_features.shape[1] + NUM_HASH_FEATURES
    rows, columns = np.nonzero(dense_features)
    flat_word_indices = (
        text_indices * num_features
        + dense_features.shape[1]
        + (hashes % NUM_HASH_FEATURES).astype(np.intp)
    )
    flat_indices, _ = np.unique(
        np.concatenate([rows * num_features + columns, flat_word_indices]),
        return_counts=True,
    )
    rows, indices = np.divmod(flat_indices, num_features)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(dense_features)))
    is_word = indices >= dense_features.shape[1]
    values = (
        1 / np.sqrt(np.maximum(segment_sums(is_word.astype(np.intp), offsets), 1))
    )[rows]
    values[~is_word] = dense_features[rows[~is_word], indices[~is_word]]
    return indices.astype(np.int32), values, offsets
