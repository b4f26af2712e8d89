"""Detect route regexes that a backtracking engine matches in linear time on any path.

A backtracking engine tries each possible parse of a path in turn. If the regex is unambiguous,
meaning that no path prefix can reach an atom in two ways, each atom is tried at most once per
character. Otherwise catastrophic backtracking is possible: ``(.*)/(.*)/(.*)x`` has about n ** 2
parses of n slashes, and ``(a|a)(a|a)x`` doubles the number of parses with every group.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Supported syntax: literals, dots, simple escapes and character classes, each with an optional
# quantifier; groups, which may be optional; and alternation.
_ESCAPE = r"\\[dw!-/:-@\[-`{-~]"
_ATOM = rf"[^\\\[\](){{}}|*+?^$]|{_ESCAPE}|\[\^?+(?:[^\\\[\]&]|{_ESCAPE})++\]"
_TOKEN = rf"({_ATOM})([*+?]?+)|(\((?:\?:)?+|\)\??+|\|)"

# Longer regexes are treated as unsafe without analysis. This also bounds the engine's recursion.
MAX_TOKENS = 256

# Matches regexes that are a fixed sequence of atoms, which cannot branch and need no analysis.
FIXED_SEQUENCE_PATTERN = rf"\A(?:{_ATOM}){{0,{MAX_TOKENS}}}+\z"


def is_linear(regex: str) -> bool:
    """Return whether a valid regex uses only the supported syntax and is unambiguous."""
    if not re.fullmatch(rf"(?:{_TOKEN}){{0,{MAX_TOKENS}}}", regex):
        return False
    tokens = re.findall(_TOKEN, f"({regex})")
    transition_counts = _count_transitions(tokens)
    if transition_counts.max() > 1:
        return False
    transitions = transition_counts[:, :-1]
    overlap = _build_overlap_matrix([atom for atom, _, _ in tokens if atom])

    # Breadth-first search over the pairs of distinct atoms reachable by the same path prefix.
    off_diagonal = ~np.eye(len(transitions), dtype=bool)
    visited = frontier = (transitions.T @ transitions > 0) & overlap & off_diagonal
    while frontier.any():
        successors = transitions.T @ frontier @ transitions > 0
        if successors.diagonal().any():
            return False
        frontier = successors & overlap & ~visited
        visited = visited | frontier
    return True


def _count_transitions(tokens: list[tuple[str, str, str]]) -> np.ndarray:
    """Count direct transitions from the start and atoms (rows) to the atoms and end (columns)."""
    num_states = 1 + sum(bool(atom) for atom, _, _ in tokens)
    transition_counts = np.zeros((num_states, num_states + 1))
    one_hot_states = iter(enumerate(np.eye(num_states)))
    (_, predecessors), group_stack = next(one_hot_states), []
    for atom, quantifier, delimiter in tokens:
        if atom:
            state, one_hot = next(one_hot_states)
            transition_counts[:, state] = predecessors + one_hot * (
                quantifier in ("*", "+")
            )
            predecessors = one_hot + predecessors * (quantifier in ("*", "?"))
        elif delimiter.startswith("("):
            group_stack.append((predecessors, []))
        elif delimiter == "|":
            group_stack[-1][1].append(predecessors)
            predecessors = group_stack[-1][0]
        else:
            group_predecessors, alternatives = group_stack.pop()
            predecessors = (
                predecessors
                + sum(alternatives)
                + group_predecessors * delimiter.endswith("?")
            )
    transition_counts[:, -1] = predecessors
    return transition_counts


def _build_overlap_matrix(atoms: list[str]) -> np.ndarray:
    """Return whether each pair of states (the start, then each atom) matches a common character."""
    # Outside ASCII, a class range can only start or end at a character that appears in the regex.
    boundary_points = {
        ord(character) + offset for character in "".join(atoms) for offset in (-1, 0, 1)
    }
    code_points = np.setdiff1d(
        [*range(129), 0xE000, *boundary_points], [-1, 0xD800, 0xDFFF, 0x110000]
    )
    alphabet = pa.array(map(chr, code_points))

    def match_alphabet(atom: str) -> np.ndarray:
        if len(atom) == 1 and atom != ".":
            return code_points == ord(atom)
        return np.asarray(pc.match_substring_regex(alphabet, f"(?s){atom}"))

    match_matrix = np.array([np.zeros(len(code_points)), *map(match_alphabet, atoms)])
    return match_matrix @ match_matrix.T > 0
