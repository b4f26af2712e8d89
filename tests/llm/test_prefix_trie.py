"""Tests for the trie and its aggregates against an in-memory trie. All chat turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest

from callsift.llm import centroids, prefix_trie
from callsift.llm.prefix_trie import build_trie, turn_steps
from callsift.llm.queries import conversation_prefixes, build_prefix_report
from callsift.operators import lookup
from tests.builders import to_multiset
from tests.llm import corpora as c

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
COUNT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


class TrieNode:
    def __init__(self, parent=None, text=""):
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.words = len(text.encode().split())
        self.children = {}
        self.members = []
        self.ends = []


def reference_trie_counts(rows):
    conversations = defaultdict(list)
    nodes = [TrieNode()]
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn, role or "", text or "")
            )
    for conv_id, turns in sorted(conversations.items()):
        node = nodes[0]
        node.members.append(conv_id)
        for *_, role, text in sorted(turns):
            if (role, text) not in node.children:
                nodes.append(
                    node.children.setdefault((role, text), TrieNode(node, text))
                )
            node = node.children[role, text]
            node.members.append(conv_id)
        node.ends.append(str(conv_id))
    for node in reversed(nodes):
        children = node.children.values()
        node.leaves = sum(child.leaves for child in children) or 1
        node.saved = (len(node.members) - 1) * node.words + sum(
            child.saved for child in children
        )
        ids = node.members[0], node.depth, node.parent and node.parent.members[0]
        digest = hashlib.sha256(",".join(node.ends).encode()).hexdigest()
        yield *ids, len(node.members), len(children), node.leaves, node.saved, digest


@pytest.fixture
def rows(rng):
    messages = [
        ("user", "hello there"),
        ("user", "hello  there"),
        ("bot", "a\x0bb c d"),
        (None, ""),
    ]
    turns = [
        (conv_id, 3 * turn, *rng.choices(messages, [9, 1, 3, 1])[0])
        for conv_id in rng.sample(range(-700, 3000), 400)
        for turn in range(rng.randint(1, 9))
    ]
    turns += [
        (4000 + n, t, "bot", f"step {t}") for n in range(6) for t in range(20 + 9 * n)
    ]
    turns += [
        (5000, None, "z", None),
        (5000, 1, "b", "x"),
        (5000, 1, "a", "y"),
        (5000, 1, "a", "y"),
    ]
    turns += [
        (5001, 0, "z", ""),
        (5001, 1, "a", "y"),
        (None, 0, "user", "in no conversation"),
    ]
    turns += [(5002, 0, "a:", "b"), (5003, 0, "a", ":b"), (2**63 - 1, 0, "a", ":b")]
    return turns + [(5004 + n, 0, "user", "word " * 200_000) for n in range(2)]


def test_nodes_match_reference_trie(table, rows, rng):
    turns = c.with_conflicting_columns(table(rng.sample(rows, len(rows)), TURNS_SCHEMA))
    assert to_multiset(build_prefix_report(turn_steps(turns))) == to_multiset(
        reference_trie_counts(rows)
    )


@pytest.mark.parametrize(
    "limit, task_load", [(lookup.BROADCAST_LIMIT_BYTES, 40), (-1, 700)]
)
def test_join_based_splitting_matches_reference_trie(
    table, rows, monkeypatch, limit, task_load
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    monkeypatch.setattr(prefix_trie, "PIECE_TURNS", 4)
    nodes = build_trie(turn_steps(table(rows, TURNS_SCHEMA)), task_load).nodes
    assert to_multiset(nodes.select(COUNT_COLUMNS)) == to_multiset(
        row[:-1] for row in reference_trie_counts(rows)
    )


def test_long_conversation_is_partitioned_in_few_levels(spark, monkeypatch):
    split_calls, original_split = [], centroids._split
    monkeypatch.setattr(
        centroids,
        "_split",
        lambda *args: split_calls.append(1) or original_split(*args),
    )
    turns = spark.range(150_000).selectExpr(
        "id div 100000 AS conv_id", "0 AS turn", "'user' AS role", "'two words' AS text"
    )
    nodes = build_trie(turn_steps(turns)).nodes
    mismatch_condition = (
        "n_leaves != 1 OR saved_tokens != 2 * greatest(50001 - greatest(depth, 1), 0)"
    )
    assert nodes.count() == 100_001 and nodes.filter(mismatch_condition).isEmpty()
    assert len(split_calls) == 3


def test_empty_table_produces_no_root_node(table):
    assert build_prefix_report(turn_steps(table([], TURNS_SCHEMA))).isEmpty()


def test_report_matches_reference_sql(spark, recorded):
    data_dir = recorded("sf0.01")
    assert to_multiset(conversation_prefixes(spark, data_dir)) == c.run_reference_sql(
        "conversation_prefixes", data_dir
    )
