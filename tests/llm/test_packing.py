"""Tests that sequence packing preserves token ids exactly. Texts and chat turns are synthetic."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from callsift.llm import packing, token_ids
from callsift.llm.corpus import load
from callsift.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    build_document_examples,
    fill_bins,
    pack,
)
from callsift.llm.queries import (
    INSTRUCTION_LIMITS,
    pack_documents,
    packed_conversations,
    packed_documents,
)
from callsift.llm.token_ids import TextEncoder
from tests.builders import to_multiset
from tests.llm import corpora as c

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def validate_sequences(pieces, limits):
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, length = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert length <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return sequences


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(rng, monkeypatch, name):
    monkeypatch.setattr(token_ids, "MAX_REMEMBERED_IDS", 3000)
    monkeypatch.setattr(token_ids, "SLOT_BITS", 8)
    fragments = [
        *" \n\t\x0b\x1c\x85\u00a0\u0301'sSΣİß7.<\0漢📦",
        "<|endoftext|>",
        "the",
        " ",
        " ",
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(tokenizer.to_str())
    for max_fragments in 0, *[30] * 8:
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(100)
        ]
        ids, bounds = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            text_ids.tolist() for text_ids in np.split(ids, bounds[1:-1])
        ] == expected


def test_dot_product_heuristic_pairs_complementary_examples():
    sizes = np.array([(40, 1, 40)] * 3 + [(60, 1, 10)] * 3)
    assert fill_bins(sizes, (100, 9, 50)) == [[0, 3], [1, 4], [2, 5]]
    assert fill_bins(np.ones((5, 3), int), (100, 2, 100)) == [[0, 1], [2, 3], [4]]


def test_packing_preserves_document_token_ids(documents, rng, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "POOL_SEQUENCES", 20)
    rows = [
        (n, c.random_text(rng, rng.choice([3, 10, 30, 99]))) for n in range(500)
    ] + c.EDGE_CASE_ROWS
    rows.append((600, c.random_text(rng, 40_000)))
    examples = build_document_examples(c.with_conflicting_columns(documents(rows)))
    limits = SequenceLimits(256, 9, 256)
    pieces = pack(examples, tokenizer_file(), 2, limits).collect()
    validate_sequences(pieces, limits)
    assert to_multiset(
        (p.example_id, p.start, p.example_tokens, p.ids) for p in pieces
    ) == to_multiset(
        (doc_id, start, len(ids), np.array(ids[start : start + 256], "<u4").tobytes())
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 256)
    )
    assert pack(build_document_examples(documents([])), tokenizer_file(), 2).isEmpty()


def test_loss_mask_selects_only_assistant_tokens_and_limits_are_respected(
    table, rng, ids_of
):
    turns = [
        (
            conv_id,
            turn,
            ["user", "assistant"][turn % 2],
            c.random_text(rng, rng.randrange(25)),
        )
        for conv_id in range(60)
        for turn in range(rng.randrange(7))
    ] + [
        (70, 0, None, None),
        (71, None, "assistant", "no turn"),
        (None, 0, "user", "no id"),
    ]
    expected = defaultdict(list)
    for conv_id, turn, role, text in turns:
        part = None if None in (conv_id, turn) else turn // 4
        expected[conv_id, part] += [
            (token, role == "assistant") for token in ids_of(text)
        ]

    shuffled_turns = c.with_conflicting_columns(
        table(rng.sample(turns, len(turns)) + turns[:9], TURNS_SCHEMA)
    )
    limits = SequenceLimits(200, 3, 70)
    actual = defaultdict(list)
    examples = build_conversation_examples(shuffled_turns, turns_per_example=4)
    pieces = pack(examples, tokenizer_file(), 2, limits).collect()
    validate_sequences(pieces, limits)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        mask = np.unpackbits(
            np.frombuffer(piece.loss_mask, np.uint8), bitorder="little"
        )
        assert mask.sum() == piece.loss_tokens
        actual[piece.example_id, piece.part] += zip(
            np.frombuffer(piece.ids, "<u4"), mask
        )
    assert actual == expected


def test_corpus_is_packed_with_minimal_padding(spark, recorded, ids_of):
    data_dir = recorded("sf0.01")
    pieces = packed_documents(spark, data_dir).collect()
    sequences = validate_sequences(pieces, SequenceLimits())
    assert sum(piece.length for piece in pieces) > 0.99 * 4096 * len(sequences)
    texts = dict(load(spark, data_dir, "documents").select("doc_id", "text").collect())
    for piece in pieces[::10]:
        ids = ids_of(texts[piece.doc_id])[piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert validate_sequences(
        packed_conversations(spark, data_dir).collect(), INSTRUCTION_LIMITS
    )


def reference_packing(masks, limits, cut_to_fill):
    """Yield (example_id, start, length, sequence_id) per piece, given each example's loss mask."""

    def get_sizes(mask):
        return len(mask), 1, sum(mask)

    def fits(mask):
        return all(
            size <= available for size, available in zip(get_sizes(mask), free_capacity)
        )

    def score_example(example_id):
        return sum(
            size * available / limit**2
            for size, available, limit in zip(
                get_sizes(pending[example_id]), free_capacity, limits
            )
        )

    pending, sequence_id, free_capacity = dict(enumerate(masks)), 0, limits
    while pending:
        fitting_ids = [example_id for example_id, mask in pending.items() if fits(mask)]
        if not fitting_ids and not (cut_to_fill and all(free_capacity)):
            sequence_id, free_capacity = sequence_id + 1, limits
            continue
        mask = pending[best_id := max(fitting_ids or pending, key=score_example)]
        length = max(end for end in range(len(mask) + 1) if fits(mask[:end]))
        yield best_id, len(masks[best_id]) - len(mask), length, sequence_id
        free_capacity = [
            available - size
            for size, available in zip(get_sizes(mask[:length]), free_capacity)
        ]
        pending[best_id] = mask[length:]
        pending = {example_id: mask for example_id, mask in pending.items() if mask}


@pytest.mark.parametrize("cut_to_fill", [False, True])
def test_placement_matches_reference_heuristic(table, rng, cut_to_fill):
    conversations = [
        [(rng.randrange(15), rng.random() < 0.5) for _ in range(2)] for _ in range(150)
    ]
    masks = [
        [has_loss for count, has_loss in turns for _ in range(count + 1)]
        for turns in conversations
    ]
    rows = [
        (n, 0, [("a " * count, has_loss) for count, has_loss in turns])
        for n, turns in enumerate(conversations)
    ]
    schema = "example_id bigint, part int, turns array<struct<text:string,bears_loss:boolean>>"
    limits = SequenceLimits(64, 8, 32)
    pieces = pack(
        table(rows, schema).coalesce(1), tokenizer_file(), 2, limits, cut_to_fill
    )
    placements = to_multiset(
        pieces.select("example_id", "start", "length", "sequence_id")
    )
    assert placements == to_multiset(reference_packing(masks, limits, cut_to_fill))
    assert any(start for _, start, _, _ in placements) == cut_to_fill


def test_heuristic_is_close_to_brute_force_optimum():
    np_rng = np.random.default_rng(6)
    limits = (100, 3, 60)
    extra_bins = []
    assignments = np.array(list(product(*map(range, range(1, 9)))))
    for _ in range(25):
        token_counts = np_rng.integers(5, 70, 8)
        sizes = np.stack(
            [
                token_counts,
                np.ones(8, int),
                token_counts * np_rng.integers(0, 80, 8) // 100,
            ],
            1,
        )
        loads = (assignments[:, None, :] == np.arange(8)[:, None]) @ sizes
        min_bins = assignments[(loads <= limits).all(axis=(1, 2))].max(axis=1).min() + 1
        extra_bins.append(len(fill_bins(sizes, limits)) - min_bins)
    assert set(extra_bins) <= {0, 1} and np.mean(extra_bins) < 0.3


@pytest.mark.parametrize(
    "lengths", [[12] * 20_000, [2101] * 400, [3, 700, 2500, 4097, 9000] * 60]
)
def test_padding_is_under_one_percent_across_length_distributions(documents, lengths):
    docs = documents(
        (n, "a " * (length - 1)) for n, length in enumerate(lengths)
    ).repartition(30)
    pieces = pack_documents(docs).drop("ids").collect()
    assert sum(piece.length for piece in pieces) == sum(lengths)
    assert sum(lengths) > 0.99 * 4096 * len(
        validate_sequences(pieces, SequenceLimits())
    )


def test_split_documents_reassemble_to_original_token_ids(
    documents, rng, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "POOL_SEQUENCES", 3)
    texts = [
        None,
        "",
        *(c.random_text(rng, rng.choice([90, 500, 3000])) for _ in range(80)),
    ]
    pieces = pack_documents(documents(enumerate(texts))).collect()
    ids_by_doc = defaultdict(list)
    validate_sequences(pieces, SequenceLimits())
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(ids_by_doc[piece.doc_id]) and piece.length > 0
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == dict(enumerate(map(ids_of, texts)))


def test_examples_keep_all_distinct_turns_and_split_by_turn_count(table):
    rows = [
        (1, 255, "user", "why"),
        (1, 256, "assistant", "so"),
        (1, 10**12, "user", "ah"),
    ]
    rows += [
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, None, "c"),
        (2, 0, "user", "a"),
    ]
    rows += [(3, 7, "user", text) for text in "edcbaa"]
    examples = build_conversation_examples(
        table(rows, TURNS_SCHEMA), turns_per_example=3
    )
    assert to_multiset(
        examples.select("example_id", "part", "turns.text")
    ) == to_multiset(
        [
            (1, 0, ("why", "so", "ah")),
            (2, 0, (*"cab",)),
            (3, 0, (*"abc",)),
            (3, 1, (*"de",)),
        ]
    )
    assert build_conversation_examples(table([], TURNS_SCHEMA)).isEmpty()
