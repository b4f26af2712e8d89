"""Tests for span deduplication against a brute-force search over all sentence ranges."""

from itertools import accumulate

import pytest

from callsift.llm.repeated_spans import (
    SpanRule,
    remove_repeated_spans,
    deduplicate_documents,
)
from callsift.operators import lookup
from tests.builders import to_multiset, collect_sorted
from tests.llm import corpora as c


def meets_span_threshold(span, rule):
    word_count = len(" ".join(span).split())
    return word_count >= (
        rule.min_words if len(span) >= rule.sentences else rule.long_words
    )


def find_minimal_spans(sentences, rule):
    """Return comparison text and sentence indices for passages containing no qualifying span."""
    words = " ".join(sentences).split()
    sentence_indices = [
        index for index, sentence in enumerate(sentences) for _ in sentence.split()
    ]
    ranges = set()
    for start in range(len(words) - rule.passage_words + 1):
        window = sentence_indices[start : start + rule.passage_words]
        if not meets_span_threshold(sentences[window[0] + 1 : window[-1]], rule):
            head_trim, tail_trim = (
                window.count(window[edge]) % rule.edge_words for edge in (0, -1)
            )
            ranges.add((start + head_trim, start + rule.passage_words - tail_trim))
    return [
        (" ".join(words[start:end]), sentence_indices[start:end])
        for start, end in sorted(ranges)
    ]


def brute_force_span_dedup(docs, rule):
    seen = set()
    for doc_id, sentences in sorted(docs):
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                if meets_span_threshold(span, rule):
                    removed_indices.update(range(start, end) if span in seen else ())
                    seen.add(span)
        for passage, sentence_indices in find_minimal_spans(sentences, rule):
            removed_indices.update(sentence_indices if passage in seen else ())
            seen.add(passage)
        deduped_text = " ".join(
            sentence
            for index, sentence in enumerate(sentences)
            if index not in removed_indices
        )
        yield doc_id, deduped_text, len(removed_indices), sum(
            len(sentences[index].split()) for index in removed_indices
        )


@pytest.mark.parametrize(
    ("rule", "limit"), [(SpanRule(), 2**20), (SpanRule(2, 1, 99), -1)]
)
def test_keeps_only_first_occurrence_of_each_span(
    documents, rng, monkeypatch, rule, limit
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", limit)
    sentence_pool = [
        c.random_text(rng, count) + "."
        for count in (1, 1, 2, 3, 5, 8, 9, 12, 17, 29, 30)
    ]
    docs = [
        (n, rng.choices(sentence_pool, k=rng.randrange(14)))
        for n in rng.sample(range(999), 200)
    ]
    df = documents((n, " ".join(sentences)) for n, sentences in docs)
    assert to_multiset(remove_repeated_spans(df, rule)) == to_multiset(
        brute_force_span_dedup(docs, rule)
    )


def test_formatting_is_ignored_when_matching_and_preserved_in_output(documents):
    expected_by_input = {
        'One two. "Three?" Four\nfive': 'One two. "Three?" Four\nfive',
        'Intro. ONE  two.\t"three?" four\n\nNext 3.5 line.': "Intro.\n\nNext 3.5 line.",
        'Head\n\nOne two. "Three?" Tail.': "Head\n\nTail.",
        'Start. One two. "Three?"': "Start.",
        "甲乙。丙丁！戊。": "甲乙。丙丁！戊。",
        "己。甲乙。丙丁！庚": "己。庚",
    }
    deduped_df = remove_repeated_spans(
        documents(enumerate(expected_by_input)), SpanRule(2, 2, 99)
    )
    assert collect_sorted(deduped_df, "doc_id", "text") == list(
        expected_by_input.values()
    )


def test_detects_unpunctuated_passage_near_end_of_long_text(documents, rng):
    passage = c.random_text(rng, 51)
    prefix = c.random_text(rng, 200_000)
    docs = documents(
        [(1, f"so {passage}"), (2, f"{prefix} {passage} {c.random_text(rng, 30)}")]
    )
    first, second = collect_sorted(
        remove_repeated_spans(docs), "doc_id", "text", "removed_words"
    )
    assert first == (f"so {passage}", 0)
    assert second[0].startswith(prefix) and 30 <= second[1] <= 51


def test_removes_fifty_word_duplicates_regardless_of_sentence_boundaries(
    documents, rng
):
    def make_punctuated_text(word_count, max_sentence_words):
        words = c.words(rng, word_count)
        for index in accumulate(
            rng.randint(1, max_sentence_words) for _ in range(word_count)
        ):
            if index < word_count:
                words[index] += "."
        return " ".join(words)

    passages = [
        make_punctuated_text(50, max_sentence_words)
        for max_sentence_words in range(2, 122)
    ]
    texts = [
        f"{make_punctuated_text(70, 60)} {passage} {make_punctuated_text(70, 60)}"
        for passage in passages * 2
    ]
    deduped_texts = collect_sorted(
        remove_repeated_spans(documents(enumerate(texts))), "doc_id", "text"
    )
    assert deduped_texts[: len(passages)] == texts[: len(passages)]
    for passage, text, deduped_text in zip(
        passages, texts[len(passages) :], deduped_texts[len(passages) :]
    ):
        assert (
            passage not in deduped_text
            and len(text.split()) - len(deduped_text.split()) >= 20
        )


def test_keeps_edge_case_rows_and_drops_documents_emptied_by_dedup(documents, rng):
    text = c.random_text(rng, 35) + "."
    rows = [
        (None, text),
        (2, text),
        (1, text),
        *c.EDGE_CASE_ROWS,
        (1, text),
        (3, f"Mine. {text}"),
    ]
    docs = c.with_conflicting_columns(documents(rows))
    deduped_df = deduplicate_documents(docs)
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        [(1, text)] * 2 + [(3, "Mine."), *c.EDGE_CASE_ROWS]
    )
    assert deduped_df.columns == docs.columns and c.preserves_conflicting_columns(
        deduped_df
    )
    assert remove_repeated_spans(documents([])).isEmpty()
    assert to_multiset(remove_repeated_spans(documents([(1, None)]))) == {
        (1, None, 0, 0): 1
    }
