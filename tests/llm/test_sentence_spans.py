"""Test sentence-span deduplication against a brute-force search of all sentence spans."""

import random
import re
from itertools import accumulate

import numpy as np
import pytest

from logpulse.llm.sentence_spans import (
    SpanRule,
    cut_repeated_spans,
    drop_repeated_spans,
    split_sentences,
)
from logpulse.llm.shingles import extend_hashes
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    corpus,
    edge_case_documents,
    random_prose,
    random_words,
    with_clashing_columns,
    without_clashing_columns,
)


def prefix_hash(words: list[str]) -> int:
    return extend_hashes(0, np.frombuffer(" ".join(words).encode(), "<u8", 1))[0]


def all_spans(sentences: list[str], rule: SpanRule) -> list[tuple]:
    """Return (start word, end word, content) for all qualifying sentence spans and fallback word n-grams."""
    normalized = [" ".join(sentence.lower().split()) for sentence in sentences]
    words = " ".join(normalized).split()
    word_offsets = [0, *accumulate(len(sentence.split()) for sentence in normalized)]
    spans, fallback_starts = [], set()
    for first in range(len(normalized)):
        for end in range(first + 1, len(normalized) + 1):
            span = tuple(normalized[first:end])
            size = sum(len(sentence.encode()) + 1 for sentence in span)
            if size >= (
                rule.min_bytes if len(span) >= rule.sentences else rule.long_bytes
            ):
                spans.append((word_offsets[first], word_offsets[end], span))
    window_size = rule.passage_words
    ngram_size = rule.stand_in_words
    for start in range(len(words) - window_size + 1):
        if not any(
            start < first and end < start + window_size for first, end, _ in spans
        ):
            candidates = range(start, start + window_size - ngram_size + 1)
            fallback_starts.add(
                min(candidates, key=lambda i: prefix_hash(words[i : i + ngram_size]))
            )
    return spans + [
        (start, start + ngram_size, " ".join(words[start : start + ngram_size]))
        for start in sorted(fallback_starts)
    ]


def brute_force(rows: list[tuple], rule: SpanRule) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        sentences, removed_positions = split_sentences(text), set()
        for first, end, content in all_spans(sentences, rule):
            removed_positions.update(range(first, end) if content in seen else ())
            seen.add(content)
        words = [
            (index, word)
            for index, sentence in enumerate(sentences)
            for word in re.findall(r"\S+\s*", sentence)
        ]
        remaining = "".join(
            word for i, (_, word) in enumerate(words) if i not in removed_positions
        )
        results.append(
            (
                doc_id,
                remaining,
                len({words[i][0] for i in removed_positions}),
                len(text) - len(remaining),
            )
        )
    return results


def test_splits_sentences_on_terminators_and_line_breaks():
    sentences = [
        "Pi is 3.14, see a.b/c. ",
        '"Really?!" ',
        "No stop here\n\n  ",
        "下雨了。",
        "Rest",
    ]
    assert (
        split_sentences("".join(sentences)) == sentences and split_sentences("") == []
    )


@pytest.mark.parametrize(
    "rule",
    [
        SpanRule(),
        SpanRule(2, 1, 10_000),
        SpanRule(4, 60, 90),
        SpanRule(3, 9, 99, 12, 7),
    ],
)
def test_span_deduplication_matches_brute_force(spark, rule):
    rng = random.Random(6)
    sentence_pool = [
        " ".join(random_words(rng, length, "abcé"))
        for length in (1, 1, 2, 5, 9, 14, 22, 40)
    ]

    def random_text() -> str:
        sampled = [
            rng.choice([str, str.upper])(rng.choice(sentence_pool))
            for _ in range(rng.randint(0, 14))
        ]
        return "".join(
            sentence + rng.choice([". ", ".  ", ".\n"]) for sentence in sampled
        )

    rows = [(doc_id, random_text()) for doc_id in rng.sample(range(1_000), 60)]
    expected = brute_force(rows, rule)
    assert 10 < sum(row[2] > 0 for row in expected) < 60
    assert_same_rows(cut_repeated_spans(corpus(spark, rows), rule), expected)


def test_shared_passage_is_kept_only_in_first_document(spark):
    rng = random.Random(7)
    passage = random_prose(rng, 7)
    contexts = [(random_prose(rng, 2), random_prose(rng, 2)) for _ in range(300)]
    rows = [
        (doc_id, f"{before} {passage} {after} Yes. No. Maybe.")
        for doc_id, (before, after) in enumerate(contexts)
    ]
    expected = [
        rows[0],
        *[(doc_id, text.replace(f"{passage} ", "")) for doc_id, text in rows[1:]],
    ]
    assert (
        sorted_rows(drop_repeated_spans(corpus(spark, [*rows, (300, passage)])))
        == expected
    )


@pytest.mark.parametrize("stops", [0, 0.02, 0.1, 0.5])
def test_detects_51_word_duplicates_regardless_of_sentence_boundaries_and_keeps_unique_words(
    spark, stops
):
    rng = random.Random(9)

    def random_text(count: int, letters: str) -> str:
        words = random_words(rng, count, letters)
        return "".join(
            word + (rng.choice([". ", "\n"]) if rng.random() < stops else " ")
            for word in words
        )

    def extract_context_words(text: str) -> list[str]:
        return re.findall("[n-z]+", text)

    passages = [random_text(51, "abcdefghijklm").rstrip() for _ in range(100)]
    contexts = [
        [random_text(rng.randint(0, 60), "nopqrstuvwxyz") for _ in range(2)]
        for _ in range(200)
    ]
    rows = [
        (doc_id, f"{before}{passages[doc_id % 100]} {after}")
        for doc_id, (before, after) in enumerate(contexts)
    ]
    deduplicated = sorted_rows(
        cut_repeated_spans(corpus(spark, rows)).select("doc_id", "text")
    )
    assert deduplicated[:100] == rows[:100]
    assert not any(
        passage in text
        for passage, (_, text) in zip(passages, deduplicated[100:], strict=True)
    )
    assert [extract_context_words(text) for _, text in deduplicated] == [
        extract_context_words(text) for _, text in rows
    ]


def test_deduplicates_long_unpunctuated_text_with_blank_lines_and_unicode_spaces(spark):
    words = random_words(random.Random(10), 30_000)
    rows = [(1, " ".join(words)), (2, "\n \n" + "\u2003".join(["MINE", *words, "TOO"]))]
    first, second = (
        text for _, text in sorted_rows(drop_repeated_spans(corpus(spark, rows)))
    )
    assert first == rows[0][1]
    assert (
        second.startswith("\n \nMINE\u2003")
        and second.endswith("\u2003TOO")
        and len(second.split()) <= 40
    )


def test_edge_case_rows_are_unchanged(spark):
    rows = edge_case_documents()
    rows.append((None, rows[4][1]))
    documents = with_clashing_columns(corpus(spark, rows))
    assert_same_rows(
        without_clashing_columns(cut_repeated_spans(documents)),
        [(*row, 0, 0) for row in rows],
    )
    assert_same_rows(without_clashing_columns(drop_repeated_spans(documents)), rows)
    assert cut_repeated_spans(corpus(spark, [])).isEmpty()


def test_removes_same_spans_from_duplicate_rows(spark):
    passage = random_prose(random.Random(8), 6)
    rows = [(1, passage), *[(2, f"Mine. {passage}")] * 2, (2, "Other.")]
    assert_same_rows(
        drop_repeated_spans(corpus(spark, rows)),
        [rows[0], (2, "Mine. "), (2, "Mine. "), rows[3]],
    )
