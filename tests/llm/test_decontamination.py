"""Tests for the positional index and decontamination against a brute-force sliding-window reference."""

import random
import re
from functools import partial

import pytest

from logpulse.llm import decontamination, frames, postings
from logpulse.llm.decontamination import measure_contamination, drop_contaminated
from logpulse.llm.postings import build_postings, find_phrases, words
from logpulse.operators.joins import Lookup
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    LOWER_ASCII,
    corpus,
    edge_case_documents,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple:
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_ASCII)
        )
    )


def brute_force(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tokens[start : start + window], set()).add(
                item_id
            )
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(tokens) - size + 1):
                if tokens[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[tokens[start : start + size]]
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return results


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_finds_all_matches_with_high_frequency_words(
    spark, monkeypatch, broadcast_bytes
):
    for module in (decontamination, frames, postings):
        monkeypatch.setattr(
            module, "Lookup", partial(Lookup, broadcast_bytes=broadcast_bytes)
        )
    rng = random.Random(15)

    def generate_text(max_words: int) -> str:
        sampled_words = rng.choices(
            ["the", "The", "of", "é", "É", "Aé", "7", "a\xa0b"],
            k=rng.randint(2, max_words),
        )
        return "".join(
            word + rng.choice([" ", "_", ", ", "\n"]) for word in sampled_words
        )

    rows = [(i, generate_text(40)) for i in range(150)]
    items = [(i % 9, generate_text(8)) for i in range(12)]
    expected = brute_force(rows, items, 4)
    assert 30 < sum(row[-1] for row in expected) < 145
    assert_same_rows(
        measure_contamination(
            corpus(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items), window=4
        ),
        expected,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rows = edge_case_documents()
    items = [
        (1, rows[3][1][-200:]),
        (2, rows[4][1]),
        (None, rows[6][1]),
        (3, rows[8][1].upper()),
        (4, "ONE"),
    ]
    items += [items[1], (5, None), (6, "?!"), (7, "nowhere to be seen")]
    documents, benchmark = map(
        with_clashing_columns,
        (corpus(spark, rows), create_df(spark, BENCHMARK_SCHEMA, items)),
    )
    expected = brute_force(rows, items, 10)
    assert_same_rows(measure_contamination(documents, benchmark), expected)
    clean_rows = [row for row, result in zip(rows, expected) if not result[-1]]
    assert len(clean_rows) == 6
    assert_same_rows(
        without_clashing_columns(drop_contaminated(documents, benchmark)), clean_rows
    )


def test_handles_empty_corpus_or_benchmark(spark):
    assert sorted_rows(
        measure_contamination(
            corpus(spark, [(1, "a b")]), create_df(spark, BENCHMARK_SCHEMA, [])
        )
    ) == [(1, 2, 0, [], False)]
    assert measure_contamination(
        corpus(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    ).isEmpty()


def test_proximity_search_allows_insertions_and_transpositions_but_not_deletions(spark):
    texts = [
        "x rare a b c",
        "rare a x b c",
        "rare b a c",
        "rare a x x x b c",
        "rare a b x",
        "a b c " * 9,
    ]
    index = build_postings(corpus(spark, list(enumerate(texts))))
    phrases = create_df(
        spark, "phrase int, text string", [(1, "Rare, a b c")]
    ).withColumn("words", words("text"))
    matches = [(0, 1, 4, 0), (1, 0, 4, 1), (2, 0, 3, 1), (3, 0, 6, 3)]
    for slop in (0, 1, 3):
        actual = find_phrases(index, phrases, slop).select(
            "doc_id", "first", "last", "drift"
        )
        assert sorted_rows(actual) == [match for match in matches if match[-1] <= slop]
