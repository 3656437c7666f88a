"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from logpulse.llm import near_duplicates as module
from logpulse.llm.minmax_hash import MinMaxHasher
from logpulse.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm import corpora
from tests.llm.corpora import (
    LOWER_ASCII,
    corpus,
    edge_case_documents,
    random_words,
    with_clashing_columns,
)


def shingles(text: str | None, size: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force(
    rows: list[tuple], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text, shingle_size)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            left
            and None not in (left_id, right_id)
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingle_set),
            min(clusters[doc_id]),
            doc_id == min(clusters[doc_id]),
        )
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), num_edits), random_words(rng, num_edits))
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


@pytest.fixture(scope="module")
def families() -> list[tuple]:
    """Return near-threshold variants, a long chain of cumulative edits, many exact duplicates and unrelated texts."""
    rng = random.Random(16)
    base = random_words(rng, 150)
    chain = [random_words(rng, 150)]
    while len(chain) < 40:
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, base, rng.randint(2, 3)) for _ in range(120)),
        *chain,
        *[random_words(rng, 9)] * 90,
    ]
    texts += [random_words(rng, rng.randint(1, 60)) for _ in range(50)]
    return list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(("block_shingles", "passes"), [(10**6, 1), (2_000, 2)])
def test_matches_brute_force_regardless_of_block_size(
    spark, monkeypatch, families, block_shingles, passes
):
    calls, original_confirm = [], module._confirm
    monkeypatch.setattr(
        module, "_confirm", lambda *args: calls.append(1) or original_confirm(*args)
    )
    expected = brute_force(families)
    assert 60 < sum(row[-1] for row in expected) < 160
    assert_same_rows(
        find_near_duplicates(corpus(spark, families), block_shingles=block_shingles),
        expected,
    )
    assert len(calls) == passes


def test_large_cluster_is_connected_without_pairwise_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(module, "_block_pairs", None)
    rng = random.Random(17)
    base = random_words(rng, 200)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, 1))) for doc_id in range(2_000)
    ]
    cluster_sizes = (
        find_near_duplicates(corpus(spark, rows), block_shingles=20_000)
        .groupBy("component_id")
        .count()
    )
    assert sorted_rows(cluster_sizes) == [(0, 2_000)]


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    at_threshold = random_words(random.Random(18), 102)
    below_threshold = random_words(random.Random(19), 102)
    texts = [
        *map(
            " ".join,
            (at_threshold, at_threshold[:87], below_threshold, below_threshold[:86]),
        ),
        "É b",
        "É\x0bB ",
        "é b",
        "É\xa0b",
    ]
    actual = find_near_duplicates(
        corpus(spark, list(enumerate(texts))), MinMaxHasher(shingle_words=3, percent=85)
    )
    assert [row[2] for row in sorted_rows(actual)] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_signatures_are_unbiased_with_lower_variance_than_minhash():
    rng = np.random.default_rng(20)
    hasher = MinMaxHasher()
    unions = rng.integers(2**64, size=(4_000, 4), dtype=np.uint64)
    agreement = np.array(
        [hasher.signature(union[:3]) == hasher.signature(union[1:]) for union in unions]
    )
    assert agreement.mean() == pytest.approx(0.5, abs=0.003)
    assert agreement.mean(axis=1).var() < 0.8 * 0.25 / agreement.shape[1]


def test_handles_edge_case_documents(spark):
    rows = edge_case_documents()
    rows += [
        (9, rows[3][1] + " more"),
        (10, rows[7][1]),
        (None, rows[4][1]),
        (11, None),
        (12, ""),
        (13, "ONE"),
    ]
    documents = with_clashing_columns(corpus(spark, rows))
    assert_same_rows(find_near_duplicates(documents), brute_force(rows))
    expected = [
        row for row in set(rows) if row[0] not in (9, 10, 13) and row != max(rows[6:8])
    ]
    assert_same_rows(
        corpora.without_clashing_columns(drop_near_duplicates(documents)), expected
    )


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()
