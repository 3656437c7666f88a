"""Tests for bottom-k fingerprints against exact shingle sets."""

import random

import numpy as np
from pyspark.sql.functions import col, length, lit

from logpulse.llm import fingerprints
from logpulse.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint,
    merge,
    merge_fingerprints,
    with_fingerprints,
)
from tests.comparison import assert_same_rows, physical_plan, sorted_rows
from tests.llm.corpora import (
    corpus,
    edge_case_documents,
    random_words,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import create_df


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def exact_similarity(left_text: str, right_text: str) -> tuple:
    left = shingles(left_text)
    right = shingles(right_text)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def estimate_similarity(spark, pairs: list[tuple], k: int = 64) -> list[tuple]:
    """Estimate (Jaccard similarity, containment of the first text, its distinct shingle count) for each pair."""
    pairs_df = create_df(
        spark,
        "id int, one string, other string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    left, right = col("one"), col("other")
    metrics = [
        fingerprints.estimate_jaccard(left, right, k),
        fingerprints.estimate_containment(left, right, k),
    ]
    sketch_df = pairs_df.withColumns(
        {name: fingerprint(name, k) for name in ("one", "other")}
    )
    return [
        row[1:]
        for row in sorted_rows(
            sketch_df.select("id", *metrics, fingerprints.distinct_shingles(left, k))
        )
    ]


def test_estimates_are_exact_for_short_texts(spark):
    pairs = [
        ("a b c d e f g", "A  b\nc d e f x"),
        ("a b", "a b"),
        ("a b", "b a"),
        ("a " * 50, "a a a a a b"),
    ]
    assert np.allclose(
        estimate_similarity(spark, pairs), [exact_similarity(*pair) for pair in pairs]
    )


def test_estimates_for_long_texts_are_unbiased_and_within_error_bounds(spark):
    rng, pairs = random.Random(3), []
    for _ in range(60):
        words = random_words(rng, 3_000)
        pairs.append(
            (
                " ".join(words[: rng.randint(1_000, 2_500)]),
                " ".join(words[rng.randint(0, 1_200) :]),
            )
        )
    actual = np.array(estimate_similarity(spark, pairs, k=256))
    expected = np.array([exact_similarity(*pair) for pair in pairs])
    errors = np.column_stack(
        [(actual - expected)[:, :2], actual[:, 2] / expected[:, 2] - 1]
    )
    assert (np.abs(errors.mean(axis=0)) < 0.025).all() and (
        errors.std(axis=0) < 1.25 / 256**0.5
    ).all()


def test_empty_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, " \n"), ("", "a b"), ("a b", None)]
    assert estimate_similarity(spark, pairs) == [
        (1.0, 1.0, 0.0),
        (0.0, 1.0, 0.0),
        (0.0, 0.0, 1.0),
    ]


def test_containment_is_null_when_other_text_is_much_larger(spark):
    words = random_words(random.Random(4), 20_000)
    [(_, containment, _)] = estimate_similarity(
        spark, [(" ".join(words[:5]), " ".join(words))], k=4
    )
    assert containment is None


def test_merged_chunk_fingerprints_match_full_text_fingerprint(spark):
    words = random_words(random.Random(5), 4_000)
    chunks = [
        (7, " ".join(words[start : start + 104])) for start in range(0, 4_000, 100)
    ]
    chunks_df = with_fingerprints(
        corpus(spark, [*chunks, chunks[0], (8, None), (None, "a b")])
    )
    full_text_df = with_fingerprints(
        corpus(spark, [(7, " ".join(words)), (8, ""), (None, "a b")])
    )
    assert_same_rows(
        merge_fingerprints(chunks_df, ["doc_id"]),
        full_text_df.select("doc_id", "fingerprint"),
    )
    halves = [
        fingerprint(lit(" ".join(half))) for half in (words[:2_004], words[2_000:])
    ]
    assert sorted_rows(
        full_text_df.filter(merge(*halves) == col("fingerprint")).select("doc_id")
    ) == [(7,)]


def test_preserves_edge_case_rows_and_avoids_python_udfs_and_shuffles(spark, data_root):
    rows = edge_case_documents()
    sketch_df = without_clashing_columns(
        with_fingerprints(with_clashing_columns(corpus(spark, rows)))
    )
    expected = [(*row, 16 * min(len(shingles(row[1])), 64)) for row in rows]
    assert_same_rows(
        sketch_df.select(
            "doc_id", "text", length(fingerprint_to_hex(col("fingerprint")))
        ),
        expected,
    )
    assert with_fingerprints(corpus(spark, [])).isEmpty()
    plan = physical_plan(
        with_fingerprints(
            spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
        )
    )
    assert "Python" not in plan and "Exchange" not in plan and plan.count("split(") == 1
