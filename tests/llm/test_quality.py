"""Test the quality ranker's held-out accuracy and edge case handling."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from logpulse.llm import plans
from logpulse.llm.quality import (
    drop_low_quality,
    fit_ranker,
    preference_pairs,
    score_threshold,
)
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    corpus,
    junk,
    edge_case_documents,
    random_prose,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import create_df

LABELS = "doc_id bigint, quality int"
PAIRS = "winner bigint, loser bigint"


def mixed_quality_documents(seed: int, count: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fourth document is junk."""
    rng = random.Random(seed)
    return [
        (doc_id, random_prose(rng, rng.randint(1, 12)) if doc_id % 4 else junk(rng))
        for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def ranker(spark):
    labels = create_df(
        spark, LABELS, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )
    return fit_ranker(
        with_clashing_columns(corpus(spark, mixed_quality_documents(1, 200))),
        preference_pairs(labels),
    )


def test_held_out_documents_are_classified_accurately(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    scores = plans.quality_scores(spark, data_dir)
    assert (
        scores.where("score BETWEEN 0 AND 1").count()
        == plans.read_table(spark, data_dir, "documents").count()
    )
    held_out = (
        scores.where("held_out")
        .join(plans.read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert len(held_out) > 50
    assert (
        (held_out.predicted == held_out.quality).mean()
        >= 0.97
        <= (held_out.kept == held_out.quality).mean()
    )


def test_held_out_labels_do_not_leak_into_training(spark):
    documents = corpus(spark, mixed_quality_documents(2, 100))
    labels = create_df(
        spark, LABELS, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)]
    )
    flipped = labels.withColumn(
        "quality", expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    )
    assert np.array_equal(
        *(
            plans.train_quality_ranker(documents, labels_df).weights
            for labels_df in (labels, flipped)
        )
    )


def test_learns_ranking_from_preferences_between_adjacent_grades(spark):
    rng = random.Random(3)

    def generate_graded_text(doc_id: int) -> str:
        words = random_prose(rng, 30).split()
        return " ".join(
            f"{word}##" if position % 4 < doc_id % 5 else word
            for position, word in enumerate(words)
        )

    documents = corpus(
        spark, [(doc_id, generate_graded_text(doc_id)) for doc_id in range(155)]
    )
    model = fit_ranker(
        documents,
        create_df(spark, PAIRS, [(i, i + 1) for i in range(150) if i % 5 < 4]),
    )
    held_out_scores = [
        score
        for _, score in sorted_rows(
            documents.where("doc_id >= 150").select("doc_id", model.score())
        )
    ]
    assert held_out_scores == sorted(set(held_out_scores), reverse=True)


def test_preference_pairs_use_bounded_sample_of_valid_labels(spark):
    rows = [
        *[(doc_id, doc_id % 2) for doc_id in range(500)],
        (None, 1),
        (501, None),
        (502, 7),
    ]
    pairs = sorted_rows(
        preference_pairs(
            create_df(spark, LABELS, rows * 2), max_labelled=40, matchings=3
        )
    )
    assert len(pairs) == 60 and len({doc_id for pair in pairs for doc_id in pair}) == 40
    assert all(
        (winner % 2, loser % 2) == (1, 0) and max(winner, loser) < 500
        for winner, loser in pairs
    )


@pytest.mark.parametrize(
    ("share", "threshold"), [(0, 0.1), (0.19, 0.1), (0.2, 0.5), (0.79, 0.5), (0.8, 0.9)]
)
def test_threshold_is_exact_quantile_and_does_not_split_ties(spark, share, threshold):
    assert (
        score_threshold(
            create_df(spark, "score double", [(0.1,), (0.5,), (0.5,), (0.5,), (0.9,)]),
            share,
        )
        == threshold
    )


def test_default_threshold_adapts_to_low_quality_fraction(spark, ranker):
    rows = mixed_quality_documents(4, 120)
    clean_rows = [row for row in rows if row[0] % 4]
    for input_rows in (rows, clean_rows):
        filtered_df = drop_low_quality(
            with_clashing_columns(corpus(spark, input_rows)), ranker
        )
        assert_same_rows(without_clashing_columns(filtered_df), clean_rows)
    assert drop_low_quality(
        corpus(spark, rows), ranker, reject_share=0.5
    ).count() == pytest.approx(60, abs=1)


def test_scores_edge_case_rows(spark, ranker):
    scored = sorted_rows(
        corpus(spark, edge_case_documents()).select("text", ranker.score())
    )
    score_by_text = dict(scored)
    assert (
        len(scored) == len(edge_case_documents())
        and score_by_text[None] == score_by_text[""]
    )
    assert all(0 <= score == score_by_text[text] <= 1 for text, score in scored)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)], [(98, 1), (99, 0)]])
def test_keeps_all_documents_without_valid_training_pairs(spark, labels):
    documents = corpus(spark, edge_case_documents())
    neutral_ranker = fit_ranker(
        documents, preference_pairs(create_df(spark, LABELS, labels))
    )
    assert_same_rows(drop_low_quality(documents, neutral_ranker), edge_case_documents())
    assert drop_low_quality(corpus(spark, []), neutral_ranker).isEmpty()
