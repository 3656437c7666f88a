"""Tests for language identification on held-out documents and synthetic languages."""

import random

import pytest

from logpulse.llm import plans
from logpulse.llm.language import (
    TrainingConfig,
    identify_languages,
    subword_buckets,
    train_language_model,
)
from tests.comparison import assert_same_rows, sorted_rows
from tests.llm.corpora import (
    corpus,
    edge_case_documents,
    random_prose,
    with_clashing_columns,
    without_clashing_columns,
)
from tests.samples import create_df

EXAMPLE_SCHEMA = "lang string, text string"
# Synthetic languages with mostly overlapping alphabets.
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeoklmprt", "cc": "aeuéklmvs"}
QUICK_TRAINING = TrainingConfig(max_examples=600, steps=600)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    class_sizes = {"aa": 2_000, "bb": 300, "cc": 40}
    rows = [
        (lang, random_prose(rng, rng.randint(1, 9), ALPHABETS[lang]))
        for lang in class_sizes
        for _ in range(class_sizes[lang])
    ]
    rows += [(None, "no language"), ("zz", None), ("zz", "12 !"), *[rows[0]] * 500]
    return train_language_model(
        with_clashing_columns(create_df(spark, EXAMPLE_SCHEMA, rows)), QUICK_TRAINING
    )


def test_subwords_do_not_cross_word_boundaries():
    assert len(subword_buckets("ab")) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )
    assert sorted(subword_buckets("AB,  é7ab")) == sorted(
        [*subword_buckets("ab")] * 2 + [*subword_buckets("é")]
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = plans.read_table(spark, data_dir, "documents").select("doc_id", "lang")
    held_out = (
        plans.document_languages(spark, data_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    accuracy = (held_out.lang_pred == held_out.lang).mean()
    assert len(held_out) > 200 and accuracy >= 0.98
    assert (
        held_out.score.mean() == pytest.approx(accuracy, abs=0.03)
        and held_out.rejected.mean() < 0.04
    )


def test_learns_rare_language_despite_class_imbalance(model):
    rng = random.Random(10)
    assert model.languages == tuple(ALPHABETS)
    for lang, alphabet in ALPHABETS.items():
        predictions = [model.guess(random_prose(rng, 8, alphabet)) for _ in range(50)]
        assert {pred[0] for pred in predictions} == {lang} and sum(
            pred[2] for pred in predictions
        ) <= 8


def test_rejects_unknown_scripts_and_evenly_mixed_languages(model):
    rng = random.Random(11)
    mixed_text = " ".join(
        random_prose(rng, 30, alphabet) for alphabet in ALPHABETS.values()
    )
    assert (
        model.guess(random_prose(rng, 10, "абвгдежзик"))[2]
        and model.guess(mixed_text)[2]
    )


def test_prediction_uses_full_text(model):
    rng = random.Random(12)
    assert (
        model.guess(
            random_prose(rng, 1_000, ALPHABETS["aa"])
            + random_prose(rng, 6_000, ALPHABETS["bb"])
        )[0]
        == "bb"
    )


def test_handles_edge_case_documents(spark, model):
    rows = [*edge_case_documents(), (7, "12 + 3 = 15 €")]
    actual = without_clashing_columns(
        identify_languages(with_clashing_columns(corpus(spark, rows)), model)
    )
    assert_same_rows(actual.select("doc_id", "text"), rows)
    for _, text, lang, score, rejected in sorted_rows(actual):
        if any(map(str.isalpha, text or "")):
            assert lang in ALPHABETS and 0 < score <= 1
        else:
            assert (lang, score, rejected) == ("und", 0, True)
    assert identify_languages(corpus(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("examples", "guess"),
    [([], ("und", 0, True)), ([("aa", "sika")], ("aa", 1, False))],
)
def test_trains_on_zero_or_one_example(spark, examples, guess):
    assert (
        train_language_model(
            create_df(spark, EXAMPLE_SCHEMA, examples), QUICK_TRAINING
        ).guess("word")
        == guess
    )
