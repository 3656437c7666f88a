"""Bradley-Terry quality ranker: learn document strengths from preference pairs and filter at a score quantile.

A document's strength is a linear function of features of its full text, and the probability that one document is
preferred to another is the logistic function of the difference of their strengths. The weights are fitted on a
bounded number of pairs. Scores and the quantile are computed over all documents without shuffling any text.

Null text is scored as empty, and identical texts get identical scores. Scores do not depend on ids, so rows with a
null or duplicate id are scored like any other. Without a valid pair, every score is 0.5 and nothing is rejected.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from logpulse.llm.frames import semi_join, sample_per_class
from logpulse.llm.shingles import hash_all, shingle_set, split_words
from logpulse.llm.text import sanitize_text
from logpulse.workspace import materialize

MAX_LABELLED = 20_000
MAX_PAIRS = 50_000

# Character classes whose ratios in a text are used as features: uppercase letters, digits, whitespace, prose
# punctuation, emphatic punctuation and all other symbols.
_PROSE_MARKS, _LOUD_MARKS = ".,;:'\"()-", "!?"
_SYMBOLS = "".join(
    char for char in punctuation if char not in _PROSE_MARKS + _LOUD_MARKS
)
_CHAR_CLASSES = (
    ascii_uppercase,
    digits,
    whitespace,
    _PROSE_MARKS,
    _LOUD_MARKS,
    _SYMBOLS,
)
_CHAR_CLASS_MASKS = np.array(
    [[chr(byte) in char_class for byte in range(256)] for char_class in _CHAR_CLASSES],
    float,
)

# Log-odds are quantized so that a histogram of at most 15,361 scores gives exact quantiles for any corpus.
_MAX_LOG_ODDS = 30
_STEPS_PER_LOG_ODD = 256
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranker with strength `features @ weights`, calibrated to log-odds by `slope` and `intercept`."""

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is the preferred one in a pair, which increases with its strength."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            log_odds = (
                self.slope * (_build_feature_matrix(texts) @ self.weights)
                + self.intercept
            )
            quantized = np.round(
                np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS) * _STEPS_PER_LOG_ODD
            )
            return pa.array(_logistic(quantized / _STEPS_PER_LOG_ODD))

        return quality_score(sanitize_text(text).cast("binary"))


def text_features(text: bytes) -> np.ndarray:
    """Compute language-agnostic quality features: character class ratios, word lengths and repetition."""
    words = split_words(text)
    hashes = hash_all(words)
    num_words = max(len(words), 1)
    lengths = np.fromiter(map(len, words), int, len(words))
    lines = [line for line in text.splitlines() if line]
    char_ratios = (
        _CHAR_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / max(len(text), 1)
    )
    dup_ngram_ratios = [
        max(len(words) - n + 1 - len(shingle_set(hashes, n)), 0) / num_words
        for n in (1, 3)
    ]
    adjacent_dup_ratio = np.count_nonzero(hashes[1:] == hashes[:-1]) / num_words
    dup_line_ratio = (len(lines) - len(set(lines))) / max(len(lines), 1)
    short_ratio = np.count_nonzero(lengths <= 3) / num_words
    long_ratio = np.count_nonzero(lengths >= 20) / num_words
    log_sizes = np.log1p([len(words), lengths.sum() / num_words]) / 10
    return np.array(
        [
            *char_ratios,
            *dup_ngram_ratios,
            adjacent_dup_ratio,
            dup_line_ratio,
            short_ratio,
            long_ratio,
            *log_sizes,
        ]
    )


FEATURES = len(text_features(b""))


def preference_pairs(
    labels: DataFrame, max_labelled: int = MAX_LABELLED, matchings: int = 5
) -> DataFrame:
    """Build (winner, loser) id pairs from (doc_id, quality) labels, pairing quality 1 with quality 0.

    A sample of at most `max_labelled` labels is paired at random in each of `matchings` rounds. Labels with any
    other quality or a null id are ignored.
    """
    valid_labels = labels.select("doc_id", "quality").filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    )
    random_window = Window.partitionBy("matching", "quality").orderBy(
        xxhash64("doc_id", "matching")
    )
    winner, loser = (
        F.max(when(col("quality") == quality, col("doc_id"))) for quality in (1, 0)
    )
    return (
        sample_per_class(valid_labels, "quality", max_labelled)
        .withColumn("matching", explode(sequence(lit(1), lit(matchings))))
        .withColumn("seat", row_number().over(random_window))
        .groupBy("matching", "seat")
        .agg(winner.alias("winner"), loser.alias("loser"))
        .select("winner", "loser")
        .dropna()
    )


def fit_ranker(
    documents: DataFrame,
    pairs: DataFrame,
    max_pairs: int = MAX_PAIRS,
    l2_penalty: float = 0.01,
) -> QualityRanker:
    """Fit the ranker on at most `max_pairs` of the (winner, loser) `pairs`, sampled by hash.

    Pairs that reference an unknown document are ignored. If several texts share an id, only one of them is used.
    """

    @arrow_udf("array<double>")
    def quality_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_build_feature_matrix(texts)), pa.list_(pa.float64()))

    pair_cols = ["winner", "loser"]
    sampled = materialize(
        pairs.select(*pair_cols).dropna().orderBy(xxhash64(*pair_cols)).limit(max_pairs)
    )
    paired_docs = semi_join(
        documents, sampled.select(explode(array(*pair_cols)).alias("doc_id"))
    )
    featurized = paired_docs.select(
        "doc_id", quality_features(sanitize_text().cast("binary")).alias("features")
    )
    features = dict(featurized.groupBy("doc_id").agg(F.min("features")).collect())
    valid_pairs = sorted(
        pair
        for pair in sampled.collect()
        if pair.winner in features and pair.loser in features
    )
    if not valid_pairs:
        return QualityRanker(np.zeros(FEATURES))
    winners, losers = (
        np.array([features[doc_id] for doc_id in doc_ids])
        for doc_ids in zip(*valid_pairs)
    )
    weights = _minimize_logistic_loss(winners - losers, l2_penalty)
    positives, negatives = (
        np.column_stack([matrix @ weights, np.ones(len(matrix))])
        for matrix in (winners, losers)
    )
    return QualityRanker(
        weights,
        *_minimize_logistic_loss(np.vstack([positives, -negatives]), l2_penalty),
    )


def score_threshold(scores: DataFrame, reject_share: float | None = None) -> float:
    """Return the lowest score to keep: the `reject_share` quantile of the ranker's scores in the `score` column.

    Ties are kept together, so at most that fraction falls below the threshold. The default is the fraction of this
    corpus expected to be low quality, one minus the mean score; a fixed fraction would over-filter a clean corpus.
    """
    if reject_share is not None and not 0 <= reject_share < 1:
        raise ValueError("reject_share must be at least 0 and below 1")
    histogram = sorted(scores.groupBy("score").count().collect())
    if not histogram:
        return 0.0
    values, counts = map(np.array, zip(*histogram))
    num_to_reject = (
        (1 - values) @ counts if reject_share is None else reject_share * counts.sum()
    )
    return float(
        values[np.searchsorted(counts.cumsum()[:-1], num_to_reject, side="right")]
    )


def drop_low_quality(
    documents: DataFrame, ranker: QualityRanker, reject_share: float | None = None
) -> DataFrame:
    """Keep the documents that score at least `score_threshold`. Scoring twice is cheaper than moving the texts once."""
    threshold = score_threshold(
        documents.select(ranker.score().alias("score")), reject_share
    )
    return documents.filter(ranker.score() >= threshold)


def _build_feature_matrix(texts: Iterable[pa.Scalar]) -> np.ndarray:
    return np.array([text_features(text.as_py()) for text in texts]).reshape(
        -1, FEATURES
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimize_logistic_loss(features: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Fit weights that minimize sum(log(1 + exp(-features @ weights))) plus an L2 penalty, by damped Newton steps."""

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -features @ candidate).sum()
            + l2_penalty * (candidate @ candidate) / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        residuals = _logistic(-features @ weights)
        hessian = (
            features.T * (residuals * (1 - residuals))
        ) @ features + l2_penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ residuals - l2_penalty * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights
