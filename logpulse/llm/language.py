"""Language identification using averaged embeddings of hashed subwords and a linear softmax classifier.

The model follows Joulin et al., "Bag of tricks for efficient text classification" (2017). It is trained by stochastic
gradient descent on a bounded sample and calibrated on a holdout split of that sample: temperature scaling turns scores
into probabilities, and a threshold rejects predictions that are less confident than nearly all correct holdout
predictions. Inference averages over every subword of the full text and requires no shuffle.

Null texts and texts without letters are labeled `und` with score 0, as is every text if the training set was empty.
Predictions depend only on the text, so duplicate rows get the same result. Ties go to the language that sorts first.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from logpulse.llm.frames import temp_column_name, sample_per_class
from logpulse.llm.text import sanitize_text

UNDETERMINED = "und"

_BUCKET_BITS = 17
_DIMENSIONS = 16
_LONGEST_SUBWORD = 4
_SUBWORD_BATCH_SIZE = 2**14
# The 32-bit golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEMPERATURES = np.geomspace(0.05, 20, 121)
_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for sampling, training and calibration.

    The sample has at most `max_examples` texts, with an equal quota per language. Each text is represented by `draws`
    subwords sampled from its full length, so the sample takes 4 * max_examples * draws bytes regardless of text length.
    Each step uses `batch` examples with `glimpse` subwords each, which makes the model robust to short texts. Every
    `hold_back`-th example of a language is held out for calibration, and `false_rejections` is the fraction of correct
    holdout predictions that the threshold may reject.
    """

    max_examples: int = 12_000
    draws: int = 512
    steps: int = 3_000
    batch: int = 32
    glimpse: int = 48
    learning_rate: float = 2.0
    hold_back: int = 8
    false_rejections: float = 0.005
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.5

    def guess(self, text: str) -> tuple[str, float, bool]:
        """Return the most likely language, its probability, and whether that is below the rejection threshold."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        buckets = subword_buckets(text)
        embedding_sum = np.zeros(_DIMENSIONS)
        for start in range(0, len(buckets), _SUBWORD_BATCH_SIZE):
            vectors = self.embeddings.take(
                buckets[start : start + _SUBWORD_BATCH_SIZE], axis=0
            )
            embedding_sum += np.einsum("ij->j", vectors)
        probs = _softmax(embedding_sum / len(buckets) @ self.weights / self.temperature)
        return (
            self.languages[probs.argmax()],
            probs.max(),
            bool(probs.max() < self.threshold),
        )


def subword_buckets(text: str) -> np.ndarray:
    """Return the hash bucket of every character n-gram (n = 1 to 4) within a word, treating word boundaries as spaces.

    Words are lowercased and delimited by non-letter ASCII characters.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    in_word = (code_points > 127) | (
        (code_points >= ord("a")) & (code_points <= ord("z"))
    )
    return np.concatenate(
        list(_subword_hashes(np.where(in_word, code_points, ord(" ")), in_word))
    ) >> (32 - _BUCKET_BITS)


def train_language_model(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on the `text` and `lang` columns of `examples`. Rows with no language or no letters are ignored."""

    @arrow_udf("array<int>")
    def sample_subwords(texts: pa.Array) -> pa.Array:
        subwords = (subword_buckets(text.as_py()) for text in texts)
        sampled = [
            np.random.default_rng([config.seed, len(buckets)]).choice(
                buckets, config.draws
            )
            for buckets in subwords
        ]
        return pa.array(
            [buckets.astype(np.int32) for buckets in sampled], pa.list_(pa.int32())
        )

    valid_examples = examples.select("lang", "text").filter(col("text").rlike(r"\p{L}"))
    sample = sample_per_class(valid_examples, "lang", config.max_examples)
    features = sample.select(
        "lang",
        xxhash64("text").alias("lot"),
        sample_subwords(sanitize_text()).alias("subwords"),
    )
    table = features.toArrow().sort_by([("lang", "ascending"), ("lot", "ascending")])
    if not len(table):
        return LanguageModel((), np.zeros((0, _DIMENSIONS)), np.zeros((_DIMENSIONS, 0)))
    languages, class_starts, labels = np.unique(
        table["lang"].to_numpy(), return_index=True, return_inverse=True
    )
    subwords = (
        table["subwords"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    holdout = (
        np.arange(len(labels)) - class_starts[labels] + 1
    ) % config.hold_back == 0
    model = LanguageModel(
        tuple(languages),
        *_run_gradient_descent(
            subwords[~holdout], labels[~holdout], len(languages), config
        ),
    )
    return (
        _calibrate(model, subwords[holdout], labels[holdout], config.false_rejections)
        if holdout.any()
        else model
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `rejected`, which flags predictions that should not be used."""

    @arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.array([model.guess(text.as_py()) for text in texts], _PREDICTION_TYPE)

    prediction_col = temp_column_name()
    predictions = documents.withColumn(
        prediction_col, predict_language(sanitize_text())
    )
    return predictions.withColumns(
        {name: col(prediction_col)[name] for name in _PREDICTION_TYPE.names}
    ).drop(prediction_col)


def _subword_hashes(
    code_points: np.ndarray, in_word: np.ndarray
) -> Iterator[np.ndarray]:
    hashes = code_points * _HASH_MULTIPLIER
    yield hashes[in_word]
    valid_mask = in_word[:-1] | in_word[1:]
    for offset in range(1, _LONGEST_SUBWORD):
        hashes = (
            (hashes[:-1] ^ (hashes[:-1] >> 15)) + code_points[offset:]
        ) * _HASH_MULTIPLIER
        yield hashes[valid_mask]
        valid_mask = valid_mask[:-1] & in_word[offset:-1]


def _run_gradient_descent(
    subwords: np.ndarray, labels: np.ndarray, n_classes: int, config: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Minimize cross-entropy with learning rate decay. Embeddings start at zero, so unseen subwords add no signal."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**_BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.standard_normal((_DIMENSIONS, n_classes), np.float32) / 2
    for step in range(config.steps):
        learning_rate = config.learning_rate * (1 - step / config.steps)
        batch_indices = rng.integers(len(labels), size=config.batch)
        batch_subwords = subwords[
            batch_indices[:, None],
            rng.integers(config.draws, size=(config.batch, config.glimpse)),
        ]
        mean_embeddings = embeddings[batch_subwords].mean(axis=1)
        errors = _softmax(mean_embeddings @ weights)
        errors[np.arange(config.batch), labels[batch_indices]] -= 1
        updates = np.repeat(
            errors @ weights.T * (learning_rate / config.glimpse),
            config.glimpse,
            axis=0,
        )
        flat_indices = batch_subwords.reshape(-1, 1) * _DIMENSIONS + np.arange(
            _DIMENSIONS
        )
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= mean_embeddings.T @ errors * (learning_rate / config.batch)
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    subwords: np.ndarray,
    labels: np.ndarray,
    false_rejection_rate: float,
) -> LanguageModel:
    """Fit the temperature and threshold. Label smoothing by one pseudo-example avoids overconfidence on small samples."""
    logits = (
        np.array(
            [model.embeddings[buckets].mean(axis=0) for buckets in subwords], float
        )
        @ model.weights
    )
    n_classes = len(model.languages)
    smoothing = 1 / (len(labels) + 1)
    targets = np.eye(n_classes)[labels] * (1 - smoothing) + smoothing / n_classes
    temperature = max(
        _TEMPERATURES, key=lambda value: (targets * _log_softmax(logits / value)).sum()
    )
    correct_scores = _softmax(logits / temperature).max(axis=1)[
        logits.argmax(axis=1) == labels
    ]
    threshold = (
        np.quantile(correct_scores, false_rejection_rate, method="lower")
        if len(correct_scores)
        else 1.0
    )
    return replace(model, temperature=float(temperature), threshold=float(threshold))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def _softmax(logits: np.ndarray) -> np.ndarray:
    return np.exp(_log_softmax(logits))
