"""A quality classifier trained on trusted documents and the corpus, with no negative labels.

Documents are described by a few surface metrics that apply to any space-delimited language. The
features capture how far each metric lies above or below its mean in trusted text, and the model is
fitted with `heatline.llm.pu_learning`. Deviations lower the score unless the corpus shows
otherwise, so types of low-quality text unseen in training are also penalised. Training uses every
document that contains words, without sampling.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.arrays import iter_utf8_texts
from heatline.llm.pu_learning import estimate_prior, minimise_risk, probability
from heatline.llm.text import document_id, sanitized_text
from heatline.operators.keyed import join_aggregate
from heatline.scratch import materialize

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
METRICS = (
    *_CHARACTER_CLASSES,
    "length",
    "word_length",
    "short_words",
    "long_words",
    "top_word",
    "stutters",
    "repeated_words",
    "repeated_triples",
    "letterless_words",
    "repeated_lines",
    "broken_characters",
)
_LENGTH_INDEX = METRICS.index("length")
_CHARACTER_CLASS_MATRIX = np.array(
    [
        np.isin(np.arange(256), list(chars.encode()))
        for chars in _CHARACTER_CLASSES.values()
    ]
).astype(float)

_NON_LETTER_BYTES = (string.digits + string.punctuation).encode()
# Control characters and the Unicode replacement character indicate decoding errors.
_CONTROLS = bytes([*range(9), *range(14, 32)])
_REPLACEMENT = "\ufffd".encode()

# Word count at which a ratio's sampling variance equals its variance across long texts.
_CHANCE_WORDS = 2
_MIN_SCALE = 0.01
_DEFAULT_WEIGHT = -1.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted model: means and standard deviations of `METRICS`, weights and estimated prior."""

    means: tuple[float, ...]
    spreads: tuple[float, ...]
    weights: tuple[float, ...]
    prior: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality, or 0 if it is null or has no words."""
        return self.score_measures(
            measures(F.make_valid_utf8(F.coalesce(text, F.lit(""))))
        )

    def score_measures(self, metrics: Column) -> Column:
        """Compute `score` from the precomputed output of `measures`."""
        if not any(self.weights):
            return F.lit(0.5)
        score = probability(
            _build_features(metrics, self.means, self.spreads), self.weights
        )
        return F.when(metrics[_LENGTH_INDEX] > 0, score).otherwise(0.0)


def measures(text: Column) -> Column:
    """Compute the array of `METRICS` for a non-null text column."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_text_metrics(text_bytes)
                for text_bytes in iter_utf8_texts(texts)
            ],
            pa.list_(pa.float64()),
        )

    return measure(text)


def fit_quality_model(docs: DataFrame, trusted_ids: DataFrame) -> QualityModel:
    """Fit a model on ``docs``, using rows whose ``doc_id`` is in ``trusted_ids`` as positives.

    Null and duplicate ids in ``trusted_ids`` have no effect. If no trusted document contains words,
    there is nothing to learn, and the model scores every text 0.5, including empty ones.
    """
    return _fit(_build_metrics_table(docs, trusted_ids))


def score_quality(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and `fit_quality_model` ``score``, computing its metrics once.

    The score depends only on the text. Null texts and texts with no words score 0. Duplicate rows
    and rows with null ids are preserved. Empty input returns an empty result. Texts are never
    truncated, and other columns are ignored regardless of their names.
    """
    metrics_df = _build_metrics_table(docs, trusted_ids)
    score = _fit(metrics_df).score_measures(F.col("measures"))
    return metrics_df.select("doc_id", score.alias("score"))


def filter_by_quality(
    docs: DataFrame, trusted_ids: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose `score_quality` score is at least ``threshold``. No text is shuffled.

    Other columns are preserved regardless of their names.
    """
    return docs.where(
        fit_quality_model(docs, trusted_ids).score(F.col("text")) >= threshold
    )


def _build_metrics_table(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    metrics_df = docs.select(
        document_id(), measures(sanitized_text()).alias("measures")
    )
    positive_labels = trusted_ids.select(
        document_id(), F.lit(True).alias("is_positive")
    ).distinct()
    labelled_df = join_aggregate(
        metrics_df, positive_labels, ["doc_id"], "left"
    ).fillna({"is_positive": False})
    return materialize(labelled_df, "measures")


def _fit(metrics_df: DataFrame) -> QualityModel:
    metrics = F.col("measures")
    metrics_df = metrics_df.where(metrics[_LENGTH_INDEX] > 0)
    metrics_with_confidence = [
        (metrics[i], _metric_confidence(metrics, i)) for i in range(len(METRICS))
    ]
    is_holdout = F.col("is_positive") & (F.xxhash64(metrics) % 2 == 0)
    moment_exprs = [
        F.array(*(F.avg(c * x**power) for x, c in metrics_with_confidence))
        for power in range(3)
    ]
    trusted_stats = metrics_df.where("is_positive").agg(
        F.count("*"), F.count_if(is_holdout), *moment_exprs
    )
    n_trusted, n_holdout, *moments = trusted_stats.first()
    weights = np.zeros(2 * len(METRICS) + 1)
    if not n_trusted:
        return QualityModel(
            (0.0,) * len(metrics_with_confidence),
            (1.0,) * len(metrics_with_confidence),
            _round_for_determinism(weights),
            0.5,
        )
    mean_confidences, first_moments, second_moments = np.array(moments)
    variances = np.maximum(
        second_moments - first_moments**2 / mean_confidences, _MIN_SCALE**2
    )
    means = _round_for_determinism(first_moments / mean_confidences)
    stddevs = _round_for_determinism(np.sqrt(variances))
    features = _build_features(metrics, means, stddevs).alias("features")
    fit_weights = partial(minimise_risk, default_weight=_DEFAULT_WEIGHT)
    examples = metrics_df.select(features, "is_positive")
    prior = 0.5
    if 0 < n_holdout < n_trusted:
        # Estimating the prior needs only a ranking, which is insensitive to the initial prior.
        # The estimate uses trusted documents held out from this fit.
        train_df = metrics_df.select(
            features, (F.col("is_positive") & ~is_holdout).alias("is_positive")
        )
        weights = fit_weights(train_df, prior, weights)
        prior = estimate_prior(
            metrics_df.select(features, is_holdout.alias("is_positive")), weights
        )
    return QualityModel(
        means,
        stddevs,
        _round_for_determinism(fit_weights(examples, prior, weights)),
        prior,
    )


def _metric_confidence(metrics: Column, index: int) -> Column:
    """Return a metric's confidence weight, from 0 to 1. Ratios over few words are unreliable."""
    n_words = F.expm1(metrics[_LENGTH_INDEX])
    return F.lit(1.0) if index == _LENGTH_INDEX else n_words / (n_words + _CHANCE_WORDS)


def _build_features(
    metrics: Column, means: tuple[float, ...], stddevs: tuple[float, ...]
) -> Column:
    """Build the feature array: an intercept, then upper- and lower-tail features for each metric.

    A tail feature is the log magnitude of the confidence-weighted z-score, or 0 unless that score
    is beyond one standard deviation on that side.
    """
    z_scores = [
        (metrics[i] - mean) * F.sqrt(_metric_confidence(metrics, i)) / stddevs[i]
        for i, mean in enumerate(means)
    ]
    tail_features = [
        F.log(F.greatest(sign * z, F.lit(1.0))) for z in z_scores for sign in (1, -1)
    ]
    return F.array(F.lit(1.0), *tail_features)


def _round_for_determinism(values) -> tuple[float, ...]:
    """Round off floating-point noise that depends on the order in which task results are summed."""
    return tuple(np.round(values, 7).tolist())


def _compute_text_metrics(text: bytes) -> list[float]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    frequencies = Counter(words)
    n_trigrams = max(0, len(words) - 2)
    cleaned_text = text.replace(_REPLACEMENT, b"").translate(None, _CONTROLS)
    word_stats = [
        lengths.sum() / 10,
        np.count_nonzero(lengths <= 3),
        np.count_nonzero(lengths >= 20),
        max(frequencies.values(), default=1) - 1,
        sum(map(operator.eq, words, words[1:])),
        len(words) - len(frequencies),
        n_trigrams - len(set(map(hash, zip(words, words[1:], words[2:])))),
        len(words) - len(cleaned_text.translate(None, _NON_LETTER_BYTES).split()),
    ]
    char_class_counts = _CHARACTER_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    repeated_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    return [
        *(char_class_counts / n_bytes),
        math.log1p(len(words)),
        *(count / n_words for count in word_stats),
        repeated_line_bytes / n_bytes,
        (len(text) - len(cleaned_text)) / n_bytes,
    ]
