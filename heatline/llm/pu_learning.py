"""Positive-unlabelled (PU) learning for a linear classifier (Kiryo et al., NeurIPS 2017).

Let ``prior`` be the fraction of examples that are positive. The risk on the unlabelled negatives is
the risk of classifying every example as negative, minus ``prior`` times that risk on the known
positives. This estimate is unbiased, but a model can overfit by driving it below zero, so it is
clamped at zero::

    risk = prior * loss(positives, +) + max(0, loss(all, -) - prior * loss(positives, -))

With logistic loss, this is the maximum of two convex functions. Each example row has a ``features``
array, whose first element is the constant 1, and an ``is_positive`` flag marking known positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatline.llm.arrays import Batches

_SCORE_BINS = 1000


class _RiskTerm(NamedTuple):
    """The value, gradient and Hessian of the positive or negative risk term at given weights."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def probability(features: Column, weights: Sequence[float]) -> Column:
    """Return the predicted probability that an example is positive."""
    products = F.zip_with(
        features, F.lit([float(w) for w in weights]), lambda x, w: x * w
    )
    return 1 / (1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)))


def minimise_risk(
    examples: DataFrame,
    prior: float,
    weights: np.ndarray,
    tolerance: float = 1e-4,
    max_passes: int = 25,
    default_weight: float = 0.0,
) -> np.ndarray:
    """Optimise ``weights`` with Newton's method, making one pass over ``examples`` per step.

    Requires at least one positive example. Each step scales the negative term's gradient to keep
    that term from falling below zero, and is halved until the risk decreases. Weights have a
    Gaussian prior centred on ``default_weight``, so a feature gets that weight if the examples
    carry no information about it.
    """
    n_examples, n_positive = examples.agg(
        F.count("*"), F.count_if("is_positive")
    ).first()
    ridge = np.diag([1e-6] + [max(1 / n_positive, 1e-4)] * (len(weights) - 1))
    best_risk = math.inf
    step = np.zeros_like(weights)
    multiplier = 1.0
    for _ in range(max_passes):
        trial_weights = weights + step
        positive, negative = _compute_risk_terms(
            examples, trial_weights, prior / n_positive, 1 / n_examples
        )
        deviation = trial_weights - default_weight
        risk = (
            positive.value
            + max(0.0, negative.value)
            + deviation @ ridge @ deviation / 2
        )
        if abs(best_risk - risk) < tolerance:
            return trial_weights if risk < best_risk else weights
        if risk > best_risk:
            step = step / 2
            continue
        best_risk, weights = risk, trial_weights
        eigenvalues, eigenvectors = np.linalg.eigh(
            positive.hessian + multiplier * negative.hessian
        )
        inverse_hessian = np.linalg.inv(
            eigenvectors * np.maximum(eigenvalues, 0) @ eigenvectors.T + ridge
        )
        positive_step = -inverse_hessian @ (positive.gradient + ridge @ deviation)
        negative_step = -inverse_hessian @ negative.gradient
        predicted_decrease = max(-negative.gradient @ negative_step, 1e-18)
        multiplier = float(
            np.clip(
                (negative.value + negative.gradient @ positive_step)
                / predicted_decrease,
                0,
                1,
            )
        )
        step = positive_step + multiplier * negative_step
    return weights


def estimate_prior(
    examples: DataFrame, weights: np.ndarray, confidence: float = 0.9
) -> float:
    """Estimate the positive class prior using best bin estimation (Garg et al., NeurIPS 2021).

    Above a score threshold that only positives reach, the fraction of all examples is ``prior``
    times the fraction of known positives. The threshold is chosen to minimise the upper confidence
    bound on that ratio.
    """
    score_bin = F.floor(probability(F.col("features"), weights) * _SCORE_BINS).alias(
        "bin"
    )
    bins = (
        examples.groupBy(score_bin)
        .agg(F.count("*"), F.count_if("is_positive"))
        .collect()
    )
    counts = np.cumsum([row[1:] for row in sorted(bins, reverse=True)], axis=0)
    error_margin = np.sqrt(math.log(4 / (1 - confidence)) / (2 * counts[-1])).sum()
    overall_fractions, positive_fractions = (counts / counts[-1])[counts[:, 1] > 0].T
    best_bin = np.argmin((overall_fractions + error_margin) / positive_fractions)
    return float(
        np.clip(overall_fractions[best_bin] / positive_fractions[best_bin], 0.01, 0.99)
    )


def _compute_risk_terms(
    examples: DataFrame,
    weights: np.ndarray,
    positive_weight: float,
    example_weight: float,
) -> list[_RiskTerm]:
    """Compute the positive and negative risk terms from per-partition partial sums."""
    n_features = len(weights)

    def sum_partition(batches: Batches) -> Batches:
        sums = np.zeros((2, 1 + n_features + n_features * n_features))
        for batch in batches:
            x = batch["features"].flatten().to_numpy().reshape(-1, n_features)
            labelled_weights = positive_weight * batch["is_positive"].to_numpy(
                zero_copy_only=False
            )
            for term, (label, sample_weight) in enumerate(
                [(1, labelled_weights), (-1, example_weight - labelled_weights)]
            ):
                loss = np.logaddexp(0, -label * (x @ weights))
                error_prob = -np.expm1(-loss)
                hessian = (x.T * (sample_weight * error_prob * (1 - error_prob))) @ x
                sums[term] += [
                    sample_weight @ loss,
                    *(-label * sample_weight * error_prob) @ x,
                    *hessian.ravel(),
                ]
        yield pa.record_batch({"slot": np.arange(sums.size), "value": sums.ravel()})

    partial_sums = examples.mapInArrow(sum_partition, "slot long, value double")
    slot_totals = partial_sums.groupBy("slot").sum("value").collect()
    totals = np.array([total for _, total in sorted(slot_totals)])
    return [
        _RiskTerm(
            term[0],
            term[1 : 1 + n_features],
            term[1 + n_features :].reshape(n_features, n_features),
        )
        for term in totals.reshape(2, -1)
    ]
