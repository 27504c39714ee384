"""Platt scaling: calibrate raw scores to probabilities with a fitted sigmoid (Platt, 1999)."""

from collections.abc import Iterable
from math import exp, log, log1p
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NEWTON_STEPS = 100
RIDGE = 1e-9


class Sigmoid(NamedTuple):
    """A sigmoid mapping scores to positive-class probabilities, with its `loss` on the calibration data."""

    slope: float
    intercept: float
    loss: float

    def probability(self, score: Column) -> Column:
        return 1 / (1 + F.exp(-(score * self.slope + self.intercept)))


def fit_sigmoid(histogram: Iterable[tuple[float, int, int]]) -> Sigmoid:
    """Fit a sigmoid to held-out (score, positive count, negative count) tuples.

    Targets use add-one smoothing so that the slope stays finite when the classes are separable. If the score is
    uninformative or negatively correlated with the label, the fit is the smoothed base rate (0.5 for empty input).
    """
    histogram = sorted(histogram)
    positives = sum(row[1] for row in histogram)
    negatives = sum(row[2] for row in histogram)
    pos_target = (positives + 1) / (positives + 2)
    neg_target = 1 / (negatives + 2)
    points = [
        (score, n_pos + n_neg, n_pos * pos_target + n_neg * neg_target)
        for score, n_pos, n_neg in histogram
    ]

    def evaluate(slope: float, intercept: float) -> Sigmoid:
        logits = (
            (slope * score + intercept, count, target)
            for score, count, target in points
        )
        return Sigmoid(
            slope,
            intercept,
            sum(count * _softplus(z) - target * z for z, count, target in logits),
        )

    baseline = fit = evaluate(0.0, log((positives + 1) / (negatives + 1)))
    for _ in range(MAX_NEWTON_STEPS):
        slope_step, intercept_step = _newton_step(points, fit)
        trials = (
            evaluate(
                fit.slope + slope_step / 2**n, fit.intercept + intercept_step / 2**n
            )
            for n in range(30)
        )
        improved_fit = next(
            (trial for trial in trials if trial.loss < fit.loss - RIDGE), None
        )
        if improved_fit is None:
            break
        fit = improved_fit
    return fit if fit.slope > 0 and positives and negatives else baseline


def _softplus(z: float) -> float:
    return max(z, 0) + log1p(exp(-abs(z)))


def _newton_step(
    points: list[tuple[float, int, float]], fit: Sigmoid
) -> tuple[float, float]:
    grad_slope = grad_intercept = hess_cross = 0.0
    hess_slope = hess_intercept = RIDGE
    for score, count, target in points:
        p = exp(-_softplus(-fit.slope * score - fit.intercept))
        error = count * p - target
        weight = count * p * (1 - p)
        grad_slope += error * score
        grad_intercept += error
        hess_slope += weight * score * score
        hess_cross += weight * score
        hess_intercept += weight
    determinant = max(hess_slope * hess_intercept - hess_cross * hess_cross, RIDGE**2)
    return (
        (hess_cross * grad_intercept - hess_intercept * grad_slope) / determinant,
        (hess_cross * grad_slope - hess_slope * grad_intercept) / determinant,
    )
