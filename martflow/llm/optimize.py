"""L-BFGS minimization of smooth losses, and probability calibration of raw scores."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

LBFGS_HISTORY_SIZE = 10
MIN_STEP_SIZE = 1e-8


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    tolerance: float,
) -> np.ndarray:
    """Minimize a non-negative loss with L-BFGS until a step improves it by less than ``tolerance``.

    Starts from zero. ``objective`` returns the loss and gradient for ``num_params`` parameters.
    """
    params = np.zeros(num_params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        next_loss, next_gradient = objective(params + step)
        while not next_loss <= loss + 1e-4 * (gradient @ step):
            step /= 2
            if np.linalg.norm(step) < MIN_STEP_SIZE:
                return params
            next_loss, next_gradient = objective(params + step)
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        improvement = loss - next_loss
        params = params + step
        loss = next_loss
        gradient = next_gradient
        if improvement < tolerance:
            break
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)
        ) * step
    return direction


class Calibration(NamedTuple):
    """A logistic function that maps a classifier's raw score to the probability of label 1."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each raw score."""
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2


def calibrate(
    scores: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> Calibration:
    """Fit Platt scaling to weighted examples labelled 0 or 1. Requires at least one example.

    Targets are smoothed as in Platt, "Probabilistic Outputs for Support Vector Machines", 1999,
    so that the slope stays finite when the scores perfectly separate the classes.
    """
    num_pos = np.sum(labels == 1)
    num_neg = np.sum(labels == 0)
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    mean, std = scores.mean(), scores.std() or 1.0
    features = np.column_stack([(scores - mean) / std, np.ones(len(scores))])
    norm_weights = weights / weights.sum()

    def log_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        errors = Calibration(1, 0).probability(logits) - targets
        return (
            norm_weights @ (np.logaddexp(0, logits) - targets * logits),
            (norm_weights * errors) @ features,
        )

    slope, intercept = minimize(log_loss, 2, tolerance=1e-10)
    return Calibration(slope / std, intercept - slope * mean / std)
