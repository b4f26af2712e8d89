"""Logistic regression on sparse features and soft labels, averaging models fit on random shards.

Each task fits one shard and the weights are averaged (McDonald et al., 2009), so training takes a
single pass. ``pyspark.ml`` scales features by their standard deviation, so it needs hundreds of
passes when rare words are regularised uniformly.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.llm.arrays import from_list_array, segment_sums

_MEMORY, _MAX_STEPS, _TOLERANCE = 10, 100, 1e-7


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_soft_labels(
    examples: DataFrame, num_features: int, penalty: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept on rows of ``indices``, ``values``, ``chance`` and ``share``.

    ``chance`` is the soft label and ``share`` is the shard id. Each shard must fit in a task's
    memory. Empty input returns all zeros.
    """

    def fit_shard(shard: pa.Table) -> pa.Table:
        (indices, offsets), (values, _) = from_list_array(
            shard["indices"]
        ), from_list_array(shard["values"])
        indices, sizes = indices.astype(np.intp), np.diff(offsets)
        labels = shard["chance"].to_numpy()

        def compute_loss_and_grad(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = segment_sums(weights[indices] * values, offsets) + weights[-1]
            errors = (sigmoid(logits) - labels) / len(labels)
            grad = np.bincount(indices, np.repeat(errors, sizes) * values, num_features)
            loss = np.mean(np.logaddexp(0, logits) - labels * logits)
            l2_grad = penalty * weights
            return loss + l2_grad @ weights / 2, np.append(grad, errors.sum()) + l2_grad

        weights = _minimise_lbfgs(compute_loss_and_grad, np.zeros(num_features + 1))
        row_counts = np.full(len(weights), shard.num_rows)
        return pa.table(
            {"feature": np.arange(len(weights)), "weight": weights, "rows": row_counts}
        )

    averaged = (
        examples.groupBy("share")
        .applyInArrow(fit_shard, "feature bigint, weight double, rows bigint")
        .groupBy("feature")
        .agg(F.sum(F.col("weight") * F.col("rows")) / F.sum("rows"))
        .toArrow()
    )
    weights = np.zeros(num_features + 1)
    weights[averaged[0].to_numpy()] = averaged[1].to_numpy()
    return weights[:-1], float(weights[-1])


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex loss using L-BFGS with backtracking line search.

    ``loss_fn`` must return both the loss and its gradient.
    """
    (loss, grad), history = loss_fn(x), []
    for _ in range(_MAX_STEPS):
        step, alphas = -grad, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ step / (delta_x @ delta_grad))
            step -= alphas[-1] * delta_grad
        if history:
            step *= history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            step += (alpha - delta_grad @ step / (delta_x @ delta_grad)) * delta_x

        if -step @ grad < _TOLERANCE:
            break
        while (trial := loss_fn(x + step))[0] > loss + 1e-4 * step @ grad:
            step /= 2
        history = [*history[1 - _MEMORY :], (step, trial[1] - grad)]
        x, (loss, grad) = x + step, trial
    return x
