"""Single-pass regression for models with few features, on data of any size.

Spark reduces the rows to sufficient statistics whose size depends only on the features. The small
system of equations is solved with NumPy, and the model is returned as a column expression.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough L2 regularisation to keep the fit well defined on small or collinear data.
_RIDGE_PENALTY = 0.1
_MAX_GRID_CELLS = 100_000


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> Column:
    """Return a least-squares prediction of the expression `target` from a row's non-null features.

    A separate model is fitted for each subset of `features`, on all rows where it has no nulls.
    """
    terms = [F.lit(1.0), *(F.expr(f"coalesce(DOUBLE({name}), 0)") for name in features)]
    # Encode the subset of non-null features as a bitmask.
    bitmask = F.expr(
        " + ".join(f"nvl2({name}, {2**bit}, 0)" for bit, name in enumerate(features))
    )
    sums = [F.sum(a * b) for a, b in product(terms, [*terms, F.expr(target)])]
    moments = sorted(df.groupBy(bitmask).agg(F.array(*sums)).collect())

    def fit_subset(subset: int) -> Column:
        gram = np.zeros((len(terms), len(terms) + 1))
        for group_mask, values in moments:
            if group_mask & subset == subset:
                gram += np.reshape(values, gram.shape)
        term_idx = [0, *(bit + 1 for bit in range(len(features)) if subset >> bit & 1)]
        normal_matrix = gram[np.ix_(term_idx, term_idx)] + _RIDGE_PENALTY * np.eye(
            len(term_idx)
        )
        weights = np.linalg.lstsq(normal_matrix, gram[term_idx, -1])[0]
        return F.when(
            bitmask == subset, _weighted_sum(weights, [terms[i] for i in term_idx])
        )

    return F.coalesce(*map(fit_subset, range(2 ** len(features))))


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, step: float, limit: float
) -> Column:
    """Fit a logistic regression on non-null `features` and return the probability `label` is true.

    Features are clamped to [-`limit`, `limit`]. For fitting, they are also rounded to multiples of
    `step`, which reduces the rows to a bounded grid of counts.
    """
    if (2 * limit / step + 1) ** len(features) > _MAX_GRID_CELLS:
        raise ValueError(
            "the feature grid is too fine; use a larger step or fewer features"
        )
    clamped = [
        F.greatest(F.lit(-limit), F.least(F.lit(limit), name)) for name in features
    ]
    bins = df.groupBy(*(F.rint(value / step) for value in clamped))
    counts = sorted(bins.agg(F.count("*"), F.count_if(label)).collect())
    grid = np.array(counts, dtype=float).reshape(-1, len(features) + 2)
    inputs = np.column_stack([np.ones(len(grid)), grid[:, :-2] * step])
    weights = _maximise_likelihood(inputs, grid[:, -2], grid[:, -1])
    return 1 / (1 + F.exp(-_weighted_sum(weights, [F.lit(1.0), *clamped])))


def _maximise_likelihood(
    inputs: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Fit the weights with Newton's method, capping the step size to prevent overshooting."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(200):
        probability = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = (
            inputs.T @ (successes - trials * probability) - _RIDGE_PENALTY * weights
        )
        variance = trials * probability * (1 - probability)
        hessian = (inputs.T * variance) @ inputs + _RIDGE_PENALTY * np.eye(len(weights))
        delta = np.linalg.lstsq(hessian, gradient)[0]
        weights += delta / max(1, np.abs(delta).max())
        if np.abs(delta).max() < 1e-9:
            break
    return weights


def _weighted_sum(weights: np.ndarray, terms: Sequence[Column]) -> Column:
    return sum(
        weight * term for weight, term in zip(weights.tolist(), terms, strict=True)
    )
