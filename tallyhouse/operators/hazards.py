"""Cox proportional-hazards regression with a ridge penalty and Breslow's method for ties.

Each Newton step is one aggregation that returns a row of sums per distinct duration. Durations are
whole days, so the data collected to the driver grows with the date range, not the subject count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Convergence is quadratic, so after a step this small the remaining error is much smaller.
CONVERGENCE_TOLERANCE = 1e-6
MAX_EVALUATIONS = 200


@dataclass(frozen=True)
class _Likelihood:
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_proportional_hazards(
    counts_df: DataFrame, covariates: Sequence[str]
) -> np.ndarray:
    """Fit coefficients that maximise the partial log-likelihood minus half their squared L2 norm.

    ``counts_df`` holds the number of ``subjects`` and ``events`` per ``duration`` and combination
    of covariates. It is read once per step, so it should be checkpointed.
    """
    coefficients = np.zeros(len(covariates))
    best = _evaluate_likelihood(counts_df, covariates, coefficients)
    step = np.linalg.solve(best.information, best.gradient)
    for _ in range(MAX_EVALUATIONS):
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return coefficients + step
        candidate = _evaluate_likelihood(counts_df, covariates, coefficients + step)
        if np.isfinite(candidate.value) and candidate.value >= best.value - 1e-12 * abs(
            best.value
        ):
            coefficients = coefficients + step
            best = candidate
            step = np.linalg.solve(best.information, best.gradient)
        else:
            step /= 2
    raise ArithmeticError("the hazard model did not converge")


def _evaluate_likelihood(
    counts_df: DataFrame, covariates: Sequence[str], coefficients: np.ndarray
) -> _Likelihood:
    # With a constant term first, the pairwise products give the zeroth, first and second moments.
    terms = ["1", *covariates]
    row_idx, col_idx = np.triu_indices(len(terms))
    weights = F.lit(coefficients.tolist())
    risk = F.col("subjects") * F.exp(
        sum(weights[i] * F.col(x) for i, x in enumerate(covariates))
    )
    sum_exprs = [f"sum(events * {term})" for term in terms]
    sum_exprs += [
        f"sum(risk * {terms[i]} * {terms[j]})" for i, j in zip(row_idx, col_idx)
    ]
    by_duration_df = (
        counts_df.withColumn("risk", risk)
        .groupBy("duration")
        .agg(*map(F.expr, sum_exprs))
    )
    sums_desc = np.array(sorted(by_duration_df.collect(), reverse=True), dtype=float)
    sums_desc = sums_desc.reshape(-1, 1 + len(sum_exprs))

    event_sums, risk_sums = np.split(sums_desc[:, 1:], [len(terms)], axis=1)
    has_events = event_sums[:, 0] > 0
    event_sums = event_sums[has_events]
    risk_set_sums = risk_sums.cumsum(axis=0)[has_events]
    moments = np.zeros((len(risk_set_sums), len(terms), len(terms)))
    moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = risk_set_sums
    events = event_sums[:, 0]
    total_risk = moments[:, 0, 0]
    event_covariates = event_sums[:, 1:].sum(axis=0)
    penalty = coefficients @ coefficients / 2
    # An oversized step overflows the risk scores. The caller then halves the step.
    with np.errstate(all="ignore"):
        mean = moments[:, 0, 1:] / total_risk[:, None]
        covariance = (
            moments[:, 1:, 1:] / total_risk[:, None, None]
            - mean[:, :, None] * mean[:, None]
        )
        return _Likelihood(
            value=event_covariates @ coefficients
            - events @ np.log(total_risk)
            - penalty,
            gradient=event_covariates - events @ mean - coefficients,
            information=np.tensordot(events, covariance, axes=1)
            + np.eye(len(covariates)),
        )
