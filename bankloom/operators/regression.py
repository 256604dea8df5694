"""Ordinary least squares and ridge regression computed from a single aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model. `r_squared` is None when the target is constant."""

    intercept: float
    coefficients: dict[str, float]
    rows_used: int
    r_squared: float | None

    def predict(self) -> Column:
        """Return an expression that predicts the target from the feature columns."""
        terms = [
            F.col(feature) * weight for feature, weight in self.coefficients.items()
        ]
        return sum(terms, F.lit(self.intercept))


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str, shrinkage: float = 0.0
) -> LinearFit | None:
    """Fit a linear model with an intercept, or return None if there are no complete rows.

    Spark computes the means and covariances in one pass, and only that small matrix is solved on
    the driver. For constant or collinear features, the minimum-norm solution is used.

    `shrinkage` is a ridge penalty that shrinks the whole fit, including the intercept, towards
    zero, with roughly the weight of that many rows. It regularizes fits on small samples, and its
    effect decreases as the row count grows.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, means, covariances = (
        df.dropna(subset=columns)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in index_pairs]),
        )
        .first()
    )
    if not row_count:
        return None

    cov_matrix = np.empty((len(columns), len(columns)))
    for (i, j), covariance in zip(index_pairs, covariances):
        cov_matrix[i, j] = cov_matrix[j, i] = covariance
    feature_target_cov = cov_matrix[:-1, -1]
    target_variance = cov_matrix[-1, -1]
    feature_cov = cov_matrix[:-1, :-1]
    penalty = shrinkage / row_count
    weights = np.linalg.lstsq(
        feature_cov + penalty * np.eye(len(features)), feature_target_cov, rcond=1e-12
    )[0]
    explained_variance = (
        2 * weights @ feature_target_cov - weights @ feature_cov @ weights
    )
    return LinearFit(
        intercept=float(means[-1] / (1 + penalty) - weights @ means[:-1]),
        coefficients=dict(zip(features, weights.tolist())),
        rows_used=row_count,
        r_squared=(
            float(explained_variance / target_variance) if target_variance else None
        ),
    )
