"""Linear regression that is robust to outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Round coefficients so that floating-point summation order across tasks does not affect predictions.
_COEFFICIENT_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """A fitted model: an intercept, one slope per feature column, and the target mean as a baseline."""

    intercept: float
    slopes: dict[str, float]
    baseline: float

    def prediction(self) -> Column:
        """Return a column expression for the predicted value."""
        return sum(
            (F.col(name) * slope for name, slope in self.slopes.items()),
            F.lit(self.intercept),
        )


def fit_robust(
    df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    tolerance: float,
    num_iterations: int = 4,
) -> LinearModel | None:
    """Fit a Huber regression by iteratively reweighted least squares. Return None for empty input.

    Rows whose absolute residual from the previous fit exceeds ``tolerance`` are weighted inversely to it.
    Each iteration is a single aggregation that collects only the sums for the normal equations.
    """
    terms = [F.lit(1.0), *map(F.col, feature_cols)]
    model, weight = None, F.lit(1.0)
    for _ in range(num_iterations):
        sum_exprs = [
            F.sum(weight * left * right)
            for left in terms
            for right in [*terms, F.col(target_col)]
        ]
        target_mean, *sums = df.agg(F.avg(target_col), *sum_exprs).first()
        if target_mean is None:
            return None
        normal_equations = np.reshape(sums, (len(terms), len(terms) + 1))
        coefficients = np.linalg.lstsq(
            normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-12
        )[0]
        intercept, *slopes = coefficients.round(_COEFFICIENT_PLACES).tolist()
        model = LinearModel(intercept, dict(zip(feature_cols, slopes)), target_mean)
        weight = tolerance / F.greatest(
            F.abs(F.col(target_col) - model.prediction()), F.lit(tolerance)
        )
    return model
