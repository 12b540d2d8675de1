"""Good-Turing discounting for Katz backoff ("Estimation of probabilities from sparse data", 1987)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Counts at or above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 6


@dataclass(frozen=True)
class Discounts:
    """Discount factors for counts from 1 to ``MAX_DISCOUNTED_COUNT``."""

    factors: tuple[float, ...]

    @classmethod
    def estimate(cls, counts_of_counts: Sequence[int]) -> Discounts:
        """Estimate discounts from the number of events seen once, twice, and so on up to ``MAX_DISCOUNTED_COUNT``.

        The total discounted mass equals the number of singletons. If sparse or heavily duplicated
        data yields a factor outside (0, 1), an absolute discount of 0.5 is used instead.
        """
        mass = [
            count * n_events for count, n_events in enumerate(counts_of_counts, start=1)
        ]
        factors = []
        for count in range(1, MAX_DISCOUNTED_COUNT):
            factor = 0.0
            if mass[count - 1] and mass[0] > mass[-1]:
                cutoff_ratio = mass[-1] / mass[0]
                factor = (mass[count] / mass[count - 1] - cutoff_ratio) / (
                    1 - cutoff_ratio
                )
            factors.append(factor if 0 < factor < 1 else 1 - 0.5 / count)
        return cls((*factors, 1.0))

    def apply(self, counts: np.ndarray) -> np.ndarray:
        """Discount an array of positive counts."""
        return (
            counts
            * np.array(self.factors)[np.minimum(counts, MAX_DISCOUNTED_COUNT) - 1]
        )

    def column(self, count: Column) -> Column:
        """Discount a column of positive counts, preserving nulls."""
        return count * F.element_at(
            F.lit(list(self.factors)),
            F.least(count, F.lit(MAX_DISCOUNTED_COUNT)).cast("int"),
        )
