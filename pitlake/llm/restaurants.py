"""Gibbs sampling and prediction for the Pitman-Yor Chinese restaurant process.

Predictions depend on the seating arrangement only through the table count of each dish. These
counts are conditionally independent given one auxiliary gamma variable per restaurant, the
*opening rate*: the probability that ``c`` customers occupy ``t`` tables is proportional to
``S(c, t) * (rate * parent probability) ** t``, where ``S`` are the generalised Stirling numbers
(Teh, "A Bayesian interpretation of interpolated Kneser-Ney", 2006). A Gibbs sweep can therefore
resample all dishes in parallel, regardless of how they are partitioned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pitlake.llm.table_counts import table_odds


@dataclass(frozen=True)
class PitmanYorLevel:
    """The ``discount`` and ``strength`` hyperparameters shared by all restaurants at one level."""

    discount: float
    strength: float

    @classmethod
    def estimated(
        cls, n_singletons: int, n_doubletons: int, strength: float
    ) -> PitmanYorLevel:
        """Create a level with Ney's discount estimate, from the dishes seen once and twice."""
        return cls((n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2), strength)

    def opening_rates(self, tables: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma variable given its table count."""
        return self.discount * rng.gamma(self.strength / self.discount + tables)

    def seat(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count; ``rates`` must already include its parent probability."""
        tables = np.minimum(customers, 1)
        uniforms = rng.random(len(customers))
        for dishes, min_tables, odds in table_odds(customers, rates, self.discount):
            cumulative_odds = np.cumsum(odds, axis=1)
            below_draw = (
                cumulative_odds[:, :-1]
                <= uniforms[dishes, None] * cumulative_odds[:, -1:]
            )
            tables[dishes] = min_tables + below_draw.sum(axis=1)
        return tables

    def weight(
        self,
        customers: np.ndarray,
        tables: np.ndarray,
        total_tables: np.ndarray,
        parent_prob: np.ndarray,
    ) -> np.ndarray:
        """Return each dish's unnormalised predictive probability.

        Divide by ``strength`` plus the restaurant's total customer count to normalise.
        """
        backoff_mass = self.strength + self.discount * total_tables
        return customers - self.discount * tables + backoff_mass * parent_prob
