"""Gibbs sampling for the Chinese restaurant representation of a Pitman-Yor process.

Predictions depend on the seating arrangement only through the table count per dish, so only that count is sampled.
The total weight of all arrangements of ``c`` customers at ``t`` tables is ``S(c, t)``, a generalised Stirling
number. A restaurant's dishes are coupled through its total table count; an auxiliary gamma variable, the *rate*,
decouples them. Given the rates and the parent distribution, the dishes are conditionally independent, with

    P(t) proportional to S(c, t) * (rate * parent probability of the dish) ** t,

so any number of tasks can resample their table counts in parallel.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import run_starts, split_by_weight

# Above this customer count, table counts are sampled from a normal approximation to the conditional distribution.
_MAX_TABULATED_CUSTOMERS = 512
_MAX_CELLS = 1 << 20


class PitmanYorParams(NamedTuple):
    """Hyperparameters for all restaurants at one level: a ``discount`` between 0 and 1 and a positive ``strength``."""

    discount: float
    strength: float

    def spare(self, tables: np.ndarray | int) -> np.ndarray | float:
        """Return the weight of a new table, given the number of occupied ``tables``."""
        return self.strength + self.discount * tables

    def draw_rates(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample each restaurant's auxiliary rate given its table count."""
        return rng.gamma(self.spare(tables) / self.discount, self.discount)

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return the predictive probability of a dish, given its probability under the parent distribution."""
        return (
            customers - self.discount * tables + self.spare(total_tables) * parent_prob
        ) / (self.strength + total_customers)

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count per dish. ``weights`` holds each dish's rate times its parent probability."""
        tables = np.minimum(customers, 1)
        use_approx = customers > _MAX_TABULATED_CUSTOMERS
        tables[use_approx] = _sample_tables_approx(
            customers[use_approx], weights[use_approx], self.discount, rng
        )

        exact_indices = np.flatnonzero((customers > 1) & ~use_approx)
        exact_indices = exact_indices[
            np.argsort(customers[exact_indices].astype(np.int16), kind="stable")
        ]
        stirling = log_stirling(
            int(customers[exact_indices].max(initial=1)), self.discount
        )
        for group in np.split(exact_indices, run_starts(customers[exact_indices]))[1:]:
            count = customers[group[0]]
            for span in split_by_weight(customers[group], _MAX_CELLS):
                logits = stirling[count, 1 : count + 1, None] + np.arange(count)[
                    :, None
                ] * np.log(weights[group[span]])
                cum_weights = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
                tables[group[span]] = 1 + (
                    cum_weights < cum_weights[-1] * rng.random(cum_weights.shape[1])
                ).sum(axis=0)
        return tables


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` up to ``max_customers`` by recurrence: each customer opens or joins a table."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        log_join_weight = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers, tables - 1], log_join_weight
        )
    return log_s


def _sample_tables_approx(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts from a normal approximation.

    The mean and variance come from the saddle point z, where weight * z * (1 - z) ** (discount - 1) = customers.
    """
    low = np.full(len(customers), -40.0)
    high = np.full(len(customers), 10.0)
    target = np.log(customers / weights)
    for _ in range(50):
        mid = (low + high) / 2
        neg_log1m_z = np.exp(mid)  # -log(1 - z)
        above_target = (
            np.log(-np.expm1(-neg_log1m_z)) + (1 - discount) * neg_log1m_z > target
        )
        low = np.where(above_target, low, mid)
        high = np.where(above_target, mid, high)
    mean = weights * -np.expm1(-discount * neg_log1m_z) / discount
    variance = mean - customers * np.exp(-neg_log1m_z) / (
        1 + discount * np.expm1(-neg_log1m_z)
    )
    return np.rint(rng.normal(1 + mean, np.sqrt(np.maximum(variance, 0)))).clip(
        1, customers
    )
