"""Weather condition probabilities at future horizons, computed from a Markov chain per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyledger.functions.sql import exprs
from skyledger.operators.series import with_hour_number


def _build_markov_chains(hourly_observations: DataFrame) -> DataFrame:
    """Return one row per city with its ``states``, transition probabilities (``moves``) and current state.

    There are 25 weather conditions, so a chain has at most a few hundred transitions.
    """
    city_window = "OVER (PARTITION BY city ORDER BY hour)"
    outgoing_count = "sum(moves) OVER (PARTITION BY city, state)"
    return (
        with_hour_number(hourly_observations)
        .selectExpr(
            "city",
            "hour",
            "weather_description AS state",
            f"IF(lead(hour) {city_window} = hour + 1, lead(weather_description) {city_window}, NULL) AS next",
        )
        .groupBy("city", "state", "next")
        .agg(*exprs("count(next) AS moves", "max(hour) AS last_hour"))
        # Treat a state with no observed outgoing transitions as absorbing.
        .selectExpr("*", f"coalesce(try_divide(moves, {outgoing_count}), 1D) AS chance")
        .groupBy("city")
        .agg(
            *exprs(
                "collect_set(state) AS states",
                "collect_list(struct(state, coalesce(next, state) AS next, chance)) AS moves",
                "max_by(state, last_hour) AS current_description",
            )
        )
    )


def condition_outlook(
    hourly_observations: DataFrame, horizons: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Return each weather condition's probability per city and horizon (in hours), given the city's latest hour."""
    incoming_transitions = """
        transform(states, target -> transform(
            filter(moves, move -> move.next = target),
            move -> struct(int(array_position(states, move.state)) - 1 AS source, move.chance AS chance)))"""
    probabilities = """
        aggregate(
            array_repeat(0, horizon_hours),
            transform(states, state -> double(state = current_description)),
            (now, step) -> transform(
                inflows, flows -> aggregate(flows, 0D, (total, flow) -> total + now[flow.source] * flow.chance)))"""
    return (
        _build_markov_chains(hourly_observations)
        .selectExpr("*", f"{incoming_transitions} AS inflows")
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, horizons))})) AS horizon_hours"
        )
        .selectExpr(
            "*",
            f"explode(map_from_arrays(states, {probabilities})) AS (weather_description, probability)",
        )
        .select(
            "city",
            "horizon_hours",
            "weather_description",
            "current_description",
            "probability",
        )
    )
