"""Categorical labels for readings: comfort bands, wind bands and weather codes."""

from __future__ import annotations

from dataclasses import dataclass

from skyledger.functions.sql import literal

UNKNOWN = "unknown"
MISSING_CODE = -1

# Minimum and maximum plausible air temperature, in degrees Celsius.
COLDEST_C, HOTTEST_C = -90, 60


@dataclass(frozen=True)
class Bands:
    """Labelled numeric ranges, each from its lower bound (inclusive) to the next bound (exclusive)."""

    lowest: str
    lower_bounds: dict[str, int]

    def label(self, value: str, null_label: str = UNKNOWN) -> str:
        """Return the label of the band containing ``value``, or ``null_label`` if it is null."""
        descending_bounds = reversed(self.lower_bounds.items())
        branches = " ".join(
            f"WHEN {value} >= {bound} THEN {literal(name)}"
            for name, bound in descending_bounds
        )
        return f"CASE WHEN {value} IS NULL THEN {literal(null_label)} {branches} ELSE {literal(self.lowest)} END"


# Comfort bands by apparent temperature, in degrees Celsius.
HEAT_BANDS = Bands(
    "cold",
    {
        "comfortable": 10,
        "caution": 27,
        "extreme caution": 32,
        "danger": 41,
        "extreme danger": 54,
    },
)

# Wind bands by speed, in km/h.
WIND_BANDS = Bands(
    "calm",
    {
        "light breeze": 1,
        "moderate breeze": 20,
        "strong breeze": 40,
        "near gale": 62,
        "storm": 89,
    },
)

# WMO weather codes and their stored labels.
WEATHER_CODES = {
    0: "Clear sky",
    1: "Mainly clear",
    2: "Partly cloudy",
    3: "Overcast",
    45: "Fog",
    48: "Icy fog",
    51: "Light drizzle",
    53: "Moderate drizzle",
    55: "Dense drizzle",
    61: "Slight rain",
    63: "Moderate rain",
    65: "Heavy rain",
    71: "Slight snow",
    73: "Moderate snow",
    75: "Heavy snow",
    77: "Snow grains",
    80: "Slight showers",
    81: "Moderate showers",
    82: "Violent showers",
    85: "Slight snow showers",
    86: "Heavy snow showers",
    95: "Thunderstorm",
    96: "Thunderstorm w/ hail",
    99: "Thunderstorm w/ heavy hail",
}


def weather_code(number: str) -> str:
    """Truncate a number toward zero to a weather code; ``MISSING_CODE`` if it is null or does not fit a bigint."""
    return f"coalesce(CASE WHEN {number} < pow(2, 63) THEN try_cast({number} AS bigint) END, {MISSING_CODE})"


def weather_label(code: str) -> str:
    """Return the label for a weather code, or ``unknown``."""
    branches = " ".join(
        f"WHEN {wmo_code} THEN {literal(label)}"
        for wmo_code, label in WEATHER_CODES.items()
    )
    return f"CASE {code} {branches} ELSE {literal(UNKNOWN)} END"


def is_plausible_temperature(celsius: str) -> str:
    """Check whether an air temperature is within the plausible range."""
    return f"({celsius} BETWEEN {COLDEST_C} AND {HOTTEST_C})"
