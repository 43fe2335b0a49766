"""Distances and positions on a spherical Earth."""

from __future__ import annotations

EARTH_RADIUS_KM = 6371


def great_circle_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Return the haversine distance between two points given in degrees, or null if either is null."""
    haversine = (
        f"pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)"
        f" + cos(radians({latitude_a})) * cos(radians({latitude_b}))"
        f" * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)"
    )
    # For antipodal points, rounding error can push the haversine just above 1, where asin returns NaN.
    return f"({2 * EARTH_RADIUS_KM} * nanvl(asin(sqrt({haversine})), pi() / 2))"


def cartesian_km(latitude: str, longitude: str) -> tuple[str, str, str]:
    """Return non-negative Cartesian coordinates in km, measured from a corner of the Earth's bounding cube.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian.
    """
    cos_latitude = f"cos(radians({latitude}))"
    return (
        f"({EARTH_RADIUS_KM} * (1 + {cos_latitude} * cos(radians({longitude}))))",
        f"({EARTH_RADIUS_KM} * (1 + {cos_latitude} * sin(radians({longitude}))))",
        f"({EARTH_RADIUS_KM} * (1 + sin(radians({latitude}))))",
    )
