"""A 3D Cartesian grid index over the globe, sized for a fixed search radius."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from skyledger.functions.geo import EARTH_RADIUS_KM, cartesian_km

# A cube's diagonal is 1.732 times its edge; the extra margin covers the Earth's curvature and rounding error.
_EDGES_PER_DIAGONAL = 1.75

_MAX_CELL_OFFSET = 2


@dataclass(frozen=True)
class Grid:
    """A grid of cubic cells in which any two sites in the same cell are within ``radius_km`` of each other."""

    radius_km: float

    def __post_init__(self) -> None:
        if not 2 <= self.radius_km <= 2000:
            raise ValueError("the radius must be between 2 and 2,000 km")

    @property
    def _edge_km(self) -> float:
        return self.radius_km / _EDGES_PER_DIAGONAL

    @property
    def _side(self) -> int:
        return int(2 * EARTH_RADIUS_KM / self._edge_km) + 1 + _MAX_CELL_OFFSET

    @property
    def cells(self) -> int:
        """An exclusive upper bound on cell IDs."""
        return self._side**3

    def with_cell(self, sites: DataFrame) -> DataFrame:
        """Add ``cell``, the ID of the grid cell containing each row's coordinates."""
        x, y, z = (
            f"floor({axis} / {self._edge_km}D)"
            for axis in cartesian_km("latitude", "longitude")
        )
        return sites.selectExpr(
            "*", f"({x} * {self._side} + {y}) * {self._side} + {z} AS cell"
        )

    def patch(self, level: int) -> str:
        """Return a SQL expression for a row's subcell ID after halving the ``cell`` edges ``level`` times."""
        indices = (
            f"floor({axis} / {self._edge_km}D * {2**level})"
            for axis in cartesian_km("latitude", "longitude")
        )
        return f"xxhash64({level}, {', '.join(indices)})" if level > 0 else "cell"

    def near_cells(self, indexed: DataFrame) -> DataFrame:
        """Pair each occupied ``cell`` with its occupied neighbours (``near``): at most 125, including itself."""
        axis_offsets = range(-_MAX_CELL_OFFSET, _MAX_CELL_OFFSET + 1)
        offsets = ", ".join(
            f"{(x * self._side + y) * self._side + z}L"
            for x, y, z in product(axis_offsets, repeat=3)
        )
        occupied = indexed.select("cell").distinct()
        return (
            occupied.selectExpr("cell", f"explode(array({offsets})) AS step")
            .selectExpr("cell", "cell + step AS near")
            .join(occupied.toDF("near"), "near", "left_semi")
        )
