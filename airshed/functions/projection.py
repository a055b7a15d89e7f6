"""Conversion between degrees (EPSG:4326) and UTM zone 31 north on GRS80 (EPSG:25831).

This is the transverse Mercator projection as Krüger's series in the third flattening, see
Karney, "Transverse Mercator with an accuracy of a few nanometers", J. Geodesy 85 (2011).
Each direction is two projections of plain arithmetic, so it stays inside generated code.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEMI_MAJOR_AXIS_M = 6_378_137.0
_FLATTENING = 1 / 298.257222101
_CENTRAL_MERIDIAN = 3.0
_CENTRAL_SCALE = 0.9996
_FALSE_EASTING_M = 500_000.0

# The projection is infinite on the equator 90 degrees from the zone. Holding the easting back
# from 82 degrees on keeps such stray points finite, and still farther off than any other.
_MAX_EASTING_SINE = 0.99

_N = _FLATTENING / (2 - _FLATTENING)
_ECCENTRICITY = math.sqrt(_FLATTENING * (2 - _FLATTENING))
_METRES_PER_RADIAN = (
    _CENTRAL_SCALE
    * _SEMI_MAJOR_AXIS_M
    / (1 + _N)
    * (1 + _N**2 / 4 + _N**4 / 64 + _N**6 / 256)
)

# Published series. Row j holds the factors of n^j ... n^6 in the j-th coefficient.
_SPHERE_TO_GRID = (
    (1 / 2, -2 / 3, 5 / 16, 41 / 180, -127 / 288, 7891 / 37800),
    (13 / 48, -3 / 5, 557 / 1440, 281 / 630, -1983433 / 1935360),
    (61 / 240, -103 / 140, 15061 / 26880, 167603 / 181440),
    (49561 / 161280, -179 / 168, 6601661 / 7257600),
    (34729 / 80640, -3418889 / 1995840),
)
_GRID_TO_SPHERE = (
    (1 / 2, -2 / 3, 37 / 96, -1 / 360, -81 / 512, 96199 / 604800),
    (1 / 48, 1 / 15, -437 / 1440, 46 / 105, -1118711 / 3870720),
    (17 / 480, -37 / 840, -209 / 4480, 5569 / 90720),
    (4397 / 161280, -11 / 504, -830251 / 7257600),
    (4583 / 161280, -108847 / 3991680),
)
_CONFORMAL_TO_GEODETIC = (
    (2, -2 / 3, -2, 116 / 45, 26 / 45, -2854 / 675),
    (7 / 3, -8 / 5, -227 / 45, 2704 / 315, 2323 / 945),
    (56 / 15, -136 / 35, -1262 / 105, 73814 / 2835),
    (4279 / 630, -332 / 35, -399572 / 14175),
    (4174 / 315, -144838 / 6237),
)


def _series_sql(rows: Sequence[Sequence[float]], term: str) -> str:
    """SQL for the sum of each coefficient times ``term``, in which ``{k}`` is 2, 4, 6 ..."""
    parts = []
    for j, factors in enumerate(rows, start=1):
        coefficient = sum(
            factor * _N**power for power, factor in enumerate(factors, start=j)
        )
        parts.append(f"{coefficient!r}D * {term.format(k=2 * j)}")
    return f"({' + '.join(parts)})"


def with_utm_coordinates(
    points: DataFrame,
    lon: str = "lon",
    lat: str = "lat",
    x: str = "x_m",
    y: str = "y_m",
) -> DataFrame:
    """Add the easting ``x`` and northing ``y`` of the point in the columns ``lon`` and ``lat``."""
    phi = f"radians({lat})"
    lam = f"radians({lon} - {_CENTRAL_MERIDIAN}D)"
    isometric = (
        f"asinh(tan({phi})) - {_ECCENTRICITY}D * atanh({_ECCENTRICITY}D * sin({phi}))"
    )
    sine = f"sin({lam}) / cosh({isometric})"
    on_sphere = {
        "_xi": F.expr(f"atan2(sinh({isometric}), cos({lam}))"),
        "_eta": F.expr(
            f"atanh(greatest(least({sine}, {_MAX_EASTING_SINE}D), -{_MAX_EASTING_SINE}D))"
        ),
    }
    east = _series_sql(_SPHERE_TO_GRID, "cos({k} * _xi) * sinh({k} * _eta)")
    north = _series_sql(_SPHERE_TO_GRID, "sin({k} * _xi) * cosh({k} * _eta)")
    on_grid = {
        x: F.expr(f"{_FALSE_EASTING_M}D + {_METRES_PER_RADIAN}D * (_eta + {east})"),
        y: F.expr(f"{_METRES_PER_RADIAN}D * (_xi + {north})"),
    }
    return points.withColumns(on_sphere).withColumns(on_grid).drop(*on_sphere)


def with_lon_lat(
    points: DataFrame,
    x: str = "x_m",
    y: str = "y_m",
    lon: str = "lon",
    lat: str = "lat",
) -> DataFrame:
    """Add ``lon`` and ``lat`` of the point whose easting and northing are in ``x`` and ``y``."""
    xi = f"({y} / {_METRES_PER_RADIAN}D)"
    eta = f"(({x} - {_FALSE_EASTING_M}D) / {_METRES_PER_RADIAN}D)"
    north = _series_sql(_GRID_TO_SPHERE, f"sin({{k}} * {xi}) * cosh({{k}} * {eta})")
    east = _series_sql(_GRID_TO_SPHERE, f"cos({{k}} * {xi}) * sinh({{k}} * {eta})")
    on_sphere = {"_xi": F.expr(f"{xi} - {north}"), "_eta": F.expr(f"{eta} - {east}")}
    conformal = "asin(sin(_xi) / cosh(_eta))"
    correction = _series_sql(_CONFORMAL_TO_GEODETIC, f"sin({{k}} * {conformal})")
    in_degrees = {
        lon: F.expr(f"{_CENTRAL_MERIDIAN}D + degrees(atan2(sinh(_eta), cos(_xi)))"),
        lat: F.expr(f"degrees({conformal} + {correction})"),
    }
    return points.withColumns(on_sphere).withColumns(in_degrees).drop(*on_sphere)
