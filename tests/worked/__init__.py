"""Small test cases with hand-calculated results and rows on both sides of each threshold.

All stations, schools and readings are synthetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from datetime import date, timedelta

from tests.builders import MONDAY, school_row, station_row, wide_row

# Positions are offsets in metres from this UTM point, the centre of 500 m grid cell (1000, 9160).
EAST, NORTH = 500_250, 4_580_250


@dataclass
class QueryCase:
    """Query inputs and expected rows after applying ``where`` and ``columns`` (default: all)."""

    expected: list[tuple]
    readings: list[dict] = field(default_factory=list)
    stations: list[dict] = field(default_factory=list)
    schools: list[dict] = field(default_factory=list)
    places: list[dict] = field(default_factory=list)
    columns: str = ""
    where: str = "true"


def utm_to_lon_lat(x: float, y: float = 0) -> tuple[float, float]:
    """Convert a UTM offset in metres from (EAST, NORTH) to longitude and latitude.

    Uses Snyder's series, accurate to a millimetre near the central meridian.
    """
    radius = 6_378_137
    e2 = 0.00669438002290
    scale = 0.9996
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    mu = (
        (NORTH + y) / scale / (radius * (1 - e2 / 4 - 3 * e2**2 / 64 - 5 * e2**3 / 256))
    )
    coeffs = (3 * e1 / 2 - 27 * e1**3 / 32, 21 * e1**2 / 16, 151 * e1**3 / 96)
    footpoint_lat = mu + sum(
        coeff * math.sin(2 * n * mu) for n, coeff in enumerate(coeffs, start=1)
    )
    curvature_term = 1 - e2 * math.sin(footpoint_lat) ** 2
    angle = (EAST + x - 500_000) / scale * math.sqrt(curvature_term) / radius
    lat = (
        footpoint_lat
        - math.tan(footpoint_lat) * curvature_term / (1 - e2) * angle**2 / 2
    )
    return 3 + math.degrees(angle / math.cos(footpoint_lat)), math.degrees(lat)


def date_at_offset(day: int) -> date:
    """Return the date ``day`` days after Monday, 6 January 2025 (ISO week 2025-W02)."""
    return MONDAY + timedelta(day)


def make_reading(
    station_id: str, values=10, day: int = 0, code: str = "8", **overrides
) -> dict:
    return wide_row(station_id, code, date_at_offset(day), values, **overrides)


def make_daily_series(
    station_id: str, daily_values: list, code: str = "8"
) -> list[dict]:
    """Build one row per day from a constant or a list of hourly values; None skips the day."""
    return [
        make_reading(station_id, values, day, code)
        for day, values in enumerate(daily_values)
        if values is not None
    ]


def make_station(station_id: str, x: float = 0, y: float = 0, **overrides) -> dict:
    return station_row(station_id, *utm_to_lon_lat(x, y), **overrides)


def make_school(school_id: str, x: float = 0, y: float = 0, **overrides) -> dict:
    return school_row(school_id, *utm_to_lon_lat(x, y), **overrides)
