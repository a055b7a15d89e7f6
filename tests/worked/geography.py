"""Helpers for hand-calculated test cases for the location and distance reports."""

from __future__ import annotations

import math
from tests.worked import EAST, NORTH, utm_to_lon_lat


def utm_coordinates(x: float) -> dict[str, str]:
    return {"utm_x": str(EAST + x), "utm_y": str(NORTH)}


def feature(geometry: bytes | None, crs: str | None = None) -> dict:
    return {"layer_name": "parks", "geom_wkb": geometry, "crs": crs}
