"""The constants and run parameters that define the exposure method."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

TIME_ZONE = "Europe/Madrid"
HOURS_PER_DAY = 24
MIN_COVERAGE_PCT = 75.0
NEAREST_STATION_METHOD = "A"

GEOGRAPHIC_CRS = "EPSG:4326"
METRIC_CRS = "EPSG:25831"

# Flag values that the monitoring network uses to mark an hourly reading as valid.
VALID_FLAG_WORDS = ("v", "true", "ok", "valid")

# Supported pollutants, pollutants required in every run, and the only valid code for ozone.
WHITELIST = (
    "pm10",
    "pm25",
    "pm1",
    "no",
    "no2",
    "o3",
    "so2",
    "co",
    "benzene",
    "toluene",
    "xylene",
)
KEY_POLLUTANTS = ("no2", "pm10", "o3")
OZONE_CODE = "9"
NO2_CODE = "8"
# Code-to-name mappings that are verified after every pollutant code lookup.
VERIFIED_CODES = {"10": "pm10", "38": "pm25", "8": "no2"}

# Network code, name and maximum plausible daily mean of each pollutant. Used when a run supplies
# no code lookup and bounds tables. The minimum plausible value is always 0.
STANDARD_POLLUTANTS = (
    ("1", "so2", 500.0),
    ("6", "co", 1_000_000.0),
    ("7", "no", 500.0),
    ("8", "no2", 400.0),
    ("9", "o3", 300.0),
    ("10", "pm10", 400.0),
    ("12", "benzene", 200.0),
    ("14", "toluene", 1_000.0),
    ("20", "xylene", 1_000.0),
    ("38", "pm25", 250.0),
    ("39", "pm1", 200.0),
)

# Default plausible range for pollutants missing from the bounds table.
DEFAULT_MIN_VALUE = 0.0
DEFAULT_MAX_VALUE = 1_000_000.0

# Health guideline values for the daily mean, in micrograms per cubic metre.
DAILY_LIMITS = {"no2": 25.0, "pm10": 45.0, "pm25": 15.0, "so2": 40.0}

# Means are rounded before comparison so that floating-point summation order cannot affect ties.
COMPARISON_DECIMALS = 9

# A school directory's UTM coordinates are trusted when more than this many rows are plausible.
UTM_ROW_THRESHOLD = 10_000
# A municipality with this many schools or fewer suggests a truncated school directory.
LOW_SCHOOL_COUNT_THRESHOLD = 300


@dataclass(frozen=True)
class BoundingBox:
    """A coordinate bounding box with inclusive bounds."""

    min_x: float
    max_x: float
    min_y: float
    max_y: float

    def contains(self, x: str = "lon", y: str = "lat") -> str:
        """Return a SQL point-in-box predicate on two columns; false if either is null."""
        return (
            f"(({x} BETWEEN {self.min_x} AND {self.max_x}"
            f" AND {y} BETWEEN {self.min_y} AND {self.max_y}) IS TRUE)"
        )


# Coordinate bounds for the world, the region (in degrees and metres), and the map extent.
WORLD_BOUNDS = BoundingBox(-180, 180, -90, 90)
REGION_DEGREES = BoundingBox(-10, 10, 39, 45)
REGION_METRES = BoundingBox(200_000, 800_000, 4_400_000, 4_800_000)
MAP_ENVELOPE = BoundingBox(-1, 3.5, 40, 42.5)

DEFAULT_MUNICIPALITY = "barcelona"
DEFAULT_POLLUTANT = "no2"
LATEST_WEEK = "latest"


def week_label(week: str) -> str | None:
    """Convert ``YYYY-WW`` to an ISO week label such as ``2025-W01``; return None for ``latest``."""
    if week == LATEST_WEEK:
        return None
    match = re.fullmatch(r"([0-9]{4})-(0[1-9]|[1-4][0-9]|5[0-3])", week)
    if match is None:
        raise ValueError(
            f"a week is '{LATEST_WEEK}' or an ISO week like '2025-01', not {week!r}"
        )
    return f"{match[1]}-W{match[2]}"


def week_dates(week: str) -> list[date]:
    """Return the dates in ISO week ``YYYY-WW``, or an empty list if the week does not exist."""
    year, week_number = map(int, week.split("-"))
    try:
        return [date.fromisocalendar(year, week_number, day) for day in range(1, 8)]
    except ValueError:
        return []


@dataclass(frozen=True)
class Settings:
    """Run parameters: municipality, minimum daily coverage, and the pollutant and week to map."""

    municipality: str = DEFAULT_MUNICIPALITY
    min_coverage_pct: float = MIN_COVERAGE_PCT
    pollutant: str = DEFAULT_POLLUTANT
    week: str = LATEST_WEEK

    def __post_init__(self) -> None:
        week_label(self.week)
        if not 0 <= self.min_coverage_pct <= 100:
            raise ValueError(
                f"coverage is from 0 to 100 percent, not {self.min_coverage_pct}"
            )
