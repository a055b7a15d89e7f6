"""Table-driven tests for the column functions, and round-trip tests for conversions."""

from __future__ import annotations

import math
import random
import struct
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from airshed.functions import calendar, text
from airshed.functions.projection import with_lon_lat, with_utm_coordinates
from airshed.functions.wkb import with_coordinates, with_wkb
from airshed.rules import week_dates, week_label
from airshed.session import create_literal_df
from tests.builders import evaluate_column, wkb_point

TEXT_CASES = {
    text.trimmed: {" \t\xa0a b　\n": "a b", "​x": "​x", " ": "", None: None},
    text.identifier: {" 007 ": "007", "\xa0": None, "": None, "Ab": "Ab"},
    text.folded: {" BARCELONA\t": "barcelona", "ÒPAL": "òpal"},
    text.number: {
        **{
            "12": 12.0,
            "+7": 7.0,
            ".5": 0.5,
            "18.": 18.0,
            "1.2e1": 12.0,
            "\t-3\xa0": -3.0,
        },
        **dict.fromkeys(
            ["12,3", "1f", "2d", "0x1p3", "NaN", "inf", "1e999", "9" * 400, "١٢"]
        ),
        **dict.fromkeys([".", "1 2", "e5", "1e", "--1", "", None]),
    },
    text.coordinate: {
        " 2,05": 2.05,
        "41.4": 41.4,
        "-1,5e1": -15.0,
        "1.234,5": None,
        "n/d": None,
    },
    text.whole_number: {" 007 ": 7, "7.0": None, "+7": None, "9" * 12: None, "": None},
    text.pollutant_code: {
        "10.0": "10",
        " 9 ": "9",
        "8.00": "8.00",
        "8.0.0": "8.0",
        ".0": None,
    },
    text.is_valid_flag: {
        **dict.fromkeys(
            ["V", " v ", "TRUE", "Ok", "valid", "1", "1.9", "1e0", "10e-1"], True
        ),
        **dict.fromkeys(["N", "2", "0.5", "-1", "nan", "1f", "VV", "", None], False),
    },
    calendar.iso_date: {
        " 2020-02-29\t": date(2020, 2, 29),
        **dict.fromkeys(
            ["2021-02-29", "2021-1-4", "2021-01-04T00", "0000-01-01", "", None]
        ),
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    cases = TEXT_CASES[function]
    assert (
        dict(zip(cases, evaluate_column(spark, function("t"), "t string", *cases)))
        == cases
    )


def test_try_make_date_returns_null_for_invalid_dates(spark):
    date_parts = [
        (2024, 2, 29),
        (2025, 2, 29),
        (2025, 13, 1),
        (None, 1, 1),
        (0, 1, 1),
        (2**31 - 1, 1, 1),
    ]
    actual = evaluate_column(
        spark, calendar.try_make_date("y", "m", "d"), "y int, m int, d int", *date_parts
    )
    assert actual == [date(2024, 2, 29)] + [None] * 5


def test_weeks_follow_the_iso_calendar(spark):
    days = [
        date(year, 12, 26) + timedelta(n)
        for year in range(2019, 2027)
        for n in range(12)
    ]
    labels = ["{:04d}-W{:02d}".format(*day.isocalendar()) for day in days]
    assert evaluate_column(spark, calendar.year_week("d"), "d date", *days) == labels
    mondays = [day - timedelta(day.weekday()) for day in days]
    assert evaluate_column(spark, calendar.week_start("d"), "d date", *days) == mondays


def test_local_time_conversion_across_dst_transitions(spark):
    zone = ZoneInfo("Europe/Madrid")
    hours = [
        (day, hour)
        for day in (date(2024, 3, 31), date(2024, 10, 27))
        for hour in range(24)
    ]
    timestamps = [
        int(datetime(d.year, d.month, d.day, h, tzinfo=zone).timestamp())
        for d, h in hours
    ]
    assert (
        evaluate_column(
            spark, calendar.local_to_epoch("d", "h"), "d date, h int", *hours
        )
        == timestamps
    )
    assert timestamps[2] == timestamps[3] == 1711846800 and timestamps[26] == 1729987200
    formatted = [datetime.fromtimestamp(ts, zone).isoformat(" ") for ts in timestamps]
    assert (
        evaluate_column(spark, calendar.format_local_time("s"), "s bigint", *timestamps)
        == formatted
    )


@pytest.mark.parametrize(
    "week", ["2025-W01", "2025-1", "2025-54", "2025-00", "newest", ""]
)
def test_week_label_rejects_invalid_input(week):
    with pytest.raises(ValueError, match="a week is"):
        week_label(week)


def test_week_dates_returns_dates_of_iso_week():
    assert week_dates("2025-01")[::6] == [date(2024, 12, 30), date(2025, 1, 5)]
    assert week_dates("2025-53") == []


def test_northing_on_the_central_meridian_is_the_scaled_meridian_arc(spark):
    flattening = 1 / 298.257222101
    eccentricity_sq = flattening * (2 - flattening)
    latitudes = np.radians(np.linspace(0, 45, 200_001))
    meridian_radius = (
        6378137
        * (1 - eccentricity_sq)
        / (1 - eccentricity_sq * np.sin(latitudes) ** 2) ** 1.5
    )
    point = with_utm_coordinates(spark.sql("SELECT 3D AS lon, 45D AS lat")).first()
    arc = np.trapezoid(meridian_radius, latitudes)
    assert (point.x_m, point.y_m) == pytest.approx((500_000, 0.9996 * arc), abs=1e-4)


def test_utm_projection_matches_known_point_and_round_trips(spark):
    rng = random.Random(1)
    points = [
        (2.2045, 41.4039),
        *((rng.uniform(-10, 10), rng.uniform(39, 45)) for _ in range(500)),
    ]
    projected_df = with_utm_coordinates(
        create_literal_df(spark, points, "lon double, lat double")
    )
    rows = with_lon_lat(projected_df, lon="lon_2", lat="lat_2").collect()
    assert (rows[0].x_m, rows[0].y_m) == pytest.approx(
        (433507.035, 4583900.664), abs=1e-3
    )
    np.testing.assert_allclose(
        [(row.lon_2, row.lat_2) for row in rows], points, rtol=0, atol=1e-11
    )


def test_utm_projection_is_finite_for_extreme_coordinates(spark):
    extreme_points = [
        (lon, lat)
        for lon in (-180.0, -87.0, 0.0, 93.0, 180.0)
        for lat in (-90.0, 0.0, 90.0)
    ]
    projected_df = with_utm_coordinates(
        create_literal_df(spark, extreme_points, "lon double, lat double")
    )
    assert np.isfinite(projected_df.toPandas().to_numpy()).all()


def test_wkb_is_bit_exact_in_both_byte_orders(spark):
    rng = random.Random(2)
    values = [
        0.0,
        -0.0,
        5e-324,
        2.0**-1022,
        1.0,
        math.nextafter(8, 0),
        1.7976931348623157e308,
    ]
    values += filter(math.isfinite, struct.unpack("300d", rng.randbytes(2400)))
    points = list(zip(values, reversed(values)))
    encoded = with_wkb(
        create_literal_df(spark, points, "x double, y double"), "x", "y", "wkb"
    )
    little_endian = [wkb_point(*point) for point in points]
    assert [bytes(row.wkb) for row in encoded.collect()] == little_endian
    for byte_order in "<>":
        wkb_df = create_literal_df(
            spark, [[wkb_point(*point, byte_order)] for point in points], "wkb binary"
        )
        decoded = with_coordinates(wkb_df, "wkb", "x", "y").collect()
        assert [wkb_point(row.x, row.y) for row in decoded] == little_endian
