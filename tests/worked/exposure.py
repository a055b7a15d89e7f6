"""Hand-calculated test cases for the exposure views and alternative estimation methods."""

from __future__ import annotations

from tests.builders import wkb_point
from tests.worked import (
    QueryCase,
    utm_to_lon_lat,
    date_at_offset,
    make_school,
    make_reading,
    make_daily_series,
    make_station,
)

ONE_SCHOOL = {"stations": [make_station("1")], "schools": [make_school("a")]}
NULL_NIGHT_HOURS = [None] * 9

CASES = {
    "coverage_days": QueryCase(
        **ONE_SCHOOL,
        readings=[
            make_reading("1", [1] * 18),
            make_reading("1", [1] * 17, day=3),
            make_reading("1", day=4, flags="N"),
        ],
        expected=[("a", "no2", 2, 1, date_at_offset(0), date_at_offset(3))],
    ),
    "coverage_threshold_curve": QueryCase(
        readings=make_daily_series("1", [[10] * 18, [40] * 17, 401]),
        stations=[make_station("1")],
        schools=[make_school("a"), make_school("b")],
        where="min_hours BETWEEN 17 AND 19",
        expected=[
            ("no2", 17, 4, 100, 25),
            ("no2", 18, 2, 50, 10),
            ("no2", 19, 0, 0, None),
        ],
    ),
    "available_weeks": QueryCase(
        readings=[
            make_reading(station_id, day=day)
            for station_id, day in zip("111223", (-1, 0, 1, 1, 6, 7))
        ],
        stations=[make_station("1"), make_station("2", 1000), make_station("3", -1000)],
        schools=[make_school("a"), make_school("b"), make_school("c", 1000)],
        expected=[
            ("no2", "2025-W01", date_at_offset(-7), 2, 1, 2, False),
            ("no2", "2025-W02", date_at_offset(0), 3, 3, 6, True),
        ],
    ),
    "most_exposed_schools": QueryCase(
        readings=[make_reading("1", 20), make_reading("2", 30)],
        stations=[make_station("1"), make_station("2", 1000)],
        schools=[
            *(make_school(str(n)) for n in range(91, 101)),
            make_school("z", 1000),
        ],
        columns="position school_id value_week tied_schools",
        expected=[
            (1, "z", 30, 1),
            (2, "100", 20, 10),
            *((3 + n, str(91 + n), 20, 10) for n in range(8)),
        ],
    ),
    "exposure_grid_cells": QueryCase(
        readings=[make_reading("1", 10), make_reading("2", 40)],
        stations=[make_station("1", -200), make_station("2", 250)],
        schools=[
            make_school(*args) for args in zip("abcd", (-249.9, -100, 249.9, 250.1))
        ],
        expected=[
            (1000, 9160, "no2", "2025-W02", 3, 20, 40),
            (1001, 9160, "no2", "2025-W02", 1, 40, 40),
        ],
    ),
    "district_exposure_rollup": QueryCase(
        readings=[
            make_reading("1", 10),
            make_reading("2", [21] * 18),
            make_reading("3", 28),
        ],
        stations=[
            make_station("1", nom_districte="North", nom_barri="Hill"),
            make_station("2", 1000, nom_districte=" North", nom_barri="Port"),
            make_station("3", -1000),
        ],
        schools=[
            make_school("a"),
            make_school("b"),
            make_school("c", 1000),
            make_school("d", -1000),
        ],
        columns="level district neighbourhood month schools school_days value_mean",
        expected=[
            ("all", "", "", "2025-01", 4, 4, 17),
            ("district", "", "", "2025-01", 1, 1, 28),
            ("district", "North", "", "2025-01", 3, 3, 13),
            ("neighbourhood", "", "", "2025-01", 1, 1, 28),
            ("neighbourhood", "North", "Hill", "2025-01", 2, 2, 10),
            ("neighbourhood", "North", "Port", "2025-01", 1, 1, 21),
        ],
    ),
    "place_weekly_exposure": QueryCase(
        readings=[
            *make_daily_series("2", [10, [17] * 18, [99] * 17]),
            make_reading("2", code="9"),
            make_reading("1", 99),
        ],
        stations=[make_station("1"), make_station("2", 1000)],
        places=[{"layer_name": "parks", "geom_wkb": wkb_point(*utm_to_lon_lat(501))}],
        expected=[(1, "2025-W02", "parks", "2", 42, 13)],
    ),
    "school_hours_exposure": QueryCase(
        **ONE_SCHOOL,
        readings=[
            make_reading("1", [*[99] * 9, 12, *[10] * 6, 18, 99]),
            make_reading("1", [*NULL_NIGHT_HOURS, *[30] * 5, 401], day=1),
            make_reading("1", [*NULL_NIGHT_HOURS, *[20] * 6], day=4),
            make_reading("1", 99, day=5),
        ],
        expected=[("a", "no2", "2025-W02", 2, 14, 15, 20)],
    ),
    "school_exceedance_days": QueryCase(
        **ONE_SCHOOL,
        readings=[
            *make_daily_series("1", [25, 25.1, 25.1, 10, 401]),
            *make_daily_series("1", [45, 45.1], "10"),
            *make_daily_series("1", [15, 15.1], "38"),
            *make_daily_series("1", [40, 40.1], "1"),
            make_reading("1", 299, code="9"),
        ],
        expected=[
            ("a", "no2", 4, 2, 50, 25.1, date_at_offset(1)),
            ("a", "pm10", 2, 1, 50, 45.1, date_at_offset(1)),
            ("a", "pm25", 2, 1, 50, 15.1, date_at_offset(1)),
            ("a", "so2", 2, 1, 50, 40.1, date_at_offset(1)),
        ],
    ),
    "exposure_buffer_daily": QueryCase(
        readings=[
            *make_daily_series("1", [10, 10]),
            *make_daily_series("2", [[40] * 12, [40] * 11]),
            make_reading("3", 99),
        ],
        stations=[
            make_station("1", 100),
            make_station("2", 499.9),
            make_station("3", -500.1),
        ],
        schools=[make_school("a"), make_school("remote", 0, 5000)],
        expected=[("a", "no2", date_at_offset(0), 20, 36, 75, 2)],
    ),
    # The three nearest stations have inverse-distance-squared weights in the ratio 16:4:1.
    "exposure_idw_daily": QueryCase(
        readings=[
            make_reading("1", 10),
            *make_daily_series("2", [20, 20]),
            make_reading("3", 54),
            *make_daily_series("4", [99] * 3),
        ],
        stations=[make_station(*args) for args in zip("1234", (100, -200, 400, 401))],
        schools=[make_school("a")],
        expected=[
            ("a", "no2", date_at_offset(0), 14, 3),
            ("a", "no2", date_at_offset(1), 20, 1),
        ],
    ),
    "exposure_fallback_daily": QueryCase(
        readings=[
            *make_daily_series("1", [1, [1] * 17, 401]),
            *make_daily_series("99", [2, 2]),
            *make_daily_series("100", [3, 3]),
            *make_daily_series("4", [4, 4]),
            *make_daily_series("5", [5, 5, [5] * 18]),
        ],
        stations=[
            make_station(*args)
            for args in zip(("1", "99", "100", "4", "5"), (100, 200, 200, 400, 500))
        ],
        schools=[make_school("a")],
        expected=[
            ("a", "no2", date_at_offset(0), "1", 1, 24, False),
            ("a", "no2", date_at_offset(1), "100", 3, 24, True),
            ("a", "no2", date_at_offset(2), "5", 5, 18, True),
        ],
    ),
    "nearest_method_error": QueryCase(
        readings=[
            *make_daily_series("a", [10, 10, 10]),
            *make_daily_series("b", [11, 3]),
            *(
                make_reading(station_id, value)
                for station_id, value in zip("cdef", (10, 12, 10, 19))
            ),
        ],
        stations=[
            make_station(station_id, 0, y)
            for station_id, y in zip("abcdef", (0, 249.9, 1000, 1250.1, 9000, 11300))
        ],
        expected=[
            ("no2", 0, 2, 4, 4, 5),
            ("no2", 250, 2, 2, 2, 2),
            ("no2", 2000, 2, 2, 9, 9),
        ],
    ),
    "pollution_episodes": QueryCase(
        **ONE_SCHOOL,
        readings=make_daily_series("1", [25.1, 27, 26, 25, 26, 26, None, 26, 26]),
        expected=[("1", "no2", date_at_offset(0), date_at_offset(2), 3, 27, 1)],
    ),
    "ozone_max_8h": QueryCase(
        readings=[
            make_reading("seventeen", list(range(20)), code="9"),
            make_reading("eighteen", [*range(21), 301], code="9"),
            *make_daily_series("midnight", [[*[None] * 16, 300, *[100] * 7], 20], "9"),
        ],
        expected=[
            ("eighteen", date_at_offset(0), 18, 17.5),
            ("midnight", date_at_offset(1), 24, 90),
        ],
    ),
    "diurnal_profile": QueryCase(
        readings=[
            *make_daily_series("1", [[10], [401], None, None, [20], [None, 400]]),
            make_reading("2", [60]),
        ],
        stations=[
            make_station("1", clas_2=" Traffic"),
            make_station("2", 1000, clas_2="traffic"),
        ],
        expected=[
            ("traffic", "no2", False, 0, 3, 2, 30, 20),
            ("traffic", "no2", True, 1, 1, 1, 400, 400),
        ],
    ),
    "exposure_surface_smoothing": QueryCase(
        readings=[make_reading("1", 5), make_reading("2", 15), make_reading("3", 30)],
        stations=[make_station("1"), make_station("2", 249), make_station("3", 1000)],
        where="cell_y = 9160 AND cell_x IN (993, 994, 1000, 1001, 1008, 1009)",
        columns="cell_x value first_round",
        expected=[(994, 10, 6), (1000, 10, 0), (1001, 20, 1), (1008, 30, 6)],
    ),
    # Station 1 reads 2 * donor + 1. For pm10, the two series overlap on only nine days.
    "neighbour_gap_fill": QueryCase(
        readings=[
            *make_daily_series("donor", list(range(1, 13))),
            *make_daily_series("donor", list(range(1, 13)), "10"),
            *make_daily_series("1", [3, 5, 7, 9, None, 13, 15, 17, 19, 21, 23]),
            *make_daily_series("1", [3, 5, 7, 9, None, 13, 15, 17, 19, 21], "10"),
        ],
        stations=[
            make_station("1"),
            make_station("donor", 500),
            make_station("mute", 10),
        ],
        expected=[("1", "no2", date_at_offset(4), "donor", 10, 11)],
    ),
}
