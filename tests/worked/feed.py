"""Hand-calculated test cases for the feed and sensor data quality reports."""

from __future__ import annotations

from datetime import UTC, datetime

from tests.builders import station_row, wide_row
from tests.worked import (
    QueryCase,
    date_at_offset,
    make_school,
    make_reading,
    make_daily_series,
    make_station,
)

MIDNIGHT_EPOCH_S = int(datetime(2025, 1, 5, 23, tzinfo=UTC).timestamp())

CASES = {
    "hourly_cells_audit": QueryCase(
        readings=[
            make_reading("1", [0, " ", "2,5", 3, -4], flags=list("VVVNV")),
            make_reading("1", [7, 8]),
            make_reading(" ", [1]),
            wide_row(day=(2025, 2, 30), values=[1]),
        ],
        where="value_raw IS NOT NULL",
        columns="row_id hour value fate",
        expected=[
            (1, 0, 0, "kept"),
            (1, 1, None, "no_value"),
            (1, 2, None, "not_number"),
            (1, 3, 3, "not_valid"),
            (1, 4, -4, "negative"),
            (2, 0, 7, "duplicate"),
            (2, 1, 8, "kept"),
            (3, 0, 1, "no_key"),
            (4, 0, 1, "bad_date"),
        ],
    ),
    "readings_summary": QueryCase(
        readings=[
            make_reading("1", [1, 2]),
            make_reading("1", [None, 5, 6]),
            make_reading("2", [None, 1], day=1, code="9"),
            make_reading("3", flags="N", source_file="void.csv"),
        ],
        expected=[
            ("air.csv", 3, 5, 1, 2, 2, MIDNIGHT_EPOCH_S, MIDNIGHT_EPOCH_S + 25 * 3600),
            ("void.csv", 1, 0, 0, 0, 0, None, None),
        ],
    ),
    "duplicate_readings": QueryCase(
        readings=[
            make_reading("1", [9, 1], flags=["N", "V"]),
            make_reading("1", [5, 1]),
            make_reading("1", [3, None, 4]),
            make_reading("1", [5]),
        ],
        expected=[
            ("1", "8", date_at_offset(0), 0, 2, 2, 3, 5, 2, 5),
            ("1", "8", date_at_offset(0), 1, 1, 1, 1, 1, 1, 1),
        ],
    ),
    "pollutant_code_provenance": QueryCase(
        readings=[
            make_reading("1", [1, 2], code="8.0"),
            *(make_reading("2", [1], code=code) for code in ("8", "9", "O3", "22")),
        ],
        expected=[
            ("22", "22", 1, 1, False, False, False),
            ("8", "no2", 3, 2, True, True, False),
            ("9", "o3", 1, 1, True, True, False),
            ("O3", "o3", 1, 1, False, True, True),
        ],
    ),
    "missing_key_pollutants": QueryCase(
        readings=[
            make_reading("1"),
            make_reading("1", code="9", flags="N"),
            make_reading("2"),
            make_reading("2", [1], code="10"),
        ],
        stations=[make_station("1"), make_station("2", 1000)],
        schools=[make_school("a"), make_school("b")],
        expected=[("1", "o3", 2, True), ("1", "pm10", 2, False), ("2", "o3", 0, True)],
    ),
    "orphan_stations": QueryCase(
        readings=[
            *(make_reading(station_id, [1]) for station_id in ("007", "7", "9")),
            make_reading("007", [1, 2], day=2),
            make_reading("5", code="22"),
        ],
        stations=[make_station("7"), station_row("9", lon="unknown")],
        expected=[
            ("007", 3, date_at_offset(0), date_at_offset(2), "not_listed", "7"),
            ("9", 1, date_at_offset(0), date_at_offset(0), "bad_coordinates", None),
        ],
    ),
    "station_completeness": QueryCase(
        readings=[
            make_reading("1", [1] * 18),
            make_reading("1", [1] * 17, day=1),
            make_reading("2", [1] * 12, day=1),
        ],
        stations=[make_station("1"), make_station("1", codi_contaminant="9")],
        expected=[
            ("1", "8", "both", 35, 1, 72.917),
            ("1", "9", "listed_only", 0, 0, 0),
            ("2", "8", "delivered_only", 12, 0, 25),
        ],
    ),
    "station_outages": QueryCase(
        readings=[
            make_reading("six", [1, *[None] * 6, 1]),
            make_reading("seven", [1, *[-1] * 7, 1]),
            make_reading("nights", [1] * 21),
            make_reading("nights", [None, 1], day=2),
        ],
        expected=[
            ("nights", "8", date_at_offset(0), 21, 28),
            ("seven", "8", date_at_offset(0), 1, 7),
        ],
    ),
    "stuck_sensor_runs": QueryCase(
        readings=[
            *(
                make_reading(station_id, [*range(18), *[50] * 6])
                for station_id in ("eleven", "twelve", "day between")
            ),
            make_reading("eleven", [50] * 5, day=1),
            make_reading("twelve", ["5e1"] * 6, day=1),
            make_reading("day between", [50] * 6, day=2),
            make_reading("gap", [*[5] * 6, None, *[5] * 11]),
            make_reading("zeros", [1, *[0] * 12, 1]),
        ],
        expected=[
            ("twelve", "8", date_at_offset(0), 18, 12, 50),
            ("zeros", "8", date_at_offset(0), 1, 12, 0),
        ],
    ),
    "suspect_unit_days": QueryCase(
        readings=make_daily_series("1", [200, 199, 2, 2.1, 0, [4000] * 6, *[20] * 5]),
        stations=[make_station("1")],
        schools=[make_school("a"), make_school("b")],
        columns="date usual_value ratio coverage_pct qc_flag schools",
        expected=[
            (date_at_offset(0), 20, 10, 100, "ok", 2),
            (date_at_offset(2), 20, 0.1, 100, "ok", 2),
            (date_at_offset(4), 20, 0, 100, "ok", 2),
            (date_at_offset(5), 20, 200, 25, "above_max", 2),
        ],
    ),
    "particle_size_conflicts": QueryCase(
        readings=[
            *make_daily_series("1", [25, 25.1, 99], "38"),
            *make_daily_series("1", [20, 20], "10"),
        ],
        expected=[("1", "pm25", "pm10", 2, 1, 1.2525)],
    ),
    "delivery_delays": QueryCase(
        readings=[
            make_reading(
                "1", received_at=datetime(2025, 1, *day_hour_minute, tzinfo=UTC)
            )
            for day_hour_minute in [(7, 22, 59), (7, 23, 0), (13, 22, 59), (13, 23, 0)]
        ],
        expected=[("2025-01", 4, 1, 2, 1, 8, date_at_offset(8))],
    ),
}
