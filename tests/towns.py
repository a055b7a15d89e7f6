"""Complete input datasets for tests. All names, locations and readings are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import date, timedelta

from airshed.sources.deliveries import HEADERS
from tests.builders import (
    MONDAY,
    RECEIVED_AT,
    archive_row,
    school_row,
    station_row,
    wide_row,
    wkb_point,
)

# Date ranges covering both DST transitions and an ISO week that spans a year boundary.
_DATE_RANGES = {date(2024, 10, 26): 3, date(2024, 12, 27): 16, date(2025, 3, 29): 3}
_DAYS = [
    start + timedelta(n)
    for start, length in _DATE_RANGES.items()
    for n in range(length)
]

_STATIONS = {
    "99": (2.150, 41.390),
    "100": (2.150, 41.390),
    "7": (2.154, 41.391),
    'a,"b"': (2.158, 41.392),
    "x\r\ny\\": (2.180, 41.410),
    "#北": (2.120, 41.370),
    "mute": (2.200, 41.380),
    "stray": (41.4, 2.1),
}
_CODES = ["8", "10", "9", "38", "22"]
# Deliberately malformed and edge-case cell values.
_EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    "-3",
    "-0",
    "12,3",
    "1f",
    "NaN",
    "1e999",
    "1.2e1",
    " 7\xa0",
    "9999",
]
_EDGE_CASE_FLAGS = [None, "", "N", "N", "v", " OK\t", "1.9", "2", "0.5", "1f", "True"]


def make_clean_inputs(schools: int = 301) -> dict[str, list[dict]]:
    """Build inputs that pass every check: two stations with a week of key pollutant readings."""
    return {
        "station_catalog": [station_row("1", 2.10), station_row("2", 2.20)],
        "school_directory": [
            school_row(f"{n:04d}", 2.10 + n / 3001) for n in range(schools)
        ],
        "air_readings_wide": [
            wide_row(station, code, MONDAY + timedelta(day), 10 * int(station) + day)
            for station in "12"
            for code in ("8", "9", "10")
            for day in range(7)
        ],
    }


def _make_dirty_day(rng: random.Random, station, code, day) -> dict:
    baseline = rng.choice([20, 35, 60, 60, 60, 450]) if rng.random() < 0.95 else 0
    values = [round(baseline * rng.uniform(0.5, 1.5), 1) for _ in range(24)]
    values = [
        rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.04 else value
        for value in values
    ]
    flags = [
        rng.choice(_EDGE_CASE_FLAGS) if rng.random() < 0.06 else "V" for _ in range(24)
    ]
    return wide_row(
        station,
        code,
        day,
        values[: rng.choice([24] * 12 + [18, 9, 0])],
        flags,
        source_file=rng.choice(["", "b/2.csv", "ç.csv"]),
        received_at=RECEIVED_AT + timedelta(rng.randrange(2)),
    )


def _make_readings(rng: random.Random, sample_fraction: float) -> list[dict]:
    keys = [
        (station, code, day)
        for station in [*_STATIONS.keys() - {"mute"}, "007", "nowhere", "broken"]
        for code in _CODES
        for day in _DAYS
        if (station, code) != ("100", "9")
    ]
    keys = [key for key in sorted(keys) if rng.random() < sample_fraction]
    for station, code, day in rng.choices(keys, k=len(keys) // 4):
        station = rng.choice([station, station, f"\t{station}　", " ", None])
        code = rng.choice([code, f" {code}.0", f"{code}.00", "NO2", "O3", ".0", None])
        day = rng.choice([day] * 9 + [(2025, 2, 30), (None, 1, 1), (2025, 13, 1)])
        keys += [(station, code, day)] * rng.randint(1, 3)
    row_ids = rng.sample(range(-(2**40), 2**40), len(keys))
    return [
        {**_make_dirty_day(rng, *key), "row_id": row_id}
        for key, row_id in zip(keys, row_ids)
    ]


def _make_station_catalog(rng: random.Random) -> list[dict]:
    rows = [
        station_row(
            rng.choice([station, f" {station}\xa0"]),
            str(lon + (2025 - year) / 100).replace(".", rng.choice(".,")),
            lat,
            list_year=year,
            nom_cabina=rng.choice([None, "", " Cabina à "]),
            nom_districte=rng.choice([None, "Nord", " Nord", "nord"]),
            nom_barri=rng.choice([None, "", "Port; vell"]),
            clas_2=rng.choice([None, "traffic", "TRAFFIC ", "background"]),
            codi_contaminant=rng.choice([code, f"{code}.0", "", None]),
        )
        for year in (2025, 2023, 2022)
        for station, (lon, lat) in _STATIONS.items()
        for code in ("8", "10", "1")
        if (year, station) not in ((2023, "7"), (2025, "mute"))
    ]
    invalid_rows = [
        ("broken", "n/d", 41),
        ("broken", 2, 91),
        ("broken", "1.234,5", 41),
        (" ", 2, 41),
    ]
    return [
        *(station_row(*row) for row in invalid_rows),
        station_row(None),
        *rows,
        *rows[:5],
    ]


def _make_school_directory(rng: random.Random) -> list[dict]:
    rows = []
    for index in range(60):
        lon, lat = rng.choice(list(_STATIONS.values())[:-1])
        if index % 7:
            lon = lon + rng.gauss(0, 0.004)
            lat = lat + rng.gauss(0, 0.003)
        rows.append(
            school_row(
                rng.choice([f"{index % 45:03d}"] * 8 + [f" {index:03d}\t", "", None]),
                *rng.choice([(lat, lon)] * 12 + [(lon, lat), ("", lon), (44.5, -9.5)]),
                curs=rng.choice([None, "2019/2020", " 2019/2020", "2018/2019"]),
                denominacio_completa=rng.choice([None, ' Escola "Nova"\nB ', "Школа"]),
                adreca=[None, "Plaça Major, 1\\", " "][index % 3],
                nom_municipi=rng.choice(
                    ["Barcelona"] * 5 + [" BARCELONA\xa0", "Girona", None]
                ),
                utm_x=rng.choice([None, "0", "428936,5", "429100"]),
                utm_y=rng.choice(["4582400", "4582400,25", "x"]),
            )
        )
    return rows


def _make_places() -> list[dict]:
    geometries = [
        *(None, b"", wkb_point(2.15, 41.39)[:20], wkb_point(2.15, 41.39) + b"\0"),
        b"\1\2" + wkb_point(2.15, 41.39)[2:],
        *(wkb_point(math.nan, 41), wkb_point(2, math.inf, ">"), wkb_point(-180, 90)),
        *(
            wkb_point(2.15, 41.39),
            wkb_point(2.17, 41.4, ">"),
            wkb_point(430000, 4582000),
        ),
    ]
    return [
        {"layer_name": layer, "crs": crs, "geom_wkb": geometry}
        for layer, crs in zip(
            "aab  ", [None, "\xa0", " epsg:25831", "EPSG:4326", "EPSG:23031"]
        )
        for geometry in geometries
    ]


def _make_archive(rng: random.Random) -> list[dict]:
    dates = [
        "2021-01-03",
        " 2021-01-04",
        "2020-12-31",
        "2021-02-30",
        "2021-1-4",
        "",
        None,
    ]
    return [
        archive_row(
            rng.choice(["01", " 01", "02", "", None]),
            rng.choice(dates),
            rng.choice([10.0, 30.5, 400.0, 400.5, -1.0, 2e6, math.nan, math.inf, None]),
            pollutant_name=rng.choice(["no2", " NO2\t", "pm10", "dust", "", None]),
            valid_hours=rng.choice([24, 18, 0, -4, None]),
            coverage_pct=rng.choice([100.0, 75.0, 74.9, math.nan, None]),
            station_count=rng.choice([1, 1, 2, None]),
        )
        for _ in range(400)
    ]


def csv_bytes(
    kind, rows, delimiter=",", encoding="utf-8", line_ending="\n", headers=None
) -> bytes:
    """Serialize input rows as a CSV delivery of the given kind."""
    headers = headers or list(HEADERS[kind])
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, delimiter=delimiter, lineterminator=line_ending)
    writer.writerow(headers)
    writer.writerows(
        [row.get(HEADERS[kind].get(header)) for header in headers] for row in rows
    )
    return buffer.getvalue().encode(encoding, "replace")


def delivery_row(kind: str, content: bytes | None, **overrides) -> dict:
    return {
        "file_name": "f.csv",
        "kind": kind,
        "received_at": RECEIVED_AT,
        "file_bytes": content,
        **overrides,
    }


def _make_deliveries(rng: random.Random, tables: dict[str, list[dict]]) -> list[dict]:
    files = []
    for kind, rows in tables.items():
        for _ in range(8):
            headers = [*HEADERS[kind], "extra", rng.choice(list(HEADERS[kind]))]
            rng.shuffle(headers)
            delimiter = rng.choice(",;")
            line_ending = rng.choice(["\n", "\r\n"])
            encoding = rng.choice(["utf-8", "utf-8-sig", "latin1"])
            sampled_rows = rng.sample(rows, len(rows) // 4)
            # Append malformed records: an empty line, too few fields and too many fields.
            malformed_lines = line_ending.join(
                ["", "short", delimiter * len(headers)]
            ).encode()
            content = (
                csv_bytes(kind, sampled_rows, delimiter, encoding, line_ending, headers)
                + malformed_lines
            )
            files.append(delivery_row(kind, content))
        # Deliberately invalid files that should be rejected.
        invalid_contents = [
            None,
            b"",
            b"\xef\xbb\xbf\r\n",
            b"\x89PNG\r\n\0",
            csv_bytes(kind, rows[:2], "\t"),
        ]
        files += [
            delivery_row(kind, content)
            for content in (*invalid_contents, b"\n" + csv_bytes(kind, []))
        ]
    files += [delivery_row("notes", b"a;b\n1;2\n1,2\n"), files[0]]
    file_ids = rng.sample(range(-1000, 1000), len(files))
    return [{**file, "file_id": file_id} for file, file_id in zip(files, file_ids)]


def make_dirty_inputs(seed: int = 7) -> dict[str, list[dict]]:
    """Build small inputs with nulls, duplicates, ties, whitespace padding and invalid dates."""
    rng = random.Random(seed)
    stations = _make_station_catalog(rng)
    schools = _make_school_directory(rng)
    readings = _make_readings(rng, 0.93)
    return {
        "station_catalog": stations,
        "school_directory": schools,
        "air_readings_wide": readings,
        "air_readings_revised": _make_readings(rng, 0.15),
        "place_layers": _make_places(),
        "exposure_archive": _make_archive(rng),
        "csv_deliveries": _make_deliveries(
            rng, {"stations": stations, "schools": schools, "readings": readings}
        ),
        "pollutant_bounds": [
            {"pollutant_name": "no2", "min_value": 0.0, "max_value": 400.0},
            {"pollutant_name": "pm10", "min_value": 25.0, "max_value": 400.0},
            {"pollutant_name": "o3", "min_value": 0.0, "max_value": 300.0},
            {"pollutant_name": "PM25", "min_value": 0.0, "max_value": 1.0},
        ],
    }
