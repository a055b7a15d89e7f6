"""Builders for test input rows and directories, with realistic defaults for omitted fields."""

from __future__ import annotations

import struct
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airshed.rules import STANDARD_POLLUTANTS
from airshed.session import create_literal_df
from airshed.sources.inputs import FLAG_COLUMNS, SCHEMAS, VALUE_COLUMNS, input_path

RECEIVED_AT = datetime(2025, 5, 1, tzinfo=UTC)
MONDAY = date(2025, 1, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def _pad_hourly_cells(cells) -> list[str | None]:
    cells = cells if isinstance(cells, list) else [cells] * 24
    return [
        None if cell is None else str(cell)
        for cell in cells + [None] * (24 - len(cells))
    ]


def wide_row(
    station="1", code="8", day=MONDAY, values=10, flags="V", **overrides
) -> dict:
    """Build one day's wide row. A scalar value or flag fills all hours; lists are null-padded."""
    year, month, day_of_month = day.timetuple()[:3] if isinstance(day, date) else day
    return {
        "source_file": "air.csv",
        "received_at": RECEIVED_AT,
        "any_num": year,
        "mes": month,
        "dia": day_of_month,
        "estacio": station,
        "codi_contaminant": code,
        **dict(zip(VALUE_COLUMNS, _pad_hourly_cells(values))),
        **dict(zip(FLAG_COLUMNS, _pad_hourly_cells(flags))),
        **overrides,
    }


def station_row(station="1", lon=2.15, lat=41.39, **overrides) -> dict:
    point = {"longitud": str(lon), "latitud": str(lat)}
    return {
        "list_year": 2025,
        "estacio": station,
        "codi_contaminant": "8",
        **point,
        **overrides,
    }


def school_row(school_id="01", lon=2.15, lat=41.39, **overrides) -> dict:
    point = {"geo_x": str(lon), "geo_y": str(lat)}
    return {"codi_centre": school_id, "nom_municipi": "Barcelona", **point, **overrides}


def archive_row(school_id="01", day="2021-01-04", value=20.0, **overrides) -> dict:
    metrics = {
        "value_agg": value,
        "valid_hours": 24,
        "coverage_pct": 100.0,
        "station_count": 1,
    }
    dimensions = {
        "school_id": school_id,
        "pollutant_name": "no2",
        "date_text": day,
        "method_code": "A",
    }
    return {**dimensions, **metrics, **overrides}


def wkb_point(x: float, y: float, byte_order: str = "<") -> bytes:
    return struct.pack(f"{byte_order}BIdd", byte_order == "<", 1, x, y)


def arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table in an input schema; a bigint first column defaults to the row number."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    if schema[0].type == pa.int64():
        rows = [
            {schema[0].name: row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(rows, schema)


def input_frame(spark, table_name: str, rows: list[dict]):
    return spark.createDataFrame(arrow_table(table_name, rows))


def wide_frame(spark, *rows: dict):
    return input_frame(spark, "air_readings_wide", list(rows))


def write_input(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(arrow_table(table_name, rows), input_path(folder, table_name))


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path.

    Pollutant codes and bounds default to the standard values; other omitted tables are empty.
    """
    pollutant_rows = [
        {
            "pollutant_code": code,
            "pollutant_name": name,
            "min_value": 0.0,
            "max_value": max_value,
        }
        for code, name, max_value in STANDARD_POLLUTANTS
    ]
    tables = {
        "pollutant_codes": pollutant_rows,
        "pollutant_bounds": pollutant_rows,
        **tables,
    }
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        write_input(folder, name, tables.get(name, []))
    return str(folder)


def evaluate_column(spark, column, schema: str, *rows) -> list:
    """Evaluate a column expression for each row, in order. Single-field rows may be scalars."""
    df = create_literal_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [value for (value,) in df.select(column).collect()]


def collect_sorted(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
