"""The raw input tables and their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from airshed.rules import HOURS_PER_DAY, STANDARD_POLLUTANTS
from airshed.session import create_literal_df

VALUE_COLUMNS = tuple(f"h{n:02d}" for n in range(1, HOURS_PER_DAY + 1))
FLAG_COLUMNS = tuple(f"v{n:02d}" for n in range(1, HOURS_PER_DAY + 1))


def _string_columns(*names: str) -> dict[str, str]:
    return dict.fromkeys(names, "string")


_WIDE_READINGS_SCHEMA = {
    "row_id": "bigint",
    "source_file": "string",
    "received_at": "timestamp",
    "any_num": "int",
    "mes": "int",
    "dia": "int",
    **_string_columns("estacio", "codi_contaminant"),
    **_string_columns(
        *(name for pair in zip(VALUE_COLUMNS, FLAG_COLUMNS) for name in pair)
    ),
}

SCHEMAS = {
    "air_readings_wide": _WIDE_READINGS_SCHEMA,
    "air_readings_revised": _WIDE_READINGS_SCHEMA,
    "station_catalog": {
        "row_id": "bigint",
        "list_year": "int",
        **_string_columns(
            "estacio",
            "nom_cabina",
            "codi_dtes",
            "zqa",
            "codi_eoi",
            "longitud",
            "latitud",
        ),
        **_string_columns(
            "ubicacio", "codi_districte", "nom_districte", "codi_barri", "nom_barri"
        ),
        **_string_columns("clas_1", "clas_2", "codi_contaminant"),
    },
    "school_directory": {
        "row_id": "bigint",
        **_string_columns(
            "curs", "codi_centre", "denominacio_completa", "adreca", "nom_municipi"
        ),
        **_string_columns("utm_x", "utm_y", "geo_x", "geo_y"),
    },
    "csv_deliveries": {
        "file_id": "bigint",
        **_string_columns("file_name", "kind"),
        "received_at": "timestamp",
        "file_bytes": "binary",
    },
    "place_layers": {
        "feature_id": "bigint",
        **_string_columns("layer_name", "crs", "place_name"),
        "geom_wkb": "binary",
    },
    "exposure_archive": {
        **_string_columns("school_id", "pollutant_name", "date_text"),
        "value_agg": "double",
        "valid_hours": "bigint",
        "coverage_pct": "double",
        "station_count": "bigint",
        "method_code": "string",
    },
    "pollutant_codes": _string_columns("pollutant_code", "pollutant_name"),
    "pollutant_bounds": {
        "pollutant_name": "string",
        "min_value": "double",
        "max_value": "double",
    },
}

# Optional descriptive columns, read as null when missing from an input.
OPTIONAL_COLUMNS = {
    "station_catalog": (
        *("nom_cabina", "codi_dtes", "zqa", "codi_eoi", "ubicacio", "codi_districte"),
        *("codi_barri", "clas_1", "clas_2", "codi_contaminant"),
    ),
    "school_directory": ("curs",),
    "place_layers": ("crs", "place_name"),
}


class InputError(ValueError):
    """Raised when a missing, incomplete or conflicting input prevents a job from starting."""


def get_schema_ddl(name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str
) -> DataFrame:
    """Return the DataFrame unchanged, or raise ``InputError`` listing all missing columns."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise InputError(f"{input_name} lacks the columns {', '.join(missing)}")
    return df


def input_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a Parquet file or folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema; fail if it or a required column is missing."""
    path = input_path(data_dir, name)
    try:
        inferred_df = spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"the input {name} cannot be read at {path}") from error
    optional = OPTIONAL_COLUMNS.get(name, ())
    require_columns(
        inferred_df,
        (column for column in SCHEMAS[name] if column not in optional),
        name,
    )
    return spark.read.schema(get_schema_ddl(name)).parquet(path)


def write_input(rows: DataFrame, data_dir: str, name: str) -> None:
    """Write rows as an input table in its declared schema; fail if the table exists."""
    columns = (
        f"CAST({column} AS {dtype}) AS {column}"
        for column, dtype in SCHEMAS[name].items()
    )
    rows.selectExpr(*columns).write.parquet(input_path(data_dir, name))


def load_standard_pollutants(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Return the default pollutant code lookup and bounds tables, for runs that supply none."""
    pollutants_df = create_literal_df(
        spark,
        STANDARD_POLLUTANTS,
        "pollutant_code string, pollutant_name string, max_value double",
    )
    return (
        pollutants_df.select("pollutant_code", "pollutant_name"),
        pollutants_df.selectExpr("pollutant_name", "0D AS min_value", "max_value"),
    )
