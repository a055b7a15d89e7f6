"""Run the full pipeline, from the raw inputs to the map layers.

Every table records a fingerprint of its inputs and settings. Stages with an unchanged
fingerprint are skipped, so the same call starts, resumes or refreshes a run.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from airshed import __version__
from airshed.jobs import maps, stages
from airshed.jobs.workspace import Workspace
from airshed.rules import Settings
from airshed.session import create_literal_df, run_concurrently
from airshed.sources.files import Folder
from airshed.sources.inputs import input_path, read_input

INPUTS = (
    "station_catalog",
    "school_directory",
    "air_readings_wide",
    "pollutant_codes",
    "pollutant_bounds",
)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its output table, job function, input tables and required settings."""

    table: str
    job: Callable[..., DataFrame]
    reads: Sequence[str]
    settings: Sequence[str] = ()


def _report_quality(
    out: Workspace,
    clean_df: DataFrame,
    quarantined_df: DataFrame,
    min_coverage_pct: float,
) -> DataFrame:
    return stages.publish_quality_report(
        out, clean_df.unionByName(quarantined_df), min_coverage_pct
    )


_COVERAGE = ["min_coverage_pct"]

_STATIONS = Stage("stations_clean", stages.publish_stations, ["station_catalog"])
_SCHOOLS = Stage(
    "schools_clean", stages.publish_schools, ["school_directory"], ["municipality"]
)
_LONG = Stage("readings_long", stages.publish_long_readings, ["air_readings_wide"])
_NAMED = Stage(
    "readings_named", stages.publish_named_readings, [_LONG.table, "pollutant_codes"]
)
_SUPPORTED = Stage(
    "readings_whitelisted", stages.publish_supported_readings, [_NAMED.table]
)
_LOCATED = Stage(
    "readings_with_coords",
    stages.publish_located_readings,
    [_SUPPORTED.table, _STATIONS.table],
)
_DAILY = Stage("station_daily", stages.publish_station_daily, [_SUPPORTED.table])
_MAP = Stage(
    "school_station_map", stages.publish_school_map, [_SCHOOLS.table, _STATIONS.table]
)
_EXPOSURE = Stage(
    "school_exposure_daily",
    stages.publish_daily_exposure,
    [_DAILY.table, _MAP.table],
    _COVERAGE,
)
_CLEAN = Stage(
    "school_exposure_qc",
    stages.publish_clean_exposure,
    [_EXPOSURE.table, "pollutant_bounds"],
    _COVERAGE,
)
_WEEKLY = Stage(
    "weekly_exposure",
    stages.publish_weekly_exposure,
    [_DAILY.table, _MAP.table, "pollutant_bounds"],
    _COVERAGE,
)
_SCHOOL_LAYER = Stage(
    "school_map_features",
    maps.publish_school_layer,
    [_WEEKLY.table, _SCHOOLS.table],
    ["pollutant", "week"],
)
_STATION_LAYER = Stage(
    "station_map_features", maps.publish_station_layer, [_STATIONS.table]
)
_QUALITY_REPORT = Stage(
    "reports/qc_report",
    _report_quality,
    [_CLEAN.table, f"quarantine/{_CLEAN.table}"],
    _COVERAGE,
)
_GEOJSON = Stage(
    "exports/map", maps.export_geojson, [_SCHOOL_LAYER.table, _STATION_LAYER.table]
)

# Stages in pipeline order, each paired with the column summed for its control total.
_CONTROL_TOTALS = [
    (_STATIONS, "lat"),
    (_SCHOOLS, "lat"),
    (_LONG, "value"),
    (_NAMED, "value"),
    (_SUPPORTED, "value"),
    (_LOCATED, "value"),
    (_DAILY, "value_mean"),
    (_MAP, "distance_m"),
    (_EXPOSURE, "value_agg"),
    (_CLEAN, "value_agg"),
    (_WEEKLY, "value_week"),
    (_SCHOOL_LAYER, "value_week"),
    (_STATION_LAYER, "lat"),
]
STAGES = [stage for stage, _ in _CONTROL_TOTALS]

# Two sequential phases, each made of independent stage chains that can run concurrently.
_PARALLEL_STAGE_GROUPS = [
    [[_LONG, _NAMED, _SUPPORTED, _DAILY], [_STATIONS, _SCHOOLS, _MAP, _STATION_LAYER]],
    [
        [_EXPOSURE, _CLEAN, _QUALITY_REPORT],
        [_WEEKLY, _SCHOOL_LAYER, _GEOJSON],
        [_LOCATED],
    ],
]


def _fingerprint(*components: object) -> str:
    return hashlib.sha256(json.dumps(components, sort_keys=True).encode()).hexdigest()


def _read_input(
    spark: SparkSession, input_dir: str, name: str
) -> tuple[DataFrame, str]:
    """Return an input table and a fingerprint of its file paths, sizes and modification times."""
    df = read_input(spark, input_dir, name)
    files_df = spark.read.load(
        input_path(input_dir, name), "binaryFile", recursiveFileLookup=True
    )
    checksum_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return df, _fingerprint(*checksum_df.first())


def _begin_attempt(out: Workspace, input_dir: str, settings: Settings) -> int:
    attempts_dir = Folder(out.spark, f"{out.path}/attempts")
    attempt_number = len(attempts_dir.names()) + 1
    record = {"input": str(input_dir), "strict": out.strict, **asdict(settings)}
    attempts_dir.create_text(f"{attempt_number:08d}.json", json.dumps(record))
    return attempt_number


@dataclass
class _Attempt:
    """State of one ``run_all`` call: its inputs and the table fingerprints computed so far."""

    out: Workspace
    number: int
    settings: Settings
    inputs: dict[str, DataFrame]
    fingerprints: dict[str, str]

    def refresh(self, stage: Stage) -> None:
        """Publish a stage's table, unless the published version has the same fingerprint."""
        stage_settings = {name: getattr(self.settings, name) for name in stage.settings}
        input_fingerprints = [self.fingerprints[name] for name in stage.reads]
        fingerprint = _fingerprint(
            __version__, stage.table, input_fingerprints, stage_settings
        )
        # An interrupted attempt may have replaced the quarantine or export but not the table.
        outputs = [stage.table, f"quarantine/{stage.table}", f"exports/{stage.table}"]
        metadata = [self.out.table(name).notes() for name in outputs]
        if metadata[0] and all(
            entry.get("fingerprint") == fingerprint for entry in metadata if entry
        ):
            self.out.enforce(stage.table, metadata[0]["violations"])
        else:
            stage_out = replace(
                self.out, labels={"fingerprint": fingerprint, "attempt": self.number}
            )
            stage.job(stage_out, *map(self._read, stage.reads), **stage_settings)
        self.fingerprints |= dict.fromkeys(outputs, fingerprint)

    def refresh_in_turn(self, chain: Iterable[Stage]) -> None:
        for stage in chain:
            self.refresh(stage)

    def _read(self, name: str) -> DataFrame:
        return self.inputs[name] if name in self.inputs else self.out.read(name)


def run_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings = Settings(),
    strict: bool = False,
    hold: str | None = None,
) -> Workspace:
    """Publish every missing or stale table, including the quality report and the map.

    Nothing is written unless all inputs have their required columns. With ``strict`` or ``hold``
    (see ``Workspace``), stages run sequentially so that nothing is published after one aborts.
    """
    loaded = run_concurrently(
        spark, *(partial(_read_input, spark, input_dir, name) for name in INPUTS)
    )
    inputs = {name: df for name, (df, _) in zip(INPUTS, loaded)}
    fingerprints = {name: fingerprint for name, (_, fingerprint) in zip(INPUTS, loaded)}
    out = Workspace(spark, str(output_dir), strict, hold=hold)
    attempt_number = _begin_attempt(out, input_dir, settings)
    attempt = _Attempt(out, attempt_number, settings, inputs, fingerprints)
    if strict or hold:
        attempt.refresh_in_turn([*STAGES, _QUALITY_REPORT, _GEOJSON])
    else:
        for chains in _PARALLEL_STAGE_GROUPS:
            run_concurrently(
                spark, *(partial(attempt.refresh_in_turn, chain) for chain in chains)
            )
    return out


def run_summary(out: Workspace) -> DataFrame:
    """Return each stage's stored row count and control total, and the attempt that wrote it."""
    summaries = (
        out.read(stage.table).selectExpr(
            f"{stage_no} AS stage_no",
            f"'{stage.table}' AS table_name",
            "count(*) AS row_count",
            f"sum({total_column}) AS value_sum",
            f"{out.table(stage.table).notes()['attempt']} AS built_in_attempt",
        )
        for stage_no, (stage, total_column) in enumerate(_CONTROL_TOTALS, start=1)
    )
    return reduce(DataFrame.union, summaries)


def read_check_results(out: Workspace) -> DataFrame:
    """Return the acceptance check results recorded with the tables published so far."""
    results = [
        (stage_no, stage.table, check, count, count == 0)
        for stage_no, stage in enumerate(STAGES, start=1)
        for check, count in out.table(stage.table).notes().get("violations", {}).items()
    ]
    schema = "stage_no int, table_name string, check_name string, violations bigint, passed boolean"
    return create_literal_df(out.spark, results, schema)
