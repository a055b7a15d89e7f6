"""End-to-end pipeline and CLI tests: stopping, resuming, refreshing and validating runs."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airshed.cli import FAILURE, main
from airshed.jobs.incremental import DAILY
from airshed.jobs.run import STAGES, read_check_results, run_all
from airshed.jobs.validation import validate
from airshed.jobs.workspace import ChecksFailedError
from airshed.rules import Settings
from airshed.sources.inputs import input_path
from tests.builders import (
    arrow_table,
    collect_sorted,
    station_row,
    wide_row,
    write_input,
    write_inputs,
)
from tests.towns import make_clean_inputs


def stages_built_in(out, attempt: int) -> list[int]:
    attempts = [out.table(stage.table).notes().get("attempt") for stage in STAGES]
    return [
        number
        for number, stage_attempt in enumerate(attempts, start=1)
        if stage_attempt == attempt
    ]


def test_run_writes_nothing_if_input_column_is_missing(spark, tmp_path, out):
    input_dir = write_inputs(tmp_path / "in", **make_clean_inputs())
    bounds = arrow_table("pollutant_bounds", []).drop_columns("max_value")
    pq.write_table(bounds, input_path(input_dir, "pollutant_bounds"))
    assert main(["run", input_dir, out.path]) == FAILURE
    assert not Path(out.path).exists()


def test_strict_run_stops_at_first_failed_check(spark, tmp_path, out):
    input_rows = make_clean_inputs()
    input_rows["air_readings_wide"].append(wide_row(code="O3"))
    with pytest.raises(ChecksFailedError, match="o3_only_code_9"):
        run_all(
            spark, write_inputs(tmp_path / "in", **input_rows), out.path, strict=True
        )
    assert stages_built_in(out, 1) == [1, 2, 3, 4]


def test_run_rebuilds_only_missing_or_stale_stages(spark, tmp_path, out):
    input_dir = write_inputs(tmp_path / "in", **make_clean_inputs())
    assert (
        main(["run", input_dir, out.path, "--strict", "--hold", "station_daily"]) == 0
    )
    assert any(Path(out.path, "station_daily").rglob("*.parquet"))
    assert not out.table("station_daily").exists()
    assert main(["run", input_dir, out.path, "--strict"]) == 0
    assert stages_built_in(out, 2) == [7, 8, 9, 10, 11, 12, 13]
    assert read_check_results(out).filter("NOT passed").isEmpty()
    assert main(["validate", out.path]) == 0
    export_files = Path(out.path, "exports/map").rglob("part-*.json")
    features = [
        json.loads(line)
        for file in export_files
        for line in file.read_text().splitlines()
    ]
    assert len(features) == 303
    assert {
        "type": "Feature",
        "id": "1",
        "geometry": {"type": "Point", "coordinates": [2.1, 41.39]},
        "properties": {"layer": "stations", "name": "", "popup": "Station 1"},
    } in features

    run_all(spark, input_dir, out.path)
    assert stages_built_in(out, 3) == []
    run_all(spark, input_dir, out.path, Settings(pollutant="o3"))
    assert stages_built_in(out, 4) == [12]
    write_input(input_dir, "station_catalog", [station_row("2")])
    run_all(spark, input_dir, out.path)
    assert stages_built_in(out, 5) == [1, 6, 8, 9, 10, 11, 12, 13]
    assert out.read("reports/qc_report").first().value_min == 20

    supported_df = out.read("readings_whitelisted")
    out.write(
        "readings_whitelisted",
        supported_df.union(supported_df.filter("station_id = '2'").limit(2)),
    )
    assert collect_sorted(
        validate(out).filter("NOT passed"), "check_name", "violations"
    ) == [
        ("overall", 2),
        ("readings_have_station", 3 * 7 * 24),
        ("readings_unique", 2),
    ]
    assert main(["validate", out.path]) == FAILURE


def test_load_and_stream_after_run_create_no_duplicates(spark, tmp_path, out):
    input_dir = write_inputs(tmp_path / "in", **make_clean_inputs(schools=3))
    (tmp_path / "landing").mkdir()
    write_input(
        tmp_path / "landing",
        "air_readings_wide",
        make_clean_inputs()["air_readings_wide"],
    )
    for command in (["run"], ["load"], ["follow", str(tmp_path / "landing")]):
        assert main([*command, input_dir, out.path]) == 0
    assert out.read("station_daily").count() == 2 * 3 * 7
    assert collect_sorted(out.read(DAILY)) == collect_sorted(out.read("station_daily"))


def test_queries_can_be_listed_and_published(spark, small_dir, out, capsys):
    assert main(["list"]) == 0
    assert "station_sites: One site per station" in capsys.readouterr().out
    assert main(["query", "station_sites", small_dir, out.path]) == 0
    assert not out.read("station_sites").isEmpty()


@pytest.mark.parametrize(
    "option", ["--week=2025-W01", "--min-coverage=nan", "--hold=nothing"]
)
def test_invalid_options_are_rejected(option):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "in", "out", option])
