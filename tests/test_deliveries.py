"""Tests for CSV ingestion against Python's csv module, and for export round trips."""

from __future__ import annotations

import csv
import io
import os
import random
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from airshed.cli import FAILURE, main
from airshed.jobs import exchange, ingest
from airshed.plans.study import Study
from airshed.queries import exchange as queries
from airshed.queries.stages import weekly_exposure
from airshed.sources.deliveries import HEADERS, REQUIRED_HEADERS, Deliveries
from tests.builders import (
    input_frame,
    collect_sorted,
    school_row,
    station_row,
    wide_row,
    wkb_point,
    write_inputs,
)
from tests.comparison import ReferenceResults, assert_same_rows
from tests.towns import csv_bytes, delivery_row


@dataclass
class ParsedDelivery:
    file_id: int
    kind: str
    status: str = "empty"
    encoding: str | None = None
    separator: str | None = None
    missing: int | None = None
    count: int | None = None
    records: dict[int, dict] = field(default_factory=dict)


def parse_reference_delivery(
    file_id: int, kind: str, file_bytes: bytes | None, **_
) -> ParsedDelivery:
    try:
        encoding, text = "utf-8", (file_bytes or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        encoding, text = "latin1", file_bytes.decode("latin1")
    if not text.strip("\r\n"):
        return ParsedDelivery(file_id, kind)
    candidates = []
    for separator in ",;":
        header, *rows = filter(
            None, csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        )
        missing_count = len(REQUIRED_HEADERS.get(kind, {}).keys() - set(header))
        candidates.append((missing_count, separator, header, rows))
    missing_count, separator, header, rows = min(candidates)
    if missing_count:
        return ParsedDelivery(
            file_id, kind, "missing_columns", encoding, separator, missing_count
        )
    columns = {
        header.index(name): target
        for name, target in HEADERS.get(kind, {}).items()
        if name in header
    }
    records = {
        record_no: {
            columns[i]: value or None for i, value in enumerate(row) if i in columns
        }
        for record_no, row in enumerate(rows, start=1)
        if len(row) <= len(header)
    }
    return ParsedDelivery(
        file_id, kind, "ok", encoding, separator, 0, len(rows), records
    )


def with_integer_date(record: dict) -> dict:
    parts = {
        name: (record.get(name) or "").strip() for name in ("any_num", "mes", "dia")
    }
    return record | {
        name: int(part) if part.isdigit() else None for name, part in parts.items()
    }


class ReferenceDeliveries:
    """Deliveries from an input directory, parsed in Python and cleaned by the reference SQL."""

    def __init__(self, data_dir: str, tmp_dir: Path) -> None:
        self.data_dir = data_dir
        table = pq.read_table(f"{data_dir}/csv_deliveries.parquet").sort_by("file_id")
        self.files = [parse_reference_delivery(**row) for row in table.to_pylist()]
        self.schools = {}
        for file in self.files:
            if file.kind == "schools" and file.records:
                input_dir = tmp_dir / str(file.file_id)
                rows = [
                    {**record, "row_id": record_no}
                    for record_no, record in file.records.items()
                ]
                file_results = ReferenceResults(
                    write_inputs(input_dir, school_directory=rows)
                )
                for school in file_results.table("first_school_rows").to_pylist():
                    lineage = {"file_id": file.file_id, "record_no": school["row_id"]}
                    self.schools.setdefault(school["school_id"], school | lineage)
        input_dir = write_inputs(
            tmp_dir / "all",
            pollutant_bounds=pq.read_table(
                f"{data_dir}/pollutant_bounds.parquet"
            ).to_pylist(),
            station_catalog=[record for *_, record in self.records("stations")],
            air_readings_wide=[
                with_integer_date(record) for *_, record in self.records("readings")
            ],
            school_directory=[
                school_row(school_id, s["lon"], s["lat"])
                for school_id, s in self.schools.items()
            ],
        )
        self.results = ReferenceResults(input_dir)

    def records(self, kind: str) -> list[tuple[int, int, dict]]:
        matching_files = [file for file in self.files if file.kind == kind]
        return [
            (file.file_id, *item)
            for file in matching_files
            for item in file.records.items()
        ]

    def with_origin(self, table_name: str, kind: str) -> pa.Table:
        table = self.results.table(table_name)
        records = self.records(kind)
        file_ids, record_nos, _ = zip(
            *(records[row_id - 1] for row_id in table["row_id"].to_pylist())
        )
        return table.append_column("file_id", [file_ids]).append_column(
            "record_no", [record_nos]
        )


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def by_hand(request, tmp_path_factory) -> ReferenceDeliveries:
    return ReferenceDeliveries(
        request.getfixturevalue(request.param), tmp_path_factory.mktemp("by-hand")
    )


def test_detected_dialects_match_reference(spark, by_hand):
    expected = [
        (f.file_id, f.status, f.encoding, f.separator, f.missing) for f in by_hand.files
    ]
    assert (
        collect_sorted(queries.csv_input_precheck(spark, by_hand.data_dir)) == expected
    )


def test_ledger_matches_reference(spark, by_hand):
    ledger = Deliveries.read(spark, by_hand.data_dir).parse().ledger()
    assert collect_sorted(ledger) == [
        (f.file_id, f.kind, f.status, f.count, f.count and f.count - len(f.records))
        for f in by_hand.files
    ]


def test_ingested_schools_match_reference(spark, by_hand):
    actual_df = queries.csv_schools_ingest(spark, by_hand.data_dir)
    assert_same_rows(
        actual_df,
        pa.Table.from_pylist([*by_hand.schools.values()]).select(actual_df.columns),
    )


def make_deliveries(spark, files: list[dict]) -> Deliveries:
    return Deliveries(input_frame(spark, "csv_deliveries", files))


def make_corrupt_station_files() -> list[bytes]:
    """Return synthetic, deliberately malformed station CSV files."""
    header = b"Estacio,Latitud,Longitud,Nom_districte,Nom_barri,nom_cabina"
    bom, rng = b"\xef\xbb\xbf", random.Random(5)
    fragments = [
        b'"',
        b'"',
        b'""',
        b",",
        b";",
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"a",
        "é".encode(),
    ]
    return [
        header + b'\n1,41.3,2.1,pipe 5","two\nlines",mast 3"\n2,41,2,,,',
        bom + header + b"\n1,41,2,,Gr\xe0cia,\n",
        bom + b"\n" * 300 + header + b'\n1,41,2,,,"never closed\n\nat all',
        bom
        + b'"long\n\n\nname";'
        + header.replace(b",", b";")
        + b'\r\n"a\n";1\n",";2\n',
        bom,
        b"",
        *(
            header.replace(b",", separator)
            + b"\n"
            + b"".join(rng.choices(fragments, k=400))
            for separator in [b",", b";"] * 4
        ),
    ]


@pytest.mark.parametrize("lines_per_block", [1, 3, 10_000])
def test_parsed_records_are_independent_of_block_size(
    request, spark, tmp_path, monkeypatch, lines_per_block
):
    files = make_corrupt_station_files()
    for index, content in enumerate(files):
        (tmp_path / f"stations {index:02d} à.csv").write_bytes(content)
    unsplit_deliveries = make_deliveries(
        spark, [delivery_row("stations", content) for content in files]
    )
    expected_dfs = [unsplit_deliveries.inspect(), unsplit_deliveries.parse().lines]
    monkeypatch.setattr("airshed.sources.csv_folder.LINES_PER_BLOCK", lines_per_block)
    if lines_per_block == 3:
        request.getfixturevalue("no_broadcast")
    deliveries = Deliveries.read(spark, tmp_path)
    for actual_df, expected_df in zip(
        [deliveries.inspect(), deliveries.parse().lines], expected_dfs
    ):
        actual, expected = (
            df.drop("file_name", "received_at") for df in (actual_df, expected_df)
        )
        assert collect_sorted(actual) == collect_sorted(expected)
    statuses = [
        status
        for _, status in collect_sorted(deliveries.inspect(), "file_id", "status")
    ]
    assert statuses[:6] == ["ok", "missing_columns", "ok", "ok", "empty", "empty"]


def test_large_multiline_csv_is_split_across_tasks(spark, tmp_path, setting):
    rows = [station_row(str(n), nom_barri=f'{n};"a"\n\nGràcia') for n in range(3_000)]
    (tmp_path / "large.csv").write_bytes(csv_bytes("stations", rows, ";", "latin1"))
    setting("spark.sql.files.maxPartitionBytes", "20000")
    deliveries = Deliveries.read(spark, tmp_path)
    assert deliveries.blocks.select("split").distinct().count() > 5
    assert len(deliveries.files.first().file_bytes) < 20_000
    actual = collect_sorted(
        deliveries.parse().accepted("stations"), "record_no", "nom_barri"
    )
    assert actual == [
        (record_no, row["nom_barri"]) for record_no, row in enumerate(rows, start=1)
    ]


def test_records_without_a_key_are_quarantined(spark, out):
    files = [
        delivery_row("schools", csv_bytes("schools", [school_row(), school_row(" ")])),
        delivery_row(
            "readings",
            csv_bytes("readings", [wide_row(""), wide_row(day=(2025, 2, 30))]),
        ),
    ]
    records = ingest.load_raw_records(out, make_deliveries(spark, files))
    assert ingest.ingest_schools(out, records).count() == 1
    assert ingest.ingest_readings(out, records).isEmpty()
    assert collect_sorted(out.read("quarantine/schools"), "record_no", "reason") == [
        (2, "no_school_id")
    ]
    reasons = collect_sorted(out.read("quarantine/readings"), "record_no", "reason")
    assert reasons == [(1, "no_key"), (2, "bad_date")]


def test_deduplication_order_holds_for_extreme_file_ids(spark, out):
    files = [
        delivery_row(
            "readings",
            csv_bytes("readings", [wide_row(values=values)]),
            file_id=file_id,
        )
        for file_id, values in ((2**63 - 1, [1, 1]), (-(2**63), [2]))
    ]
    records = ingest.load_raw_records(out, make_deliveries(spark, files))
    actual = collect_sorted(
        ingest.ingest_readings(out, records), "hour", "value", "file_id", "record_no"
    )
    assert actual == [(0, 2.0, -(2**63), 1), (1, 1.0, 2**63 - 1, 1)]


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a "quoted", broken\nline; ' * 40_000
    files = [
        delivery_row(
            "stations", csv_bytes("stations", [station_row(nom_cabina=name)] * 2)
        )
    ]
    records = make_deliveries(spark, files).parse()
    assert collect_sorted(records.accepted("stations"), "nom_cabina") == [(name,)] * 2


def test_precheck_reports_missing_columns_and_file_kinds(spark, out):
    files = [
        delivery_row("stations", b"Estacio;Latitud;Longitud;nom_barri\n"),
        delivery_row("schools", csv_bytes("schools", [])),
    ]
    report_df = ingest.precheck_files(out, make_deliveries(spark, files))
    assert collect_sorted(report_df, "file_id", "missing_names") == [
        (1, ["Nom_districte", "Nom_barri"]),
        (2, []),
    ]
    violations = out.table("reports/precheck").notes()["violations"]
    assert violations == {
        "stations_file_usable": 1,
        "schools_file_usable": 0,
        "readings_file_usable": 1,
    }


@pytest.fixture
def raw_dir(tmp_path) -> str:
    files = {
        "stations/list 2025.csv": csv_bytes("stations", [station_row(lon="2,15")], ";"),
        "directori.CSV": csv_bytes("schools", [school_row()], encoding="latin1"),
        "2025_01.csv": csv_bytes(
            "readings", [wide_row(values=20), wide_row(code="9", values=999)]
        ),
        "2025_02.csv": csv_bytes(
            "readings", [wide_row(values=30)], encoding="utf-8-sig"
        ),
        "readings_tabs.csv": csv_bytes("readings", [wide_row()], "\t"),
        "readings_void.csv": b"",
    }
    (tmp_path / "raw/stations").mkdir(parents=True)
    for name, content in files.items():
        (tmp_path / "raw" / name).write_bytes(content)
    return str(tmp_path / "raw")


def test_import_csv_converts_raw_files_to_input_tables(spark, raw_dir, out):
    Path(raw_dir, "swapped.csv").write_bytes(
        csv_bytes("schools", [school_row("02", 41.39, 2.15)])
    )
    os.utime(Path(raw_dir, "2025_02.csv"), (0, 1_740_000_000))
    assert main(["import-csv", raw_dir, out.path]) == 0
    assert main(["import-csv", raw_dir, out.path]) == FAILURE
    study = Study(spark, out.path)
    assert collect_sorted(study.stations, "station_id", "list_year", "lon") == [
        ("1", 2025, 2.15)
    ]
    assert set(collect_sorted(study.wide, "source_file")) == {
        ("2025_01.csv",),
        ("2025_02.csv",),
    }
    assert (
        study.wide.selectExpr("unix_seconds(min(received_at))").first()[0]
        == 1_740_000_000
    )
    weekly_rows = collect_sorted(
        weekly_exposure(spark, out.path), "school_id", "value_week"
    )
    assert weekly_rows == [("01", 20.0), ("02", 20.0)]


def test_run_csv_exports_clean_exposure_from_raw_files(raw_dir, out):
    assert main(["run-csv", raw_dir, out.path]) == 0
    clean_rows = collect_sorted(
        out.read("exports/clean_exposure"), "school_id", "pollutant_name", "value_agg"
    )
    assert clean_rows == [("01", "no2", 20.0)]
    assert collect_sorted(out.read("quarantine/school_exposure_qc"), "qc_flag") == [
        ("above_max",)
    ]
    assert collect_sorted(
        out.read("quarantine/refused_files"), "file_name", "reason"
    ) == [
        ("readings_tabs.csv", "missing_columns"),
        ("readings_void.csv", "empty"),
    ]
    assert out.read("reports/qc_report").first().flagged_rows == 1


def test_check_csv_revalidates_export_after_rerun(spark, raw_dir, out, tmp_path):
    for _ in range(2):
        assert main(["run-csv", raw_dir, f"{tmp_path}/run"]) == 0
    export_dir = tmp_path / "run/exports/clean_exposure"
    texts = (file.read_text() for file in export_dir.rglob("*.csv"))
    rows = [row for text in texts for row in csv.DictReader(text.split())]
    assert [row["value_agg"] for row in rows] == ["20.0"]
    overrides = [
        {"date": f"2025-01-0{day}", "value_agg": v}
        for day, v in [(7, "30"), (8, "401")]
    ]
    extra_csv_rows = [
        rows[0],
        *((rows[0] | override).values() for override in overrides),
    ]
    (export_dir / "own.csv").write_text("\r\n".join(map(",".join, extra_csv_rows)))
    assert main(["check-csv", str(export_dir), out.path]) == 0
    assert collect_sorted(out.read("quarantine/school_exposure_qc"), "qc_flag") == [
        ("above_max",)
    ]
    assert collect_sorted(
        out.read("archive_weekly_exposure"), "school_id", "value_week"
    ) == [("01", 25.0)]
    assert out.read("reports/qc_report").first().kept_rows == 2
    assert main(["check-csv", f"{raw_dir}/2025_01.csv", out.path]) == FAILURE


def test_import_stations_builds_catalog_from_external_point_layer(spark, out, tmp_path):
    points = [wkb_point(2.1, 41.4), None]
    layer = {"Estacio": [4, 5], "Nom_barri": ["Sants", None], "geometry": points}
    pq.write_table(pa.table(layer), tmp_path / "layer.parquet")
    assert (
        main(
            [
                "import-stations",
                f"{tmp_path}/layer.parquet",
                out.path,
                "--id",
                "Estacio",
            ]
        )
        == 0
    )
    stations = collect_sorted(
        Study(spark, out.path).stations, "station_id", "lon", "lat", "nom_barri"
    )
    assert stations == [("4", 2.1, 41.4, "Sants")]
    assert collect_sorted(out.read("quarantine/station_layer"), "status") == [
        ("missing",)
    ]


def test_each_exported_file_is_sorted(spark, small_dir, out):
    exchange.export_readings(out, Study(spark, small_dir).supported_days.repartition(2))
    files = list(Path(out.path).rglob("*.csv"))
    assert len(files) == 2
    for file in files:
        header, *rows = csv.reader(file.read_text().splitlines())
        assert (
            header
            == "station_id pollutant_code pollutant_name datetime value validity".split()
        )
        assert [row[:4] for row in rows] == sorted(row[:4] for row in rows)
