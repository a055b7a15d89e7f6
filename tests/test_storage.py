"""Tests for input reads, the shared checkpoint directory and atomic table updates."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from airshed.session import (
    materialize,
    materialize_step,
    shared_folder,
    create_literal_df,
    temporary_results,
    run_concurrently,
)
from airshed.sources.inputs import InputError, input_path, read_input
from airshed.sources.layouts import partition_by_column
from airshed.sources.tables import LayoutMismatchError, TableNotPublishedError
from tests.builders import arrow_table, collect_sorted, station_row


def make_sales_frame(spark, *rows):
    return create_literal_df(spark, rows, "month string, key string, amount bigint")


def test_read_fails_on_missing_input_or_required_column(spark, tmp_path):
    with pytest.raises(InputError, match="station_catalog cannot be read"):
        read_input(spark, tmp_path, "station_catalog")
    catalog = arrow_table("station_catalog", [station_row()])
    path = input_path(tmp_path, "station_catalog")
    pq.write_table(catalog.drop_columns(["latitud", "nom_barri", "zqa"]), path)
    with pytest.raises(InputError, match="lacks the columns latitud, nom_barri$"):
        read_input(spark, tmp_path, "station_catalog")
    pq.write_table(catalog.drop_columns(["zqa"]), path)
    catalog_df = read_input(spark, tmp_path, "station_catalog")
    assert collect_sorted(catalog_df, "estacio", "zqa") == [("1", None)]


def test_intermediate_results_are_written_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(shared_folder(spark) in file for file in materialized_df.inputFiles())


def test_temporary_results_removes_only_results_created_in_its_scope(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    outer_df = materialize(spark.range(1))
    with temporary_results(spark):
        scoped_dfs = [
            materialize(outer_df),
            *run_concurrently(spark, lambda: materialize(outer_df)),
        ]
        assert all(map(exists_on_disk, scoped_dfs))
    assert exists_on_disk(outer_df) and not any(map(exists_on_disk, scoped_dfs))


def test_materialize_step_keeps_only_final_result(spark, monkeypatch, tmp_path):
    monkeypatch.setattr("airshed.session.shared_folder", lambda _: str(tmp_path))
    result_df = materialize_step(
        spark, lambda: materialize(materialize(spark.range(2)))
    )
    assert collect_sorted(result_df) == [(0,), (1,)]
    assert len(list(tmp_path.glob("airshed/*"))) == 1


def test_local_session_creates_and_reuses_default_shared_folder(spark):
    conf = spark.newSession().conf

    def get_conf(name, default):
        return default if name == "spark.checkpoint.dir" else conf.get(name, default)

    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf=SimpleNamespace(get=get_conf, set=conf.set), sparkContext=context
    )
    assert "airshed-" in shared_folder(session) == shared_folder(session)


def test_cluster_session_requires_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "/shared/"}, sparkContext=context
    )
    assert shared_folder(session) == "/shared"


def test_drafts_and_failed_writes_are_not_visible_to_readers(spark, out):
    table = out.table("t")
    table.draft(spark.range(9))
    with pytest.raises(TableNotPublishedError):
        table.read()
    table.write(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(99).selectExpr("IF(id < 98, id, raise_error('stop')) AS id")
        )
    assert collect_sorted(table.read()) == [(0,), (1,)]


def test_table_can_overwrite_itself_and_retains_earlier_versions(spark, out):
    table = out.table("t")
    table.write(spark.range(3))
    table.write(table.read().filter("id > 1"), why="filtered")
    assert collect_sorted(table.read()) == [(2,)]
    assert table.read(table.version(1)).count() == 3
    assert table.notes() == {"why": "filtered"}
    assert table.expired_folders(keep_versions=2) == []
    (expired_dir,) = table.expired_folders(keep_versions=1)
    assert all(
        expired_dir in file for file in table.read(table.version(1)).inputFiles()
    )


def test_version_resolves_to_latest_of_many(spark, out):
    table = out.table("t")
    draft = table.draft(spark.range(1))
    for number in range(1, 20):
        table.publish(replace(draft, number=number))
        assert table.version().number == number


@pytest.mark.parametrize("name", ["t", "exports/t"])
def test_second_concurrent_writer_fails(spark, out, name):
    table = out.table(name)
    first_draft = table.draft(spark.range(1))
    second_draft = table.draft(spark.range(2))
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert table.read().count() == 1


def test_merge_and_replace_keys_preserve_unaffected_partitions(spark, out):
    def sum_amounts(df):
        return df.groupBy("month", "key").agg(F.sum("amount").alias("amount"))

    table = out.table("t")
    layout = partition_by_column("month")
    table.merge(
        make_sales_frame(spark, ("a/1", "x", 1), ("b", "x", 2), ("c", "x", 3)),
        layout,
        sum_amounts,
    )
    unaffected_partition = table.version().parts["a/1"]
    assert table.merge(
        make_sales_frame(spark, ("b", "x", 10), ("d", "x", 4)), layout, sum_amounts
    ) == ["b", "d"]
    keys_df = make_sales_frame(spark, ("c", "x", 0), ("d", "y", 0)).drop("amount")
    table.replace_keys(keys_df, make_sales_frame(spark, ("d", "y", 5)), layout)
    assert collect_sorted(table.read()) == [
        ("a/1", "x", 1),
        ("b", "x", 12),
        ("d", "x", 4),
        ("d", "y", 5),
    ]
    assert table.version().parts["a/1"] == unaffected_partition
    assert sorted(table.version().parts) == ["a/1", "b", "d"]


@pytest.mark.parametrize("stored_by", [None, "key"])
def test_updates_reject_mismatched_partition_layout(spark, out, stored_by):
    table = out.table("t")
    df = make_sales_frame(spark, ("a", "x", 1))
    layout = partition_by_column("month")
    table.write(df, stored_by and partition_by_column(stored_by))
    updates = (
        lambda: table.merge(df, layout, lambda combined_df: combined_df),
        lambda: table.replace_keys(df, df, layout),
        lambda: table.write_parts(df, layout, ["a"]),
        lambda: table.append(df, 0),
    )
    for update in updates:
        with pytest.raises(LayoutMismatchError):
            update()
    assert collect_sorted(table.read()) == collect_sorted(df)


def test_partition_filter_prunes_other_directories(spark, out, capsys):
    table = out.table("t")
    layout = partition_by_column("month")
    table.write(make_sales_frame(spark, ("01", "x", 1), ("02", "x", 2)), layout)
    table.write_parts(make_sales_frame(spark, ("02", "x", 3)), layout, ["02"])
    february_df = table.read_with_part().filter("table_part = '02'")
    assert collect_sorted(february_df) == [("02", "x", 3, "02")]
    february_df.explain("formatted")
    assert capsys.readouterr().out.count("PartitionFilters: [isnotnull(table_part") == 2


def test_append_is_idempotent_and_compacts_batches(spark, out, monkeypatch):
    monkeypatch.setattr("airshed.sources.tables.BATCHES_PER_FOLD", 2)
    table = out.table("t")
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted(table.read()) == [(batch_id,) for batch_id in range(5)]
    assert sorted(table.version().parts) == ["batches-0-3", "batches-4-4"]


def test_export_has_single_copy_at_fixed_path_and_retains_earlier_versions(spark, out):
    for row_count in (2, 3):
        out.publish(
            out.draft(
                "exports/t", spark.range(row_count, numPartitions=1), format="csv"
            )
        )
    (current_file,) = Path(out.path, "exports/t").rglob("*.csv")
    assert current_file.read_text() == "id\n0\n1\n2\n"
    table = out.table("exports/t")
    assert [table.read(table.version(number)).count() for number in (1, 2)] == [2, 3]


def test_csv_round_trips_edge_case_strings(spark, out):
    texts = [
        "007",
        " padded ",
        'a,"b"',
        "back\\slash\\",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#北",
        "key",
        None,
    ]
    df = create_literal_df(
        spark, [(text, 0.1 + 0.2) for text in texts], "key string, value double"
    )
    stored_df = out.table("t").write(df, format="csv")
    assert collect_sorted(stored_df) == collect_sorted(df)
    assert all(
        file.read_text().startswith("key,value\n")
        for file in Path(out.path).rglob("*.csv")
    )
