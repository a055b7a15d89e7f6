"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.queries import plain_sql
from airshed.sources.inputs import SCHEMAS, input_path


class ReferenceResults:
    """Cached results of the reference SQL queries for one input directory."""

    def __init__(self, data_dir: str) -> None:
        self.database = duckdb.connect()
        for table in SCHEMAS:
            self.database.execute(
                f"CREATE VIEW {table} AS FROM '{input_path(data_dir, table)}'"
            )

    def table(self, name: str) -> pa.Table:
        for step, sql in plain_sql.resolve_statements(name).items():
            self.database.execute(f"CREATE TABLE IF NOT EXISTS {step} AS {sql}")
        return pa.table(self.database.sql(f"FROM {name}"))

    def frame(self, name: str):
        return self.table(name).to_pandas()


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-6, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            actual_row, expected_row = (
                table.slice(mismatch_index, 1).to_pylist()
                for table in (actual, expected)
            )
            raise AssertionError(f"{name}: {actual_row} != {expected_row}")
