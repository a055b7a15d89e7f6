"""Helpers for adding expensive computed columns to a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but block predicate pushdown so expensive expressions run only once.

    Spark pushes a filter below a projection by inlining the expression once per reference.
    Filters on a generator's output are not pushed down, so a single-row generator adds the columns.
    """
    struct_column = F.struct(
        *(column.alias(f"_new_{name}") for name, column in columns.items())
    )
    return (
        df.select("*", F.inline(F.array(struct_column)))
        .drop(*columns)
        .withColumnsRenamed({f"_new_{name}": name for name in columns})
    )
