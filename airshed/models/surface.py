"""Interpolation of a smooth weekly surface between stations by iterative grid averaging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.proximity import (
    NEIGHBOUR_OFFSETS,
    CELL_KEY,
    replicate_to_cells,
    grid_cell,
)
from airshed.session import materialize

_CHECKPOINT_INTERVAL = 8


def smooth_surface(
    station_weeks: DataFrame,
    sites: DataFrame,
    cell_size_m: float = 500.0,
    steps: int = 6,
) -> DataFrame:
    """Interpolate one pollutant's weekly values from station cells to the surrounding cells.

    A cell containing stations is fixed at their mean. Each iteration sets every other cell to the
    mean of its eight neighbours. The grid is sparse (empty cells have no row), so needs no bounds.
    """
    group_key = ["year_week", *CELL_KEY]
    surface = (
        station_weeks.join(sites.withColumns(grid_cell(cell_size_m)), "station_id")
        .groupBy(*group_key)
        .agg(F.expr("avg(value_week) AS value"), F.expr("0 AS first_round"))
    )
    is_same_cell = "dx = 0 AND dy = 0"
    measured_sql = f"max(value) FILTER (WHERE {is_same_cell} AND first_round = 0)"
    for step in range(1, steps + 1):
        surface = (
            replicate_to_cells(surface, NEIGHBOUR_OFFSETS)
            .groupBy(*group_key)
            .agg(
                F.expr(
                    f"coalesce({measured_sql}, avg(value) FILTER (WHERE NOT ({is_same_cell}))) AS value"
                ),
                F.expr(f"min(IF({is_same_cell}, first_round, {step})) AS first_round"),
            )
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            surface = materialize(surface)
    return surface
