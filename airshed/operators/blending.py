"""Daily weighted sums over each point's sources, without shuffling a row per point and day.

Nearby points share the same few sources, so points are bucketed along a Z-order curve. Each bucket
receives the daily rows of each of its sources once, and its sums are computed locally.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.operators.balance import fan_out_join
from airshed.operators.blocks import bucket_by_z_order
from airshed.session import materialize

POINTS_PER_RUN = 256

_DAY_KEY = ["pollutant_name", "date"]
# A task holds one year of one bucket (`_run`) in memory at a time.
_GROUP_KEY = ["_run", "_year"]


def compute_weighted_sums(
    points: DataFrame,
    links: DataFrame,
    days: DataFrame,
    point_id: str,
    source_id: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum each measure times ``weight`` over a point's ``links``, per point, pollutant and date.

    ``days`` has one row per source, pollutant and date. The ``sources`` output column counts the
    sources with data for that day; if there are none, no row is emitted. ``points`` and ``days``
    are read more than once and should be materialized.
    """

    # The function is nested so it is pickled by value and executors only need numpy and Arrow.
    def aggregate_bucket(bucket: pa.Table, series: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([(point_id, "ascending"), (source_id, "ascending")])
        point_ids = pc.unique(bucket[point_id])
        source_ids = pc.unique(bucket[source_id])
        pollutant_idx = pc.index_in(
            series["pollutant_name"], pc.unique(series["pollutant_name"])
        )
        day_keys = (
            pollutant_idx.to_numpy().astype(np.int64) * 2**32
            + series["date"].cast("int32").to_numpy()
        )
        _, first_idx, column_idx = np.unique(
            day_keys, return_index=True, return_inverse=True
        )
        row_idx = pc.index_in(series[source_id], source_ids).to_numpy()
        values = np.zeros((len(measures), len(source_ids), len(first_idx)))
        values[:, row_idx, column_idx] = [series[name].to_numpy() for name in measures]
        has_data = np.zeros(values.shape[1:], bool)
        has_data[row_idx, column_idx] = True

        point_offsets = (
            np.flatnonzero(np.diff(pc.index_in(bucket[point_id], point_ids).to_numpy()))
            + 1
        )
        source_indices = np.split(
            pc.index_in(bucket[source_id], source_ids).to_numpy(), point_offsets
        )
        weights = np.split(bucket["weight"].to_numpy()[:, None], point_offsets)
        sums = np.stack(
            [(values[:, idx] * w).sum(1) for idx, w in zip(source_indices, weights)],
            axis=1,
        )
        counts = np.stack([has_data[idx].sum(0) for idx in source_indices])
        point_idx, day_idx = np.nonzero(counts)
        day_labels = series.select(_DAY_KEY).take(first_idx).take(day_idx)
        return pa.table(
            [
                point_ids.take(point_idx),
                *day_labels.columns,
                *sums[:, point_idx, day_idx],
                counts[point_idx, day_idx],
            ],
            [point_id, *_DAY_KEY, *measures, "sources"],
        )

    buckets = bucket_by_z_order(points, point_id, POINTS_PER_RUN)
    links = materialize(
        links.select(point_id, source_id, "weight").join(buckets, point_id)
    )
    bucket_sources = materialize(links.select("_run", source_id).distinct())
    days = days.select(source_id, *_DAY_KEY, *measures, F.year("date").alias("_year"))
    bucket_years = fan_out_join(
        materialize(days.select(source_id, "_year").distinct()),
        bucket_sources,
        [source_id],
    )
    yearly_links = links.join(
        materialize(bucket_years.select(*_GROUP_KEY).distinct()), "_run"
    )
    measure_schema = ", ".join(f"{name} double" for name in measures)
    key_schema = (
        f"{point_id} {dict(links.dtypes)[point_id]}, pollutant_name string, date date"
    )
    return (
        yearly_links.groupBy(*_GROUP_KEY)
        .cogroup(fan_out_join(days, bucket_sources, [source_id]).groupBy(*_GROUP_KEY))
        .applyInArrow(
            aggregate_bucket, f"{key_schema}, {measure_schema}, sources bigint"
        )
    )
