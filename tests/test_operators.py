"""Tests for deduplication, quantiles, run merging, expectations and skew-aware joins."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airshed.operators.balance import fan_out_join, sharded_join
from airshed.operators.dedup import keep_first, keep_last, count_duplicates
from airshed.operators.expectations import check_expectations, split_valid_invalid
from airshed.operators.hourly import (
    first_hour,
    explode_hours,
    last_hour,
    merge_duplicate_days,
)
from airshed.operators.ranking import (
    describe_weighted,
    value_counts,
    with_running_total,
)
from airshed.operators.runs import merge_runs
from airshed.session import create_literal_df
from tests.builders import evaluate_column, collect_sorted


@pytest.fixture
def fixed_partitions(setting):
    """Disable AQE partition coalescing so small inputs span multiple partitions like large ones."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


def test_deduplication_keeps_entire_row_including_nulls(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, None),
        (None, 4, "y"),
        (None, 3, "z"),
        ("b", 5, "w"),
    ]
    df = create_literal_df(
        spark, rows, "key string, position int, text string"
    ).repartition(3)
    assert collect_sorted(keep_first(df, ["key"], ["position"])) == [
        rows[3],
        rows[1],
        rows[4],
    ]
    assert collect_sorted(keep_last(df, ["key"], ["position"])) == [
        rows[2],
        rows[0],
        rows[4],
    ]
    assert count_duplicates(df, ["key"]) == 2


HOURLY_VALUES_STRATEGY = st.lists(
    st.none() | st.floats(0, 100), min_size=24, max_size=24
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    copies=st.lists(
        st.tuples(st.sampled_from("ab"), HOURLY_VALUES_STRATEGY), min_size=2, max_size=8
    )
)
def test_merging_overlapping_batches_keeps_first_value_per_hour(spark, copies):
    rows = [(key, row_id, hourly) for row_id, (key, hourly) in enumerate(copies)]
    expected = {}
    for key, row_id, hourly in rows:
        for hour, value in enumerate(hourly):
            if value is not None:
                expected.setdefault((key, hour), (value, row_id))
    schema = "key string, row_id bigint, hourly array<double>"
    late_df, early_df = (
        merge_duplicate_days(create_literal_df(spark, batch, schema), ["key"])
        for batch in (rows[1:], rows[:2])
    )
    merged = explode_hours(
        merge_duplicate_days(late_df.union(early_df), ["key"])
    ).collect()
    assert {
        (row.key, row.hour): (row.value, row.origins[row.hour]) for row in merged
    } == expected


def test_first_and_last_hour_of_bitmask(spark):
    hour_range = F.array(first_hour("m"), last_hour("m"))
    actual = evaluate_column(spark, hour_range, "m int", 0, 1, 0b101100, 1 << 23)
    assert actual == [[None, None], [0, 0], [2, 5], [23, 23]]


def test_running_totals_continue_across_range_partitions(spark, fixed_partitions):
    df = spark.range(500).selectExpr(
        "id", "IF(id < 450, 'big', 'small') AS kind", "2 AS weight"
    )
    grouped = collect_sorted(
        with_running_total(df, "weight", ["id"], ["kind"]), "id", "before", "total"
    )
    assert grouped == [
        (n, 2 * n, 900) if n < 450 else (n, 2 * (n - 450), 100) for n in range(500)
    ]
    ungrouped = collect_sorted(
        with_running_total(df, "weight", ["id"]), "id", "before", "total"
    )
    assert ungrouped == [(n, 2 * n, 1000) for n in range(500)]


@pytest.mark.parametrize("limit", [10**6, 0], ids=["in one task", "in ranges"])
def test_weighted_quantiles_match_quantiles_of_repeated_values(
    spark, fixed_partitions, limit
):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), round(rng.gauss(0, 9), 1), rng.randint(1, 9))
        for _ in range(400)
    ]
    rows += [("a", 1.0, 900), ("one", 5.0, 1)]
    df = create_literal_df(
        spark, [*rows, ("a", None, 7)], "kind string, v double, w int"
    )
    quantiles = {"low": 0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "high": 1}
    actual = describe_weighted(
        value_counts(df, "v", ["kind"], "w"), quantiles, ["kind"], limit
    ).collect()
    assert len(actual) == 3
    for row in actual:
        values = [
            value
            for kind, value, weight in rows
            if kind == row.kind
            for _ in range(weight)
        ]
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(values, list(quantiles.values()))
        )
        assert (row.value_count, row.value_mean) == pytest.approx(
            (len(values), np.mean(values))
        )


def test_runs_end_at_gap_or_value_change(spark):
    spans = [
        ("a", 1, 0, 4),
        ("a", 1, 5, 5),
        ("a", 2, 6, 7),
        ("a", 2, 9, 9),
        ("b", 2, 10, 11),
    ]
    df = create_literal_df(
        spark, spans, "series string, level int, first int, last int"
    )
    expected = [("a", 1, 0, 5), *spans[2:]]
    assert collect_sorted(merge_runs(df, ["series"], alike=["level"])) == expected


def test_null_violates_expectation_and_invalid_row_gets_first_matching_reason(spark):
    df = create_literal_df(
        spark, [(1, -5), (1, None), (None, 3), (None, 20)], "key int, v int"
    )
    checks_df = check_expectations(
        df, {"positive": "v > 0", "small": "v < 99 OR v IS NULL"}, ["key"]
    )
    assert collect_sorted(checks_df) == [
        ("key_unique", 4, 2, False),
        ("positive", 4, 2, False),
        ("small", 4, 0, True),
    ]
    valid_df, invalid_df = split_valid_invalid(
        df, {"no_value": "v IS NULL", "negative": "v < 0", "low": "v < 10"}
    )
    assert collect_sorted(valid_df) == [(None, 20)]
    assert collect_sorted(invalid_df, "v", "reason") == [
        (None, "no_value"),
        (-5, "negative"),
        (3, "low"),
    ]


def test_skewed_join_matches_plain_join_and_spreads_across_tasks(
    spark, no_broadcast, fixed_partitions
):
    members_df = spark.range(3000).selectExpr(
        "id AS member", "IF(id < 2500, 0, nullif(id % 9, 8)) key"
    )
    days_df = spark.range(50).selectExpr("id AS day", "nullif(id % 10, 7) AS key")
    expected = collect_sorted(days_df.join(members_df, "key"))
    assert collect_sorted(fan_out_join(days_df, members_df, ["key"])) == expected
    sharded_df = sharded_join(days_df, members_df, ["key"], members_per_shard=50)
    assert collect_sorted(sharded_df) == expected
    partition_counts_df = sharded_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(expected) / 3
