"""Tests for physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest

from airshed.operators.nearest import knn_join
from airshed.plans.readings import has_date_in
from airshed.plans.study import Study
from tests.builders import MONDAY


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.fixture
def large_inputs(monkeypatch):
    """Plan as if the inputs had many splits and the stations spanned many blocks."""
    monkeypatch.setattr("airshed.operators.balance.SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr("airshed.operators.blocks.SINGLE_BLOCK_SITES", 2)


def test_daily_means_parse_once_and_shuffle_twice(
    spark, small_dir, plan_of, large_inputs
):
    plan = plan_of(Study(spark, small_dir).daily)
    assert plan.count("zip_with(") == 1
    assert (
        count_plan_nodes(plan, "Exchange") == 2
        and count_plan_nodes(plan, "HashAggregate") == 4
    )
    assert "received_at" not in plan and "origins" not in plan


def test_date_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    plan = plan_of(Study(spark, small_dir, condition=has_date_in([MONDAY])).days)
    assert re.search(
        r"PushedFilters: .*EqualTo\(any_num,2025\).*EqualTo\(dia,6\)", plan
    )


def test_knn_join_with_few_sites_does_not_shuffle_points(spark, small_dir, plan_of):
    study = Study(spark, small_dir)
    plan = plan_of(
        knn_join(study.school_points, study.sites, "school_id", "station_id")
    )
    assert count_plan_nodes(plan, "BroadcastHashJoin") == 1
    assert not re.search(r"\) Exchange\nInput.*school_id", plan)
