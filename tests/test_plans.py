"""Tests for the scans, shuffles and broadcasts in the physical plans of expensive steps."""

import re

import pytest
from pyspark.sql import DataFrame

from roadbeat.plans.core.enrich import enrich_readings, enriched_rows
from roadbeat.plans.core.publish import (
    compute_place_hour_totals,
    compute_totals_and_places,
)
from roadbeat.plans.core.sites import load_readings_and_sites
from roadbeat.plans.corrections.reenrich import enrich_partitioned_by_site
from roadbeat.plans.dashboard.districts import filter_cube, year_over_year
from roadbeat.plans.loading.audit import audit_loads
from roadbeat.plans.models.forecasts import forecast_volume
from roadbeat.sources.monthly_files import MonthlyFiles
from roadbeat.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search(
            "Cartesian|NestedLoopJoin|BatchEvalPython|SinglePartition", plan
        )
        return plan

    return explain


def get_shuffled_columns(plan: str) -> list[set[str]]:
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_site_dimension_prunes_readings_scan_to_three_columns(spark, tiny_dir, plan_of):
    _, sites = load_readings_and_sites(spark, tiny_dir)
    plan = plan_of(sites)
    assert "ReadSchema: struct<longitude:float,latitude:float,geohash:string>" in plan
    assert "place_type" not in plan


def test_small_dimension_is_broadcast_without_shuffling_readings(
    spark, tiny_dir, plan_of
):
    plan = plan_of(enriched_rows(*load_readings_and_sites(spark, tiny_dir)))
    assert "BroadcastHashJoin" in plan and not get_shuffled_columns(plan)


def test_site_group_shuffle_precedes_address_join(spark, tiny_dir, plan_of):
    plan = plan_of(
        enrich_partitioned_by_site(*load_readings_and_sites(spark, tiny_dir))
    )
    (shuffled,) = get_shuffled_columns(plan)
    assert "site_group" in shuffled and "location" not in shuffled


def test_large_dimension_uses_salted_join(large_cluster, tiny_dir, plan_of):
    plan = plan_of(enriched_rows(*load_readings_and_sites(large_cluster, tiny_dir)))
    assert "SortMergeJoin" in plan
    assert [
        {"geohash", "_salt"} <= columns for columns in get_shuffled_columns(plan)
    ] == [True, True]


@pytest.mark.parametrize("view", [filter_cube, year_over_year])
def test_district_views_shuffle_aggregates_not_raw_readings(
    large_cluster, tiny_dir, plan_of, view
):
    shuffles = get_shuffled_columns(
        plan_of(view(*load_readings_and_sites(large_cluster, tiny_dir)))
    )
    assert shuffles and not any(
        {"date_time", "average_speed"} & columns for columns in shuffles
    )


def test_map_report_shuffles_addresses_only_at_site_grain(
    large_cluster, tiny_dir, plan_of
):
    plan = plan_of(
        compute_place_hour_totals(*load_readings_and_sites(large_cluster, tiny_dir))
    )
    address_shuffles = [
        columns for columns in get_shuffled_columns(plan) if "location" in columns
    ]
    assert address_shuffles and not any(
        {"hour", "sum"} & columns for columns in address_shuffles
    )


def test_publish_aggregates_without_shuffling_address_columns(spark, tiny_dir, plan_of):
    hourly, _ = compute_totals_and_places(enrich_readings(spark, tiny_dir))
    (shuffled,) = get_shuffled_columns(plan_of(hourly))
    assert "hour" in shuffled and not {"location", "coordinates", "district"} & shuffled


def test_load_audit_repartitions_readings_before_aggregating(spark, tiny_dir, plan_of):
    plan = plan_of(audit_loads(read_table(spark, tiny_dir, "readings")))
    (shuffled,) = [
        columns for columns in get_shuffled_columns(plan) if "geohash" in columns
    ]
    assert "REPARTITION_BY_NUM" in plan and "count" not in shuffled


def test_year_and_file_name_filters_are_pushed_down(spark, tiny_dir, plan_of):
    forecast_plan = plan_of(forecast_volume(read_table(spark, tiny_dir, "readings")))
    assert "LessThan(date_time,2022-01-01T00:00)" in forecast_plan
    lines_plan = plan_of(
        MonthlyFiles([2021], [5]).lines_of(read_table(spark, tiny_dir, "csv_lines"))
    )
    assert "GreaterThanOrEqual(file_name,traffic_202105_00.csv)" in lines_plan
