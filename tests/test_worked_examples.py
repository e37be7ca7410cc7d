"""Tests that check jobs on small synthetic inputs against hand-calculated results."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from roadbeat.plans.congestion import incidents, service_levels, speeds
from roadbeat.plans.corrections.delays import compute_feed_delays
from roadbeat.plans.dashboard import districts
from roadbeat.plans.geocoding.doubts import (
    find_district_outliers,
    compute_modal_positions,
)
from roadbeat.plans.quality import continuity
from roadbeat.plans.quality.curate import curate
from roadbeat.schema import MEASURES
from tests.brute_force import geohash_at
from tests.made_up import (
    HOUR,
    NORTH,
    SOUTH,
    make_geocode_response,
    make_df,
    make_reading,
)

WEDNESDAY = datetime(2021, 5, 5, 8)


@pytest.fixture
def sites(spark) -> DataFrame:
    rows = [("a", NORTH, 1), ("b", NORTH, 1), ("c", SOUTH, 1)]
    return spark.createDataFrame(
        rows, "geohash string, district string, row_count bigint"
    )


def assert_rows(df: DataFrame, columns: str, *expected: tuple) -> None:
    actual = df.select(*columns.split()).orderBy(*columns.split()).collect()
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert list(map(tuple, actual)) == expected_approx


def test_curation_repairs_rows_and_rejects_invalid_values_and_fault_codes(
    spark, tmp_path
):
    valid_row = make_reading("s3y0zh", WEDNESDAY, maximum_speed=300)
    rows = [
        valid_row,
        valid_row,
        valid_row | {"geohash": "S3Y0ZH"},
        make_reading("s3y0zh", WEDNESDAY, -1),
    ]
    rows.append(
        make_reading("s3y0zh", WEDNESDAY + HOUR, minimum_speed=90, maximum_speed=10)
    )
    rows += [valid_row | {"average_speed": 255, column: 255} for column in MEASURES]
    rows += [
        valid_row | {column: 255} for column in ("maximum_speed", "number_of_vehicles")
    ]
    reconciliation_df = curate(make_df(spark, "readings", rows), str(tmp_path))
    columns = (
        "month_start input_rows kept_rows repaired_rows repeated_rows rejected_rows"
    )
    assert_rows(reconciliation_df, columns, (date(2021, 5, 1), 11, 2, 1, 2, 7))
    stored_df = spark.read.parquet(str(tmp_path))
    assert_rows(stored_df, " ".join(MEASURES), (5, 300, 50, 10), (10, 90, 50, 10))


def test_feed_delays_deduplicate_redelivered_messages(spark):
    rows = [
        make_reading(
            "a",
            WEDNESDAY,
            update_id=delay_hours,
            received_at=WEDNESDAY + delay_hours * HOUR,
        )
        for delay_hours in (1, 2, 3, 4, 5, 6, 7, 8, 9, 900, 900, 900)
    ]
    columns = (
        "year month messages redeliveries p50_hours p90_hours max_hours last_received"
    )
    expected = (2021, 5, 10, 2, 5, 9, 900, WEDNESDAY + 900 * HOUR)
    assert_rows(
        compute_feed_delays(make_df(spark, "reading_updates", rows)), columns, expected
    )


def test_modal_positions_include_sites_with_invalid_coordinates(spark):
    positions_by_site = {
        "a": [(10, 20)] * 3 + [(14, 20)],
        "zero": [(0, 0)],
        "off": [(999, 999)],
    }
    rows = [
        make_reading(site, WEDNESDAY, latitude=latitude, longitude=longitude)
        for site, positions in (positions_by_site | {"nowhere": [(None, None)]}).items()
        for latitude, longitude in positions
    ]
    assert_rows(
        compute_modal_positions(make_df(spark, "readings", rows)),
        "geohash latitude longitude share mean_offset_m",
        ("a", 10.0, 20.0, 0.75, 6_371_000 * math.radians(1)),
        ("off", None, None, None, None),
        ("zero", None, None, None, None),
    )


def test_flags_site_whose_district_differs_from_all_neighbours(spark):
    site_districts = [NORTH, NORTH, SOUTH, NORTH, NORTH, SOUTH, SOUTH]
    geocodes = [
        make_geocode_response(geohash_at(x, 0), WEDNESDAY, district)
        for x, district in enumerate(site_districts)
    ]
    districts_df = make_df(
        spark, "districts", [{"district": NORTH}, {"district": SOUTH}]
    )
    outliers_df = find_district_outliers(
        make_df(spark, "geocodes", geocodes), districts_df
    )
    assert_rows(
        outliers_df,
        "geohash district likely_district votes",
        (geohash_at(2, 0), SOUTH, NORTH, 2),
    )


def test_travel_reliability_compares_slowest_quintile_to_median(spark, sites):
    rows = [
        make_reading("a", WEDNESDAY, speed, number_of_vehicles=30)
        for speed in [20] + [60] * 9
    ]
    rows += [make_reading("b", WEDNESDAY, speed) for speed in [20] * 2 + [60] * 8]
    rows += [make_reading("c", WEDNESDAY, 50)] * 9
    result_df = service_levels.compute_travel_reliability(
        make_df(spark, "readings", rows), sites
    )
    columns = "district period sites reliable_sites reliable_vehicle_share worst_ratio"
    assert_rows(result_df, columns, (NORTH, "morning", 2, 1, 0.75, 3.0))


def test_flow_and_speed_by_density(spark, sites):
    traffic = [("a", 50, 100), ("b", 20, 60), ("a", 10, 80), ("a", 0, 5)]
    rows = [
        make_reading(site, WEDNESDAY, speed, number_of_vehicles=n)
        for site, speed, n in traffic
    ]
    assert_rows(
        service_levels.compute_flow_by_density(make_df(spark, "readings", rows), sites),
        "density_from row_count density flow speed",
        (2.0, 2, 2.5, 80.0, 32.0),
        (8.0, 1, 8.0, 80.0, 10.0),
    )


def test_percentiles_are_interpolated(spark):
    readings = make_df(
        spark,
        "readings",
        [make_reading("a", None, speed) for speed in (10, 20, 60, 0, None)],
    )
    result_df = speeds.compute_speed_percentiles(
        readings, ["geohash"], {"p15": 0.15, "p50": 0.5, "p85": 0.85}
    )
    assert_rows(result_df, "p15 p50 p85", (13.0, 20.0, 48.0))


def test_speed_histogram_reports_vehicle_share_per_band(spark, sites):
    traffic = [(19, 10), (10, 20), (500, 10)]
    rows = [
        make_reading("a", WEDNESDAY, speed, number_of_vehicles=n)
        for speed, n in traffic
    ]
    histogram_df = speeds.compute_speed_histogram(
        make_df(spark, "readings", rows), sites
    )
    expected_shares = dict.fromkeys(range(0, 130, 10), 0.0) | {10: 0.75, 120: 0.25}
    assert_rows(histogram_df, "band_from vehicle_share", *expected_shares.items())


def test_congestion_index_weights_delays_by_vehicle_count(spark, sites):
    rows = [make_reading("a", WEDNESDAY, 60)] * 3 + [
        make_reading("a", WEDNESDAY, 20, number_of_vehicles=30)
    ]
    result_df = speeds.compute_congestion_index(make_df(spark, "readings", rows), sites)
    assert_rows(
        result_df,
        "district year hour vehicles congestion_index",
        (NORTH, 2021, 8, 60, 2.0),
    )


def test_slow_episode_spans_midnight_and_ends_at_missing_hour(spark):
    speeds_by_hour = {14: 30, 15: 25, 16: 10, 17: 29, 19: 5}
    rows = [
        make_reading("a", WEDNESDAY + hour * HOUR, speed)
        for hour, speed in speeds_by_hour.items()
    ]
    assert_rows(
        incidents.find_slow_episodes(make_df(spark, "readings", rows)),
        "first_hour slow_hours lowest_speed",
        (datetime(2021, 5, 5, 23), 3, 10.0),
        (datetime(2021, 5, 6, 3), 1, 5.0),
    )


def test_year_over_year_compares_only_consecutive_years(spark, sites):
    traffic_by_year = {2019: (40, 10), 2021: (50, 20), 2022: (25, 30)}
    rows = [
        make_reading(
            "a", WEDNESDAY.replace(year=year), speed, number_of_vehicles=vehicles
        )
        for year, (speed, vehicles) in traffic_by_year.items()
    ]
    assert_rows(
        districts.year_over_year(make_df(spark, "readings", rows), sites),
        "year vehicles_ratio speed_ratio",
        (2019, None, None),
        (2021, None, None),
        (2022, 1.5, 0.5),
    )


def test_ranks_allow_ties_and_previous_rank_crosses_year_boundary(spark, sites):
    december = datetime(2020, 12, 1)
    january = datetime(2021, 1, 1)
    traffic = [
        ("a", december, 60),
        ("c", december, 40),
        ("a", january, 50),
        ("c", january, 50),
    ]
    readings = make_df(spark, "readings", [make_reading(*row) for row in traffic])
    assert_rows(
        districts.rank_districts_by_month(readings, sites),
        "year district speed_rank previous_rank",
        (2020, NORTH, 2, None),
        (2020, SOUTH, 1, None),
        (2021, NORTH, 1, 2),
        (2021, SOUTH, 1, 1),
    )


def test_short_gaps_are_interpolated_and_long_gaps_are_outages(spark):
    speeds_by_hour = {0: 10, 3: 40, 8: 70}
    rows = [
        make_reading("a", WEDNESDAY + hour * HOUR, speed)
        for hour, speed in speeds_by_hour.items()
    ]
    readings = make_df(spark, "readings", rows)
    expected = [(10.0, False), (20.0, True), (30.0, True), (40.0, False), (70.0, False)]
    assert_rows(continuity.interpolate_speeds(readings), "speed filled", *expected)
    assert_rows(
        continuity.find_outages(readings),
        "first_hour missing_hours",
        (WEDNESDAY + 4 * HOUR, 4),
    )
