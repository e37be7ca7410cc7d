"""Tests for model accuracy on held-out data, reproducibility and data leakage."""

import math
import random
import statistics
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roadbeat.operators import peers
from roadbeat.operators.peers import find_nearest_peers
from roadbeat.plans.models import city_index, forecasts, profiles, shifts, speeds
from roadbeat.sources.tables import read_table
from roadbeat.sql_specs import load_spec
from tests.comparison import assert_same_table, run_sql
from tests.made_up import HOUR, make_df, make_reading

HAS_GEOHASH_AND_TIME = "geohash IS NOT NULL AND date_time IS NOT NULL"
HOURLY_VEHICLES_SQL = f"""
    SELECT geohash, date_trunc('hour', date_time) AS hour_start, avg(number_of_vehicles) AS actual
    FROM readings WHERE {HAS_GEOHASH_AND_TIME} AND number_of_vehicles >= 0 GROUP BY ALL"""
EXAMPLES_SQL = f"""
    WITH speeds AS ({load_spec("hourly_speeds")})
    SELECT a.geohash, a.hour_start, b.speed < 30 AS slow_next
    FROM speeds AS a JOIN speeds AS b
        ON a.geohash = b.geohash AND b.hour_start = a.hour_start + INTERVAL 1 HOUR"""


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def compute_expected_profiles(data_dir: str) -> pd.DataFrame:
    sql = f"""SELECT geohash, hour(date_time) AS hour, avg(number_of_vehicles) AS vehicles
              FROM readings WHERE {HAS_GEOHASH_AND_TIME} AND number_of_vehicles > 0 GROUP BY ALL"""
    means = (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="geohash", columns="hour")
        .dropna()
    )
    return means.div(means.sum(axis=1), axis=0)


def compute_peer_precision(result: pd.DataFrame, vectors: pd.DataFrame) -> float:
    """Validate ranked peers and return the fraction within 25% of the exact k-NN distance at their rank."""
    result = result.set_axis(["id", "place", "peer", "distance"], axis=1)
    k = min(5, len(vectors) - 1)
    assert len(result) == k * len(vectors)
    hits = 0
    for item_id, rows in result.sort_values("place").groupby("id"):
        distances = np.sqrt(((vectors - vectors.loc[item_id]) ** 2).sum(axis=1)).drop(
            item_id
        )
        assert list(rows.place) == list(range(1, k + 1)) and rows.peer.is_unique
        assert list(rows.distance) == pytest.approx(
            list(distances[rows.peer]), abs=1e-12
        )
        assert list(zip(rows.distance, rows.peer)) == sorted(
            zip(rows.distance, rows.peer)
        )
        hits += (rows.distance.values <= 1.25 * np.sort(distances)[:k] + 1e-9).sum()
    return hits / len(result)


def test_similar_sites(spark, small_dir):
    result = profiles.similar_sites(spark, small_dir).toPandas()
    assert compute_peer_precision(result, compute_expected_profiles(small_dir)) == 1


def test_peer_precision_with_multilevel_routing(spark, medium_dir, monkeypatch):
    route_calls = []

    def route_spy(*args, original=peers._route):
        route_calls.append(args)
        return original(*args)

    monkeypatch.setattr(peers, "_route", route_spy)
    result = profiles.similar_sites(
        spark, medium_dir, leaf_size=100, pivots=12
    ).toPandas()
    assert (
        len(route_calls) >= 3
        and compute_peer_precision(result, compute_expected_profiles(medium_dir)) >= 0.9
    )


def test_peer_precision_with_small_buckets_and_duplicate_vectors(large_cluster):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(4, 24))
    samples = centroids[rng.integers(4, size=1000)] + rng.normal(size=(1000, 24)) * 0.2
    vectors = pd.DataFrame([*samples, *[samples[0]] * 500]).rename(
        index="site{:04}".format
    )
    rows = [(name, list(map(float, vector))) for name, vector in vectors.iterrows()]
    items_df = large_cluster.createDataFrame(rows, "id string, vector array<double>")
    assert (
        compute_peer_precision(
            find_nearest_peers(items_df, 5, leaf_size=100).toPandas(), vectors
        )
        > 0.97
    )


def test_returns_all_other_items_when_fewer_than_k_peers(spark):
    rows = [("a", [0.0]), ("b", [1.0]), ("c", [1.0])]
    result = find_nearest_peers(
        spark.createDataFrame(rows, "id string, vector array<double>"), 5
    )
    assert compute_peer_precision(result.toPandas(), pd.DataFrame(dict(rows)).T) == 1


def test_clusters_are_compact_and_deterministic(spark, large_cluster, small_dir):
    vectors = compute_expected_profiles(small_dir)
    result, rerun_result = (
        profiles.cluster_site_profiles(session, small_dir)
        .toPandas()
        .set_index("geohash")
        .sort_index()
        for session in (spark, large_cluster)
    )
    assert list(result.index) == list(vectors.index) and set(result.cluster_id) <= {
        0,
        1,
        2,
        3,
    }
    assert result.cluster_id.equals(rerun_result.cluster_id)
    squared_distances = (
        (vectors - vectors.groupby(result.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert list(result.distance) == pytest.approx(
        list(np.sqrt(squared_distances)), abs=1e-12
    )
    assert (
        squared_distances.sum() < 0.1 * ((vectors - vectors.mean()) ** 2).values.sum()
    )


def test_equal_profiles_share_a_cluster(spark):
    rows = [(name, [1 / 24] * 24) for name in "abc"]
    profiles_df = spark.createDataFrame(rows, "geohash string, profile array<double>")
    assert (
        len(
            {row.cluster_id for row in profiles.cluster_profiles(profiles_df).collect()}
        )
        == 1
    )


def test_fewer_distinct_profiles_than_clusters(spark):
    peak_hours = {"a": 0, "b": 5, "c": 5, "d": 9}
    rows = [
        (name, [float(hour == peak) for hour in range(24)])
        for name, peak in peak_hours.items()
    ]
    profiles_df = spark.createDataFrame(rows, "geohash string, profile array<double>")
    result = {
        row.geohash: row for row in profiles.cluster_profiles(profiles_df).collect()
    }
    assert len({row.cluster_id for row in result.values()}) == 3
    assert result["b"].cluster_id == result["c"].cluster_id
    assert all(row.distance == 0 for row in result.values())


def test_volume_forecast(spark, data_dir, small_dir):
    result = forecasts.forecast_site_volume(spark, data_dir).toArrow()
    baseline_sql = f"SELECT geohash, avg(actual) AS mean FROM ({HOURLY_VEHICLES_SQL})"
    baseline_sql += " WHERE year(hour_start) < 2022 GROUP BY geohash"
    expected_sql = (
        f"FROM ({HOURLY_VEHICLES_SQL}) SEMI JOIN ({baseline_sql}) USING (geohash)"
    )
    expected_sql += " WHERE year(hour_start) > 2021"
    assert_same_table(result.drop_columns("predicted"), run_sql(data_dir, expected_sql))
    assert all(0 <= value < math.inf for value in result["predicted"].to_pylist())
    if data_dir == small_dir:
        select_clause = "SELECT avg(abs(predicted - actual)) / avg(abs(mean - actual))"
        sql = f"{select_clause} FROM found JOIN ({baseline_sql}) USING (geohash)"
        mae_ratio = run_sql(data_dir, sql, found=result)
        assert mae_ratio[0][0].as_py() < 0.5


def test_volume_forecast_has_no_data_leakage(spark, tiny_dir):
    readings_df = read_table(spark, tiny_dir, "readings")
    perturbed_df = readings_df.withColumn(
        "number_of_vehicles",
        F.expr("number_of_vehicles * IF(year(date_time) >= 2022, 7, 1)"),
    )
    assert_same_table(
        *(
            forecasts.forecast_volume(df).drop("actual").toArrow()
            for df in (perturbed_df, readings_df)
        )
    )


def test_congestion_forecast(spark, data_dir, small_dir):
    result = forecasts.predict_next_hour_congestion(spark, data_dir).toArrow()
    expected = run_sql(
        data_dir, f"FROM ({EXAMPLES_SQL}) WHERE year(hour_start) >= 2022"
    )
    assert_same_table(result.drop_columns("probability"), expected)
    assert all(0 <= value <= 1 for value in result["probability"].to_pylist())
    if data_dir == small_dir:
        sql = f"SELECT avg(slow_next::INT) FROM ({EXAMPLES_SQL}) WHERE hour_start < '2021-12-31 23:00'"
        base_rate = run_sql(data_dir, sql)[0][0].as_py()
        predictions = result.to_pandas()
        brier_score = ((predictions.probability - predictions.slow_next) ** 2).mean()
        assert brier_score < 0.5 * ((base_rate - predictions.slow_next) ** 2).mean()


def test_congestion_forecast_has_no_data_leakage(spark, tiny_dir):
    readings_df = read_table(spark, tiny_dir, "readings")
    cutoff = "TIMESTAMP_NTZ '2022-07-20 12:00:00'"
    speed = F.expr(f"IF(date_time < {cutoff}, average_speed, 1)")
    perturbed_df = readings_df.withColumn("average_speed", speed)
    pre_cutoff_forecasts = [
        forecasts.forecast_congestion(df)
        .where(f"hour_start < {cutoff}")
        .drop("slow_next")
        .toArrow()
        for df in (perturbed_df, readings_df)
    ]
    assert len(pre_cutoff_forecasts[1])
    assert_same_table(*pre_cutoff_forecasts)


def test_speed_imputation(spark, data_dir, small_dir):
    result = speeds.impute_missing_speeds(spark, data_dir).toArrow()
    is_training_row = "coalesce(average_speed > 0 AND day(date_time) % 5 != 0, false)"
    expected_sql = f"""SELECT geohash, date_time, average_speed,
                       coalesce(average_speed > 0, false) AS held_out
                FROM readings WHERE {HAS_GEOHASH_AND_TIME} AND NOT {is_training_row}"""
    assert_same_table(result.drop_columns("estimate"), run_sql(data_dir, expected_sql))
    assert all(0 < value < math.inf for value in result["estimate"].to_pylist())
    if data_dir == small_dir:
        baseline_sql = f"""SELECT geohash, avg(average_speed) AS mean
                    FROM readings WHERE {is_training_row} GROUP BY geohash"""
        sql = f"""SELECT avg(abs(estimate - average_speed)) / avg(abs(mean - average_speed))
                  FROM found JOIN ({baseline_sql}) USING (geohash) WHERE held_out"""
        assert run_sql(data_dir, sql, found=result)[0][0].as_py() < 0.55


def test_speed_imputation_has_no_data_leakage(spark, tiny_dir):
    readings_df = read_table(spark, tiny_dir, "readings")
    is_held_out = F.dayofmonth("date_time") <= 6
    factor = F.when(is_held_out, 3).otherwise(1)
    perturbed_df = readings_df.withColumn(
        "average_speed", factor * F.col("average_speed")
    )
    assert_same_table(
        *(
            speeds.impute_speeds(df, is_held_out).drop("average_speed").toArrow()
            for df in (perturbed_df, readings_df)
        )
    )


def test_detects_only_persistent_site_specific_shifts(spark):
    # Synthetic traffic with daily, weekly and yearly seasonality, and a citywide drop one spring.
    def get_site_level(site: int, day: date) -> float:
        if site == 0:
            return 1.6 if day >= date(2020, 9, 10) else 1
        if site == 1:
            return (
                0.25
                if day >= date(2021, 3, 3)
                else 0.5 if day >= date(2020, 7, 1) else 1
            )
        if site == 2:
            return 0.4 if date(2020, 8, 1) <= day < date(2020, 11, 1) else 1
        return 0.3 if site == 3 and day >= date(2021, 5, 8) else 1

    rng = random.Random(1)
    rows = []
    for site in range(14):
        for hour_offset in range(0, 500 * 24, 3):
            time = datetime(2020, 1, 1) + hour_offset * HOUR
            hour_of_week_factor = (2 + math.sin(time.hour / 4 + site)) * (
                0.6 if time.weekday() > 4 else 1
            )
            city_factor = 1 + 0.3 * math.sin(hour_offset / 8766 * math.tau)
            city_factor *= 0.5 if 2000 < hour_offset < 3500 else 1
            vehicles = (
                80
                * hour_of_week_factor
                * city_factor
                * get_site_level(site, time.date())
                * rng.gauss(1, 0.1)
            )
            rows.append(
                make_reading(f"site{site}", time, number_of_vehicles=int(vehicles))
            )
    rows += [
        make_reading(None, datetime(2020, 1, 1)),
        make_reading("site0", None),
        make_reading("new", time),
    ]
    result = shifts.traffic_shifts(make_df(spark, "readings", rows)).collect()
    assert sorted((row.geohash, row.shift_date, row.level_ratio) for row in result) == [
        ("site0", date(2020, 9, 10), pytest.approx(1.6, rel=0.06)),
        ("site1", date(2020, 7, 1), pytest.approx(0.5, rel=0.06)),
        ("site1", date(2021, 3, 3), pytest.approx(0.5, rel=0.06)),
    ]


def test_measures_full_shift_between_periods_a_year_apart(spark):
    # The first period has a larger share of weekend days, so weekly seasonality confounds the shift.
    periods = {datetime(2020, 6, 5): (4, 200), datetime(2021, 6, 7): (6, 100)}
    rows = [
        make_reading(
            "a", time, number_of_vehicles=vehicles // (4 if time.weekday() > 4 else 1)
        )
        for start, (days, vehicles) in periods.items()
        for time in (start + hour * HOUR for hour in range(24 * days))
    ]
    assert shifts.traffic_shifts(make_df(spark, "readings", rows)).collect() == [
        ("a", date(2021, 6, 7), date(2020, 6, 8), pytest.approx(0.5, rel=0.01), 4, 6)
    ]


def test_shifts_are_rare_in_typical_and_edge_case_data(spark, data_dir):
    result = shifts.detect_traffic_shifts(spark, data_dir).collect()
    assert len(Counter(row.geohash for row in result)) <= 20
    assert all(row.last_old_date < row.shift_date for row in result)


def test_detects_shifts_injected_into_sample_readings(spark, medium_dir):
    shift_date = "DATE '2021-07-01'"
    eligible_sites_sql = f"""
        SELECT geohash FROM (SELECT DISTINCT geohash, date_time::DATE AS day FROM readings)
        WHERE year(day) >= 2020 AND geohash IS NOT NULL GROUP BY geohash
        HAVING least(count_if(day < {shift_date}), count_if(day >= {shift_date})) >= 10 ORDER BY geohash"""
    readings_df = read_table(spark, medium_dir, "readings")
    existing_shift_sites = {
        row.geohash for row in shifts.traffic_shifts(readings_df).collect()
    }
    sites = run_sql(medium_dir, eligible_sites_sql)["geohash"].to_pylist()
    injected_sites = [site for site in sites if site not in existing_shift_sites][::10]
    is_halved = F.col("geohash").isin(injected_sites) & F.expr(
        f"date_time >= {shift_date}"
    )
    halved = F.expr(
        "IF(number_of_vehicles = 255, 255, INT(bround(number_of_vehicles / 2)))"
    )
    vehicles = F.when(is_halved, halved).otherwise(F.col("number_of_vehicles"))
    result = shifts.traffic_shifts(
        readings_df.withColumn("number_of_vehicles", vehicles)
    ).collect()
    new_shifts = [row for row in result if row.geohash not in existing_shift_sites]
    true_positives = [
        row
        for row in new_shifts
        if row.geohash in injected_sites
        and row.level_ratio == pytest.approx(0.5, rel=0.25)
    ]
    assert len(injected_sites) >= 20 and len(true_positives) >= 0.85 * max(
        len(injected_sites), len(new_shifts)
    )


def simulate_city_level(day: date) -> float:
    """Return a synthetic citywide traffic level with yearly seasonality, an April drop and one holiday."""
    seasonal_factor = 1 + 0.25 * math.sin(day.month * math.tau / 12)
    return (
        seasonal_factor
        * (0.5 if day.month == 4 else 1)
        * (0.6 if day == date(2021, 7, 5) else 1)
    )


def simulate_site_vehicles(site: int, time: datetime) -> float:
    hour_of_week_factor = (2 + math.sin(time.hour / 4 + site)) * (
        0.6 if time.weekday() > 4 else 1
    )
    # Busier sites are sampled later in the year, which would bias a simple mean.
    return (
        (300 + 100 * (site % 12))
        * hour_of_week_factor
        * simulate_city_level(time.date())
    )


@pytest.fixture(scope="module")
def short_counts(spark):
    """Build synthetic readings that cover the first week of three months for each site."""
    rng = random.Random(2)
    rows = [make_reading(None, datetime(2021, 1, 1)), make_reading("0", None)]
    for site in range(60):
        for month in {(site + offset) % 12 + 1 for offset in (0, 1, 5)}:
            for time in (
                datetime(2021, month, 1) + hour * HOUR for hour in range(7 * 24)
            ):
                vehicles = round(
                    simulate_site_vehicles(site, time) * rng.gauss(1, 0.05)
                )
                vehicles = rng.choices([vehicles, None, 0, -1, 255], [96, 1, 1, 1, 1])[
                    0
                ]
                rows.append(make_reading(str(site), time, number_of_vehicles=vehicles))
    return make_df(spark, "readings", rows)


def test_index_tracks_city_level_regardless_of_reporting_sites(short_counts):
    result = city_index.traffic_index(short_counts).collect()
    assert len(result) == 12 * 7 and {row.sites for row in result} == {15}
    mean_level = statistics.geometric_mean(
        simulate_city_level(date(2021, month, 1)) for month in range(1, 13)
    )
    assert [row.traffic_index for row in result] == pytest.approx(
        [100 * simulate_city_level(row.day) / mean_level for row in result], rel=0.05
    )


def test_estimates_annual_daily_traffic_from_three_weeks_of_counts(short_counts):
    year_hours = [datetime(2021, 1, 1) + hour * HOUR for hour in range(365 * 24)]
    result = city_index.estimate_annual_daily_traffic(short_counts).collect()
    assert len(result) == 60 and all(
        450 < row.hours_counted <= 3 * 7 * 24 for row in result
    )
    expected = [
        sum(simulate_site_vehicles(int(row.geohash), time) for time in year_hours) / 365
        for row in result
    ]
    assert [row.daily_vehicles for row in result] == pytest.approx(expected, rel=0.03)


def make_day_readings(site: str, day: date, vehicles: int, **overrides) -> list[dict]:
    start = datetime(day.year, day.month, day.day)
    return [
        make_reading(
            site, start + hour * HOUR, number_of_vehicles=vehicles, **overrides
        )
        for hour in range(24)
    ]


WORKING_WEEK = [date(2021, 3, 1) + timedelta(days) for days in range(5)]


@pytest.mark.parametrize("sites", [3, 9, 10])
def test_index_reflects_halved_traffic_regardless_of_site_count(spark, sites):
    rows = make_day_readings("only in May", date(2021, 5, 3), 70) + make_day_readings(
        "0", date(2000, 1, 1), 9
    )
    rows += make_day_readings("only in May", date(2021, 5, 4), 90)
    for site in range(sites):
        for day, vehicles in zip(WORKING_WEEK, [20, 20, 10, 20, 20]):
            rows += make_day_readings(str(site), day, vehicles * (site + 1))
    result = (
        city_index.traffic_index(make_df(spark, "readings", rows))
        .orderBy("day")
        .collect()
    )
    baseline, halved = (
        pytest.approx(index * 2 ** (1 / 5), rel=1e-3) for index in (100, 50)
    )
    assert [row.traffic_index for row in result] == [
        baseline,
        baseline,
        halved,
        baseline,
        baseline,
        None,
        None,
    ]


def test_daily_traffic_sums_detectors_and_ignores_duplicates_and_clock_resets(spark):
    rows = (
        make_day_readings("one", date(2000, 1, 1), 10)
        + make_day_readings("brief", WORKING_WEEK[0], 10)[:3]
    )
    for day in WORKING_WEEK:
        rows += make_day_readings("one", day, 10) + make_day_readings(
            "one", day, 10, source_file="again.csv"
        )
        for detector in range(3):
            rows += make_day_readings("three", day, 10, minimum_speed=detector)
    result = city_index.estimate_annual_daily_traffic(
        make_df(spark, "readings", rows)
    ).collect()
    assert sorted(map(tuple, result)) == [
        ("brief", 2021, 3, False, pytest.approx(240)),
        ("one", 2021, 120, True, pytest.approx(240)),
        ("three", 2021, 120, True, pytest.approx(720)),
    ]
