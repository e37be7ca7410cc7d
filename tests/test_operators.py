"""Tests for the generic operators and column functions, using synthetic data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadbeat.functions.clock import (
    to_epoch_hour,
    epoch_hour_to_timestamp,
    epoch_hour_to_slot,
)
from roadbeat.functions.earth import format_coordinates
from roadbeat.functions.geohash import with_grid, with_geohash
from roadbeat.operators import histograms
from roadbeat.operators.grouping import with_group_aggregates
from roadbeat.operators.lookup import Lookup
from roadbeat.operators.nearest import find_nearest_within_radius
from roadbeat.operators.regression import fit_linear, fit_logistic
from roadbeat.operators.runs import find_long_gaps, find_long_runs
from roadbeat.operators.sampling import sample_per_stratum
from roadbeat.operators.site_hours import each_hour, build_daily_speed_arrays
from roadbeat.operators.substring import substring_join
from roadbeat.operators.timeline import as_of_join, build_version_history
from tests.brute_force import geohash_at, great_circle_metres
from tests.made_up import make_df, make_reading


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_geohash_encodes_known_and_boundary_coordinates(spark):
    cases = {
        (57.64911, 10.40744): "u4pruy",
        (42.605, -5.603): "ezs42s",
        (45.0, 0.0): "u00000",
        (-1e-30, -1e-30): "7zzzzz",
        (-90.0, -180.0): "000000",
        (90.0, 1.0): None,
        (1.0, 180.0): None,
        (0.0, -0.0): None,
        (float("nan"), 1.0): None,
        (None, 1.0): None,
    }
    df = spark.createDataFrame(list(cases), "latitude float, longitude float")
    assert [row.cell for row in with_geohash(df, "cell").collect()] == list(
        cases.values()
    )


def test_with_grid_decodes_geohash_to_grid_indices(spark):
    cells = [(0, 0), (32_767, 0), (0, 32_767), (12_345, 23_456)]
    df = spark.createDataFrame(
        [(geohash_at(*cell),) for cell in cells], "geohash string"
    )
    assert [(row.x, row.y) for row in with_grid(df).collect()] == cells


def test_format_coordinates_uses_shortest_plain_decimals(spark):
    cases = {
        (41.05316162109375, 28.0): "41.05316162109375,28.0",
        (0.0001, -0.000015): "0.0001,-0.000015",
        (-0.0008156319963745773, 0.0): "-0.0008156319963745773,0.0",
        (2e7, -12345678.25): "20000000.0,-12345678.25",
        (10000001.0, -1.5e10): "10000001.0,-15000000000.0",
        (None, 1.0): None,
    }
    df = spark.createDataFrame(list(cases), "latitude double, longitude double")
    assert [row[0] for row in df.select(format_coordinates()).collect()] == list(
        cases.values()
    )


def test_group_aggregates_spread_hot_key_across_partitions(large_cluster):
    df = large_cluster.range(3000).selectExpr("id", "nullif(least(id, 3), 0) AS key")
    joined = with_group_aggregates(df, "key", "id", F.count("*").alias("size"))
    actual = joined.select("id", "size", F.spark_partition_id().alias("task")).collect()
    assert joined.columns == ["key", "id", "size"]
    assert sorted(row[:2] for row in actual) == [
        (n, 2997 if n > 2 else 1) for n in range(1, 3000)
    ]
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 0.6 * len(partition_ids)


def test_epoch_hours_ignore_dst_and_support_pre_epoch_timestamps(spark):
    times = [datetime(2020, 3, 8, 2, 30), datetime(2020, 11, 1, 1, 59)]
    times += [datetime(1969, 12, 26, 23, 1)]
    df = spark.createDataFrame([(time,) for time in times], "date_time timestamp_ntz")
    actual = (
        df.withColumn("hour_no", to_epoch_hour())
        .select(epoch_hour_to_timestamp(), epoch_hour_to_slot())
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (time.replace(minute=0), slot) for time, slot in zip(times, (26, 25, 23))
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(large_cluster, how):
    facts = [("hot", 0)] * 300 + [("hot", n) for n in range(200)] + [(None, 1)] * 150
    facts += [("cold", 1), ("unknown", 2)]
    facts = large_cluster.createDataFrame(facts, "key string, value int")
    dimension = [
        ("hot", "a"),
        ("hot", "b"),
        ("cold", "c"),
        ("unused", "d"),
        (None, "e"),
    ]
    dimension = large_cluster.createDataFrame(dimension, "key string, label string")
    lookup = Lookup(dimension, ["key"])
    assert not lookup.is_small
    salted = lookup.join(facts, how, rows_per_shard=40)
    assert collect_multiset(salted) == collect_multiset(
        facts.join(dimension, "key", how)
    )


def test_salted_join_spreads_identical_rows_across_partitions(large_cluster):
    facts = large_cluster.range(0, 6000, numPartitions=30).selectExpr("'hot' AS key")
    lookup = Lookup(large_cluster.createDataFrame([("hot",)], "key string"), ["key"])
    joined = lookup.join(facts, rows_per_shard=100)
    partition_sizes = collect_multiset(joined.select(F.spark_partition_id())).values()
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 3600


def test_lookup_compares_in_memory_size_to_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1MB")
    df = session.range(1000).selectExpr("id", "repeat('a', 5000) AS text")
    assert Lookup(df.select("id"), ["id"]).is_small
    assert not Lookup(df, ["id"]).is_small
    assert not Lookup(
        df.selectExpr("id", "map(1, array(struct(text))) AS deep"), ["id"]
    ).is_small


@pytest.mark.parametrize("max_inline", [0, 100])
def test_substring_join_with_and_without_inlined_patterns(spark, max_inline):
    rng = random.Random(5)

    def random_strings(count: int, max_length: int) -> set[str]:
        return {
            "".join(rng.choices("ağ😀", k=rng.randint(0, max_length)))
            for _ in range(count)
        }

    texts = random_strings(60, 30) | {""}
    patterns = random_strings(50, 7) | {"", "%", '"'}
    joined = substring_join(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        "text",
        spark.createDataFrame(
            [(pattern,) for pattern in [*patterns, None]], "pattern string"
        ),
        "pattern",
        max_inline,
    )
    assert collect_multiset(joined) == Counter(
        (t, p) for t in texts for p in patterns if p in t
    )


def test_finds_runs_and_gaps_across_block_boundaries(spark):
    rng = random.Random(6)
    hours = sorted(
        {h for h in range(-400, 400) if rng.random() < 0.65} | set(range(500, 700))
    )
    runs = [
        [h for _, h in run]
        for _, run in groupby(enumerate(hours), lambda p: p[1] - p[0])
    ]
    df = spark.createDataFrame(
        [("k", h) for h in hours * 2], "key string, hour_no bigint"
    )
    assert collect_multiset(find_long_runs(df, ["key"], 4)) == Counter(
        ("k", run[0], run[-1]) for run in runs if len(run) >= 4
    )
    assert collect_multiset(find_long_gaps(df, ["key"], 3)) == Counter(
        ("k", a[-1] + 1, b[0] - 1) for a, b in zip(runs, runs[1:]) if b[0] - a[-1] > 3
    )


def test_version_history_and_as_of_join_across_days(large_cluster):
    rng = random.Random(8)
    timestamps = [datetime(2021, 1, 1) + timedelta(hours=6 * n) for n in range(240)]
    log = [
        (time, rng.choice("aaab")) for time in sorted(rng.sample(timestamps[3:], 90))
    ]
    schema = "key string, time timestamp_ntz"
    changes = large_cluster.createDataFrame(
        [("k", *row) for row in log], f"{schema}, value string"
    )

    starts = [next(run) for _, run in groupby(log, lambda row: row[1])]
    ends = [time for time, _ in starts[1:]] + [None]
    assert collect_multiset(
        build_version_history(changes, "key", "time", "value")
    ) == Counter(
        ("k", version, value, time, end)
        for version, ((time, value), end) in enumerate(zip(starts, ends), 1)
    )

    def value_at(time):
        return max((row for row in log if row[0] <= time), default=(None, None))[1]

    unmatched = [("k", None), (None, timestamps[50]), ("other", timestamps[50])]
    events = large_cluster.createDataFrame(
        [("k", time) for time in timestamps] + unmatched, schema
    )
    assert collect_multiset(
        as_of_join(events, changes, "key", "time", "value")
    ) == Counter(
        [("k", time, value_at(time)) for time in timestamps]
        + [(*row, None) for row in unmatched]
    )


def test_nearest_neighbour_in_dense_areas_at_pole_and_across_antimeridian(spark):
    rng = random.Random(9)

    def sample_near(latitude, longitude, stddev, count):
        return [
            (
                min(90.0, latitude + rng.gauss(0, stddev)),
                (longitude + rng.gauss(0, stddev) + 180) % 360 - 180,
            )
            for _ in range(count)
        ]

    points = (
        sample_near(41, 29, 0.02, 200)
        + sample_near(41, 29, 0.0004, 300)
        + sample_near(-17, 180, 0.01, 40)
    )
    points += [
        (89.999, float(longitude)) for longitude in range(-170, 180, 50)
    ] + points[:50]
    origins = (
        sample_near(41, 29, 0.03, 80)
        + sample_near(41, 29, 0.001, 40)
        + sample_near(-17, 180, 0.01, 30)
    )
    origins += [(89.995, 3.0), (0.0, 0.0), points[7]]
    position_schema = "latitude double, longitude double"
    actual = find_nearest_within_radius(
        spark.createDataFrame(
            [(n, *p) for n, p in enumerate(origins)], f"id int, {position_schema}"
        ),
        spark.createDataFrame(
            [(n, *p) for n, p in enumerate(points)], f"point_id long, {position_schema}"
        ),
        "id",
        1000,
        points_per_cube=30,
    )
    nearest = [
        min((great_circle_metres(origin, p), n) for n, p in enumerate(points))
        for origin in origins
    ]
    assert sorted(map(tuple, actual.collect())) == [
        (origin_id, point_id, pytest.approx(distance, abs=1e-6))
        for origin_id, (distance, point_id) in enumerate(nearest)
        if distance <= 1000
    ]


def test_stratified_sample_selects_duplicate_rows_with_equal_probability(spark):
    frequencies = Counter(
        {"many": 60, "few": 15, **{f"single{n}": 1 for n in range(25)}}
    )
    rows = [
        (n, *row) for n, row in enumerate(product(range(400), frequencies.elements()))
    ]
    rows = spark.createDataFrame(rows, "row_id bigint, stratum int, name string")
    stratum_sizes = rows.groupBy("stratum").agg(F.count("*").alias("row_count"))

    def collect_sample(df, **options) -> Counter:
        return collect_multiset(
            sample_per_stratum(df, stratum_sizes, ["stratum"], 10, **options)
        )

    sample = collect_sample(rows)
    assert sample == collect_sample(rows.repartition(5))
    assert sample == collect_sample(
        rows, shortlist=8
    ), "a list that is too short must be lengthened"
    assert all(
        count <= frequencies[name] and weight == 10
        for (_, name, weight), count in sample.items()
    )
    counts_by_name = Counter(name for _, name, _ in sample.elements())
    assert counts_by_name.total() == 4000
    assert counts_by_name["many"] == pytest.approx(2400, abs=100)
    assert counts_by_name["few"] == pytest.approx(600, abs=75)


@pytest.mark.parametrize("share", [0.0, 0.15, 0.5, 1.0])
def test_histogram_percentiles_match_raw_value_percentiles(spark, share):
    rng = random.Random(10)
    groups = {size: rng.choices(range(-5, 12), k=size) for size in (1, 2, 7, 20, 201)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    histogram = (
        spark.createDataFrame(rows, "key int, value int")
        .groupBy("key", "value")
        .count()
    )
    actual = histograms.group_cumulative_histogram(histogram, ["key"], "value").agg(
        histograms.continuous_percentile("value", share),
        histograms.discrete_percentile("value", share),
    )
    assert sorted(map(tuple, actual.collect())) == [
        (
            key,
            len(values),
            pytest.approx(np.quantile(values, share)),
            np.quantile(values, share, method="inverted_cdf"),
        )
        for key, values in groups.items()
    ]


def test_day_without_readings_includes_lookahead_hours_from_next_day(spark):
    rows = [
        make_reading("a", datetime(1970, 1, 1, 1), 9),
        make_reading("a", datetime(1970, 1, 1, 1, 5), 2),
    ]
    days = build_daily_speed_arrays(make_df(spark, "readings", rows), ahead=2)
    assert {row.day_no: row.hours for row in days.collect()} == {
        -1: [None] * 25 + [5.5],
        0: [None, 5.5] + [None] * 24,
    }
    assert collect_multiset(each_hour(days, "speed").select("hour_no", "speed")) == {
        (1, 5.5): 1
    }


def test_linear_fit_predicts_from_non_null_features(spark):
    rows = [(a, b, 3.0 + 2 * a - b) for a in range(30) for b in range(31)]
    prediction = fit_linear(
        spark.createDataFrame(rows, "a int, b int, y double"), ["a", "b"], "y"
    )
    test_df = spark.createDataFrame([(10, 4), (10, None), (None, None)], "a int, b int")
    predicted = [row[0] for row in test_df.select(prediction).collect()]
    assert predicted == pytest.approx([19, 8, 17], 1e-2)


def test_logistic_fit_recovers_probabilities(spark):
    rows = [
        (x, n < hits)
        for x, hits in ((-1.0, 100), (0.0, 500), (1.0, 900))
        for n in range(1000)
    ]
    rows = spark.createDataFrame(rows, "x double, hit boolean")
    probability = fit_logistic(rows, ["x"], "hit", step=0.1, limit=2)
    actual = sorted(row[0] for row in rows.select(probability).distinct().collect())
    assert actual == pytest.approx([0.1, 0.5, 0.9], abs=0.005)
