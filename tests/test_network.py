"""Tests comparing graph jobs and operators with brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from statistics import mean

import pytest

from roadbeat.functions.geohash import with_grid
from roadbeat.operators import reach, spreading
from roadbeat.operators.components import connected_components, label_grid_components
from roadbeat.operators.reach import compute_reachability
from roadbeat.operators.spreading import propagate_labels
from roadbeat.plans.network.jams import (
    congested_zones,
    detect_jams,
    recurring_bottlenecks,
    track_jams,
)
from roadbeat.plans.network.routes import (
    rush_hour_reach,
    spread_districts_to_neighbours,
)
from roadbeat.sql_specs import load_spec
from tests.brute_force import (
    geohash_at,
    centre_of,
    find_components,
    great_circle_metres,
    find_shortest_path_costs,
    touch,
)
from tests.comparison import run_sql
from tests.made_up import HOUR, make_df, make_reading

IS_CELL = "regexp_full_match(geohash, '[0-9b-hjkmnp-z]{6}')"


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def build_adjacency(cells) -> dict[str, list[str]]:
    cells = set(cells)
    return {cell: [other for other in cells if touch(cell, other)] for cell in cells}


def to_group_sets(pairs) -> set[frozenset]:
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_nearest_labels(cells, seeds) -> set[tuple]:
    graph = {
        cell: dict.fromkeys(neighbours, 1)
        for cell, neighbours in build_adjacency(cells).items()
    }
    expected = set()
    for cell in graph:
        hops = find_shortest_path_costs(cell, graph)
        candidates = [(hops[seed], label) for seed, label in seeds if seed in hops]
        distance, label = min(candidates, default=(None, None))
        expected.add((cell, label, distance))
    return expected


def assert_reachability(result, speeds: dict[str, float], max_minutes: float) -> None:
    def compute_travel_minutes(a: str, b: str) -> float:
        return (
            60
            * great_circle_metres(centre_of(a), centre_of(b))
            / 1000
            / mean([speeds[a], speeds[b]])
        )

    graph = {
        a: {b: compute_travel_minutes(a, b) for b in neighbours}
        for a, neighbours in build_adjacency(speeds).items()
    }
    rows = result.collect()
    assert sorted(row.geohash for row in rows) == sorted(speeds)
    for geohash, count, mean_minutes in rows:
        times = [
            time
            for cell, time in find_shortest_path_costs(
                geohash, graph, max_minutes
            ).items()
            if cell != geohash
        ]
        assert count == len(times)
        assert mean_minutes == (pytest.approx(mean(times), rel=1e-9) if times else None)


def test_congested_zones_match_brute_force(spark, data_dir):
    congested_nodes = fetch_sql_rows(
        data_dir,
        f"""SELECT hour(date_time), geohash FROM readings
            WHERE {IS_CELL} AND date_time IS NOT NULL AND average_speed > 0
            GROUP BY ALL HAVING avg(average_speed) < 30""",
    )
    adjacency = build_adjacency(cell for _, cell in congested_nodes)
    zones = find_components(
        congested_nodes, lambda node: [(node[0], cell) for cell in adjacency[node[1]]]
    )
    expected = [
        (hour, cell, min(zone)[1], len(zone)) for zone in zones for hour, cell in zone
    ]
    assert max(map(len, zones)) > 1
    assert sorted(map(tuple, congested_zones(spark, data_dir).collect())) == sorted(
        expected
    )


def compute_expected_jams(data_dir: str) -> tuple[list[set], dict]:
    """Return the jams as sets of (hour, cell), and the speed of each congested site-hour."""
    sql = f"FROM ({load_spec('hourly_speeds')}) WHERE {IS_CELL} AND speed < 30"
    speed_by_node = {
        (hour, cell): speed for cell, hour, speed in fetch_sql_rows(data_dir, sql)
    }
    adjacency = build_adjacency(cell for _, cell in speed_by_node)

    def get_neighbours(node):
        return [
            (node[0] + offset * HOUR, cell)
            for offset in (-1, 0, 1)
            for cell in adjacency[node[1]]
        ]

    return find_components(speed_by_node, get_neighbours), speed_by_node


def test_jams_match_brute_force(spark, data_dir):
    jams, speed_by_node = compute_expected_jams(data_dir)
    expected = [
        (
            min(jam)[1],
            min(jam)[0],
            max(jam)[0],
            len({cell for _, cell in jam}),
            len(jam),
            min(speed_by_node[node] for node in jam),
        )
        for jam in jams
    ]
    assert sorted(map(tuple, track_jams(spark, data_dir).collect())) == sorted(expected)


def test_bottlenecks_match_brute_force(spark, data_dir):
    jams_started = Counter()
    jams_joined = Counter()
    attributed_hours = Counter()
    for jam in compute_expected_jams(data_dir)[0]:
        start_hour = min(jam)[0]
        origins = {cell for hour, cell in jam if hour == start_hour}
        spillover_cells = [cell for _, cell in jam if cell not in origins]
        if spillover_cells:
            jams_started.update(origins)
            jams_joined.update(set(spillover_cells))
            attributed_hours.update(
                dict.fromkeys(origins, len(spillover_cells) / len(origins))
            )
    assert jams_started
    assert sorted(map(tuple, recurring_bottlenecks(spark, data_dir).collect())) == [
        (
            cell,
            jams_started[cell],
            jams_joined[cell],
            pytest.approx(attributed_hours[cell]),
        )
        for cell in sorted(jams_started)
    ]


def test_jam_spanning_many_tiles_is_not_split(large_cluster):
    start = datetime(2021, 1, 1)
    rows = [
        make_reading(geohash_at(100 + step // 2, 700), start + step * HOUR, 9)
        for step in range(3000)
    ]
    assert [
        tuple(row)
        for row in detect_jams(make_df(large_cluster, "readings", rows)).collect()
    ] == [(geohash_at(100, 700), start, start + 2999 * HOUR, 1500, 3000, 9.0)]


def test_grid_components_merge_across_small_tiles(large_cluster):
    rng = random.Random(1)
    nodes = {tuple(rng.randrange(low, 20) for low in (0, 0, -10)) for _ in range(1100)}
    offsets = [(a, b, c) for a in (-1, 0, 1) for b in (-1, 0, 1) for c in (-1, 0, 1)]
    expected = find_components(
        nodes, lambda n: [(n[0] + a, n[1] + b, n[2] + c) for a, b, c in offsets]
    )
    nodes_df = large_cluster.createDataFrame(
        list(nodes), "x bigint, y bigint, t bigint"
    )
    labelled = label_grid_components(nodes_df, {"x": 4, "y": 3, "t": 5}).collect()
    assert len(labelled) == len(nodes)
    assert to_group_sets((row[:3], row.component) for row in labelled) == set(
        map(frozenset, expected)
    )


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_path_cycle_and_star_graphs(
    large_cluster, edges_per_task
):
    path = list(range(-600, 600))
    cycle = list(range(5000, 5300))
    random.Random(2).shuffle(path)
    edges = [
        *zip(path, path[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (7000, 7000),
        (8000, 8001),
    ]
    edges += [(9000, 9001 + leaf) for leaf in range(400)] * 2
    edges_df = large_cluster.createDataFrame(edges, "a bigint, b bigint")
    result = connected_components(edges_df, edges_per_task)
    expected = [path, cycle, [8000, 8001], range(9000, 9401)]
    assert to_group_sets(result.collect()) == set(map(frozenset, expected))


def test_district_propagation_matches_brute_force(spark, data_dir):
    cells_sql = f"SELECT geohash FROM readings WHERE {IS_CELL}"
    seeds_sql = f"SELECT geohash, district FROM ({load_spec('address_districts')})"
    cells = [cell for (cell,) in fetch_sql_rows(data_dir, cells_sql)]
    seeds = fetch_sql_rows(data_dir, seeds_sql)
    result = spread_districts_to_neighbours(spark, data_dir).collect()
    assert len(result) == len(set(cells))
    assert set(map(tuple, result)) == find_nearest_labels(cells, seeds)


def test_labels_propagate_across_small_tiles_in_sparse_grid(large_cluster):
    rng = random.Random(3)
    cells = [
        geohash_at(x, y) for x in range(26) for y in range(26) if rng.random() < 0.45
    ]
    seeds = dict(zip(rng.sample(cells, 5), ["b", "é", "￿", "😀", "b"]))
    rows = [(cell, seeds.get(cell)) for cell in cells]
    grid_df = with_grid(
        large_cluster.createDataFrame(rows, "geohash string, label string")
    )
    result = propagate_labels(grid_df, tile_size=6).collect()
    assert set(map(tuple, result)) == find_nearest_labels(cells, seeds.items())


def test_rush_hour_reach(spark, small_dir):
    sql = f"""SELECT geohash, avg(average_speed) FROM readings
              WHERE {IS_CELL} AND hour(date_time) = 8 AND average_speed > 0 GROUP BY geohash"""
    assert_reachability(
        rush_hour_reach(spark, small_dir), dict(fetch_sql_rows(small_dir, sql)), 10
    )


def test_reachability_spans_tiles_on_fast_roads_and_narrow_polar_cells(large_cluster):
    rng = random.Random(4)
    grid_coords = [(x, y) for x in range(18) for y in range(18) if rng.random() < 0.5]
    speeds = {
        geohash_at(9000 + x, 21_000 + y): rng.uniform(3, 120) for x, y in grid_coords
    }
    speeds |= {geohash_at(9000 + x, 21_009): 2000.0 for x in range(70)}
    speeds |= {geohash_at(x, 32_767): 1.0 for x in range(30)}
    speeds |= {geohash_at(0, 100): 50.0, geohash_at(32_767, 100): 50.0}
    speeds_df = large_cluster.createDataFrame(
        list(speeds.items()), "geohash string, speed double"
    )
    assert_reachability(
        compute_reachability(with_grid(speeds_df), 10, tile_size=8), speeds, 10
    )


def test_reachability_task_loads_only_one_tile_and_halo_at_any_speed(
    spark, monkeypatch
):
    def search_with_size_check(
        sources, cells, max_minutes, original=reach._search_tile
    ):
        if len(cells) > 8 + 2:
            raise MemoryError(f"{len(cells)} cells of one road")
        return original(sources, cells, max_minutes)

    monkeypatch.setattr(reach, "_search_tile", search_with_size_check)
    speeds = {geohash_at(9000 + x, 21_003): 1e6 for x in range(32)}
    speeds_df = spark.createDataFrame(
        list(speeds.items()), "geohash string, speed double"
    )
    assert_reachability(
        compute_reachability(with_grid(speeds_df), 10, tile_size=8), speeds, 10
    )


def test_label_propagation_skips_tiles_without_updates(spark, monkeypatch):
    isolated_tile_visits = spark.sparkContext.accumulator(0)

    def settle_tile_spy(cells, original=spreading._settle_tile):
        isolated_tile_visits.add(cells["y"][0].as_py() > 100)
        return original(cells)

    monkeypatch.setattr(spreading, "_settle_tile", lambda cells: settle_tile_spy(cells))
    road_rows = [(geohash_at(x, 3), None if x else "a") for x in range(40)]
    grid_df = with_grid(
        spark.createDataFrame(
            [*road_rows, (geohash_at(3, 203), None)], ["geohash", "label"]
        )
    )
    hops = {
        row.geohash: row.hops
        for row in propagate_labels(grid_df, tile_size=8).collect()
    }
    assert hops == {geohash_at(x, 3): x for x in range(40)} | {geohash_at(3, 203): None}
    assert isolated_tile_visits.value == 2
