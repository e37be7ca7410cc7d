"""Tests that compare sketches, samples and exports with exact results."""

import json

import pyarrow as pa
import pytest

from roadbeat.functions.measures import MEAN_NAMES
from roadbeat.plans.dashboard.maps import export_site_geojson
from roadbeat.plans.summaries.activity import summarize_activity, approx_active_sites
from roadbeat.plans.summaries.districts import sample_detail_rows
from roadbeat.sql_specs import load_spec
from tests.brute_force import HEIGHT, WIDTH, centre_of
from tests.comparison import assert_same_table, run_sql

ACTIVITY_AGGREGATES_SQL = """
    count(*) AS row_count, count(DISTINCT geohash) AS sites,
    count(DISTINCT (geohash, date_trunc('hour', date_time))) AS site_hours
    FROM readings WHERE geohash IS NOT NULL AND date_time IS NOT NULL"""


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_estimates_close(estimate, exact: dict) -> None:
    assert estimate.row_count == exact["row_count"]
    assert estimate.sites == pytest.approx(exact["sites"], rel=0.03)
    assert estimate.site_hours == pytest.approx(exact["site_hours"], rel=0.03)


def test_active_sites_and_merged_sketches_approximate_exact_counts(
    spark, data_dir, tmp_path
):
    rows = approx_active_sites(spark, data_dir, str(tmp_path)).collect()
    sql = f"SELECT year(date_time) AS y, month(date_time) AS m, {ACTIVITY_AGGREGATES_SQL} GROUP BY ROLLUP (y, m)"
    exact = {(row["y"], row["m"]): row for row in run_sql(data_dir, sql).to_pylist()}
    assert len(rows) == len(exact)
    for row in rows:
        assert_estimates_close(row, exact[row.year, row.month])

    spring_sketches = spark.read.parquet(str(tmp_path / "activity-sketches")).filter(
        "month IN (3, 4, 5)"
    )
    exact = run_sql(
        data_dir, f"SELECT {ACTIVITY_AGGREGATES_SQL} AND month(date_time) IN (3, 4, 5)"
    )
    assert_estimates_close(
        summarize_activity(spring_sketches).first(), exact.to_pylist()[0]
    )


def test_sample_covers_all_strata_and_is_deterministic(
    spark, large_cluster, data_dir, small_dir
):
    sample = sample_detail_rows(spark, data_dir).toArrow()
    assert_same_table(sample_detail_rows(large_cluster, data_dir).toArrow(), sample)
    enriched = run_sql(data_dir, load_spec("enrich_readings"))

    def query(sql: str):
        return run_sql(data_dir, sql, drawn=sample, enriched=enriched)

    assert_same_table(
        query(
            "SELECT district, year, month, count(*) AS n, weight FROM drawn GROUP BY ALL"
        ),
        query(
            """SELECT district, year, month, least(count(*), 100) AS n, count(*) / n AS weight
               FROM enriched GROUP BY district, year, month"""
        ),
    )
    columns = ", ".join(name for name in sample.column_names if name != "weight")
    assert not len(
        query(f"SELECT {columns} FROM drawn EXCEPT ALL SELECT {columns} FROM enriched")
    )
    if data_dir == small_dir:
        estimate = query("SELECT weighted_avg(average_speed, weight) FROM drawn")[0][
            0
        ].as_py()
        exact = query("SELECT avg(average_speed) FROM enriched")[0][0].as_py()
        assert estimate == pytest.approx(exact, rel=0.02)


def test_geojson_contains_polygon_and_means_for_each_cell(spark, data_dir):
    features = [
        json.loads(row.feature)
        for row in export_site_geojson(spark, data_dir).collect()
    ]
    means = ", ".join(
        f"avg({measure}) AS {name}" for measure, name in MEAN_NAMES.items()
    )
    sql = f"""SELECT geohash, district, location, count(*) AS row_count, {means}
              FROM ({load_spec("enrich_readings")})
              WHERE regexp_full_match(geohash, '[0-9b-hjkmnp-z]{{6}}') GROUP BY ALL"""
    properties = pa.Table.from_pylist([feature["properties"] for feature in features])
    assert_same_table(properties, run_sql(data_dir, sql))
    for feature in features:
        latitude, longitude = centre_of(feature["properties"]["geohash"])
        corners = [(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)]
        ring = [
            [longitude + dx * WIDTH / 2, latitude + dy * HEIGHT / 2]
            for dx, dy in corners
        ]
        assert feature["type"] == "Feature"
        assert feature["geometry"] == {"type": "Polygon", "coordinates": [ring]}
