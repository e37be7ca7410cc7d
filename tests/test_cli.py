"""End-to-end CLI tests, from CSV files on disk to published tables."""

from datetime import datetime
from pathlib import Path

import pytest

from roadbeat.catalog import JOBS
from roadbeat.cli import main
from roadbeat.sources.districts import ISTANBUL_DISTRICTS
from tests.comparison import assert_matches_spec
from tests.made_up import HEADER, make_geocode_response, write_tables

# The readings and the address are synthetic.
SAMPLE_CSV = f"""{HEADER}
2023-01-01T00:00:00,29.0,41.0,sxk9aa,10,100,60,30
2023-01-01T01:00:00,29.5,41.0,sxk9aa,20,110,,50
2023-01-01T01:00:00,29.0,41.0,sxk9bb,20,110,70,50
"""
DISTRICT_ROW = ("Üsküdar/İstanbul, Türkiye", 1, 2023, 40.0, 15.0, 105.0, 60.0)
FILE_ARGS = ["--years", "2023", "--naming", "hourly_YYYYMM.csv"]


@pytest.fixture
def folder(tmp_path: Path) -> Path:
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/hourly_202301.csv").write_text(SAMPLE_CSV)
    address = "Uydurma Sk. No:1, 34000 Üsküdar/İstanbul, Türkiye"
    write_tables(
        tmp_path,
        geocodes=[make_geocode_response("sxk9aa", datetime(2023, 1, 1), address)],
    )
    return tmp_path


def test_ingest_enrich_and_publish_run_separately(spark, folder):
    geocode_args = ["--geocodes", f"{folder}/geocodes.parquet"]
    main(["ingest", f"{folder}/csv", f"{folder}/typed", *FILE_ARGS], spark)
    main(["enrich", f"{folder}/typed", f"{folder}/full", *geocode_args], spark)
    main(["publish", f"{folder}/full/*", f"{folder}/reports"], spark)
    assert spark.read.parquet(f"{folder}/reports/district").collect() == [DISTRICT_ROW]
    assert {
        row.coordinates for row in spark.read.parquet(f"{folder}/reports/avg").collect()
    } == {"41.0,29.25"}


def test_all_command_writes_catalog_tables_idempotently(spark, folder):
    spark.sql(f"CREATE DATABASE traffic LOCATION '{folder}/warehouse'")
    options = [
        "--geocodes",
        f"{folder}/geocodes.parquet",
        "--database=traffic",
        "--format=orc",
    ]
    for _ in range(2):
        main(["all", f"{folder}/csv", f"{folder}/out", *FILE_ARGS, *options], spark)
        assert spark.table("traffic.reports_district").collect() == [DISTRICT_ROW]
        assert spark.table("traffic.reports_location").first()["count"] == 2
    partitions = spark.sql("SHOW PARTITIONS traffic.reports_full").collect()
    assert partitions == [("month_start=2023-01-01",)]


def connect_to_made_up_geocoder():
    return lambda latitude, longitude: [
        f"Uydurma Cd. No:{latitude:.0f}, Şile/İstanbul, Türkiye"
    ]


def test_enrich_geocodes_only_uncached_sites(spark, folder):
    (folder / "answers").mkdir()
    (folder / "answers/earlier.parquet").write_bytes(
        (folder / "geocodes.parquet").read_bytes()
    )
    resolver_args = ["--resolver", f"{__name__}:connect_to_made_up_geocoder"]
    geocode_args = ["--geocodes", f"{folder}/answers"]
    main(["ingest", f"{folder}/csv", f"{folder}/typed", *FILE_ARGS], spark)
    for options in (geocode_args + resolver_args, geocode_args):
        main(["enrich", f"{folder}/typed", f"{folder}/full", *options], spark)
        enriched_rows = spark.read.parquet(f"{folder}/full").collect()
        assert sorted(
            (row.geohash, row.district.split("/")[0]) for row in enriched_rows
        ) == [
            ("sxk9aa", "Üsküdar"),
            ("sxk9aa", "Üsküdar"),
            ("sxk9bb", "Şile"),
        ]


@pytest.mark.parametrize("name", ["site_outages", "deduplicate_readings"])
def test_run_writes_job_result(spark, tiny_dir, tmp_path, name):
    main(["run", name, tiny_dir, str(tmp_path)], spark)
    assert_matches_spec(
        spark.read.parquet(str(tmp_path / "results" / name)), tiny_dir, name
    )


def test_run_passes_arguments_to_the_job(spark, tiny_dir, tmp_path):
    job_args = ["--arguments", '{"years": [2021]}']
    main(["run", "reload_reissued_months", tiny_dir, str(tmp_path), *job_args], spark)
    files = spark.read.parquet(
        str(tmp_path / "results/reload_reissued_months")
    ).collect()
    assert {row.source_file[:12] for row in files if row.reloaded} == {"traffic_2021"}


def test_list_and_readme_include_every_job(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [
        name for name in JOBS if name not in listing or f"`{name}`" not in readme
    ] == []


def test_built_in_districts_are_complete():
    assert len(set(ISTANBUL_DISTRICTS)) == 39
