"""Tests for table maintenance: compaction, re-enrichment, load summaries and rejected runs."""

import logging
import math
from collections import Counter
from datetime import datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from roadbeat.plans.core.attempts import try_enrich, try_publish
from roadbeat.plans.core.enrich import enriched_rows
from roadbeat.plans.core.publish import publish
from roadbeat.plans.core.sites import site_dimension, site_positions
from roadbeat.plans.corrections.reenrich import reenrich, write_by_site
from roadbeat.plans.loading.compact import compact
from roadbeat.plans.loading.load_log import load_with_summary
from roadbeat.schema import ENRICHED_SCHEMA
from roadbeat.sources import sinks
from roadbeat.sources.month_tables import MONTH_COLUMN, with_month
from roadbeat.sources.monthly_files import MonthlyFiles
from roadbeat.sources.tables import read_table
from tests.comparison import assert_same_table
from tests.made_up import (
    HEADER,
    HOUR,
    NORTH,
    SOUTH,
    make_geocode_response,
    make_df,
    make_reading,
)

MAY = datetime(2021, 5, 1)
JUNE = datetime(2021, 6, 1)

# Synthetic addresses for each site, before and after it is geocoded again.
ADDRESSES = {
    "stays": (NORTH, NORTH),
    "moves": (NORTH, SOUTH),
    "renamed": (f"1 {NORTH}", f"2 {NORTH}"),
    "doubles": (SOUTH, f"{NORTH} {SOUTH}"),
    "vanishes": (NORTH, "Nowhere"),
    "appears": (None, SOUTH),
    "unlocated": (NORTH, SOUTH),
}


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def count_stored_rows(directory: Path) -> Counter:
    return Counter(
        (path.parent.name, *row.values())
        for path in list_data_files(directory)
        for row in pq.ParquetFile(path).read().to_pylist()
    )


def crash_while_replacing(rows, table_dir, partition_by, **_):
    """Simulate a worst-case crash: a partition's old rows are deleted and only one is written."""
    writer = (
        rows.limit(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(table_dir, partitionBy=partition_by)
    raise InterruptedError


def sort_keys(path: Path) -> list[tuple]:
    rows = pq.ParquetFile(path).read().select(["geohash", "date_time"]).to_pylist()
    return [tuple((value is not None, value) for value in row.values()) for row in rows]


def assert_compacted(table_dir: Path, rows_per_file: int) -> None:
    for partition_dir in table_dir.glob(f"{MONTH_COLUMN}=*"):
        keys_per_file = sorted(
            map(sort_keys, list_data_files(partition_dir)),
            key=lambda keys: (keys[0], keys[-1]),
        )
        assert all(
            len(keys) <= rows_per_file and keys == sorted(keys)
            for keys in keys_per_file
        )
        assert len(keys_per_file) <= 2 * math.ceil(
            sum(map(len, keys_per_file)) / rows_per_file
        )
        assert all(first[-1] <= second[0] for first, second in pairwise(keys_per_file))


@pytest.fixture
def appended(spark, tmp_path) -> Path:
    """Write a table of seven loads with a custom column. A third of the rows share a sort key."""
    rows = [make_reading("hot", MAY, speed) for speed in range(150)]
    rows += [
        make_reading(site, MAY + n * HOUR)
        for n in range(60)
        for site in (None, "", "z", "ğ", "😀")
    ]
    rows += [make_reading("a", JUNE)] * 9 + [
        make_reading(None, None),
        make_reading("a", None),
    ]
    rows = [
        row | {"source_file": f"load {index % 7}"} for index, row in enumerate(rows)
    ]
    readings = with_month(make_df(spark, "readings", rows)).withColumn(
        "row_id", F.lit("mine")
    )
    sinks.create_with_separate_files(
        readings, str(tmp_path / "table"), MONTH_COLUMN, "source_file"
    )
    return tmp_path / "table"


def test_each_load_is_written_to_separate_files(appended):
    may_files = list_data_files(appended / f"{MONTH_COLUMN}=2021-05-01")
    loads_per_file = [
        pq.ParquetFile(path).read()["source_file"].unique().to_pylist()
        for path in may_files
    ]
    assert sorted(loads_per_file) == [[f"load {index}"] for index in range(7)]


@pytest.mark.parametrize("rows_per_file", [4, 40, 449, 450])
def test_compaction_sorts_rows_and_bounds_file_size(
    large_cluster, appended, rows_per_file
):
    rows_before = count_stored_rows(appended)
    assert (
        len(compact(large_cluster, str(appended), rows_per_file, months_per_step=2))
        == 3
    )
    assert count_stored_rows(appended) == rows_before
    assert_compacted(appended, rows_per_file)


def test_compaction_bounds_file_size_with_sampled_ranges(spark, small_dir, tmp_path):
    readings = with_month(read_table(spark, small_dir, "readings"))
    sinks.overwrite(readings, str(tmp_path / "table"), MONTH_COLUMN)
    rows_before = count_stored_rows(tmp_path)
    compact(spark, str(tmp_path / "table"), 1500)
    assert count_stored_rows(tmp_path) == rows_before
    assert_compacted(tmp_path / "table", 1500)


def test_only_partitions_with_new_files_are_recompacted(spark, appended):
    compact(spark, str(appended))
    compacted_files = list_data_files(appended)
    assert (
        compact(spark, str(appended)) == []
        and list_data_files(appended) == compacted_files
    )
    june_dir = appended / f"{MONTH_COLUMN}=2021-06-01"
    sinks.append(make_df(spark, "readings", [make_reading("0", JUNE)]), str(june_dir))
    assert compact(spark, str(appended)) == [str(june_dir)]
    assert {path.parent for path in compacted_files ^ list_data_files(appended)} == {
        june_dir
    }
    assert count_stored_rows(june_dir).total() == 10
    assert_compacted(appended, 1000)


def test_compaction_recovers_from_crash_without_data_loss_or_duplicates(
    spark, appended, monkeypatch
):
    rows_before = count_stored_rows(appended)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "replace_partitions", crash_while_replacing)
        compact(spark, str(appended), 40)
    assert count_stored_rows(appended) != rows_before
    compact(spark, str(appended), 40)
    assert count_stored_rows(appended) == rows_before
    assert_compacted(appended, 40)


def test_rejects_table_without_expected_partitioning(spark, tmp_path):
    readings, _, geocodes, districts = make_city_inputs(spark)
    sinks.overwrite(readings, str(tmp_path))
    with pytest.raises(ValueError, match="not partitioned by month_start"):
        compact(spark, str(tmp_path))
    with pytest.raises(ValueError, match="not partitioned by site_group"):
        reenrich(readings, geocodes, districts, str(tmp_path))


def make_city_inputs(session) -> tuple:
    """Return DataFrames of readings, old geocodes, new geocodes and districts."""
    rows = [
        make_reading(site, timestamp, latitude=None if site == "unlocated" else 10.25)
        for site in ADDRESSES
        for timestamp in (MAY, MAY, JUNE, None)
    ]
    geocode_versions = (
        make_df(
            session,
            "geocodes",
            [
                make_geocode_response(site, MAY, addresses[n])
                for site, addresses in ADDRESSES.items()
            ],
        )
        for n in (0, 1)
    )
    districts = make_df(
        session, "districts", [{"district": NORTH}, {"district": SOUTH}]
    )
    return make_df(session, "readings", rows), *geocode_versions, districts


def rebuild_enriched_rows(readings, geocodes, districts):
    return enriched_rows(
        readings, site_dimension(site_positions(readings), geocodes, districts)
    )


@pytest.mark.parametrize("session, groups", [("spark", 1000), ("large_cluster", 2)])
def test_reenrich_matches_full_rebuild(request, tmp_path, session, groups):
    readings, old_geocodes, new_geocodes, districts = make_city_inputs(
        request.getfixturevalue(session)
    )
    enriched_dir = tmp_path / "full"
    write_by_site(
        rebuild_enriched_rows(readings, old_geocodes, districts),
        str(enriched_dir),
        groups,
    )
    table = reenrich(
        readings, new_geocodes, districts, str(enriched_dir), groups
    ).toArrow()
    assert_same_table(
        table, rebuild_enriched_rows(readings, new_geocodes, districts).toArrow()
    )
    expected_counts = {"stays": 4, "moves": 4, "renamed": 4, "doubles": 8, "appears": 4}
    assert Counter(table["geohash"].to_pylist()) == expected_counts
    files_before = list_data_files(enriched_dir)
    reenrich(readings, new_geocodes, districts, str(enriched_dir), groups)
    assert list_data_files(enriched_dir) == files_before


def test_reenrich_skips_unchanged_sites_and_keeps_table_publishable(spark, tmp_path):
    readings, old_geocodes, new_geocodes, districts = make_city_inputs(spark)
    enriched_dir = tmp_path / "full"
    write_by_site(
        rebuild_enriched_rows(readings, old_geocodes, districts),
        str(enriched_dir),
        1000,
    )
    files_before = list_data_files(enriched_dir)
    reenrich(readings, new_geocodes, districts, str(enriched_dir), 1000)
    (unchanged_file,) = files_before & list_data_files(enriched_dir)
    assert pq.ParquetFile(unchanged_file).read()["geohash"].to_pylist() == ["stays"] * 4
    tables = publish(
        spark, str(enriched_dir), sinks.FolderWarehouse(str(tmp_path / "reports"))
    )
    assert (
        tables["full"].columns == [*ENRICHED_SCHEMA.names, MONTH_COLUMN]
        and tables["full"].count() == 24
    )


@pytest.mark.parametrize("changed_back", [False, True])
def test_reenrich_recovers_from_crash(spark, tmp_path, monkeypatch, changed_back):
    readings, old_geocodes, new_geocodes, districts = make_city_inputs(spark)
    write_by_site(
        rebuild_enriched_rows(readings, old_geocodes, districts),
        enriched_dir := str(tmp_path / "full"),
        1,
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "replace_partitions", crash_while_replacing)
        reenrich(readings, new_geocodes, districts, enriched_dir, 1)
    current_geocodes = old_geocodes if changed_back else new_geocodes
    result_df = reenrich(readings, current_geocodes, districts, enriched_dir, 1)
    assert_same_table(
        result_df.toArrow(),
        rebuild_enriched_rows(readings, current_geocodes, districts).toArrow(),
    )


def test_reenrich_can_delete_all_sites(spark, tmp_path):
    readings, old_geocodes, _, districts = make_city_inputs(spark)
    write_by_site(
        rebuild_enriched_rows(readings, old_geocodes, districts),
        enriched_dir := str(tmp_path / "full"),
        2,
    )
    assert reenrich(
        readings, old_geocodes.limit(0), districts, enriched_dir, 2
    ).isEmpty()


def test_load_summary_includes_every_selected_month(spark, tmp_path, caplog):
    (tmp_path / "traffic_202101_00.csv").write_text(
        f"{HEADER}\n \n\n2000-01-01 00:00:00\n"
    )
    (tmp_path / "traffic_202101_01.csv").write_text("junk")
    (tmp_path / "traffic_202102_00.csv").write_text("\n")
    (tmp_path / "Traffic_202103_00.csv").write_text("junk")

    def run_load() -> list[tuple]:
        files = MonthlyFiles([2021], [1, 2, 3])
        return sorted(
            load_with_summary(
                spark, str(tmp_path), f"{tmp_path}/table", files
            ).collect()
        )

    other_months = [(2021, 2, "saved", 1, 0), (2021, 3, "no_file", 0, 0)]
    with caplog.at_level(logging.INFO, "roadbeat"):
        assert run_load() == [(2021, 1, "saved", 2, 3), *other_months]
    assert (
        "saved month 202101 from traffic_202101_00.csv, traffic_202101_01.csv"
        in caplog.text
    )
    assert "no file traffic_202103_NN.csv" in caplog.text
    (tmp_path / "traffic_202101_02.csv").write_text("late")
    assert run_load() == [(2021, 1, "saved", 3, 1), *other_months]


def test_rejected_run_is_logged_and_leaves_output_unchanged(spark, tmp_path, caplog):
    readings, geocodes, _, districts = make_city_inputs(spark)
    valid_dir = str(tmp_path / "good")
    invalid_dir = str(tmp_path / "wrong")
    output_dir = tmp_path / "out"
    readings.write.parquet(valid_dir)
    readings.withColumnRenamed("latitude", "lat").write.parquet(invalid_dir)

    def enrich_from(input_dir: str):
        return try_enrich(spark, input_dir, geocodes, districts, f"{output_dir}/full")

    assert enrich_from(invalid_dir).full_rows == 0 and not output_dir.exists()
    assert enrich_from(valid_dir) == (
        "enrich",
        "done",
        sorted(readings.columns),
        [],
        20,
    )
    publish_result = try_publish(spark, f"{output_dir}/full", f"{output_dir}/reports")
    assert publish_result == ("publish", "done", sorted(ENRICHED_SCHEMA.names), [], 20)

    files_before = list_data_files(output_dir)
    with caplog.at_level(logging.INFO, "roadbeat"):
        rejected_runs = enrich_from(invalid_dir), try_publish(
            spark, valid_dir, f"{output_dir}/reports"
        )
    assert [
        (run.status, run.missing_columns, run.full_rows) for run in rejected_runs
    ] == [
        ("refused", ["latitude"], 20),
        (
            "refused",
            ["coordinates", "district", "hour", "location", "month", "year"],
            20,
        ),
    ]
    assert (
        "('lat', 'float')" in caplog.text
        and list_data_files(output_dir) == files_before
    )
