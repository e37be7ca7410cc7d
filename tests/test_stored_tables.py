"""Tests for the on-disk output, crash recovery and idempotency of the batch jobs."""

import logging
import math
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from roadbeat.operators.bloom import split_by_bloom_filter
from roadbeat.plans.core import end_to_end
from roadbeat.plans.core.enrich import enrich, enrich_readings
from roadbeat.plans.core.ingest import (
    IncrementalLoader,
    append_files,
    ingest_monthly_files,
    resume_stopped_ingest,
)
from roadbeat.plans.core.publish import (
    publish,
    publish_detail_by_month,
    publish_reports,
)
from roadbeat.plans.core.sites import load_readings_and_sites
from roadbeat.plans.corrections import refresh, reload, upsert
from roadbeat.plans.geocoding import service
from roadbeat.plans.geocoding.history import (
    normalize_responses,
    merge_geocode_updates,
    upsert_lookups,
)
from roadbeat.plans.geocoding.service import resolve_sites
from roadbeat.plans.loading.by_header import ingest_by_header_names
from roadbeat.plans.loading.strict import load_with_quarantine
from roadbeat.plans.quality.repair import with_ordered_speeds
from roadbeat.plans.quality.validate import (
    validate_and_quarantine,
    build_standard_rules,
)
from roadbeat.schema import SOURCE_FIELDS
from roadbeat.sources import sinks
from roadbeat.sources.landing import land_lines
from roadbeat.sources.monthly_files import MonthlyFiles
from roadbeat.sources.scratch import ScratchTable, materialize
from roadbeat.sources.tables import read_table, read_tables
from roadbeat.sql_specs import load_spec
from roadbeat.streaming.ingest import stream_ingest_files
from tests.comparison import assert_matches_spec, assert_same_table, run_sql
from tests.made_up import (
    HEADER,
    HOUR,
    NORTH,
    make_geocode_response,
    make_df,
    make_csv_lines,
    make_reading,
    write_tables,
)

NOON = datetime(2021, 5, 5, 12)
CSV_LINE = "2021-05-05 12:00:00,20.5,10.25,s3y0zh,5,120,50,10"


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_landing_restores_each_file_line_by_line(spark, tmp_path):
    lines = [f'{i},"ğ", ' if i % 7 else "" for i in range(500)]
    rows = (
        make_csv_lines("a.csv", *lines)[::-1]
        + make_csv_lines("b.csv", "only")
        + make_csv_lines("../escape", "x")
    )
    land_lines(
        make_df(spark, "csv_lines", rows).repartition(5), str(tmp_path / "landing")
    )
    assert (tmp_path / "landing/a.csv").read_text("utf-8") == "\n".join(lines) + "\n"
    assert (tmp_path / "landing/b.csv").read_text() == "only\n"
    assert [path.name for path in tmp_path.iterdir()] == ["landing"]


def test_landing_merges_lines_sorted_by_multiple_tasks_into_one_file(spark, tmp_path):
    lines = [str(i) for i in range(125)]
    landing_dir = tmp_path / "landing place"
    land_lines(
        make_df(spark, "csv_lines", make_csv_lines("a.csv", *lines)),
        str(landing_dir),
        lines_per_task=10,
    )
    assert [path.name for path in landing_dir.iterdir()] == ["a.csv"]
    assert (landing_dir / "a.csv").read_text().split() == lines


def test_loaders_handle_large_line_numbers_and_very_wide_lines(spark, tmp_path):
    line_numbers = {
        "traffic_202105_00.csv": (1, 10**6, 10**6 + 1),
        "traffic_202105_01.csv": (10**9,),
    }
    csv_lines = [
        {"file_name": name, "line_no": line_no, "line_text": CSV_LINE}
        for name in line_numbers
        for line_no in line_numbers[name]
    ]
    csv_lines += make_csv_lines(
        "traffic_202105_02.csv", CSV_LINE + "," * 300_000, CSV_LINE + ',"x"' * 300_000
    )
    data_dir = write_tables(
        tmp_path,
        csv_lines=csv_lines,
        geocodes=[make_geocode_response("s3y0zh", NOON, NORTH)],
        districts=[{"district": NORTH}],
    )
    for load in (ingest_monthly_files, stream_ingest_files):
        assert [row.number_of_vehicles for row in load(spark, data_dir).collect()] == [
            10
        ] * 6
    assert sorted(
        row.vehicles for row in resume_stopped_ingest(spark, data_dir).collect()
    ) == [
        10,
        20,
        30,
    ]
    end_to_end.run_files_to_reports(spark, data_dir, str(tmp_path / "out"))
    assert spark.read.parquet(str(tmp_path / "out/reports/location")).collect() == [
        (NORTH, 6)
    ]


def test_load_logs_saved_months_and_warns_on_missing_months(spark, tmp_path, caplog):
    (tmp_path / "traffic_202101_00.csv").write_text(CSV_LINE)
    with caplog.at_level(logging.INFO, "roadbeat"):
        append_files(
            spark, str(tmp_path), str(tmp_path / "table"), MonthlyFiles([2021], [1, 2])
        )
    assert [
        (record.levelname, record.message.split(" in")[0]) for record in caplog.records
    ] == [
        ("WARNING", "no file traffic_202102_NN.csv"),
        ("INFO", "saved month 202101 from traffic_202101_00.csv"),
    ]


def test_missing_column_fails_job_before_overwriting_output(spark, tiny_dir, tmp_path):
    output_dir = tmp_path / "out"
    publish_reports(spark, tiny_dir, str(output_dir))
    files_before = list_data_files(output_dir)
    readings, *lookup_tables = read_tables(
        spark, tiny_dir, "readings", "geocodes", "districts"
    )
    readings.withColumnRenamed("latitude", "lat").write.parquet(
        invalid_dir := str(tmp_path / "wrong")
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['latitude'\]"):
        enrich(spark, invalid_dir, *lookup_tables, str(output_dir / "full"))
    with pytest.raises(ValueError, match="lacks the columns .*'district'"):
        publish(spark, invalid_dir, sinks.FolderWarehouse(str(output_dir / "reports")))
    assert list_data_files(output_dir) == files_before


def test_ingest_appends_selected_months(spark, tiny_dir, tmp_path):
    first_half_count = ingest_monthly_files(
        spark, tiny_dir, str(tmp_path), months=range(1, 7)
    ).count()
    all_months = ingest_monthly_files(
        spark, tiny_dir, str(tmp_path), months=range(7, 13)
    )
    assert 0 < first_half_count < all_months.count()
    assert_matches_spec(all_months, tiny_dir, "ingest_monthly_files")


def test_restart_skips_committed_files_and_reloads_uncommitted_files(
    spark, tmp_path, monkeypatch
):
    names = [f"traffic_20210{month}_00.csv" for month in range(1, 6)]
    for name in names:
        (tmp_path / name).write_text(f"{HEADER}\n{CSV_LINE}\n{CSV_LINE}\n")
    table_dir = tmp_path / "table"
    interrupted = IncrementalLoader(spark, str(tmp_path), str(table_dir))

    def record_first_step_only(record=interrupted.record):
        if names[0] not in interrupted.pending():
            raise InterruptedError
        record()

    monkeypatch.setattr(interrupted, "record", record_first_step_only)
    with pytest.raises(InterruptedError):
        interrupted.run(files_per_step=2)
    assert interrupted.table().count() == 12
    committed_files = list_data_files(table_dir / "step=1")
    assert committed_files

    resumed = IncrementalLoader(spark, str(tmp_path), str(table_dir))
    assert resumed.run() == names[2:]
    assert dict(
        resumed.table().groupBy("source_file").count().collect()
    ) == dict.fromkeys(names, 3)
    all_files = list_data_files(table_dir)
    assert committed_files < all_files
    assert resumed.run() == [] and list_data_files(table_dir) == all_files


def test_incremental_and_append_loads_cannot_share_a_table(spark, tmp_path):
    (tmp_path / "traffic_202101_00.csv").write_text(CSV_LINE)
    append_files(spark, str(tmp_path), str(tmp_path / "plain"))
    IncrementalLoader(spark, str(tmp_path), str(tmp_path / "tracked")).run()
    with pytest.raises(ValueError, match="no tracked load wrote"):
        IncrementalLoader(spark, str(tmp_path), str(tmp_path / "plain"))
    with pytest.raises(ValueError, match="belongs to a tracked load"):
        append_files(spark, str(tmp_path), str(tmp_path / "tracked"))


def test_pipeline_aborts_on_failure_and_completes_on_rerun(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def fail(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "enrich", fail)
        end_to_end.run_files_to_reports(spark, tiny_dir, str(tmp_path))
    assert not (tmp_path / "reports").exists()
    report = end_to_end.run_files_to_reports(spark, tiny_dir, str(tmp_path))
    assert_matches_spec(report, tiny_dir, "run_files_to_reports")


def test_detail_drops_stale_partitions_and_supports_pruning(
    spark, awkward_dir, tiny_dir, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    publish_detail_by_month(session, awkward_dir, str(tmp_path))
    assert (tmp_path / "reports/full/month_start=1969-12-01").exists()
    publish_detail_by_month(session, tiny_dir, str(tmp_path))
    assert not (tmp_path / "reports/full/month_start=1969-12-01").exists()

    df = session.read.parquet(str(tmp_path / "reports/full"))
    target_partition, *other_partitions = sorted(
        (tmp_path / "reports/full").glob("month_start=2021-*")
    )
    # Corrupt the other partitions so that the count fails unless they are pruned.
    for path in (
        path for partition in other_partitions for path in list_data_files(partition)
    ):
        path.write_text("not Parquet")
    assert (
        df.filter(
            df.month_start == date.fromisoformat(target_partition.name[-10:])
        ).count()
        > 0
    )


@pytest.mark.parametrize("part, shuffled", [("id DIV 600", False), ("id % 4", True)])
def test_repartitions_only_when_not_clustered_by_partition_key(
    spark, tmp_path, part, shuffled
):
    df = spark.range(2400, numPartitions=8).selectExpr("id", f"{part} AS part")
    clustered = sinks.gathered_if_scattered(df, "part")
    assert (clustered is not df) == shuffled
    assert sinks.overwrite(clustered, str(tmp_path), "part").count() == 2400
    assert len(list_data_files(tmp_path)) <= 8


def test_enrich_logs_input_summary(spark, tiny_dir, caplog):
    with caplog.at_level(logging.INFO, "roadbeat"):
        enrich_readings(spark, tiny_dir)
    row_count = read_table(spark, tiny_dir, "readings").count()
    site_count = len(run_sql(tiny_dir, load_spec("site_positions")))
    assert (
        f"{row_count} rows from {site_count} sites" in caplog.text
        and "source_file" in caplog.text
    )


def test_strict_load_reports_first_matching_rejection_reason(spark, tmp_path):
    # Deliberately malformed lines.
    expected_reasons = {
        CSV_LINE.replace("s3y0zh", 's3"y0zh'): "bad_shape",
        CSV_LINE.replace("s3y0zh", '"s3y0zh'): "bad_shape",
        CSV_LINE.replace("s3y0zh", '"s3"y0zh'): "bad_shape",
        f"{CSV_LINE},": "bad_shape",
        f" {CSV_LINE}": "bad_time",
        CSV_LINE.replace("12:00:00", "24:00:00"): "bad_time",
        CSV_LINE.replace("12:00:00", "12:00:60"): "bad_time",
        CSV_LINE.replace("12:00:00", "12:00"): "bad_time",
        CSV_LINE.replace("s3y0zh,5", '"",x'): "no_geohash",
        CSV_LINE.replace("20.5", "2e1"): "bad_position",
        CSV_LINE.replace("20.5", "20."): "bad_position",
        CSV_LINE.replace("120", "+120"): "bad_measure",
        CSV_LINE.replace("120", "120 "): "bad_measure",
        CSV_LINE.replace("120", "١٢٠"): "bad_measure",
    }
    valid_lines = [
        CSV_LINE,
        CSV_LINE.replace("120", "-0000000000120"),
        "2020-02-29T23:59:59,,, ,,,,",
    ]
    df = make_df(
        spark,
        "csv_lines",
        make_csv_lines("f", HEADER, "", *expected_reasons, *valid_lines),
    )
    rejected = load_with_quarantine(
        df, str(tmp_path / "table"), str(tmp_path / "quarantine")
    )
    assert {row.line_text: row.reason for row in rejected.collect()} == expected_reasons
    accepted = spark.read.parquet(str(tmp_path / "table")).collect()
    values = {(row.maximum_speed, row.hour) for row in accepted}
    assert values == {(120, 12), (-120, 12), (None, 23)}


def test_nonstandard_headers_are_reported(spark, awkward_dir, tmp_path, caplog):
    ingest_by_header_names(spark, awkward_dir, str(tmp_path))
    reported = spark.read.parquet(str(tmp_path / "unusual-headers")).collect()
    assert [row.file_name for row in reported] == ["traffic_202101_00.csv"]
    assert "traffic_202101_00.csv has an unusual header" in caplog.text


def test_reload_rewrites_only_reissued_files(spark, tmp_path):
    names = [
        "traffic_202201_00.csv",
        "traffic_202201_01.csv",
        "traffic_202201_02.csv",
        "by hand",
    ]
    names.append("traffic_202202_00.csv")
    existing_rows = [make_reading("old", NOON, source_file=name) for name in names]
    reload.write_by_file(make_df(spark, "readings", existing_rows), str(tmp_path))
    unchanged_files = {
        path
        for path in list_data_files(tmp_path)
        if path.parent.name[5:] not in names[:2]
    }
    csv_lines = (
        make_csv_lines(names[0], CSV_LINE, CSV_LINE)
        + make_csv_lines(names[1], HEADER)
        + make_csv_lines(names[4], CSV_LINE)
    )
    for _ in range(2):
        reloaded = reload.reload_files(
            make_df(spark, "csv_lines", csv_lines),
            str(tmp_path),
            MonthlyFiles([2022], [1]),
        )
        assert reloaded == names[:2] and unchanged_files < list_data_files(tmp_path)
        rows = (
            spark.read.parquet(str(tmp_path)).select("source_file", "geohash").collect()
        )
        assert sorted(map(tuple, rows)) == sorted(
            [(names[0], "s3y0zh")] * 2 + [(name, "old") for name in names[2:]]
        )


def test_batched_and_replayed_upserts_match_single_merge(spark, awkward_dir, tmp_path):
    upsert.write_by_month(read_table(spark, awkward_dir, "readings"), str(tmp_path))
    updates = read_table(spark, awkward_dir, "reading_updates")
    for batch_filter in ("update_id > 100", "update_id <= 100", "update_id < 200"):
        upsert.upsert_readings(updates.filter(batch_filter), str(tmp_path))
    merged = upsert.read_stored_readings(spark, str(tmp_path)).select(
        *SOURCE_FIELDS, "update_id"
    )
    assert_matches_spec(merged, awkward_dir, "upsert_reading_updates")


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path):
    existing_rows = [
        make_reading("a", time) for time in (NOON, NOON.replace(month=6), None)
    ]
    upsert.write_by_month(make_df(spark, "readings", existing_rows), str(tmp_path))
    files_before = list_data_files(tmp_path)
    update = make_reading("a", NOON, 7, update_id=1, received_at=NOON + HOUR)
    upsert.upsert_readings(make_df(spark, "reading_updates", [update]), str(tmp_path))
    rewritten = {path.parent.name for path in files_before - list_data_files(tmp_path)}
    assert rewritten == {"month_start=2021-05-01"}


def test_incremental_report_refresh_is_idempotent(spark, awkward_dir, tmp_path):
    refresh.refresh_district_report(spark, awkward_dir, str(tmp_path))
    refreshed = refresh.refresh_report_incrementally(
        *load_readings_and_sites(spark, awkward_dir),
        "traffic_202212",
        str(tmp_path / "district-totals"),
        str(tmp_path / "district-report"),
    )
    assert_matches_spec(refreshed, awkward_dir, "refresh_district_report")


def test_geocode_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    merge_geocode_updates(spark, awkward_dir, str(tmp_path))
    replayed_updates = read_table(spark, awkward_dir, "geocode_updates").filter(
        "lookup_id < 30"
    )
    merged = upsert_lookups(replayed_updates, str(tmp_path / "addresses")).drop(
        "results"
    )
    assert_matches_spec(merged, awkward_dir, "merge_geocode_updates")


def crash_while_replacing(rows, table_dir, *partition_by):
    """Simulate a worst-case crash mid-overwrite: old rows deleted, new rows partially written."""
    writer = (
        rows.limit(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(table_dir, partitionBy=list(partition_by))
    raise InterruptedError


def test_readings_upsert_recovers_from_overwrite_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_dir = str(tmp_path / "table")
    upsert.write_by_month(read_table(spark, awkward_dir, "readings"), table_dir)
    updates = read_table(spark, awkward_dir, "reading_updates")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "replace_partitions", crash_while_replacing)
        upsert.upsert_readings(updates.filter("update_id > 100"), table_dir)
    upsert.upsert_readings(updates.filter("update_id <= 100"), table_dir)
    upsert.upsert_readings(updates.limit(0), table_dir)
    merged = upsert.read_stored_readings(spark, table_dir).select(
        *SOURCE_FIELDS, "update_id"
    )
    assert_matches_spec(merged, awkward_dir, "upsert_reading_updates")


def test_geocode_upsert_recovers_from_overwrite_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    table_dir = str(tmp_path / "table")
    sinks.overwrite(
        normalize_responses(read_table(spark, awkward_dir, "geocodes")), table_dir
    )
    updates = read_table(spark, awkward_dir, "geocode_updates")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(sinks, "overwrite", crash_while_replacing)
        upsert_lookups(updates, table_dir)
    merged = upsert_lookups(updates, table_dir).drop("results")
    assert_matches_spec(merged, awkward_dir, "merge_geocode_updates")


def test_geocoding_restart_skips_stored_sites(spark, tmp_path, monkeypatch):
    calls = spark.sparkContext.accumulator(0)
    steps = []

    def resolver(latitude: float, longitude: float) -> list[str]:
        calls.add(1)
        return ["Made-up street"]

    def fail_after_two_steps(*args, original=service.concurrently):
        if len(steps) == 2:
            raise InterruptedError
        steps.append(original(*args))

    sites = spark.range(40).selectExpr(
        "STRING(id) AS geohash", "1D AS latitude", "2D AS longitude"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(service, "concurrently", fail_after_two_steps)
        resolve_sites(sites, lambda: resolver, str(tmp_path), sites_per_step=10)
    stored_count = spark.read.parquet(str(tmp_path)).count()
    calls_before_restart = calls.value
    assert 0 < stored_count < calls_before_restart < 40
    assert resolve_sites(sites, lambda: resolver, str(tmp_path)).count() == 40
    assert calls.value - calls_before_restart == 40 - stored_count


def test_geocoding_caches_results_and_retries_failed_sites_only_on_request(
    spark, tmp_path
):
    calls = spark.sparkContext.accumulator(0)

    def flaky_resolver(latitude: float, longitude: float) -> list[str]:
        calls.add(1)
        return [f"Made-up street {int(latitude)}", "Town"] if longitude else []

    def geocode(resolver, **options) -> dict:
        responses = resolve_sites(
            sites, lambda: resolver, str(tmp_path), **options
        ).collect()
        return {
            row.geohash: (row.status, row.results and row.results[0][0])
            for row in responses
        }

    rows = [("a", 1.0, 1.0), ("b", 2.0, 0.0), ("c", math.nan, 1.0)]
    sites = spark.createDataFrame(
        rows, "geohash string, latitude double, longitude double"
    )
    expected = {
        "a": ("ok", "Made-up street 1"),
        "b": ("empty", []),
        "c": ("failed", None),
    }
    assert (
        geocode(flaky_resolver, attempts=3, pause_seconds=0) == expected
        and calls.value == 5
    )
    assert geocode(flaky_resolver) == expected and calls.value == 5
    assert geocode(lambda *_: ["Found"], retry_failed=True) == expected | {
        "c": ("ok", "Found")
    }


def test_invalid_reading_is_quarantined_once_with_all_violated_rules(spark, tmp_path):
    df = make_df(
        spark,
        "readings",
        [make_reading("s3y0zh", NOON), make_reading("S3Y0ZH", None, -1)],
    )
    validate_and_quarantine(
        df, build_standard_rules(), str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert_same_table(
        spark.read.parquet(str(tmp_path / "good")).toArrow(), df.limit(1).toArrow()
    )
    assert [
        row.broken_rules for row in spark.read.parquet(str(tmp_path / "bad")).collect()
    ] == [["bad_time", "bad_geohash", "negative_measure", "speed_order"]]


def test_speed_repair_is_idempotent(spark, awkward_dir):
    repaired = with_ordered_speeds(read_table(spark, awkward_dir, "readings"))
    assert repaired.filter("swapped").count() > 0
    assert with_ordered_speeds(repaired).filter("swapped").count() == 0


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


@pytest.mark.parametrize("rows, total", [(0, None), (5, 10)])
def test_scratch_table_collects_metrics_on_write_and_deletes_files_on_drop(
    spark, rows, total
):
    table = ScratchTable(spark.range(rows), total=F.sum("id"))
    assert (table.count, table.measures) == (rows, {"total": total})
    files = [Path(urlparse(uri).path) for uri in table.rows.inputFiles()]
    table.drop()
    assert files and not any(path.exists() for path in files)


@pytest.mark.parametrize("max_words, most_suspects", [(1, 10_000), (1 << 20, 1300)])
def test_bloom_filter_has_no_false_negatives(spark, max_words, most_suspects):
    splits = split_by_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 10), 1000, max_words
    )
    candidates, non_matches = ([row.id for row in df.collect()] for df in splits)
    assert sorted(candidates + non_matches) == list(range(10_000))
    assert (
        all(row_id % 10 for row_id in non_matches) and len(candidates) <= most_suspects
    )
