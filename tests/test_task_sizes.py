"""Tests for task sizes and shuffle behaviour as the input grows. All readings are synthetic."""

import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from roadbeat.operators import parts
from roadbeat.plans.corrections import repeats
from roadbeat.plans.corrections.reload import reload_reissued_months
from roadbeat.plans.quality.curate import clean_readings
from roadbeat.sources import sinks, tables
from tests.comparison import assert_matches_spec
from tests.made_up import HEADER, make_csv_lines, write_tables

ROWS_PER_TASK = 1000
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", ROWS_PER_TASK)


@pytest.fixture
def plain_session(spark) -> SparkSession:
    """Return a session that sorts before a partitioned write, as Spark does by default."""
    session = spark.newSession()
    session.conf.set(MAX_CONCURRENT_WRITERS_KEY, "0")
    return session


def make_hourly_readings(
    spark: SparkSession, num_sites: int, num_hours: int, num_duplicates: int = 0
) -> DataFrame:
    """Build one reading per site and hour in time order, plus duplicates of the first reading."""
    index_expr = "greatest(id, 0)"
    return spark.range(
        -num_duplicates, num_sites * num_hours, numPartitions=2
    ).selectExpr(
        f"TIMESTAMP_NTZ '2021-05-01 00:00:00' + ({index_expr} DIV {num_sites}) * INTERVAL '1' HOUR"
        " AS date_time",
        "FLOAT(20.5) AS longitude",
        "FLOAT(10.25) AS latitude",
        f"'s' || lpad({index_expr} % {num_sites}, 5, '0') AS geohash",
        "30 AS minimum_speed",
        "70 AS maximum_speed",
        "50 AS average_speed",
        "9 AS number_of_vehicles",
        "'traffic_202105_00.csv' AS source_file",
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    partition_ids = df.selectExpr("spark_partition_id() AS task", "*").toArrow()["task"]
    return list(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("sites", [100, 400])
def test_site_hour_aggregation_bounds_task_size(spark, small_tasks, sites):
    task_sizes = count_rows_per_task(
        repeats.aggregate_by_site_hour(make_hourly_readings(spark, sites, 48))
    )
    assert sum(task_sizes) == sites * 48 and max(task_sizes) < 2 * ROWS_PER_TASK


@pytest.mark.parametrize("hot", ["-1", "NULL"])
def test_skewed_key_is_split_across_tasks(spark, small_tasks, hot):
    skewed_df = spark.range(12_000, numPartitions=12).selectExpr(
        f"IF(id % 2 = 0, {hot}, id) AS key"
    )
    task_sizes = count_rows_per_task(
        parts.reduce_by_partition(skewed_df, ["key"], lambda df: df)
    )
    assert sum(task_sizes) == 12_000 and max(task_sizes) < 2 * ROWS_PER_TASK
    counts_df = parts.reduce_by_partition(
        skewed_df, ["key"], lambda df: df.groupBy("key").count()
    )
    assert Counter(row["count"] for row in counts_df.collect()) == {1: 6000, 6000: 1}


@pytest.mark.parametrize("write", [sinks.overwrite, sinks.replace_partitions])
def test_partitioned_write_starts_before_input_is_exhausted(
    plain_session, tmp_path, write
):
    def wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(list(tmp_path.rglob("part-*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds all its rows back")
            time.sleep(0.05)

    df = plain_session.range(90_000, numPartitions=1).selectExpr(
        "id", "INT(id % 3) AS part"
    )
    write(
        df.mapInArrow(wait_for_files, df.schema),
        table_dir := str(tmp_path / "table"),
        "part",
    )
    assert (
        plain_session.read.parquet(table_dir).filter("id % 3 = part").count() == 90_000
    )
    assert plain_session.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert not plain_session.catalog.listTables("global_temp")


def test_reload_writes_existing_and_reissued_rows_without_sorting(
    plain_session, awkward_dir, monkeypatch
):
    writer_limits = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_writer_limit(writer, *columns):
        writer_limits.append(int(writer._spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)))
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", record_writer_limit)
    result_df = reload_reissued_months(plain_session, awkward_dir)
    assert (
        len(writer_limits) == 2
        and all(writer_limits)
        and result_df.sparkSession is plain_session
    )
    assert_matches_spec(result_df, awkward_dir, "reload_reissued_months")


@pytest.mark.parametrize("files", [10, 40])
def test_reload_bounds_write_task_size(plain_session, tmp_path, monkeypatch, files):
    monkeypatch.setattr(tables, "ROWS_PER_SCAN_TASK", ROWS_PER_TASK)
    plain_session.conf.set("spark.sql.files.minPartitionNum", "2")
    plain_session.conf.set("spark.sql.files.openCostInBytes", "1")
    original_conf = plain_session.conf.getAll
    lines = (
        f"2022-01-05 12:00:00,20.5,10.25,new{site},30,70,50,9" for site in range(3000)
    )
    reissued_lines = make_csv_lines("traffic_202201_00.csv", *lines) + make_csv_lines(
        "traffic_202201_01.csv", HEADER
    )
    data_dir = write_tables(tmp_path / "in", csv_lines=reissued_lines)
    source_file_expr = (
        f"printf('traffic_202201_%02d.csv', INT(substr(geohash, 2)) % {files})"
    )
    readings = make_hourly_readings(plain_session, files * 10, 48).selectExpr(
        "* EXCEPT (source_file)", f"{source_file_expr} AS source_file"
    )
    sorted_readings = readings.toArrow().sort_by("source_file")
    pq.write_table(
        sorted_readings,
        tables.table_path(data_dir, "readings"),
        240,
        write_statistics=False,
    )

    result_df = reload_reissued_months(plain_session, data_dir, str(tmp_path))
    assert_matches_spec(result_df, data_dir, "reload_reissued_months")
    retained_df = plain_session.read.parquet(f"{tmp_path}/readings-by-file").filter(
        "geohash LIKE 's%'"
    )
    task_ids = retained_df.selectExpr("split(_metadata.file_name, '-')[1]").collect()
    assert (
        len(task_ids) == (files - 2) * 480
        and max(Counter(task_ids).values()) < 2 * ROWS_PER_TASK
    )
    assert (
        result_df.sparkSession is plain_session
        and plain_session.conf.getAll == original_conf
    )


@pytest.mark.parametrize(
    "open_files, partitions, shuffled",
    [("0", 99, False), ("0", 100, True), ("5", 4, False), ("5", 5, True)],
)
def test_repartitions_when_task_would_exceed_writer_limit(
    plain_session, open_files, partitions, shuffled
):
    plain_session.conf.set(MAX_CONCURRENT_WRITERS_KEY, open_files)
    partition_expr = f"IF(id < 1000, id % {partitions}, NULL) AS part"
    df = plain_session.range(2000, numPartitions=2).selectExpr(partition_expr)
    assert (sinks.gathered_if_scattered(df, "part") is not df) == shuffled


@pytest.mark.parametrize("copies", [0, 5000])
def test_clean_readings_bounds_task_size(spark, small_tasks, copies):
    cleaned_df = clean_readings(make_hourly_readings(spark, 400, 48, copies))
    task_sizes = count_rows_per_task(cleaned_df)
    assert sum(task_sizes) == 400 * 48 and max(task_sizes) < 2 * ROWS_PER_TASK
    assert cleaned_df.selectExpr("max(copies)", "sum(copies)").first() == (
        copies + 1,
        400 * 48 + copies,
    )


def test_high_cardinality_addresses_are_dictionary_encoded(spark, tmp_path):
    df = make_hourly_readings(spark, 3000, 200).selectExpr(
        "date_time", "sha2(geohash || day(date_time), 384) AS location"
    )
    stored_df = sinks.overwrite(df.coalesce(1), str(tmp_path))
    dictionary_bytes = stored_df.select("location").distinct().count() * 96
    assert dictionary_bytes > 2 << 20
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.parquet"))
        < 2 * dictionary_bytes
    )


@pytest.mark.parametrize("copies", [0, 5000])
def test_deduplication_bounds_task_size(spark, small_tasks, copies):
    deduplicated_df = repeats.distinct_readings(
        make_hourly_readings(spark, 400, 48, copies)
    )
    task_sizes = count_rows_per_task(deduplicated_df)
    assert sum(task_sizes) == 400 * 48 and max(task_sizes) < 2 * ROWS_PER_TASK
    assert deduplicated_df.selectExpr("max(copies)", "sum(copies)").first() == (
        copies + 1,
        400 * 48 + copies,
    )


def test_skips_shuffle_when_wide_rows_produce_large_files(spark):
    df = spark.range(3_000_000, numPartitions=8).selectExpr("id % 2 AS part")
    assert sinks.gathered_if_scattered(df, "part") is not df
    assert sinks.gathered_if_scattered(df, "part", width=4) is df
