"""The streams under hostile conditions: shuffled rows, many deliveries and batches run twice."""

import os
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadbeat.catalog import JOBS_BY_CATEGORY
from roadbeat.streaming import readings, sinks, updates
from roadbeat.streaming.ingest import build_ingest_writer, stream_ingest_files
from roadbeat.streaming.runner import StreamTarget, run_available_now, stream_table
from tests.comparison import assert_same_table, run_sql
from tests.made_up import HOUR, make_df, make_reading

TABLE_STREAMING_JOBS = [
    job for job in JOBS_BY_CATEGORY["Streaming"] if job is not stream_ingest_files
]
MAY = datetime(2021, 5, 5)
JUNE = datetime(2021, 6, 6)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Make it look as if the stream died after writing its last batch but before noting that."""
    commits = checkpoint_dir / "commits"
    last = max(int(path.name) for path in commits.iterdir() if path.name.isdigit())
    (commits / str(last)).unlink()
    (commits / f".{last}.crc").unlink(missing_ok=True)


def deliver_files_incrementally(
    data_dir: str, feed_dir: Path, count: int
) -> Iterator[int]:
    """Deal the rows of both streamed tables out to `count` files each, adding one at a time."""
    for number in range(count):
        for name in ("readings.parquet", "reading_updates.parquet"):
            (feed_dir / name).mkdir(parents=True, exist_ok=True)
            part = pq.read_table(Path(data_dir, name))[number::count]
            pq.write_table(part, feed_dir / name / f"part-{number}.parquet")
        yield number


def run_with_crashes(job, spark, data_dir: str, folder: Path, monkeypatch):
    """Run a job after each of three deliveries, every time as if it had died the time before."""

    def stream_feed(session, _data_dir, name):
        return stream_table(session, str(folder / "feed"), name)

    for module in (readings, updates):
        monkeypatch.setattr(module, "stream_table", stream_feed)
    for _ in deliver_files_incrementally(data_dir, folder / "feed", 3):
        for checkpoint_dir in folder.glob("*-checkpoint"):
            delete_last_commit(checkpoint_dir)
        result = job(spark, data_dir, str(folder))
    assert len(list(folder.glob("*-checkpoint/commits/[0-9]"))) == 3
    return result


def append_reading_updates(
    spark, folder: Path, *messages: tuple[int, datetime]
) -> None:
    rows = [
        make_reading("a", time, update_id=number, received_at=JUNE)
        for number, time in messages
    ]
    feed = str(folder / "reading_updates.parquet")
    make_df(spark, "reading_updates", rows).write.mode("append").parquet(feed)


def test_late_messages_are_set_aside_once(spark, awkward_dir, tmp_path, monkeypatch):
    run_with_crashes(
        updates.stream_sliding_area_speed, spark, awkward_dir, tmp_path, monkeypatch
    )
    late = spark.read.parquet(str(tmp_path / "area-speeds-late")).drop("batch")
    sql = "SELECT DISTINCT * FROM reading_updates WHERE received_at > date_time + INTERVAL 48 HOURS"
    assert_same_table(late.toArrow(), run_sql(awkward_dir, sql))


def test_files_are_ingested_once_even_if_old_or_run_again(spark, tmp_path):
    landing, table, checkpoint = (
        tmp_path / name for name in ("landing", "table", "checkpoint")
    )
    landing.mkdir()
    writer = build_ingest_writer(
        spark, str(landing), StreamTarget(str(table), str(checkpoint))
    )
    (landing / "traffic_202102_00.csv").write_text("a\nb\n")
    run_available_now(writer)
    delete_last_commit(checkpoint)
    for name in ("traffic_202101_00.csv", "traffic_202101_00.csv.tmp"):
        (landing / name).write_text("c\n")
        os.utime(landing / name, (0, 0))
    run_available_now(writer)
    run_available_now(writer)
    counts = spark.read.parquet(str(table)).groupBy("source_file").count().collect()
    assert dict(counts) == {"traffic_202101_00.csv": 1, "traffic_202102_00.csv": 2}


def test_a_stop_while_a_month_is_being_replaced_loses_nothing(
    spark, tmp_path, monkeypatch
):
    table = tmp_path / "current-readings"

    def catch_up() -> list[int]:
        rows = updates.stream_upsert_readings(
            spark, str(tmp_path), str(tmp_path)
        ).collect()
        return sorted(row.update_id for row in rows)

    def lose_may(*_):
        for path in (table / "month_start=2021-05-01").iterdir():
            path.unlink()
        raise InterruptedError

    append_reading_updates(spark, tmp_path, (1, MAY), (2, JUNE))
    assert catch_up() == [1, 2]
    june_files = set((table / "month_start=2021-06-01").iterdir())
    append_reading_updates(spark, tmp_path, (3, MAY + HOUR))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sinks, "replace_partitions", lose_may)
        catch_up()
    assert catch_up() == [1, 2, 3]
    assert set((table / "month_start=2021-06-01").iterdir()) == june_files


def test_a_live_table_keeps_its_rows_when_a_batch_fails(spark, tmp_path):
    target = StreamTarget(str(tmp_path / "table"), str(tmp_path / "checkpoint"))

    def catch_up(messages: str) -> None:
        counts = (
            stream_table(spark, str(tmp_path), "reading_updates")
            .groupBy("geohash")
            .count()
        )
        run_available_now(
            sinks.build_overwrite_writer(
                counts, target, lambda state: state.selectExpr(f"{messages} AS n")
            )
        )

    def stored() -> list[tuple]:
        return sinks.read_latest_snapshot(spark, target, "n bigint").collect()

    append_reading_updates(spark, tmp_path, (1, MAY))
    catch_up("count")
    append_reading_updates(spark, tmp_path, (2, JUNE))
    with pytest.raises(StreamingQueryException):
        catch_up("count DIV (count - 2)")
    assert stored() == [(1,)]
    catch_up("count")
    assert stored() == [(2,)]


def test_a_restart_without_new_files_writes_nothing(spark, tmp_path):
    append_reading_updates(spark, tmp_path, (1, MAY))
    first, second = (
        updates.stream_site_status(spark, str(tmp_path), str(tmp_path)).inputFiles()
        for _ in range(2)
    )
    assert first and first == second
