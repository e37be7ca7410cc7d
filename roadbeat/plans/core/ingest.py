"""Ingest monthly CSV files into the typed, pre-processed Parquet table."""

import logging
from collections.abc import Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from roadbeat.functions.clock import extract_time_parts
from roadbeat.schema import CALENDAR_COLUMNS, PRE_PROCESSED_SCHEMA, YEARS, schema_of
from roadbeat.sources import sinks
from roadbeat.sources.filesystem import FileSystem
from roadbeat.sources.landing import land_lines
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles, read_monthly_files
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_or_create_table, read_table

log = logging.getLogger(__name__)

FILES_PER_STEP = 500

_TRACKED_SCHEMA = schema_of(*PRE_PROCESSED_SCHEMA.names, "source_file").add(
    "step", LongType()
)
_MANIFEST_SCHEMA = "file_name string, step bigint"
_MANIFEST_DIR = "_loaded/files"


def pre_process(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add year, month and hour, then select the pre-processed columns followed by `extra_cols`."""
    return df.select("*", *extract_time_parts(*CALENDAR_COLUMNS)).select(
        *PRE_PROCESSED_SCHEMA.names, *extra_cols
    )


def append_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    files: MonthlyFiles = ALL_FILES,
) -> DataFrame:
    """Append the selected files to the table in one scan, and return the whole table.

    Not idempotent: a second call duplicates the rows. Use `IncrementalLoader` for safe reruns.
    """
    if FileSystem(spark, table_dir).exists(f"{table_dir}/{_MANIFEST_DIR}"):
        raise ValueError(f"{table_dir} belongs to a tracked load")
    if file_names := files.landed_in(spark, landing_dir):
        paths = [f"{landing_dir}/{name}" for name in file_names]
        sinks.append(pre_process(read_monthly_files(spark.read, paths)), table_dir)
        _log_loaded_files(files, file_names, table_dir)
    return read_or_create_table(spark, table_dir, PRE_PROCESSED_SCHEMA)


def _log_loaded_files(
    files: MonthlyFiles, file_names: Sequence[str], table_dir: str
) -> None:
    for period, period_files in files.by_period(file_names).items():
        log.info(
            "saved month %s from %s in %s", period, ", ".join(period_files), table_dir
        )


class IncrementalLoader:
    """Resumable loader that adds each landed file to the table exactly once.

    Each step writes the partition `step=N`, then commits its file names and step number to the
    `_loaded` manifest. If a step is written but not committed, the next step reuses its number
    and overwrites the partition. Concurrent loads into the same table are not supported.

    `landed` lists the selected files in the landing directory. Months without files log a warning;
    the others are logged with their files as they are loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        table_dir: str,
        files: MonthlyFiles = ALL_FILES,
    ):
        entries = FileSystem(spark, table_dir).list_names(table_dir)
        if not all(entry.startswith("step=") for entry in entries):
            raise ValueError(f"{table_dir} holds files that no tracked load wrote")
        self._spark = spark
        self._files = files
        self._landing_dir = landing_dir
        self._table_dir = table_dir
        self._ledger_dir = f"{table_dir}/{_MANIFEST_DIR}"
        self.landed = files.landed_in(spark, landing_dir)
        # Safe to collect: one entry per file, and the naming scheme allows at most 100 a month.
        self._step_of = dict(
            read_or_create_table(spark, self._ledger_dir, _MANIFEST_SCHEMA).collect()
        )
        self._unrecorded: Sequence[str] = ()

    def pending(self) -> list[str]:
        """Return the selected files that have landed but are not yet in the manifest."""
        return [name for name in self.landed if name not in self._step_of]

    def write(self, file_names: Sequence[str]) -> None:
        """Write the rows of the given files to the next step's partition."""
        if paths := [f"{self._landing_dir}/{name}" for name in file_names]:
            rows = pre_process(
                read_monthly_files(self._spark.read, paths), "source_file"
            )
            sinks.overwrite(rows, f"{self._table_dir}/step={self._next_step}")
            self._unrecorded = file_names

    def record(self) -> None:
        """Atomically commit the files of the last written step to the manifest."""
        if entries := dict.fromkeys(self._unrecorded, self._next_step):
            rows = pa.table(
                {"file_name": list(entries), "step": list(entries.values())}
            )
            sinks.append(
                self._spark.createDataFrame(rows, _MANIFEST_SCHEMA).coalesce(1),
                self._ledger_dir,
            )
            self._step_of |= entries
            self._unrecorded = ()

    def run(self, files_per_step: int = FILES_PER_STEP) -> list[str]:
        """Load all pending files, committing after each step, and return their names."""
        file_names = self.pending()
        for batch in batched(file_names, files_per_step):
            self.write(batch)
            self.record()
            _log_loaded_files(self._files, batch, self._table_dir)
        return file_names

    def table(self) -> DataFrame:
        """Read the stored rows, including `source_file`."""
        return read_or_create_table(self._spark, self._table_dir, _TRACKED_SCHEMA).drop(
            "step"
        )

    def rows_of(self, file_names: Sequence[str]) -> DataFrame:
        """Read the rows of the given loaded files, using partition pruning on `step`."""
        in_steps = F.col("step").isin({self._step_of[name] for name in file_names})
        stored = read_or_create_table(self._spark, self._table_dir, _TRACKED_SCHEMA)
        return stored.filter(
            in_steps & F.col("source_file").isin(list(file_names))
        ).drop("step")

    @property
    def _next_step(self) -> int:
        return max(self._step_of.values(), default=0) + 1


def ingest_monthly_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    years: Sequence[int] = YEARS,
    months: Sequence[int] = range(1, 13),
) -> DataFrame:
    """Load the monthly CSV files into the typed table and add year, month and hour.

    Lands the selected months of `csv_lines` in `landing`, appends them to `pre-processed` and
    returns that table. No cleaning is applied: headers and malformed lines become mostly null rows.
    """
    base_dir = resolve_output_dir(spark, out_dir)
    landing_dir = f"{base_dir}/landing"
    table_dir = f"{base_dir}/pre-processed"
    files = MonthlyFiles(years, months)
    land_lines(files.lines_of(read_table(spark, data_dir, "csv_lines")), landing_dir)
    return append_files(spark, landing_dir, table_dir, files)


def resume_stopped_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt a load, resume it, and return totals per file.

    The first attempt commits one step, then stops after writing the next but before committing it.
    The second attempt recovers from on-disk state alone, and must store every row exactly once.
    """
    base_dir = f"{resolve_output_dir(spark, out_dir)}/rehearsal"
    landing_dir = f"{base_dir}/landing"
    table_dir = f"{base_dir}/pre-processed"
    land_lines(
        ALL_FILES.lines_of(read_table(spark, data_dir, "csv_lines")), landing_dir
    )

    interrupted_loader = IncrementalLoader(spark, landing_dir, table_dir)
    pending = interrupted_loader.pending()
    quarter = len(pending) // 4
    half = (len(pending) + 1) // 2
    interrupted_loader.write(pending[:quarter])
    interrupted_loader.record()
    interrupted_loader.write(pending[quarter:half])

    resumed_loader = IncrementalLoader(spark, landing_dir, table_dir)
    resumed_loader.run()
    return (
        resumed_loader.table()
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("date_time").alias("timed_rows"),
            F.sum("number_of_vehicles").alias("vehicles"),
        )
    )
