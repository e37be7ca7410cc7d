"""Write text files to a landing directory watched by batch and streaming jobs.

Executors write the files to a hidden staging directory. Each file is then renamed to its final
path, so readers never see a partially written file.
"""

import math
import shutil
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.sources.filesystem import ManagedFolder, locate

# Number of lines of a file that one task sorts. Does not affect the output.
LINES_PER_TASK = 1_000_000

_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"
_PARALLEL_CALLS = 16
_COPIES_SCHEMA = "name string, copy string"


def land_lines(
    lines: DataFrame, landing_dir: str, lines_per_task: int = LINES_PER_TASK
) -> None:
    """Write a table of `file_name`, `line_no` and `line_text` as one text file per name.

    Existing files are skipped, so it is safe to retry after an interruption. Unsafe file names,
    such as `../x`, are replaced with a hash-based name.
    """
    list(land_lines_in_batches(lines, landing_dir, 1, lines_per_task))


def land_lines_in_batches(
    lines: DataFrame,
    landing_dir: str,
    num_batches: int,
    lines_per_task: int = LINES_PER_TASK,
) -> Iterator[list[str]]:
    """Write text files like `land_lines`, batched in name order, yielding each batch's names."""
    staging = ManagedFolder(lines.sparkSession, landing_dir, "_staging")
    runs = _write_sorted_runs(lines, staging, lines_per_task)
    names = sorted(runs.keys() - staging.list_names(landing_dir))
    staged_paths = {name: runs[name][0] for name in names} | _concatenate_runs(
        lines.sparkSession,
        staging,
        {name: runs[name] for name in names if len(runs[name]) > 1},
    )
    batch_size = math.ceil(len(names) / num_batches)
    for batch_index in range(num_batches):
        batch = names[batch_index * batch_size : (batch_index + 1) * batch_size]
        with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
            list(
                pool.map(
                    lambda name: staging.move(
                        staged_paths[name], f"{landing_dir}/{name}"
                    ),
                    batch,
                )
            )
        yield batch
    staging.remove()


def _write_sorted_runs(
    lines: DataFrame, staging: ManagedFolder, lines_per_task: int
) -> dict[str, list[str]]:
    """Write line ranges as sorted runs in parallel and return each file's run paths in order."""
    is_safe_name = F.col("file_name").rlike(_SAFE_NAME_PATTERN)
    name = F.when(is_safe_name, F.col("file_name")).otherwise(
        F.expr("'unnamed-' || sha1(file_name)")
    )
    run_key = F.concat_ws("+", name, F.expr(f"line_no DIV {lines_per_task}"))
    (
        lines.select(run_key.alias("run"), "line_no", "line_text")
        .repartition("run")
        .sortWithinPartitions("run", "line_no")
        .drop("line_no")
        .write.partitionBy("run")
        .options(maxRecordsPerFile=0, compression="none")
        .text(f"{staging.path}/runs")
    )

    def get_run_info(partition_dir: str) -> tuple[str, int, str]:
        name, _, run_index = partition_dir.removeprefix("run=").partition("+")
        (part_file,) = staging.list_names(f"{staging.path}/runs/{partition_dir}")
        return name, int(run_index), f"{staging.path}/runs/{partition_dir}/{part_file}"

    runs = {}
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        for name, _, path in sorted(
            pool.map(get_run_info, staging.list_names(f"{staging.path}/runs"))
        ):
            runs.setdefault(name, []).append(path)
    return runs


def _concatenate_runs(
    spark: SparkSession, staging: ManagedFolder, runs: dict[str, list[str]]
) -> dict[str, str]:
    """Concatenate each file's runs byte for byte on the executors; return output paths by name."""
    if not runs:
        return {}
    staging_uri = staging.uri(staging.path)

    def concatenate(group: pa.Table) -> pa.Table:
        filesystem, staging_dir = locate(staging_uri)
        # Use a unique name so that each task attempt writes to its own file.
        output_name = uuid.uuid4().hex
        with filesystem.open_output_stream(f"{staging_dir}/{output_name}") as target:
            for uri in group["uris"][0].as_py():
                with filesystem.open_input_stream(locate(uri)[1]) as source:
                    shutil.copyfileobj(source, target)
        return pa.table({"name": group["name"], "copy": [output_name]})

    uris = [[staging.uri(path) for path in paths] for paths in runs.values()]
    files = spark.createDataFrame(pa.table({"name": list(runs), "uris": uris}))
    outputs = (
        files.repartition(len(runs), "name")
        .groupBy("name")
        .applyInArrow(concatenate, _COPIES_SCHEMA)
    )
    return {
        name: f"{staging.path}/{output_name}" for name, output_name in outputs.collect()
    }
