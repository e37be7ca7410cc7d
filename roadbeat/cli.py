"""Load monthly traffic files, enrich and publish them, or run any other job by name."""

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadbeat.catalog import JOBS, JOBS_BY_CATEGORY
from roadbeat.plans.core.end_to_end import run_pipeline
from roadbeat.plans.core.enrich import Geocodes, enrich
from roadbeat.plans.core.ingest import IncrementalLoader
from roadbeat.plans.core.publish import publish
from roadbeat.plans.geocoding.service import resolve_sites
from roadbeat.schema import TABLE_SCHEMAS
from roadbeat.session import build_session
from roadbeat.sources.districts import create_districts_table
from roadbeat.sources.monthly_files import ALL_FILES, MonthlyFiles
from roadbeat.sources.sinks import (
    CatalogWarehouse,
    FolderWarehouse,
    Warehouse,
    overwrite,
)
from roadbeat.sources.tables import read_with_schema


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session unless `spark` is provided."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roadbeat").setLevel(logging.INFO)
    options.action(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    file_parser = argparse.ArgumentParser(add_help=False)
    file_parser.add_argument("--years", type=int, nargs="+", default=ALL_FILES.years)
    file_parser.add_argument("--months", type=int, nargs="+", default=ALL_FILES.months)
    file_parser.add_argument(
        "--naming", default=ALL_FILES.naming, help="default: %(default)s"
    )

    geo_parser = argparse.ArgumentParser(add_help=False)
    geo_parser.add_argument(
        "--geocodes", required=True, help="Parquet table of geocoder answers"
    )
    geo_parser.add_argument(
        "--resolver",
        metavar="MODULE:FUNCTION",
        help="connects to a geocoder; new sites are looked up and their answers kept in GEOCODES",
    )
    geo_parser.add_argument(
        "--districts", help="Parquet table of districts; default: Istanbul's"
    )

    catalog_parser = argparse.ArgumentParser(add_help=False)
    catalog_parser.add_argument(
        "--database", help="publish to this catalog database, not to folders"
    )
    catalog_parser.add_argument(
        "--format", default="parquet", help="table format within the database"
    )

    parser = argparse.ArgumentParser(prog="roadbeat", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__
        )
        command_parser.set_defaults(action=action)
        return command_parser

    subparser = add_command("ingest", _ingest, file_parser)
    subparser.add_argument("input", help="folder of monthly CSV files")
    subparser.add_argument("output", help="the pre-processed table")
    subparser = add_command("enrich", _enrich, geo_parser)
    subparser.add_argument("input", help="the pre-processed table")
    subparser.add_argument("output", help="the enriched table")
    subparser = add_command("publish", _publish, catalog_parser)
    subparser.add_argument(
        "input", help="the enriched table, or a glob pattern over its files"
    )
    subparser.add_argument("output", nargs="?", help="folder for the five tables")
    subparser = add_command("all", _all, file_parser, geo_parser, catalog_parser)
    subparser.add_argument("input", help="folder of monthly CSV files")
    subparser.add_argument("output", help="folder for pre-processed, full and reports")
    subparser = add_command("run", _run)
    subparser.add_argument(
        "job", choices=JOBS, metavar="job", help="see the command 'list'"
    )
    subparser.add_argument("input", help="folder of the input tables")
    subparser.add_argument(
        "output", nargs="?", help="folder to keep the result and the job's tables in"
    )
    subparser.add_argument(
        "--arguments",
        type=json.loads,
        default={},
        help='for the job, such as {"years": [2021]}',
    )
    subparsers.add_parser("list", help="Show the jobs that 'run' offers.")
    return parser


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load new monthly files into the pre-processed table."""
    IncrementalLoader(spark, options.input, options.output, _files(options)).run()


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    """Enrich the readings with coordinates, addresses and districts."""
    enrich(
        spark, options.input, *_load_location_lookups(spark, options), options.output
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite the detail table and the four reports."""
    publish(spark, options.input, _create_warehouse(options, options.output))


def _all(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest, enrich and publish; safe to rerun after a failure."""
    geocodes, districts = _load_location_lookups(spark, options)
    warehouse = _create_warehouse(options, f"{options.output}/reports")
    run_pipeline(
        spark,
        options.input,
        options.output,
        geocodes,
        districts,
        _files(options),
        warehouse,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on the input tables and write its result, or show it if no output is given."""
    job = JOBS[options.job]
    job_kwargs = dict(options.arguments)
    if "out_dir" in inspect.signature(job).parameters:
        job_kwargs["out_dir"] = options.output
    result = job(spark, options.input, **job_kwargs)
    if options.output:
        overwrite(result, f"{options.output}/results/{options.job}")
    else:
        result.show(truncate=40)


def _list_jobs() -> None:
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}")


def _files(options: argparse.Namespace) -> MonthlyFiles:
    return MonthlyFiles(options.years, options.months, options.naming)


def _load_location_lookups(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Geocodes, DataFrame]:
    if options.resolver:
        connect = pkgutil.resolve_name(options.resolver)
        geocodes = partial(
            resolve_sites,
            connect=connect,
            answers_dir=options.geocodes,
            retry_failed=True,
        )
    else:
        geocodes = read_with_schema(spark, options.geocodes, TABLE_SCHEMAS["geocodes"])
    if options.districts:
        return geocodes, read_with_schema(
            spark, options.districts, TABLE_SCHEMAS["districts"]
        )
    return geocodes, create_districts_table(spark)


def _create_warehouse(options: argparse.Namespace, out_dir: str | None) -> Warehouse:
    if options.database:
        return CatalogWarehouse(options.database, options.format)
    if not out_dir:
        raise SystemExit("name an output folder or a --database")
    return FolderWarehouse(out_dir)
