"""Run a text job on a directory of tables: `python -m roadbeat.llm JOB TABLES OUTPUT`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadbeat.llm.jobs import CORPUS_JOBS
from roadbeat.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job named on the command line and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m roadbeat.llm",
        epilog="\n".join(
            f"{name:28}{job.__doc__}" for name, job in CORPUS_JOBS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=CORPUS_JOBS, metavar="job", help="one of those below"
    )
    parser.add_argument("input", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the result")
    options = parser.parse_args(argv)
    CORPUS_JOBS[options.job](spark or build_session(), options.input).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
