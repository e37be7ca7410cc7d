"""Naming convention and reader for the publisher's monthly CSV files."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from roadbeat.functions.csv_fields import is_blank, typed, with_field_texts
from roadbeat.schema import MONTHLY_FILE_SCHEMA, YEARS
from roadbeat.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

_PERIOD_PATTERN = "[0-9]{4}(?:0[1-9]|1[0-2])"


@dataclass(frozen=True)
class MonthlyFiles:
    """Selects monthly files by name for the given `months` in each of `years`.

    In the `naming` template, `YYYYMM` is the period and the optional `NN` is a two-digit sequence
    number within it. Names must match exactly, which excludes temporary files such as `*.csv.tmp`.
    """

    years: Sequence[int] = YEARS
    months: Sequence[int] = range(1, 13)
    naming: str = "traffic_YYYYMM_NN.csv"

    def __post_init__(self) -> None:
        if self.naming.count("YYYYMM") != 1 or not re.fullmatch(
            r"[\w.-]+", self.naming, re.ASCII
        ):
            raise ValueError(
                f"naming must be a plain file name with one YYYYMM: {self.naming!r}"
            )
        if not self.periods or not all(1 <= month <= 12 for month in self.months):
            raise ValueError("choose at least one year, and months from 1 to 12")

    @property
    def periods(self) -> list[str]:
        """The selected months as sorted `YYYYMM` strings."""
        return sorted(
            {f"{year:04}{month:02}" for year in self.years for month in self.months}
        )

    @property
    def glob(self) -> str:
        """A Hadoop glob that matches the selected files."""
        periods = "{" + ",".join(self.periods) + "}"
        return self.naming.replace("YYYYMM", periods).replace("NN", "[0-9][0-9]")

    def landed_in(self, spark: SparkSession, landing_dir: str) -> list[str]:
        """List the selected file names in `landing_dir` and log a warning per missing month."""
        filesystem = FileSystem(spark, landing_dir)
        if not filesystem.exists(landing_dir):
            raise FileNotFoundError(f"there is no landing folder {landing_dir}")
        names = list(
            filter(
                re.compile(self._chosen).fullmatch, filesystem.list_names(landing_dir)
            )
        )
        for period in sorted(set(self.periods).difference(self.by_period(names))):
            log.warning(
                "no file %s in %s", self.naming.replace("YYYYMM", period), landing_dir
            )
        return names

    def by_period(self, names: Sequence[str]) -> dict[str, list[str]]:
        """Group selected file names by their `YYYYMM` period, in chronological order."""
        start = self.naming.index("YYYYMM")
        get_period = itemgetter(slice(start, start + 6))
        groups = groupby(sorted(names, key=get_period), get_period)
        return {period: list(file_names) for period, file_names in groups}

    def lines_of(self, lines: DataFrame) -> DataFrame:
        """Filter `lines` to rows whose `file_name` matches the selected files."""
        name = F.col("file_name")
        min_name = self.naming.replace("YYYYMM", self.periods[0]).replace("NN", "00")
        max_name = self.naming.replace("YYYYMM", self.periods[-1]).replace("NN", "99")
        # The range predicate is redundant, but lets a Parquet scan skip whole row groups.
        return lines.filter(
            name.between(min_name, max_name) & name.rlike(rf"\A{self._chosen}\z")
        )

    def is_regular(self, column: str) -> Column:
        """Check whether `column` matches the naming template for any month, selected or not."""
        return F.col(column).rlike(rf"\A{self._pattern(_PERIOD_PATTERN)}\z")

    def period_of(self, column: str) -> Column:
        """Extract `YYYYMM` from file names that match the naming template; null otherwise."""
        return F.when(
            self.is_regular(column),
            F.substring(column, self.naming.index("YYYYMM") + 1, 6),
        )

    @property
    def _chosen(self) -> str:
        years = "|".join(f"{year:04}" for year in self.years)
        months = "|".join(f"{month:02}" for month in self.months)
        return self._pattern(f"(?:{years})(?:{months})")

    def _pattern(self, period_regex: str) -> str:
        return (
            re.escape(self.naming)
            .replace("YYYYMM", period_regex)
            .replace("NN", "[0-9]{2}")
        )


ALL_FILES = MonthlyFiles()


def read_monthly_files(
    reader: DataFrameReader | DataStreamReader, paths: list[str] | str
) -> DataFrame:
    """Read a list of files or a directory in a single batch or streaming scan.

    Fields are parsed by position and malformed values become null, so every non-blank line yields
    a row, including headers. Returns the source columns with lowercase names, then `source_file`.

    Lines are read as text because Spark's CSV reader fails on lines with too many fields.
    """
    columns = ("value AS line_text", "_metadata.file_name AS source_file")
    raw_fields = with_field_texts(
        reader.text(paths).selectExpr(*columns).filter(~is_blank())
    )
    return raw_fields.select(
        *(typed(name.lower()) for name in MONTHLY_FILE_SCHEMA.names), "source_file"
    )
