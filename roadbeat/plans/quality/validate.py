"""Row-level validation rules for readings."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.earth import has_known_position
from roadbeat.functions.geohash import is_valid_geohash
from roadbeat.schema import MEASURES, YEARS
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.scratch import resolve_output_dir
from roadbeat.sources.tables import read_table


def build_standard_rules(years: Sequence[int] = YEARS) -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a reading violates the rule."""

    def is_false_or_null(condition: Column) -> Column:
        return ~condition.eqNullSafe(True)

    return {
        "bad_time": is_false_or_null(F.year("date_time").isin(*years)),
        "bad_geohash": is_false_or_null(is_valid_geohash()),
        "bad_position": is_false_or_null(has_known_position()),
        "missing_measure": F.expr(" OR ".join(f"{name} IS NULL" for name in MEASURES)),
        "negative_measure": F.expr(" OR ".join(f"{name} < 0" for name in MEASURES)),
        "speed_order": F.expr(
            "minimum_speed IS NOT NULL AND maximum_speed IS NOT NULL"
            " AND average_speed NOT BETWEEN minimum_speed AND maximum_speed"
        ),
    }


def is_valid(rules: Mapping[str, Column]) -> Column:
    """Return a predicate that is true when a reading violates none of the rules."""
    return ~reduce(operator.or_, rules.values()).eqNullSafe(True)


def validate_and_quarantine(
    readings: DataFrame,
    rules: Mapping[str, Column],
    valid_dir: str,
    quarantine_dir: str,
) -> DataFrame:
    """Write the valid readings and quarantine the invalid ones with their `broken_rules`.

    Returns the `violations` per rule and source file, counted from the written rows.
    """
    # `concat_ws` plus `split` drops nulls like `array_compact`, but supports codegen.
    broken_rules = F.split(
        F.concat_ws(",", *(F.when(violated, name) for name, violated in rules.items())),
        ",",
    )
    invalid = readings.filter(~is_valid(rules)).withColumn("broken_rules", broken_rules)
    valid, quarantined = concurrently(
        readings.sparkSession,
        lambda: sinks.overwrite(readings.filter(is_valid(rules)), valid_dir),
        lambda: sinks.overwrite(invalid, quarantine_dir),
    )
    return (
        quarantined.unionByName(valid, allowMissingColumns=True)
        .groupBy("source_file")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.count_if(F.array_contains("broken_rules", name)).alias(name)
                for name in rules
            ),
        )
        .unpivot(["source_file", "row_count"], list(rules), "rule", "violations")
        .select("source_file", "rule", "violations", "row_count")
    )


def validate_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split readings into valid and invalid tables and count violations per file and rule."""
    base_dir = resolve_output_dir(spark, out_dir)
    readings = read_table(spark, data_dir, "readings")
    return validate_and_quarantine(
        readings,
        build_standard_rules(),
        f"{base_dir}/valid-readings",
        f"{base_dir}/invalid-readings",
    )
