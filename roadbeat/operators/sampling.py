"""Deterministic stratified sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadbeat.operators.lookup import Lookup
from roadbeat.sources.scratch import materialize


def sample_per_stratum(
    rows: DataFrame,
    stratum_sizes: DataFrame,
    strata: Sequence[str],
    size: int,
    seed: int = 0,
    shortlist: float | None = None,
) -> DataFrame:
    """Sample `size` rows per stratum (all rows if it has fewer), uniformly without replacement.

    `rows` must have a `row_id` that is unique even across duplicate rows, and `stratum_sizes` each
    stratum's `row_count`. The result replaces `row_id` with `weight`, the number of input rows that
    each sampled row represents.

    Each row gets a pseudo-random sort key from its id and the seed, and the lowest keys in each
    stratum are selected. As in Meng's "Scalable Simple Random Sampling" (2013), only about
    `shortlist` candidates per stratum are ranked, so the other rows are neither sorted nor
    shuffled. If any stratum has too few candidates, all are resampled with `shortlist` doubled.
    """
    stratum = F.struct(*strata).alias("_stratum")
    counts = Lookup(stratum_sizes.select(stratum, "row_count"), ["_stratum"])
    sample_size = F.least("row_count", F.lit(size))
    expected_rows, max_stratum_size = (
        counts.table.agg(F.sum(sample_size), F.max("row_count")).fillna(0).first()
    )

    sort_key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "row_id"), 11) / 2.0**53
    keyed = counts.join(
        rows.select("*", stratum, sort_key.alias("_ticket")), "inner", counts.table
    )
    rank = F.row_number().over(Window.partitionBy(*strata).orderBy("_ticket", "row_id"))
    output_cols = [
        *rows.drop("row_id").columns,
        (F.col("row_count") / sample_size).alias("weight"),
    ]
    shortlist = shortlist or size + 7 * math.sqrt(size) + 20
    while True:
        sampled = materialize(
            keyed.filter(F.col("_ticket") * F.col("row_count") < shortlist)
            .withColumn("_place", rank)
            .filter(F.col("_place") <= size)
            .select(*output_cols)
        )
        if shortlist > max_stratum_size or sampled.count() == expected_rows:
            return sampled
        shortlist *= 2
