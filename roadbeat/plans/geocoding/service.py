"""Reverse geocoding through an external service, with responses cached per site."""

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.earth import format_coordinates
from roadbeat.operators.grouping import latest_per_key
from roadbeat.plans.core.sites import site_positions
from roadbeat.plans.geocoding.history import union_responses
from roadbeat.schema import TABLE_SCHEMAS
from roadbeat.session import concurrently
from roadbeat.sources import sinks
from roadbeat.sources.scratch import ScratchTable, resolve_output_dir
from roadbeat.sources.tables import read_or_create_table, read_table, read_tables

log = logging.getLogger(__name__)

# Maps (latitude, longitude) to addresses, most precise first. May raise.
Resolver = Callable[[float, float], Sequence[str]]


def resolve_sites(
    sites: DataFrame,
    connect: Callable[[], Resolver],
    answers_dir: str,
    *,
    retry_failed: bool = False,
    attempts: int = 1,
    pause_seconds: float = 1.0,
    connections: int | None = None,
    sites_per_step: int = 20_000,
) -> DataFrame:
    """Geocode sites with no cached response, store the results and return all responses.

    `sites` has `geohash`, `latitude` and `longitude`. It is repartitioned into `connections` tasks
    (default: one per core), each of which calls `connect` once to create its own resolver. A call
    that raises is tried up to `attempts` times in total, with exponential backoff. Responses are
    checkpointed about every `sites_per_step` sites, so a crash loses at most one step.

    `answers_dir` is a new or existing `geocodes` table. Calls that exhaust their attempts are
    recorded in its `_failed` directory and retried only with `retry_failed`. The result has one row
    per geohash, with the `geocodes` columns and a `status` of `ok`, `empty` or `failed`.
    """
    spark = sites.sparkSession
    failures_dir = f"{answers_dir}/_failed/calls"
    processed = read_or_create_table(spark, answers_dir, TABLE_SCHEMAS["geocodes"])
    if not retry_failed:
        processed = processed.union(
            read_or_create_table(spark, failures_dir, TABLE_SCHEMAS["geocodes"])
        )

    def geocode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resolver = None
        for batch in batches:
            resolver = resolver or connect()
            positions = zip(
                batch["latitude"].to_pylist(), batch["longitude"].to_pylist()
            )
            results = [
                _resolve_with_retries(resolver, position, attempts, pause_seconds)
                for position in positions
            ]
            addresses = pa.array(results, pa.list_(pa.string()))
            yield pa.record_batch({"geohash": batch["geohash"], "addresses": addresses})

    def to_result_struct(address: Column) -> Column:
        return F.struct(
            address.alias("formatted_address"), F.expr("STRING(NULL) AS place_type")
        )

    pending = ScratchTable(
        sites.select("geohash", "latitude", "longitude").join(
            processed, "geohash", "left_anti"
        )
    )
    num_steps = math.ceil(pending.count / sites_per_step)
    for step in range(num_steps):
        step_responses = ScratchTable(
            pending.rows.filter(F.pmod(F.xxhash64("geohash"), num_steps) == step)
            .repartition(
                connections or spark.sparkContext.defaultParallelism, "geohash"
            )
            .mapInArrow(geocode_batches, "geohash string, addresses array<string>")
            .select(
                "geohash",
                F.localtimestamp().alias("fetched_at"),
                F.transform("addresses", to_result_struct).alias("results"),
            )
        )
        concurrently(
            spark,
            partial(
                sinks.append,
                step_responses.rows.filter("results IS NOT NULL"),
                answers_dir,
            ),
            partial(
                sinks.append,
                step_responses.rows.filter("results IS NULL"),
                failures_dir,
            ),
        )
        step_responses.drop()
    pending.drop()

    responses = read_or_create_table(spark, answers_dir, TABLE_SCHEMAS["geocodes"])
    failures = read_or_create_table(spark, failures_dir, TABLE_SCHEMAS["geocodes"])
    calls = responses.withColumn(
        "status", F.expr("IF(size(results) > 0, 'ok', 'empty')")
    ).union(failures.withColumn("status", F.lit("failed")))
    return latest_per_key(calls, ["geohash"], ["status != 'failed'", "fetched_at"])


def _resolve_with_retries(
    resolver: Resolver,
    position: tuple[float, float],
    attempts: int,
    pause_seconds: float,
) -> list[str] | None:
    for attempt in range(attempts):
        if attempt:
            time.sleep(pause_seconds * 2 ** (attempt - 1))
        try:
            return list(resolver(*position) or [])
        except Exception as error:
            log.info("attempt %d for %s failed: %r", attempt + 1, position, error)
    return None


def find_sites_without_address(sites: DataFrame, responses: DataFrame) -> DataFrame:
    """Return sites with no address in any response, with the number of `attempts` so far."""
    lookup_stats = (
        responses.selectExpr("geohash", "lookup_id", "location IS NOT NULL AS usable")
        .distinct()
        .groupBy("geohash")
        .agg(F.count("*").alias("attempts"), F.bool_or("usable").alias("found"))
    )
    return (
        sites.join(lookup_stats, "geohash", "left")
        .filter("found IS NOT TRUE")
        .select(
            "geohash",
            format_coordinates().alias("coordinates"),
            F.expr("coalesce(attempts, 0) AS attempts"),
            "row_count",
        )
    )


def geocode_sites(
    spark: SparkSession,
    data_dir: str,
    connect: Callable[[], Resolver],
    out_dir: str | None = None,
) -> DataFrame:
    """Reverse geocode each site's mean position with a custom geocoder and store the responses."""
    sites = site_positions(read_table(spark, data_dir, "readings"))
    return resolve_sites(
        sites, connect, f"{resolve_output_dir(spark, out_dir)}/service-answers"
    )


def sites_to_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sites that still have no address, to avoid paying for duplicate API calls."""
    readings, *response_tables = read_tables(
        spark, data_dir, "readings", "geocodes", "geocode_updates"
    )
    return find_sites_without_address(
        site_positions(readings), union_responses(*response_tables)
    )
