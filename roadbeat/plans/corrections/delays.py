"""Measure correction feed latency, which determines when a month's metrics are final."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadbeat.functions.clock import extract_time_parts, to_epoch_hour
from roadbeat.operators import histograms
from roadbeat.sources.tables import read_table

_PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99, "max_hours": 1.0}


def compute_feed_delays(updates: DataFrame) -> DataFrame:
    """Compute `messages`, `redeliveries` and delay percentiles for each event-time month.

    Delay is the number of clock hours from `date_time` to `received_at`, counted once per distinct
    message. `last_received` is the arrival time of the month's latest update.
    """
    delay = (to_epoch_hour("received_at") - to_epoch_hour()).alias("delay")
    histogram_df = (
        updates.filter("date_time IS NOT NULL")
        .groupBy("update_id", "date_time", "received_at")
        .agg(F.count("*").alias("deliveries"))
        .groupBy(*extract_time_parts("year", "month"), delay)
        .agg(
            F.expr("count(*) AS count"),
            F.expr("sum(deliveries - 1) AS redeliveries"),
            F.expr("max(received_at) AS last_received"),
        )
    )
    return (
        histograms.group_cumulative_histogram(histogram_df, ["year", "month"], "delay")
        .agg(
            F.sum("redeliveries").alias("redeliveries"),
            *(
                histograms.discrete_percentile("delay", p).alias(name)
                for name, p in _PERCENTILES.items()
            ),
            F.max("last_received").alias("last_received"),
        )
        .withColumnRenamed("row_count", "messages")
    )


def update_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly delays and redelivery counts for the correction feed."""
    return compute_feed_delays(read_table(spark, data_dir, "reading_updates"))
