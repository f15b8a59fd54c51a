"""Streaming jobs for the market feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from loadcast.functions.times import to_utc_wall_clock
from loadcast.operators.market import (
    pivot_to_revisions,
    current_values,
    compute_feed_freshness,
    hourly_load,
    join_market,
    latest_revisions,
    filter_series_messages,
)
from loadcast.operators.rows import dedupe_first
from loadcast.settings import TARGET
from loadcast.sources.landed import stream_landed
from loadcast.sources.stored import StoredTable, open_series_table
from loadcast.sources.workspace import resolve_output_dir
from loadcast.streaming.runner import run_available_batches

_Transform = Callable[[DataFrame], DataFrame]


def _upsert_and_derive(
    messages: DataFrame,
    output_dir: str | None,
    table_name: str,
    deduplicate: _Transform,
    derive: _Transform,
    time_column: str,
    row_wise: bool = False,
) -> DataFrame:
    """Upsert messages into ``<table_name>_values`` and recompute ``table_name`` with ``derive`` for the affected days.

    ``deduplicate`` returns rows range-partitioned by time, and a ``row_wise`` derivation preserves that stored layout.
    """
    spark = messages.sparkSession
    output_dir = resolve_output_dir(spark, output_dir)
    values_table = open_series_table(
        spark, f"{output_dir}/{table_name}_values", to_utc_wall_clock("ts"), ranged=True
    )
    derived_table = open_series_table(
        spark,
        f"{output_dir}/{table_name}",
        to_utc_wall_clock(time_column),
        ranged=row_wise,
    )

    def process_batch(batch: DataFrame) -> None:
        partitions = values_table.upsert(batch, deduplicate)
        derived_table.replace(derive(values_table.read(partitions)), partitions)

    return run_available_batches(messages, derived_table, process_batch)


def stream_market_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain ``live_market``, the joined market table, without rescanning the full feed."""
    revisions = pivot_to_revisions(
        filter_series_messages(stream_landed(spark, data_dir, "market_feed"))
    )
    return _upsert_and_derive(
        revisions,
        output_dir,
        "live_market",
        latest_revisions,
        join_market,
        "ts",
        row_wise=True,
    )


def stream_hourly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``hourly_load``; late or revised values update their hourly aggregate regardless of its age."""
    messages = filter_series_messages(
        stream_landed(spark, data_dir, "market_feed"), [TARGET]
    )
    return _upsert_and_derive(
        messages, output_dir, "hourly_load", current_values, hourly_load, "hour_start"
    )


def stream_feed_freshness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``feed_status``, which tracks data freshness per zone and series.

    The running totals are held in streaming state, six rows per zone. They increase monotonically, so the version with
    the highest row count is the latest.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    status_table = StoredTable(spark, f"{output_dir}/feed_status")

    def get_latest_status(versions: DataFrame) -> DataFrame:
        return dedupe_first(versions, ["zone_id", "series"], [desc("n_rows")])

    totals = compute_feed_freshness(
        filter_series_messages(stream_landed(spark, data_dir, "market_feed"))
    )
    return run_available_batches(
        totals,
        status_table,
        lambda batch: status_table.upsert(batch, get_latest_status),
    )
