"""Streaming jobs for published forecasts and forecast explanation requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, map_from_entries

from loadcast.functions.times import date_of, partition_period, to_utc_wall_clock
from loadcast.operators.accuracy import align_predictions, wape_agg
from loadcast.operators.explain import answer_requests, current_issue, parse_requests
from loadcast.operators.market import current_wall_clock_load, wall_clock_messages
from loadcast.plans.inputs import read_explained_forecasts
from loadcast.settings import TARGET
from loadcast.sources.landed import stream_landed
from loadcast.sources.stored import StoredTable, open_series_table
from loadcast.sources.workspace import materialize, resolve_output_dir
from loadcast.streaming.runner import run_available_batches


def _compute_daily_errors(forecasts: DataFrame, loads: DataFrame) -> DataFrame:
    return (
        align_predictions(
            loads.filter(isnotnull(TARGET)), forecasts.filter(isnotnull("forecast"))
        )
        .groupBy("zone_id", date_of("ts").alias("forecast_date"))
        .agg(count("*").alias("n_pairs"), wape_agg("forecast", TARGET).alias("wape"))
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ``daily_errors`` from the published forecast and actual load streams.

    Either side may arrive first or be revised later, and a stream-stream join cannot retract its output. Each side is
    therefore upserted into its own table, and errors are recomputed for the days on which either side changes.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    forecasts_table = open_series_table(
        spark, f"{output_dir}/daily_errors_forecasts", "ts"
    )
    loads_table = open_series_table(spark, f"{output_dir}/daily_errors_loads", "ts")
    errors_table = open_series_table(
        spark, f"{output_dir}/daily_errors", "forecast_date"
    )
    forecast_stream = stream_landed(spark, data_dir, "explained_forecasts").select(
        "zone_id", "ts", "origin", "row_id", "forecast"
    )
    load_stream = wall_clock_messages(stream_landed(spark, data_dir, "market_feed"))

    def process_batch(batch: DataFrame) -> None:
        partitions = {
            *forecasts_table.upsert(
                batch.filter(isnotnull("row_id")).select(*forecast_stream.columns),
                current_issue,
            ),
            *loads_table.upsert(
                batch.filter(isnotnull("msg_id")).select(*load_stream.columns),
                current_wall_clock_load,
            ),
        }
        errors_table.replace(
            _compute_daily_errors(
                forecasts_table.read(partitions), loads_table.read(partitions)
            ),
            partitions,
        )

    return run_available_batches(
        forecast_stream.unionByName(load_stream, allowMissingColumns=True),
        errors_table,
        process_batch,
    )


def stream_explain_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one row per request to ``answers``, deduplicating resent requests no matter how late they arrive."""
    output_dir = resolve_output_dir(spark, output_dir)
    answers_table = StoredTable(
        spark,
        f"{output_dir}/answers",
        period=partition_period(to_utc_wall_clock("asked_at")),
    )

    def process_batch(batch: DataFrame) -> None:
        requests = materialize(parse_requests(batch))
        answers = answer_requests(
            requests, read_explained_forecasts(spark, data_dir, requests)
        ).select(
            "request_id",
            "zone_id",
            "status",
            "forecast",
            map_from_entries("drivers").alias("shap"),
            "asked_at",
        )
        answers_table.append_new(answers, ["request_id"])

    return run_available_batches(
        stream_landed(spark, data_dir, "explain_requests"), answers_table, process_batch
    ).drop("asked_at")
