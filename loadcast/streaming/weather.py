"""Streaming jobs for weather runs and grid data."""

from pyspark.sql import DataFrame, SparkSession

from loadcast.functions.times import date_of
from loadcast.operators.grid import CELL_AND_STEP, grid_in_bbox, usable_rows
from loadcast.operators.weather import newest_forecasts
from loadcast.settings import RAW_VARIABLES
from loadcast.sources.landed import read_landed, stream_landed
from loadcast.sources.stored import StoredTable, open_series_table
from loadcast.sources.workspace import resolve_output_dir
from loadcast.streaming.runner import run_available_batches

_ROUTED_KEY = ("site_id", "slice_id", *CELL_AND_STEP)


def stream_weather_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid forecast per site and time into ``live_weather``, regardless of arrival order."""
    output_dir = resolve_output_dir(spark, output_dir)
    history_table = open_series_table(
        spark, f"{output_dir}/live_weather", "valid_time", "site_id"
    )
    runs = stream_landed(spark, data_dir, "weather_runs").select(
        "site_id", "valid_time", "run_time", "row_id", *RAW_VARIABLES
    )
    return run_available_batches(
        runs, history_table, lambda batch: history_table.upsert(batch, newest_forecasts)
    )


def stream_grid_to_sites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each valid grid row to ``site_cells``, once per site whose bounding box contains it."""
    output_dir = resolve_output_dir(spark, output_dir)
    site_cells_table = StoredTable(
        spark, f"{output_dir}/site_cells", period=date_of("run_time")
    )

    def process_batch(batch: DataFrame) -> None:
        valid_rows = usable_rows(
            batch, read_landed(spark, data_dir, "weather_slices")
        ).distinct()
        site_cells = grid_in_bbox(
            valid_rows, read_landed(spark, data_dir, "sites"), spread=CELL_AND_STEP
        )
        site_cells_table.append_new(
            site_cells.select(*_ROUTED_KEY, "valid_time", *RAW_VARIABLES), _ROUTED_KEY
        )

    return run_available_batches(
        stream_landed(spark, data_dir, "weather_grid"), site_cells_table, process_batch
    )
