"""Cleaned views of the landed tables, shared as inputs by several jobs."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from loadcast.operators.dataset import (
    compute_forecast_origins,
    clean_observations,
    split_holdout,
)
from loadcast.operators.explain import asked_about, current_issue
from loadcast.operators.features import build_features, build_split_features
from loadcast.operators.timeseries import filter_history
from loadcast.operators.weather import newest_forecasts
from loadcast.session import tuned_for_wide_rows
from loadcast.settings import MEASURE_COLUMNS, TARGET, TRAINING_START
from loadcast.sources.files import scan_ignoring_corrupt_files, find_corrupt_files
from loadcast.sources.landed import get_landed_paths, get_landed_schema, read_landed
from loadcast.sources.stored import write_table
from loadcast.sources.workspace import stage


def read_grid_and_slices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the weather grid, ignoring corrupt files, and the slice download attempts. Either table may be missing."""
    grid_df = scan_ignoring_corrupt_files(
        spark,
        get_landed_paths(spark, data_dir, "weather_grid"),
        get_landed_schema("weather_grid"),
    )
    return grid_df, read_landed(spark, data_dir, "weather_slices", optional=True)


def report_skipped_input(
    spark: SparkSession, data_dir: str, grid_paths: list[str], output_dir: str | None
) -> set[str]:
    """Write failed slices and the corrupt files in ``grid_paths`` to ``skipped_input``. Return the corrupt files."""
    slices_df = read_landed(spark, data_dir, "weather_slices", optional=True)
    failed_slices_df = slices_df.filter(col("status") != "ok").withColumn(
        "reason", lit("failed_slice")
    )
    corrupt_files = find_corrupt_files(
        spark, grid_paths, get_landed_schema("weather_grid")
    )
    arrow_table = pa.table(
        {"file": [*corrupt_files], "rows_read": [*corrupt_files.values()]}
    )
    corrupt_files_df = spark.createDataFrame(
        arrow_table, "file string, rows_read long"
    ).withColumn("reason", lit("unreadable_file"))
    write_table(
        failed_slices_df.unionByName(corrupt_files_df, allowMissingColumns=True),
        output_dir,
        "skipped_input",
    )
    return set(corrupt_files)


def read_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the weather history, keeping the latest usable forecast per site and valid time."""
    return newest_forecasts(read_landed(spark, data_dir, "weather_runs"))


def read_observations(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Read the modelling table, deduplicated to one row per zone and timestamp."""
    return clean_observations(read_landed(spark, data_dir, "load_dataset"), measures)


def read_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's forecast origin. The target is the only measure read."""
    return compute_forecast_origins(read_observations(spark, data_dir, [TARGET]))


def read_splits(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Read the observations since ``TRAINING_START``, adding the zone's ``origin`` and each row's ``split``."""
    recent_df = filter_history(
        read_observations(spark, data_dir, measures), TRAINING_START
    )
    return split_holdout(recent_df, read_origins(spark, data_dir))


def read_dataset_and_holidays(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the load dataset and the holiday table, the two inputs to feature engineering."""
    return read_landed(spark, data_dir, "load_dataset"), read_landed(
        spark, data_dir, "holidays"
    )


def read_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features from the modelling table, with one column per feature."""
    return build_features(*read_dataset_and_holidays(spark, data_dir))


def read_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature rows for the train, holdout and horizon splits."""
    return build_split_features(*read_dataset_and_holidays(spark, data_dir))


def stage_split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the result of :func:`read_split_features` so that multi-pass jobs compute it only once."""
    with tuned_for_wide_rows(spark):
        return stage(read_split_features(spark, data_dir), "split")


def read_explained_forecasts(
    spark: SparkSession, data_dir: str, requests_df: DataFrame | None = None
) -> DataFrame:
    """Read the current published forecast for each zone and timestamp.

    If ``requests_df`` is given, only the requested days are guaranteed to be included.
    """
    published_df = read_landed(spark, data_dir, "explained_forecasts")
    return current_issue(
        published_df if requests_df is None else asked_about(published_df, requests_df)
    )
