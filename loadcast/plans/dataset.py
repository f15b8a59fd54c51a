"""Jobs and reports on the modelling table: export, imputation, forecast origins, splits and level rescaling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, when

from loadcast.functions.numeric import finite_columns, null_count
from loadcast.operators import dataset, timeseries
from loadcast.operators.joins import attach
from loadcast.operators.ordered import with_row_number
from loadcast.plans.inputs import read_observations, read_origins, read_splits
from loadcast.settings import (
    MARKET_COLUMNS,
    MARKET_HISTORY_START,
    MEASURE_COLUMNS,
    TARGET,
    TRAINING_START,
    WEATHER_COLUMNS,
    ZONE_KEYS,
)
from loadcast.sources.landed import read_landed
from loadcast.sources.stored import write_table
from loadcast.sources.workspace import materialize


def dataset_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all rows to CSV, numbered and sorted within each zone, and return the data read back from the export."""
    id_cols = ["row_id", "zone_id", "ts", "seq"]
    numbered = with_row_number(
        read_landed(spark, data_dir, "load_dataset"), ZONE_KEYS, ["ts", "row_id"], "seq"
    )
    df = (
        numbered.sortWithinPartitions("zone_id", "seq")
        .select(*id_cols, *MEASURE_COLUMNS)
        .withColumns(finite_columns(MEASURE_COLUMNS))
    )
    exported = write_table(df, output_dir, "dataset_export", "csv")
    return exported.select(
        *id_cols, *MARKET_COLUMNS, array(*WEATHER_COLUMNS).alias("weather")
    )


def _with_null_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_holes", null_count(MARKET_COLUMNS))


def _with_fill_count(filled: DataFrame) -> DataFrame:
    return filled.withColumn(
        "n_filled", col("n_holes") - null_count(MARKET_COLUMNS)
    ).drop("n_holes")


def repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing historical load, wind and solar values with cubic splines, leaving future values null."""
    df = read_landed(spark, data_dir, "load_dataset").select(
        "row_id", "zone_id", "ts", *MARKET_COLUMNS
    )
    with_null_counts = _with_null_count(df.withColumns(finite_columns(MARKET_COLUMNS)))
    return _with_fill_count(
        dataset.repair_history(with_null_counts, order=["ts", "row_id"])
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each zone's market series by linear interpolation."""
    with_null_counts = _with_null_count(
        read_observations(spark, data_dir, MARKET_COLUMNS)
    )
    return _with_fill_count(
        timeseries.interpolate_linear(with_null_counts, MARKET_COLUMNS)
    )


def forecast_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's forecast origin and how many later load observations an early gap would exclude."""
    load = read_observations(spark, data_dir, [TARGET])
    return (
        attach(load, dataset.compute_forecast_origins(load), ZONE_KEYS, "left")
        .groupBy("zone_id", "origin")
        .agg(
            dataset.last_known_target_time().alias("last_observed"),
            count("*").alias("n_rows"),
            count(when(col("ts") > col("origin"), col(TARGET))).alias("n_known_after"),
        )
    )


def split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's rows into training, holdout week and three-day horizon, relative to its forecast origin."""
    return read_splits(spark, data_dir, [TARGET]).select(
        "zone_id", "ts", "origin", "split", TARGET
    )


def split_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each zone's rows into training and test sets at the backtest start date."""
    history = timeseries.filter_history(
        read_observations(spark, data_dir, [TARGET]), TRAINING_START
    )
    return dataset.split_backtest(history, read_origins(spark, data_dir)).select(
        "zone_id", "ts", "split", TARGET
    )


def _read_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeseries.filter_history(
        read_observations(spark, data_dir, [TARGET]), MARKET_HISTORY_START
    )


def rolling_year_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 365-day sum and mean of load at each timestamp."""
    return timeseries.add_rolling_stats(_read_load_history(spark, data_dir)).drop(
        TARGET
    )


def level_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale load by the ratio of its trailing 365-day sum to the same sum just before the forecast origin."""
    load = materialize(_read_load_history(spark, data_dir))
    rescaled = timeseries.level_rescale(
        load, dataset.compute_forecast_origins(load), name="rescaled_load"
    )
    return rescaled.select(
        "zone_id", "ts", TARGET, "rolling_sum", "anchor_sum", "rescaled_load"
    )
