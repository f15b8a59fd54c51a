"""Accuracy reports on logged predictions, baselines and published forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide, when

from loadcast.functions.numeric import approx_quantiles
from loadcast.functions.times import days_ahead
from loadcast.operators import accuracy
from loadcast.operators.accuracy import METHODS
from loadcast.operators.calendars import with_calendar_features
from loadcast.operators.dataset import (
    TEST,
    compute_forecast_origins,
    filter_holdout_rows,
    split_backtest,
)
from loadcast.operators.features import LAGS, build_lag_features
from loadcast.operators.joins import join_large
from loadcast.operators.market import wall_clock_load
from loadcast.operators.rows import dedupe_first, drop_non_finite
from loadcast.operators.timeseries import add_time_lags
from loadcast.plans.inputs import read_explained_forecasts, read_observations
from loadcast.settings import (
    BACKTEST_START,
    BASELINES,
    CANDIDATE_MODELS,
    MODELS,
    TARGET,
    ZONE_KEYS,
)
from loadcast.sources.landed import read_landed

LABEL_COLUMN = "y_true"
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _read_comparable_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logged predictions and add the blends, dropping incomplete rows so all methods are scored on the same set."""
    predictions = read_landed(spark, data_dir, "model_predictions")
    return accuracy.with_blends(
        drop_non_finite(predictions, [LABEL_COLUMN, *MODELS, *BASELINES])
    )


def blended_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return model, baseline and blend predictions and the actual load in long format, for comparison charts."""
    predictions = _read_comparable_predictions(spark, data_dir)
    unpivoted = accuracy.unpivot_models(
        predictions,
        ["row_id", "zone_id", "ts"],
        [*METHODS, LABEL_COLUMN],
        "series",
        "mw",
    )
    return unpivoted.select("row_id", "series", "zone_id", "ts", "mw")


def wape_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the WAPE per zone for the three models, two blends and two baselines."""
    return accuracy.compute_wape(
        _read_comparable_predictions(spark, data_dir), LABEL_COLUMN, METHODS
    ).select("zone_id", "method", "n_rows", "wape")


def wape_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's monthly WAPE per zone and each month's contribution to the zone's overall WAPE."""
    predictions = with_calendar_features(_read_comparable_predictions(spark, data_dir))
    monthly_wape = accuracy.compute_wape(
        predictions, LABEL_COLUMN, METHODS, ["zone_id", "year", "month"]
    )
    return accuracy.with_period_total(
        monthly_wape, "total", ["zone_id", "method"], "zone_total"
    ).select(
        "zone_id",
        "year",
        "month",
        "method",
        col("total").alias("month_total"),
        "zone_total",
        "wape",
        try_divide("error", "zone_total").alias("contribution"),
    )


def wape_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each method's WAPE by hour of day across zones, to show whether the midday switch in ``mix`` helps."""
    return (
        accuracy.compute_wape(
            with_calendar_features(_read_comparable_predictions(spark, data_dir)),
            LABEL_COLUMN,
            METHODS,
            ["zone_id", "hour"],
        )
        .groupBy("hour", "method")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_zones"),
            try_divide(F.sum("error"), F.sum("total")).alias("wape"),
        )
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's lowest-WAPE model among the two forecasting candidates and among all three models."""
    best_candidate = accuracy.select_best_model(CANDIDATE_MODELS)
    best_overall = accuracy.select_best_model(MODELS)
    return (
        accuracy.compute_wape(
            _read_comparable_predictions(spark, data_dir), LABEL_COLUMN, MODELS
        )
        .groupBy("zone_id")
        .agg(
            best_candidate["model"].alias("winner"),
            best_candidate["score"].alias("winner_wape"),
            best_overall["model"].alias("best_of_three"),
            best_overall["score"].alias("best_wape"),
        )
    )


def blend_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each zone's best GBT/random forest blend weight and report the error of the fixed 2/3 weight with it."""
    return accuracy.find_best_blend_weights(
        _read_comparable_predictions(spark, data_dir), LABEL_COLUMN
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each method's absolute percentage error across zones, using a mergeable sketch."""
    positive_rows = _read_comparable_predictions(spark, data_dir).filter(
        col(LABEL_COLUMN) > 0
    )
    relative_error = F.abs(col("forecast") - col(LABEL_COLUMN)) / col(LABEL_COLUMN)
    return (
        accuracy.unpivot_models(positive_rows, [LABEL_COLUMN], METHODS, "method")
        .groupBy("method")
        .agg(
            count("*").alias("n_values"),
            *approx_quantiles(relative_error, ERROR_QUANTILES),
        )
    )


def lag_baseline_contest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the 3-day and 7-day lag baselines by WAPE on each zone's holdout week."""
    load = read_observations(spark, data_dir, [TARGET])
    lags = ["lag_3", "lag_7"]
    holdout = filter_holdout_rows(
        add_time_lags(load, lag_days=(3, 7)), compute_forecast_origins(load)
    ).dropna(subset=[TARGET, *lags])
    return (
        accuracy.compute_wape(holdout, TARGET, lags)
        .groupBy("zone_id", "n_rows")
        .agg(
            *(
                F.max(when(col("method") == lag, col("wape"))).alias(f"wape_{lag}")
                for lag in lags
            ),
            accuracy.select_best_model(lags)["model"].alias("winner"),
        )
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the grid operator's forecast and the lag baselines on regular days, holidays and bridge days."""
    observations = read_observations(spark, data_dir, [TARGET, "load_forecast"])
    lagged = build_lag_features(
        observations, read_landed(spark, data_dir, "holidays"), BACKTEST_START
    )
    test_rows = split_backtest(lagged, compute_forecast_origins(observations)).filter(
        col("split") == TEST
    )
    return accuracy.compute_wape(
        test_rows, TARGET, ["load_forecast", *LAGS], [*ZONE_KEYS, "holiday"]
    ).drop("total", "error")


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every published forecast against the actual load, by zone and lead day."""
    forecasts = dedupe_first(
        read_landed(spark, data_dir, "explained_forecasts"),
        ["ts", "zone_id", "origin"],
        ["row_id"],
    )
    load = wall_clock_load(read_landed(spark, data_dir, "market_feed")).filter(
        isnotnull(TARGET)
    )
    return (
        accuracy.align_predictions(load, drop_non_finite(forecasts, ["forecast"]))
        .groupBy("zone_id", days_ahead("ts", "origin").alias("lead_day"))
        .agg(*accuracy.accuracy_aggs("forecast", TARGET))
    )


def forecast_vs_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each published forecast value with the grid operator's, the only check available before actuals arrive."""
    operator_forecast = wall_clock_load(
        read_landed(spark, data_dir, "market_feed"), "load_forecast"
    )
    return (
        join_large(
            read_explained_forecasts(spark, data_dir),
            operator_forecast,
            ["ts", "zone_id"],
            "left",
        )
        .select("zone_id", "ts", "origin", "forecast", "load_forecast")
        .withColumn("difference_mw", col("forecast") - col("load_forecast"))
    )
