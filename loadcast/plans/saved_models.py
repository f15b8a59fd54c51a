"""Inference, explanation and evaluation jobs that use each zone's saved ensembles without retraining."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    row_number,
)

from loadcast.functions.times import midnight_literal
from loadcast.models.ensembles import (
    TreeEnsembles,
    ZoneEnsembles,
    feature_importance,
    build_saved_model_inputs,
)
from loadcast.models.forecasting import select_champion_models, build_timeline
from loadcast.operators.accuracy import wape_agg
from loadcast.operators.dataset import (
    HOLDOUT,
    HORIZON,
    clean_observations,
    split_holdout,
)
from loadcast.plans.inputs import read_observations, read_origins, read_splits
from loadcast.settings import CANDIDATE_MODELS, TARGET, TRAINING_START, WEATHER_COLUMNS
from loadcast.sources.landed import read_landed
from loadcast.sources.stored import write_table
from loadcast.sources.workspace import materialize

# Round prediction interval bounds to this many decimals, so that a load exactly on a bound counts as covered.
_BAND_DECIMALS = 6


def _read_ensembles(spark: SparkSession, data_dir: str) -> TreeEnsembles:
    return ZoneEnsembles(read_landed(spark, data_dir, "model_trees"))


def _read_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_saved_model_inputs(read_observations(spark, data_dir, WEATHER_COLUMNS))


def _read_inputs_near_origin(
    spark: SparkSession, data_dir: str, condition: Column
) -> DataFrame:
    """Read model inputs with ``split`` and load. Filter before deduplicating so that only matching rows are sorted."""
    filtered_df = split_holdout(
        read_landed(spark, data_dir, "load_dataset"), read_origins(spark, data_dir)
    ).filter(condition)
    deduplicated_df = clean_observations(
        filtered_df, [TARGET, *WEATHER_COLUMNS], keep=["split"]
    )
    return materialize(build_saved_model_inputs(deduplicated_df, "split", TARGET))


def _read_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_inputs_near_origin(spark, data_dir, col("split") == HOLDOUT)
        .filter(isnotnull(TARGET))
        .drop("split")
    )


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the modelling table with each of its zone's ensembles."""
    return _read_ensembles(spark, data_dir).predict(_read_model_inputs(spark, data_dir))


def forest_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10th, 50th and 90th percentiles of the zone forest's per-tree predictions for every row."""
    return _read_ensembles(spark, data_dir).forest_quantile(
        _read_model_inputs(spark, data_dir)
    )


def tree_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact SHAP value of each feature for every ensemble and horizon row."""
    horizon_df = _read_inputs_near_origin(
        spark, data_dir, col("split") == HORIZON
    ).drop("split", TARGET)
    shap_df = _read_ensembles(spark, data_dir).tree_shap(horizon_df)
    return shap_df.select(
        "zone_id",
        "ts",
        "model",
        explode("shap").alias("feature", "shap"),
        "base_value",
        "prediction",
    )


def saved_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ensemble's features by impurity-based importance, least important first."""
    ensemble_keys = ["zone_id", "model"]
    importance_window = Window.partitionBy(*ensemble_keys).orderBy(
        F.round("importance", 9), "feature"
    )
    importance_df = feature_importance(
        read_landed(spark, data_dir, "model_trees"), ensemble_keys
    )
    return importance_df.withColumn("seq", row_number().over(importance_window))


def saved_model_timeline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each zone's best saved model on the holdout, and write history, validation and forecast as one series."""
    is_scoring_row = col("split").isin(HOLDOUT, HORIZON) & (
        col("ts") >= midnight_literal(TRAINING_START)
    )
    candidates = _read_ensembles(spark, data_dir).only(
        col("model").isin(*CANDIDATE_MODELS)
    )
    predictions_df = materialize(
        candidates.forecast(_read_inputs_near_origin(spark, data_dir, is_scoring_row))
    )
    timeline_df = build_timeline(
        read_splits(spark, data_dir, [TARGET]),
        predictions_df,
        select_champion_models(predictions_df),
    )
    output_df = timeline_df.select("zone_id", "ts", "status", "model", "forecast")
    return write_table(output_df, output_dir, "saved_model_timeline")


def forest_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the coverage and mean width of the forest's P10-P90 prediction interval on the holdout week."""
    lower_bound = F.round("q10", _BAND_DECIMALS)
    upper_bound = F.round("q90", _BAND_DECIMALS)
    return (
        _read_ensembles(spark, data_dir)
        .forest_quantile(_read_holdout(spark, data_dir))
        .groupBy("zone_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col(TARGET) < lower_bound).alias("n_below"),
            count_if(col(TARGET) > upper_bound).alias("n_above"),
            avg(col(TARGET).between(lower_bound, upper_bound).cast("int")).alias(
                "coverage"
            ),
            avg(upper_bound - lower_bound).alias("mean_width"),
        )
    )


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each boosted model's holdout WAPE after every iteration, and flag the best iteration."""
    wape_window = Window.partitionBy("zone_id", "model").orderBy(
        asc_nulls_last("wape"), "tree_no"
    )
    return (
        _read_ensembles(spark, data_dir)
        .staged_predictions(_read_holdout(spark, data_dir))
        .groupBy("zone_id", "model", "tree_no")
        .agg(wape_agg("prediction", TARGET).alias("wape"))
        .withColumn(
            "is_best", isnotnull("wape") & (row_number().over(wape_window) == 1)
        )
    )
