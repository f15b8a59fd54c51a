"""Forecast evaluation by weighted absolute percentage error (WAPE), and model selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    count,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from loadcast.functions.blends import DEFAULT_WEIGHTS, blend_by_hour, blend_weighted
from loadcast.functions.numeric import as_column, clip
from loadcast.operators.joins import attach, join_large
from loadcast.operators.ordered import weighted_median
from loadcast.settings import BASELINES, FOREST, MEDIAN_GBT, MODELS, ZONE_KEYS

METHODS = (*MODELS, *BASELINES, "mean", "mix")


def total_absolute_error(prediction: Column | str, actual_col: str) -> Column:
    """Return an aggregate expression for the sum of absolute errors."""
    return F.sum(F.abs(as_column(prediction) - F.col(actual_col)))


def wape_agg(prediction: Column | str, actual_col: str) -> Column:
    """Return an aggregate expression for total absolute error divided by the sum of actuals; null if that sum is 0."""
    return try_divide(total_absolute_error(prediction, actual_col), F.sum(actual_col))


def accuracy_aggs(prediction_col: str, actual_col: str) -> list[Column]:
    """Return the ``n_pairs``, ``wape`` and ``bias_mw`` aggregates. Both columns are assumed to be non-null."""
    return [
        count("*").alias("n_pairs"),
        wape_agg(prediction_col, actual_col).alias("wape"),
        avg(F.col(prediction_col) - F.col(actual_col)).alias("bias_mw"),
    ]


def align_predictions(
    df: DataFrame, *predictions: DataFrame, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Inner join ``df`` with each predictions DataFrame on timestamp and series keys."""
    for prediction_df in predictions:
        df = join_large(df, prediction_df, ["ts", *keys])
    return df


def with_blends(predictions: DataFrame) -> DataFrame:
    """Add two blends of the median GBT and the forest: ``mean`` has fixed weights, ``mix`` favours the forest at midday."""
    return predictions.withColumns({"mean": blend_weighted(), "mix": blend_by_hour()})


def unpivot_models(
    df: DataFrame,
    id_cols: Sequence[str],
    models: Sequence[str],
    model_col: str = "model",
    value_col: str = "forecast",
) -> DataFrame:
    """Unpivot model columns to one row per model, keeping nulls."""
    return df.unpivot(list(id_cols), list(models), model_col, value_col)


def compute_wape(
    df: DataFrame,
    actual_col: str,
    methods: Sequence[str],
    group_by: Sequence[Column | str] = ZONE_KEYS,
) -> DataFrame:
    """Compute ``n_rows``, the ``total`` of actuals, ``error`` and ``wape`` per group and method.

    Each method is scored on the rows where both its prediction and the actual are non-null, and is omitted if there
    are none. The data is aggregated in wide format; only the scores are unpivoted.
    """

    def build_score_struct(method: str) -> Column:
        scored_actual = when(isnotnull(method), F.col(actual_col))
        return struct(
            lit(method).alias("method"),
            count(scored_actual).alias("n_rows"),
            F.sum(scored_actual).alias("total"),
            total_absolute_error(method, actual_col).alias("error"),
        )

    aggregated = df.groupBy(*group_by).agg(
        array(*map(build_score_struct, methods)).alias("_scores")
    )
    scores = aggregated.select(*aggregated.columns[:-1], inline("_scores"))
    return scores.filter("n_rows > 0").withColumn("wape", try_divide("error", "total"))


def with_period_total(
    totals: DataFrame, col: str, partition_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the window sum of ``col`` at a coarser grain, such as zone and month, to each row of an aggregate."""
    return totals.withColumn(
        output_col, F.sum(col).over(Window.partitionBy(*partition_by))
    )


def select_best_model(
    candidates: Sequence[str], score_col: str = "wape", model_col: str = "method"
) -> Column:
    """Return an aggregate for the lowest-scoring candidate's ``model`` and ``score``, breaking ties by list order."""
    priority = array_position(lit(list(candidates)), F.col(model_col))
    entry = struct(
        F.col(score_col).alias("score"),
        priority.alias("priority"),
        F.col(model_col).alias("model"),
    )
    return F.min(when((priority > 0) & isnotnull(score_col), entry))


def find_best_blend_weights(
    predictions: DataFrame, actual_col: str, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Find, per series, the median GBT weight that minimizes the WAPE of its blend with the forest.

    A row's error is ``|gbt - forest|`` times the distance from the weight at which the blend equals the actual. The
    weighted median of those per-row weights therefore minimizes the total error, so no grid search is needed.
    """
    prediction_diff = F.col(MEDIAN_GBT) - F.col(FOREST)
    optimal_row_weight = clip(
        try_divide(F.col(actual_col) - F.col(FOREST), prediction_diff), 0.0, 1.0
    )
    weights = weighted_median(
        predictions, keys, optimal_row_weight, "weight", weight=F.abs(prediction_diff)
    )
    best_blend = blend_weighted(
        {MEDIAN_GBT: F.col("weight"), FOREST: 1 - F.col("weight")}
    )
    default_wape = wape_agg(blend_weighted(), actual_col)
    return (
        attach(predictions, weights, keys, "left")
        .fillna({"weight": DEFAULT_WEIGHTS[MEDIAN_GBT]})
        .groupBy(*keys, "weight")
        .agg(
            count("*").alias("n_rows"),
            F.sum(actual_col).alias("total"),
            default_wape.alias("default_wape"),
            least(wape_agg(best_blend, actual_col), default_wape).alias("best_wape"),
        )
        .filter("total > 0")
        .select(*keys, "n_rows", "default_wape", "best_wape", "weight")
    )
