"""Train models on split feature rows and build each zone's forecast and SHAP attributions from their predictions."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from loadcast.functions.attributions import shap_columns
from loadcast.models.encoding import (
    FeatureEncoding,
    PredictorSelection,
    fit_encoding,
    to_megawatts,
    select_predictors,
)
from loadcast.models.ensembles import BAND_QUANTILES, GlobalEnsembles
from loadcast.models.training import LEARNERS, Learner, Model, tree_table
from loadcast.operators.accuracy import (
    METHODS,
    align_predictions,
    select_best_model,
    total_absolute_error,
    compute_wape,
    wape_agg,
    with_blends,
)
from loadcast.operators.dataset import (
    HOLDOUT,
    HORIZON,
    TRAIN,
    UNUSED,
    compute_forecast_origins,
    find_known_origins,
    clean_observations,
    split_holdout,
)
from loadcast.operators.features import (
    LAGS,
    WEATHER_FEATURES,
    build_feature_subset,
    build_weather_features,
)
from loadcast.operators.joins import attach, join_large
from loadcast.operators.timeseries import filter_history
from loadcast.session import run_concurrently, tuned_for_wide_rows
from loadcast.settings import (
    BASELINES,
    CANDIDATE_MODELS,
    FOREST,
    MODELS,
    TARGET,
    TRAINING_START,
    ZONE_KEYS,
)
from loadcast.sources.files import empty_table
from loadcast.sources.schemas import TREE_NODES
from loadcast.sources.workspace import (
    materialize,
    clean_up_shuffle_files,
    releasing_shuffles,
    stage,
)

log = logging.getLogger(__name__)

# Status label for each split in the published timeline.
STATUS_BY_SPLIT = {TRAIN: "Train", HOLDOUT: "Val", HORIZON: "Forecast"}


def _filter_training_rows(df: DataFrame) -> DataFrame:
    return df.filter((col("split") == TRAIN) & isnotnull(TARGET))


@dataclass(frozen=True)
class Forecaster:
    """Fitted models that predict load in megawatts from feature rows, for zones that had training data."""

    encoding: FeatureEncoding
    models: Mapping[str, Model]
    ensembles: GlobalEnsembles

    @classmethod
    def train(
        cls,
        df: DataFrame,
        learners: Mapping[str, Learner] = LEARNERS,
        selection: PredictorSelection | None = None,
    ) -> Self:
        """Select features and fit the learners concurrently on the training split.

        An empty training split yields no trees and no predictions. See :func:`fit_encoding` for ``selection``.
        """
        spark = df.sparkSession
        train_df = _filter_training_rows(df)
        with tuned_for_wide_rows(spark):
            encoding, n_rows = fit_encoding(train_df, selection)
        predictors = list(encoding.predictors)
        log.info(
            "Fitting %d models on %d rows with %s",
            len(learners),
            n_rows,
            ", ".join(predictors),
        )
        if not n_rows:
            empty_trees = empty_table(
                spark, f"model string, tree_no int, nodes {TREE_NODES}"
            )
            return cls(encoding, {}, GlobalEnsembles(empty_trees, predictors))
        with tuned_for_wide_rows(spark):
            examples = encoding.examples(train_df, n_rows)

        def fit(name: str) -> tuple[Model, DataFrame]:
            model = learners[name](examples)
            return model, materialize(tree_table(spark, model, name, predictors))

        # Each forest training pass shuffles node statistics from every partition, and no later pass reads those files.
        with releasing_shuffles(spark):
            models, trees = zip(
                *run_concurrently(spark, [partial(fit, name) for name in learners])
            )
        return cls(
            encoding,
            dict(zip(learners, models)),
            GlobalEnsembles(reduce(DataFrame.union, trees), predictors),
        )

    def predict(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``forecast`` and ``model_output`` per row and ``model``.

        For the forest, these are the median and mean over its trees. Spark ML has no median over trees, so the
        forest's trees are traversed directly. Boosted models are scored in the JVM without moving the rows.
        """
        encoded = self.encoding.encode(df, *passthrough_cols)
        vectors = encoded.withColumn("features", array_to_vector("features"))
        gbt_cols = {"forecast": col("prediction"), "model_output": col("prediction")}
        results = [
            model.transform(vectors)
            .withColumns({"model": lit(name), **gbt_cols})
            .drop("features", "prediction")
            for name, model in self.models.items()
            if name != FOREST
        ]
        if FOREST in self.models or not results:
            results.append(
                self.ensembles.forecast(encoded.withColumn("model", lit(FOREST)))
            )
        return rescale_outputs(
            reduce(DataFrame.unionByName, results), ["forecast", "model_output"]
        )

    def band(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return the 10th, 50th and 90th percentiles of the forest's per-tree predictions."""
        return rescale_outputs(
            self.ensembles.forest_quantile(self.encoding.encode(df, *passthrough_cols)),
            list(BAND_QUANTILES),
        )

    def explain(self, df: DataFrame) -> DataFrame:
        """Return ``base_value`` and one ``<feature>_shap`` column per predictor, using each row's ``model``."""
        explained = self.ensembles.tree_shap(self.encoding.encode(df, "model"))
        shap_cols = (
            (col("scale") * coalesce(col("shap")[feature], lit(0.0))).alias(name)
            for feature, name in zip(
                self.encoding.predictors, shap_columns(self.encoding.predictors)
            )
        )
        return explained.select(
            "zone_id", "ts", to_megawatts("base_value").alias("base_value"), *shap_cols
        )


def stage_and_train(
    dataset: DataFrame,
    holidays: DataFrame,
    learners: Mapping[str, Learner] = LEARNERS,
    split: Callable[[DataFrame, DataFrame], DataFrame] = split_holdout,
) -> tuple[DataFrame, Forecaster]:
    """Train on a modelling table and stage its feature rows, excluding unselected weather features.

    Features are evaluated independently, so weather features are selected first, directly from the table. Only the
    selected ones are combined with the lag features, which are evaluated next. ``split`` assigns rows to splits given
    their zones' forecast origins.
    """
    with tuned_for_wide_rows(dataset.sparkSession):
        origins = materialize(find_known_origins(dataset))
        recent_df = filter_history(dataset, TRAINING_START)
        train_df = build_weather_features(
            split(recent_df, origins).filter(col("split") == TRAIN)
        )
        weather_selection = select_predictors(
            train_df, WEATHER_FEATURES, counted=recent_df, first_by="row_id"
        )
        features = build_feature_subset(
            dataset, holidays, [*weather_selection.predictors, *LAGS, *BASELINES]
        )
        staged_df = stage(
            split(features, origins).filter(col("split") != UNUSED), "split"
        )
        selection = select_predictors(_filter_training_rows(staged_df), LAGS).including(
            weather_selection
        )
    clean_up_shuffle_files(staged_df.sparkSession)
    return staged_df, Forecaster.train(staged_df, learners, selection)


def rescale_outputs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert the given output columns from the encoded scale to megawatts."""
    return df.withColumns({name: to_megawatts(name) for name in cols}).drop(
        "level", "scale"
    )


def build_holdout_comparison(predictions: DataFrame) -> DataFrame:
    """Pivot holdout predictions to one column for each of the three models, two blends and two baselines.

    Missing grid operator forecasts are filled with 0.
    """
    holdout = predictions.filter(col("split") == HOLDOUT).fillna({"load_forecast": 0.0})
    model_aggs = (
        F.max(when(col("model") == model, col("forecast"))).alias(model)
        for model in MODELS
    )
    return with_blends(
        holdout.groupBy("zone_id", "ts", "origin", TARGET, *BASELINES).agg(*model_aggs)
    )


def build_leaderboard(predictions: DataFrame) -> DataFrame:
    """Score every method in :func:`build_holdout_comparison` on the holdout rows that have last year's load."""
    return compute_wape(
        build_holdout_comparison(predictions.filter(isnotnull("lag_364"))),
        TARGET,
        METHODS,
    ).select(
        "zone_id",
        "method",
        "n_rows",
        col("total").alias("total_load"),
        "wape",
        when(col("method").isin(*BASELINES), col("wape")).alias("baseline_wape"),
    )


def score_holdout(predictions: DataFrame) -> DataFrame:
    """Compute total absolute ``error`` and ``wape`` per zone and model over all holdout rows."""
    return (
        predictions.filter(col("split") == HOLDOUT)
        .groupBy("zone_id", "model")
        .agg(
            count("*").alias("n_rows"),
            total_absolute_error("forecast", TARGET).alias("error"),
            wape_agg("forecast", TARGET).alias("wape"),
        )
    )


def select_champion_models(
    predictions: DataFrame, candidates: Sequence[str] = CANDIDATE_MODELS
) -> DataFrame:
    """Select the candidate ``model`` with the lowest total holdout error for each zone."""
    scores = score_holdout(predictions.filter(col("model").isin(*candidates)))
    return scores.groupBy("zone_id").agg(
        select_best_model(candidates, "error", "model")["model"].alias("model")
    )


def get_horizon_forecast(predictions: DataFrame, champions: DataFrame) -> DataFrame:
    """Return the horizon predictions of each zone's champion model, which is not refitted on the holdout rows."""
    return attach(
        predictions.filter(col("split") == HORIZON), champions, ["zone_id", "model"]
    )


def attach_attributions(
    forecast: DataFrame,
    forecaster: Forecaster,
    features: DataFrame,
    champions: DataFrame,
) -> DataFrame:
    """Add the champion model's SHAP values to each row of a horizon forecast."""
    horizon = attach(features.filter(col("split") == HORIZON), champions, ZONE_KEYS)
    return align_predictions(forecast, forecaster.explain(horizon))


def build_timeline(
    features: DataFrame, predictions: DataFrame, champions: DataFrame
) -> DataFrame:
    """Union observed training load with the champion's holdout and horizon predictions, for zones with a champion."""
    history = attach(
        features.filter(col("split") == TRAIN), champions, ZONE_KEYS
    ).withColumn("forecast", col(TARGET))
    predicted = attach(predictions, champions, ["zone_id", "model"])
    status = coalesce(
        *(
            when(col("split") == split, label)
            for split, label in STATUS_BY_SPLIT.items()
        )
    )
    columns = ("zone_id", "ts", status.alias("status"), TARGET, "forecast", "model")
    return history.select(*columns).unionByName(predicted.select(*columns))


def find_skipped_zones(dataset: DataFrame) -> DataFrame:
    """Return the zones that get no forecast, with the first applicable ``reason`` and the row count of each split."""
    loads = clean_observations(dataset, [TARGET])
    origins = materialize(compute_forecast_origins(loads))
    count_aggs = [
        count_if(col("split") == split).alias(f"n_{split}") for split in STATUS_BY_SPLIT
    ]
    split_sizes = (
        split_holdout(filter_history(loads, TRAINING_START), origins)
        .groupBy(*ZONE_KEYS)
        .agg(*count_aggs)
    )
    reason = (
        when(isnull("origin"), "no_origin")
        .when(col("n_train") == 0, "no_training_rows")
        .when(col("n_holdout") == 0, "no_holdout_rows")
        .when(col("n_horizon") == 0, "no_horizon_rows")
    )
    zones = join_large(origins, split_sizes, ZONE_KEYS, "left").fillna(
        0, split_sizes.columns[1:]
    )
    return zones.select(*ZONE_KEYS, reason.alias("reason"), *zones.columns[1:]).filter(
        isnotnull("reason")
    )
