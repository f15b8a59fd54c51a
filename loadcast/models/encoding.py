"""Select, scale and encode the features of train/test splits as model input.

All zones share one model per family, so training parallelises over rows regardless of how large or small a zone is.
Each zone is normalised first, which leaves the model to learn the shape of demand. Feature selection and scaling are
fitted on training rows only.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import ceil
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    nullifzero,
    rint,
    sqrt,
    try_divide,
    when,
)

from loadcast.functions.numeric import clip
from loadcast.operators.correlation import is_selected, select_features
from loadcast.operators.features import (
    CATEGORY_CARDINALITIES,
    LAGS,
    NUMERIC_FEATURES,
    coded_features,
    compute_column_moments,
)
from loadcast.operators.joins import attach, join_large
from loadcast.operators.ordered import median_by
from loadcast.settings import TARGET, ZONE_KEYS
from loadcast.sources.workspace import materialize

# Labels are clipped to this many scale units from the zone's median, so a spike cannot outweigh all other rows.
MAX_LABEL = 20.0

# Labels are rounded to multiples of 1 / this value, so their sums are exact and independent of task completion order.
_LABEL_RESOLUTION = 1024

# Converts a median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_TO_STDDEV = 1.4826

# Training data uses small partitions until there are enough to occupy one machine, and large partitions beyond that.
_SMALL_PARTITION_ROWS = 32_000
_SMALL_PARTITIONS = 8
_LARGE_PARTITION_ROWS = 500_000


@dataclass(frozen=True)
class FeatureEncoding:
    """The selected predictors and per-zone scaling parameters used to encode model input."""

    predictors: Sequence[str]
    scales: DataFrame

    def encode(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Apply :func:`encode_features` with these predictors and scales."""
        return encode_features(df, self.predictors, self.scales, passthrough_columns)

    def examples(self, train_df: DataFrame, n_rows: int) -> DataFrame:
        """Build training examples (``label``, ``weight``, vector ``features``), checkpointed once for all learners.

        Bootstrap samples are drawn per partition in row order. Partitioning and order depend only on the data, so the
        fitted model is reproducible across machines. Spark ML rejects a categorical feature with more categories than
        there are rows, so zero-weight padding rows are added. The vector is computed lazily from the ``values`` array,
        so learners that take arrays skip the conversion.
        """
        zero = lit(0.0)
        label = clip(
            coalesce(try_divide(col(TARGET) - col("level"), "scale"), zero),
            -MAX_LABEL,
            MAX_LABEL,
        )
        rounded_label = rint(label * _LABEL_RESOLUTION) / _LABEL_RESOLUTION
        labeled_df = self.encode(train_df, TARGET).withColumns(
            {"label": rounded_label, "weight": lit(1.0)}
        )
        zero_columns = {
            "label": zero,
            "weight": zero,
            "features": array_repeat(zero, len(self.predictors)),
        }
        padding_df = train_df.sparkSession.range(
            0, max(CATEGORY_CARDINALITIES.values()), numPartitions=1
        ).withColumns(zero_columns)
        min_partitions = min(ceil(n_rows / _SMALL_PARTITION_ROWS), _SMALL_PARTITIONS)
        vector = array_to_vector("values").alias(
            "features", metadata=_build_vector_metadata(self.predictors)
        )
        return materialize(
            labeled_df.unionByName(padding_df, allowMissingColumns=True)
            .repartition(
                max(min_partitions, ceil(n_rows / _LARGE_PARTITION_ROWS)),
                "zone_id",
                "ts",
            )
            .sortWithinPartitions("zone_id", "ts")
            .select("label", "weight", col("features").alias("values"))
        ).select("*", vector)


@dataclass(frozen=True)
class PredictorSelection:
    """The predictors selected on a training set, its total row count, and the row count of its largest zone."""

    predictors: Sequence[str]
    n_rows: int
    zone_rows: int

    def including(self, other: Self) -> Self:
        """Return the union with another selection made on the same rows from different candidates."""
        numeric_predictors = {*self.predictors, *other.predictors} - {
            *CATEGORY_CARDINALITIES
        }
        return replace(
            self, predictors=[*CATEGORY_CARDINALITIES, *sorted(numeric_predictors)]
        )


def select_predictors(
    train_df: DataFrame,
    candidates: Sequence[str] = NUMERIC_FEATURES,
    counted: DataFrame | None = None,
    first_by: str | None = None,
) -> PredictorSelection:
    """Select the predictors shared by all zones.

    If ``counted`` provides a table to take row counts from, ``train_df`` is scanned only once.

    The selection rule of :func:`select_features` is applied once, to the pooled ranks of all zones. With ranks
    standardised within each zone, the pooled correlation can be derived from the per-zone correlations.
    """
    n_varying_rows = F.sum(when(isnotnull("rho"), col("n_rows"))).cast("double")
    pooled_rho = F.sum(col("rho") * col("n_rows")) / sqrt(
        n_varying_rows * F.sum("n_rows")
    )
    count_aggs = (F.sum("n_rows").alias("n_rows"), F.max("n_rows").alias("zone_rows"))
    by_feature = select_features(
        train_df, counted=counted, candidates=candidates, first_by=first_by
    ).groupBy("feature")
    feature_stats = by_feature.agg(
        is_selected(pooled_rho).alias("selected"), *count_aggs
    ).collect()
    predictors = [
        *CATEGORY_CARDINALITIES,
        *sorted(row.feature for row in feature_stats if row.selected),
    ]
    n_rows, max_zone_rows = (
        (feature_stats[0].n_rows, feature_stats[0].zone_rows)
        if feature_stats
        else (0, 0)
    )
    return PredictorSelection(predictors, n_rows, max_zone_rows)


def fit_encoding(
    train_df: DataFrame, selection: PredictorSelection | None = None
) -> tuple[FeatureEncoding, int]:
    """Fit feature selection and scaling, and return the encoding and the number of training rows.

    ``train_df`` is scanned several times. Given a ``selection`` made earlier on the same rows, the only feature columns
    it needs are the selected predictors.
    """
    selection = selection or select_predictors(train_df)
    scales = compute_zone_scales(train_df, selection.predictors, selection.zone_rows)
    return FeatureEncoding(selection.predictors, materialize(scales)), selection.n_rows


def _get_columns_to_scale(predictors: Sequence[str]) -> list[str]:
    return [
        TARGET,
        *(
            name
            for name in predictors
            if name not in CATEGORY_CARDINALITIES and name not in LAGS
        ),
    ]


def compute_zone_scales(
    train_df: DataFrame, predictors: Sequence[str], max_zone_rows: int
) -> DataFrame:
    """Compute each zone's load ``level`` and ``scale``, and the ``means`` and ``deviations`` of its other predictors.

    Load is scaled by its median and MAD, which are robust to spikes, falling back to the standard deviation when the
    MAD is zero. Moments are rounded to single precision to mask differences caused by summation order.
    ``max_zone_rows`` is an upper bound on the row count of any zone.
    """
    loads_df = train_df.select(*ZONE_KEYS, "ts", TARGET)
    medians_df = median_by(
        loads_df, ZONE_KEYS, TARGET, group_rows=max_zone_rows
    ).withColumnRenamed("median", "level")
    abs_deviations_df = attach(loads_df, medians_df, ZONE_KEYS).withColumn(
        "offset", F.abs(col(TARGET) - col("level"))
    )
    mad_df = median_by(
        abs_deviations_df, [*ZONE_KEYS, "level"], "offset", group_rows=max_zone_rows
    )
    moments_df = compute_column_moments(
        train_df, coded_features(_get_columns_to_scale(predictors))
    )
    rounded_moments = {
        name: col(name).cast("array<float>").cast("array<double>")
        for name in ("means", "deviations")
    }
    scale = coalesce(
        nullifzero("median") * _MAD_TO_STDDEV, col("deviations")[0], lit(0.0)
    )
    return (
        join_large(moments_df.withColumns(rounded_moments), mad_df, ZONE_KEYS)
        .withColumn("scale", scale)
        .drop("median")
    )


def encode_features(
    df: DataFrame,
    predictors: Sequence[str],
    scales: DataFrame,
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Return zone, time, ``passthrough_columns``, the zone's load ``level`` and ``scale``, and the ``features`` array.

    Categorical features keep their fixed codes and lags are scaled like load. Missing values are imputed with the
    zone's mean, or its median load for lags. Zones without training rows are dropped.
    """
    scaled_columns = _get_columns_to_scale(predictors)

    def standardise(name: str) -> Column:
        if name in LAGS:
            return expr(f"coalesce(try_divide({name} - level, scale), 0)")
        idx = scaled_columns.index(name)
        return expr(
            f"coalesce(try_divide(`{name}` - means[{idx}], deviations[{idx}]), 0)"
        )

    numeric = array(
        *(
            standardise(name)
            for name in predictors
            if name not in CATEGORY_CARDINALITIES
        )
    ).cast("array<double>")
    features = concat(coded_features(list(CATEGORY_CARDINALITIES)), numeric).alias(
        "features"
    )
    return attach(df, scales, ZONE_KEYS).select(
        "zone_id", "ts", *passthrough_columns, "level", "scale", features
    )


def to_megawatts(column_name: str) -> Column:
    """Convert a model output column back to megawatts by inverting the per-zone scaling."""
    return col("level") + col("scale") * col(column_name)


def _build_vector_metadata(predictors: Sequence[str]) -> dict:
    """Build vector metadata that marks categorical features. Spark rejects an empty nominal or numeric list."""
    attributes = defaultdict(list)
    for index, name in enumerate(predictors):
        if name in CATEGORY_CARDINALITIES:
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": CATEGORY_CARDINALITIES[name]}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    return {"ml_attr": {"num_attrs": len(predictors), "attrs": attributes}}
