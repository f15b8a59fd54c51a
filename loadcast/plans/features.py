"""Feature engineering, screening and selection jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, isnotnull, row_number

from loadcast.functions.times import date_of, to_wall_clock
from loadcast.operators import correlation, features
from loadcast.operators.calendars import (
    with_calendar_features,
    with_holiday_flag,
    build_national_holidays,
    with_holiday_codes,
)
from loadcast.operators.dataset import TRAIN
from loadcast.operators.ordered import max_group_size, median_by
from loadcast.operators.rows import distinct_rows
from loadcast.plans.inputs import (
    read_features,
    read_observations,
    read_split_features,
    read_splits,
    stage_split_features,
)
from loadcast.settings import (
    MARKET_COLUMNS,
    MEASURE_COLUMNS,
    SLOTS,
    TARGET,
    WEATHER_COLUMNS,
    WEATHER_VARIABLES,
    ZONE_KEYS,
)
from loadcast.sources.landed import read_landed
from loadcast.sources.stored import write_table
from loadcast.sources.workspace import materialize


def _read_training_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_splits(spark, data_dir).filter(col("split") == TRAIN)


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the holiday, calendar, lag and temperature features, and return them with related columns as arrays."""
    column_groups = {
        "hdd": features.HDD_COLUMNS,
        "cdd": features.CDD_COLUMNS,
        "market": MARKET_COLUMNS,
        "weather": WEATHER_COLUMNS,
    }
    return write_table(read_features(spark, data_dir), output_dir, "features").select(
        "zone_id",
        "ts",
        *features.CALENDAR_COLUMNS,
        *features.LAGS,
        "temp_median",
        *(array(*columns).alias(name) for name, columns in column_groups.items()),
    )


def holiday_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag holidays, adjacent days and bridge days over each zone's full history."""
    timestamps_df = distinct_rows(
        read_landed(spark, data_dir, "load_dataset"), ["zone_id", "ts"]
    )
    return with_holiday_codes(timestamps_df, read_landed(spark, data_dir, "holidays"))


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the national holidays for every year in the market feed, flagging those present in the holiday table.

    A holiday missing from the table is forecast as a working day, so use this to see when the table needs extending.
    """
    year = F.year(date_of(to_wall_clock("ts"))).alias("year")
    calendar_df = build_national_holidays(
        distinct_rows(read_landed(spark, data_dir, "market_feed"), [year])
    )
    return with_holiday_flag(
        calendar_df, read_landed(spark, data_dir, "holidays"), ts="holiday_date"
    )


def calendar_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's mean and median load by holiday code, weekday and hour."""
    load_df = with_holiday_codes(
        read_observations(spark, data_dir, [TARGET]),
        read_landed(spark, data_dir, "holidays"),
    )
    group_keys = ["zone_id", "weekday", "hour"]
    return median_by(
        with_calendar_features(load_df),
        ["zone_id", "holiday", "weekday", "hour"],
        TARGET,
        count("*").alias("n_rows"),
        avg(TARGET).alias("mean_load"),
        group_rows=max_group_size(
            with_calendar_features(read_landed(spark, data_dir, "load_dataset")),
            group_keys,
        ),
    ).withColumnRenamed("median", "median_load")


def training_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all measures over each zone's training rows, returning each weather variable's slots as an array."""
    market_cols = (
        col("scores")[MEASURE_COLUMNS.index(name)].alias(name)
        for name in MARKET_COLUMNS
    )
    weather_cols = (
        F.slice("scores", MEASURE_COLUMNS.index(f"{name}_1") + 1, len(SLOTS)).alias(
            name
        )
        for name in WEATHER_VARIABLES
    )
    return features.compute_zscores(
        _read_training_measures(spark, data_dir), MEASURE_COLUMNS
    ).select("zone_id", "ts", *market_cols, *weather_cols)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Spearman correlation of the non-constant measures over each zone's training rows."""
    return correlation.spearman_matrix(
        _read_training_measures(spark, data_dir), MEASURE_COLUMNS
    ).filter(isnotnull("rho"))


def approx_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each weather column's Spearman correlation with load, using quantile sketches at any history length."""
    train_df = _read_training_measures(spark, data_dir)
    columns = (TARGET, *WEATHER_COLUMNS)
    landed_df = read_landed(spark, data_dir, "load_dataset")
    return (
        correlation.spearman_matrix(
            train_df,
            columns,
            TARGET,
            ZONE_KEYS,
            correlation.APPROX_RANKING,
            max_group_rows=0,
            counted=landed_df,
        )
        .filter(isnotnull("rho"))
        .select("zone_id", col("column_b").alias("feature"), "n_rows", "rho")
        .withColumn("selected", correlation.is_selected("rho"))
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each zone's features by Spearman correlation with load on its training rows."""
    train_df = read_split_features(spark, data_dir).filter(col("split") == TRAIN)
    return correlation.select_features(
        train_df, counted=read_landed(spark, data_dir, "load_dataset")
    ).drop("n_rows")


def encoded_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a model-agnostic matrix of labels and selected features for the train, holdout and horizon splits.

    Also writes ``feature_names``, which maps each zone's array positions to features and flags the categorical ones.
    """
    features_df = stage_split_features(spark, data_dir)
    selection_df = materialize(
        correlation.select_features(features_df.filter(col("split") == TRAIN))
    )
    feature_names_df = selection_df.filter("selected").select(
        "zone_id",
        (row_number().over(Window.partitionBy("zone_id").orderBy("feature")) - 1).alias(
            "position"
        ),
        "feature",
        col("feature").isin(*features.CATEGORY_CARDINALITIES).alias("is_category"),
    )
    write_table(feature_names_df, output_dir, "feature_names")
    return features.build_feature_matrix(features_df, selection_df)
