"""Generate a short plain-language summary of each zone's daily forecast."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    format_number,
    format_string,
    isnotnull,
    lit,
    map_from_arrays,
    nullif,
    transform,
    try_divide,
    when,
)

from loadcast.functions.attributions import top_negative, top_positive
from loadcast.functions.times import DAILY, date_of, epoch_day
from loadcast.operators.explain import explanations

# Feature display names for non-technical readers. Unmapped features fall back to their column name.
FEATURE_PHRASES = {
    "hour": "the time of day",
    "weekday": "the day of the week",
    "month": "the season",
    "is_august": "the August shutdown",
    "holiday": "the holiday calendar",
    "lag_3": "demand three days earlier",
    "lag_7": "demand a week earlier",
    "lag_364": "demand a year earlier",
    "temp_median": "temperature",
    "hdd_median": "heating need",
    "cdd_median": "cooling need",
    "humidity_rh_1": "humidity",
}

MAX_NAMED_DRIVERS = 3
# Relative day-over-day changes below this threshold are reported as "level".
LEVEL_CHANGE_THRESHOLD = 0.005


def _describe_drivers(prefix: str, ranked_drivers: Column, sign: int) -> Column:
    """Build a sentence listing the drivers whose SHAP value has the given ``sign``; null if there are none."""
    phrases = map_from_arrays(
        lit(list(FEATURE_PHRASES)), lit(list(FEATURE_PHRASES.values()))
    )
    descriptions = transform(
        F.filter(ranked_drivers, lambda driver: driver["shap"] * sign > 0),
        lambda driver: format_string(
            "%s (%+,.1f MW)",
            coalesce(phrases[driver["feature"]], driver["feature"]),
            driver["shap"],
        ),
    )
    return concat(
        lit(prefix), nullif(array_join(descriptions, ", "), lit("")), lit(".")
    )


def build_daily_commentary(
    explained: DataFrame, max_drivers: int = MAX_NAMED_DRIVERS
) -> DataFrame:
    """Return total load, mean load, day-over-day change and up to four sentences of commentary per zone and day.

    Days are compared by mean load, because the first and last day of a forecast are incomplete.
    """
    prev_day_window = (
        Window.partitionBy("zone_id").orderBy(epoch_day("bucket")).rangeBetween(-1, -1)
    )
    daily_df = (
        explanations(explained.filter(isnotnull("forecast")), grains=[DAILY])
        .withColumns(
            {
                "forecast_date": date_of("bucket"),
                "mean_mw": col("forecast") / col("n_rows"),
            }
        )
        .withColumn(
            "change", try_divide("mean_mw", F.max("mean_mw").over(prev_day_window)) - 1
        )
    )
    headline = format_string(
        "Zone %d, %s: demand is forecast to average %,.0f MW, a total of %s over %d %s.",
        "zone_id",
        col("forecast_date").cast("string"),
        "mean_mw",
        format_number("forecast", 2),
        "n_rows",
        when(col("n_rows") == 1, "interval").otherwise("intervals"),
    )
    pct_change = F.abs("change") * 100
    trend = (
        when(
            F.abs("change") < LEVEL_CHANGE_THRESHOLD,
            "That is level with the day before.",
        )
        .when(
            col("change") > 0,
            format_string("That is %.1f%% above the day before.", pct_change),
        )
        .when(
            col("change") < 0,
            format_string("That is %.1f%% below the day before.", pct_change),
        )
    )
    positive_drivers = _describe_drivers(
        "Pushing it up: ", top_positive("drivers", max_drivers), 1
    )
    negative_drivers = _describe_drivers(
        "Holding it down: ", top_negative("drivers", max_drivers), -1
    )
    commentary = concat_ws(
        " ", headline, trend, positive_drivers, negative_drivers
    ).alias("commentary")
    return daily_df.select(
        "zone_id",
        "forecast_date",
        "n_rows",
        "forecast",
        "mean_mw",
        "change",
        commentary,
    )
