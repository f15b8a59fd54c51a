"""Holidays, bridge days and other calendar features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    date_add,
    hour,
    inline,
    isnotnull,
    lit,
    make_date,
    struct,
    when,
)

from loadcast.functions.times import date_of, easter_sunday
from loadcast.operators.timeseries import value_at_day_offset
from loadcast.settings import ZONE_KEYS

ORDINARY, HOLIDAY, BRIDGE = 0, 1, 2
MONDAY, FRIDAY = 0, 4

# (month, day) of dates treated as holidays although they are not in the holiday table: Christmas Eve.
UNLISTED_HOLIDAYS = ((12, 24),)

# Italy's national holidays on fixed dates.
FIXED_HOLIDAYS = {
    (1, 1): "New Year's Day",
    (1, 6): "Epiphany",
    (4, 25): "Liberation Day",
    (5, 1): "Labour Day",
    (6, 2): "Republic Day",
    (8, 15): "Assumption",
    (11, 1): "All Saints' Day",
    (12, 8): "Immaculate Conception",
    (12, 25): "Christmas Day",
    (12, 26): "St Stephen's Day",
}


def build_national_holidays(years: DataFrame) -> DataFrame:
    """Build an Italian holiday table for each ``year``, for deployments that do not provide their own."""
    year = col("year")
    dates = {
        name: make_date(year, lit(month), lit(day))
        for (month, day), name in FIXED_HOLIDAYS.items()
    }
    dates |= {"Easter Sunday": col("easter"), "Easter Monday": date_add("easter", 1)}
    holidays = (
        struct(day.alias("holiday_date"), lit(name).alias("holiday_name"))
        for name, day in dates.items()
    )
    return years.withColumn("easter", easter_sunday(year)).select(
        inline(array(*holidays))
    )


def with_holiday_flag(df: DataFrame, holidays: DataFrame, ts: str = "ts") -> DataFrame:
    """Add ``listed``: 1 if the date of ``ts`` is in the holiday table, else 0.

    The distinct holiday dates are safe to broadcast because there are at most 366 per year.
    """
    dates = broadcast(
        holidays.select(col("holiday_date").alias("_listed_date")).distinct()
    )
    joined = df.join(dates, date_of(ts) == col("_listed_date"), "left")
    return joined.withColumn("listed", isnotnull("_listed_date").cast("int")).drop(
        "_listed_date"
    )


def adjacent_holiday_columns(keys: Sequence[str] = ZONE_KEYS) -> dict[str, Column]:
    """Return columns for the ``listed`` flag one day earlier and later in the series; null if that row is missing."""
    return {
        "holiday_prev": value_at_day_offset("listed", -1, keys),
        "holiday_next": value_at_day_offset("listed", 1, keys),
    }


def with_bridge_days(df: DataFrame) -> DataFrame:
    """Add the ``holiday`` code. A bridge day is a single working day between a weekend and a listed holiday."""
    weekday = F.weekday(date_of("ts"))
    is_bridge = ((weekday == MONDAY) & (col("holiday_next") == 1)) | (
        (weekday == FRIDAY) & (col("holiday_prev") == 1)
    )
    return df.withColumn(
        "holiday",
        when(col("listed") == 1, HOLIDAY).when(is_bridge, BRIDGE).otherwise(ORDINARY),
    )


def apply_holiday_overrides(
    df: DataFrame, dates: Sequence[tuple[int, int]] = UNLISTED_HOLIDAYS
) -> DataFrame:
    """Mark recurring (month, day) dates as holidays. Runs after :func:`with_bridge_days`, so it adds no bridge days."""
    is_override = (F.month(date_of("ts")) * 100 + F.day(date_of("ts"))).isin(
        [month * 100 + day for month, day in dates]
    )
    return df.withColumn(
        "holiday", when(is_override, HOLIDAY).otherwise(col("holiday"))
    )


def with_holiday_codes(
    df: DataFrame, holidays: DataFrame, keys: Sequence[str] = ZONE_KEYS
) -> DataFrame:
    """Add ``listed``, ``holiday_prev``, ``holiday_next`` and the final ``holiday`` code."""
    return apply_holiday_overrides(
        with_bridge_days(
            with_holiday_flag(df, holidays).withColumns(adjacent_holiday_columns(keys))
        )
    )


def with_holiday_lag(df: DataFrame, output_col: str = "lag_364") -> DataFrame:
    """Set ``output_col`` to last year's comparable load: the same date on holidays, otherwise the same weekday."""
    return df.withColumn(
        output_col,
        when(col("holiday") == HOLIDAY, col("lag_365")).otherwise(col("lag_364")),
    )


def with_calendar_features(df: DataFrame) -> DataFrame:
    """Add hour, weekday (Monday is 0), month, year, and flags for the holiday months of August and December."""
    day = date_of("ts")
    return df.withColumns(
        {
            "hour": hour("ts"),
            "weekday": F.weekday(day),
            "month": F.month(day),
            "year": F.year(day),
            "is_august": F.month(day) == 8,
            "is_december": F.month(day) == 12,
        }
    )
