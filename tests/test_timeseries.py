"""Tests that compare block-wise time series operators with pandas, using tiny blocks to exercise block boundaries."""

from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from dateutil.easter import easter
from pyspark.sql.functions import col, least, lit

from loadcast.operators import calendars, dataset, ordered, slices, timeseries
from loadcast.operators.features import add_degree_days
from loadcast.plans.features import holiday_calendar
from tests.helpers import assert_tables_equal, column, read_landing_table, to_spark

SERIES_SCHEMA = "zone_id bigint, ts timestamp_ntz, actual_load double"


def make_daily_series(spark, values, start=datetime(2024, 1, 1)):
    return spark.createDataFrame(
        [(1, start + timedelta(days=day), value) for day, value in enumerate(values)],
        SERIES_SCHEMA,
    )


@pytest.fixture(scope="module")
def holey():
    """Return three irregular series with short and very long runs of nulls, and a few timestamps off the 15-minute grid."""
    rng, zone_pdfs = np.random.default_rng(3), []
    for zone, num_rows in ((1, 400), (2, 60), (3, 1)):
        minutes = np.cumsum(
            rng.choice([15, 60, 60, 1440, 6000], num_rows)
        ) + rng.choice([0, 7], num_rows, p=[0.95, 0.05])
        a = np.where(rng.random(num_rows) < 0.3, np.nan, rng.normal(100, 30, num_rows))
        b = np.where(rng.random(num_rows) < 0.97, np.nan, rng.normal(0, 1, num_rows))
        ts = np.datetime64("2024-01-01", "us") + minutes.astype("timedelta64[m]")
        zone_pdfs.append(pd.DataFrame({"zone_id": zone, "ts": ts, "a": a, "b": b}))
    return pd.concat(zone_pdfs, ignore_index=True)


def test_row_numbers_are_consecutive_with_skewed_sort_key(spark):
    df = spark.range(3000).select(
        (col("id") % 2).alias("zone_id"),
        least(3000 - col("id"), lit(9)).alias("t"),
        "id",
    )
    expected = df.toPandas().sort_values(["t", "id"])
    expected["seq"] = expected.groupby("zone_id").cumcount() + 1
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert_tables_equal(
        ordered.with_row_number(
            to_spark(no_coalesce_session, df.toPandas()),
            ["zone_id"],
            ["t", "id"],
            "seq",
        ),
        expected,
    )


def test_median_is_exact(spark):
    rng = np.random.default_rng(5)
    values = np.concatenate(
        [rng.normal(0, 1000, 700), np.zeros(300), rng.integers(0, 4, 200), [np.nan] * 9]
    )
    input_pdf = pd.DataFrame({"zone_id": rng.geometric(0.3, len(values)), "x": values})
    expected = (
        input_pdf.dropna()
        .groupby("zone_id", as_index=False)
        .agg(median=("x", "median"))
    )
    assert_tables_equal(
        ordered.weighted_median(
            to_spark(spark, input_pdf), ["zone_id"], col("x"), "median"
        ),
        expected,
    )


def test_forward_fill(spark, holey):
    expected = holey.assign(**holey.groupby("zone_id")[["a", "b"]].ffill())
    assert_tables_equal(
        timeseries.forward_fill(to_spark(spark, holey), ["a", "b"]), expected
    )


@pytest.mark.parametrize("fill", [False, True])
def test_resample_grid(spark, holey, fill):
    expected_pdfs = []
    for zone, zone_pdf in holey.groupby("zone_id"):
        grid = pd.date_range(
            zone_pdf["ts"].min().floor("15min"),
            zone_pdf["ts"].max(),
            freq="15min",
            unit="us",
            name="ts",
        )
        values = zone_pdf.set_index("ts")[["a", "b"]].reindex(grid)
        expected_pdfs.append(
            (values.ffill() if fill else values)
            .reset_index()
            .assign(zone_id=zone, observed=grid.isin(zone_pdf["ts"]))
        )
    resampled_df = timeseries.resample_grid(
        to_spark(spark, holey), ["a", "b"], fill=fill, block_rows=50
    )
    assert_tables_equal(resampled_df, pd.concat(expected_pdfs)[resampled_df.columns])


def test_interpolate_linear(spark, holey):
    expected = holey.assign(
        **holey.groupby("zone_id")[["a", "b"]].transform(pd.Series.interpolate)
    )
    assert_tables_equal(
        timeseries.interpolate_linear(to_spark(spark, holey), ["a", "b"], block_rows=3),
        expected,
    )
    interpolated_df = timeseries.interpolate_linear(
        make_daily_series(spark, [None, 1.0, None, 3.0, None]), ["actual_load"]
    )
    assert column(interpolated_df, "actual_load") == [None, 1, 2, 3, 3]


@pytest.mark.parametrize("days", [1, 2, 30])
def test_rolling_stats(spark, holey, days):
    window = holey.set_index("ts").groupby("zone_id")["a"].rolling(f"{days}D")
    expected = holey.assign(
        n_known=window.count().to_numpy(int),
        rolling_sum=window.sum().to_numpy(),
        rolling_mean=window.mean().to_numpy(),
    )
    assert_tables_equal(
        timeseries.add_rolling_stats(to_spark(spark, holey), "a", days), expected
    )


def test_rolling_sum_keeps_precision_after_outlier_leaves_window(spark):
    rolling_df = timeseries.add_rolling_stats(
        make_daily_series(spark, [1e30, 1.0, 2.0, 4.0, 8.0]), window_days=3
    )
    assert column(rolling_df, "rolling_sum")[3:] == [7, 14]


def test_lags_use_time_offsets_not_row_offsets(spark):
    df = make_daily_series(spark, [1.0, 2.0, 3.0, 4.0, 5.0]).where(
        "actual_load not in (2, 3)"
    )
    assert column(timeseries.add_time_lags(df, lag_days=[3]), "lag_3") == [
        None,
        1,
        None,
    ]


def test_origin_is_first_null_and_horizon_optionally_includes_it(spark):
    df = make_daily_series(spark, [1.0, None, 3.0, None, None])
    origins_df = dataset.compute_forecast_origins(df)
    assert origins_df.first().origin == datetime(2024, 1, 2)
    assert dataset.last_observed(df).first().last_observed == datetime(2024, 1, 3)
    assert [
        ts.day for ts in column(dataset.filter_horizon_rows(df, origins_df), "ts")
    ] == [3, 4]
    assert [
        ts.day
        for ts in column(
            dataset.filter_horizon_rows(df, origins_df, include_origin=True), "ts"
        )
    ] == [2, 3, 4]


def test_holiday_codes_and_lags_handle_bridge_days_and_christmas_eve(spark):
    df = make_daily_series(
        spark, [float(day) for day in range(7 * 365)], datetime(2023, 1, 1)
    )
    coded_df = calendars.with_holiday_codes(
        df, calendars.build_national_holidays(spark.range(2023, 2030).toDF("year"))
    )
    rows_by_day = {
        str(row.ts.date()): row
        for row in calendars.with_holiday_lag(
            timeseries.add_time_lags(coded_df)
        ).collect()
    }
    days = [
        "2023-04-24",
        "2024-04-26",
        "2024-12-23",
        "2024-12-27",
        "2029-12-24",
        "2025-04-21",
    ]
    assert [rows_by_day[day].holiday for day in days] == [2, 2, 0, 2, 1, 1]
    assert rows_by_day["2025-04-25"].lag_364 == rows_by_day["2024-04-25"].actual_load
    assert rows_by_day["2025-04-29"].lag_364 == rows_by_day["2024-04-30"].actual_load


def test_national_holidays_match_landing_table(spark, tiny_dir):
    holidays_df = calendars.build_national_holidays(
        spark.range(2020, 2027).toDF("year")
    )
    expected_dates = read_landing_table(tiny_dir, "holidays")[
        "holiday_date"
    ].to_pylist()
    assert set(column(holidays_df, "holiday_date", "holiday_date")) == set(
        expected_dates
    )


def test_easter_dates_match_dateutil_across_centuries(spark):
    holidays_df = calendars.build_national_holidays(
        spark.range(1583, 4100).toDF("year")
    )
    easter_dates = column(
        holidays_df.where("holiday_name = 'Easter Sunday'"),
        "holiday_date",
        "holiday_date",
    )
    assert easter_dates == [easter(year) for year in range(1583, 4100)]


def test_holiday_calendar_flags_dates_missing_from_holidays_table(spark, landing):
    new_year_in_rome = datetime(2026, 12, 31, 23, tzinfo=UTC)
    landing.add("market_feed", [{"ts": new_year_in_rome}] * 2)
    landing.add("holidays", [{"holiday_date": date(2027, 3, 29)}] * 2)
    calendar = holiday_calendar(spark, landing.path).collect()
    assert len(calendar) == 12 and {row.holiday_date.year for row in calendar} == {2027}
    assert [row.holiday_name for row in calendar if row.listed] == ["Easter Monday"]


@pytest.mark.parametrize(
    ("first", "expected"),
    [
        (1, [(1, 4), (4, 7), (7, 8), (8, 8)]),
        (5, [(5, 8), (8, 8)]),
        (8, [(8, 8)]),
        (9, []),
    ],
)
def test_consecutive_date_windows_share_boundary_dates(spark, first, expected):
    windows_df = slices.split_date_windows(
        spark.range(1), lit(date(2024, 1, first)), lit(date(2024, 1, 8))
    )
    assert [
        (row.first_day.day, row.last_day.day) for row in windows_df.collect()
    ] == expected


def test_degree_days_support_custom_offset(spark):
    df = spark.createDataFrame([(283.15,)], "t double")
    assert tuple(add_degree_days(df, {"x": "t"}).first())[1:] == pytest.approx((8, 0))
    assert tuple(add_degree_days(df, {"x": "t"}, offset=0).first())[
        1:
    ] == pytest.approx((0, 258.15))
