"""Tests for column expressions against hand-computed values."""

from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import array, col
from pytest import approx

from loadcast.functions import attributions, numeric, times, weather


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, schema, rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in spark.createDataFrame(rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_wind_speed_and_direction(evaluate):
    winds = [
        (0.0, -5.0),
        (-5.0, 0.0),
        (0.0, 5.0),
        (5.0, 0.0),
        (3.0, 4.0),
        (0.0, 0.0),
        (-0.0, -0.0),
        (None, 1.0),
    ]
    assert evaluate(weather.wind_speed("u", "v"), "u double, v double", winds) == [
        5,
        5,
        5,
        5,
        5,
        0,
        0,
        None,
    ]
    directions = evaluate(weather.wind_direction("u", "v"), "u double, v double", winds)
    assert directions == approx([0, 90, 180, 270, 216.8699, 180, 180, None])


def test_relative_humidity_is_clipped_and_preserves_nulls(evaluate):
    rows = [
        (293.15, 283.15),
        (293.15, 293.15),
        (293.15, 295.0),
        (293.15, None),
        (30.1, 30.1),
    ]
    humidity = evaluate(weather.relative_humidity("t", "d"), "t double, d double", rows)
    assert humidity == approx([52.5413, 100, 100, None, None], abs=1e-4)


def test_heating_and_cooling_degrees_preserve_nulls(evaluate):
    assert evaluate(
        weather.heating_degrees(col("c")), "c double", [10.0, 20.0, None]
    ) == [8, 0, None]
    assert evaluate(
        weather.cooling_degrees(col("c")), "c double", [20.0, 30.0, None]
    ) == [0, 5, None]


def test_finite_or_null_replaces_nan_and_infinity(evaluate):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None, -1.7e308]
    assert evaluate(numeric.finite_or_null("x"), "x double", values) == [
        1.5,
        None,
        None,
        None,
        None,
        -1.7e308,
    ]


def test_row_median_skips_nulls(evaluate):
    rows = [
        (1.0, 2.0, 4.0, 10.0, None),
        (None,) * 5,
        (None, 7.0, None, None, None),
        (5.0, 1.0, 4.0, 2.0, 3.0),
    ]
    schema = ", ".join(f"{name} double" for name in "abcde")
    assert evaluate(numeric.row_median(list("abcde")), schema, rows) == [3, None, 7, 3]


def test_sorted_quantile_interpolates(evaluate):
    arrays = [[1.0, 2.0, 4.0, 10.0], [5.0], []]
    assert evaluate(
        numeric.sorted_quantile("a", 0.1), "a array<double>", arrays
    ) == approx([1.3, 5, None])
    assert evaluate(numeric.sorted_quantile("a", 0.5), "a array<double>", arrays) == [
        3,
        5,
        None,
    ]


def test_parse_timestamp_is_strict(evaluate):
    texts = [
        "2024-02-29",
        "2024-03-10 02:30:00",
        "2023-02-29",
        "2024-1-1",
        "2024-01-01T00:00:00",
        "2024-01-01 ",
        None,
    ]
    expected = [
        datetime(2024, 2, 29),
        datetime(2024, 3, 10, 2, 30),
        None,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(times.parse_timestamp("text"), "text string", texts) == expected


def test_wall_clock_hour_repeats_when_dst_ends(evaluate):
    instants = [datetime(2024, 10, 27, hour, 30, tzinfo=UTC) for hour in (0, 1)]
    assert (
        evaluate(times.to_wall_clock("t"), "t timestamp", instants)
        == [datetime(2024, 10, 27, 2, 30)] * 2
    )
    formatted = evaluate(times.format_local_time("t"), "t timestamp", instants)
    assert formatted == ["2024-10-27 02:30:00+02:00", "2024-10-27 02:30:00+01:00"]
    formatted_st_johns = evaluate(
        times.format_local_time("t", "America/St_Johns"), "t timestamp", instants[:1]
    )
    assert formatted_st_johns == ["2024-10-26 22:00:00-02:30"]


def test_step_and_hour_truncation_ignore_session_timezone_dst(evaluate):
    timestamps = [datetime(2024, 3, 10, 2, 44, 59), datetime(1969, 12, 31, 23, 50)]
    steps = evaluate(
        times.step_start(times.step_index("t")), "t timestamp_ntz", timestamps
    )
    assert steps == [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 45)]
    hours = evaluate(times.hour_start("t"), "t timestamp_ntz", timestamps)
    assert hours == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_partition_period(evaluate):
    period_starts = array(
        *(times.partition_period("t", unit) for unit in ("day", "week", "month"))
    ).cast("array<string>")
    (actual,) = evaluate(period_starts, "t timestamp_ntz", [datetime(2025, 4, 9, 23)])
    assert actual == ["2025-04-09", "2025-04-07", "2025-04-01"]
    with pytest.raises(ValueError, match="hour"):
        times.partition_period("t", "hour")


def test_infer_grain(evaluate):
    timestamps = [
        datetime(2025, 4, 9, 0, 0, 30),
        datetime(2025, 4, 9, 7),
        datetime(2025, 4, 9, 0, 15),
        None,
    ]
    assert evaluate(times.infer_grain("t"), "t timestamp_ntz", timestamps) == [
        "daily",
        "hourly",
        "quarter_hour",
        None,
    ]


def test_top_attributions_do_not_filter_by_sign_and_break_ties_by_name(evaluate):
    attribution_array = attributions.build_attribution_array(list("dcbae"))
    schema = ", ".join(f"{name}_shap double" for name in "abcde")
    rows = [(2.0, -1.0, -3.0, -1.0, None)]
    assert evaluate(
        attributions.top_positive(attribution_array, 2)["feature"], schema, rows
    ) == [["a", "b"]]
    assert evaluate(
        attributions.top_negative(attribution_array, 9)["feature"], schema, rows
    ) == [["c", "b", "d", "a"]]
    assert evaluate(attributions.top_positive(attribution_array, 0), schema, rows) == [
        []
    ]
