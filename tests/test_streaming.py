"""Tests that streaming jobs reach the same final state regardless of micro-batch boundaries and restarts."""

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import StreamingQueryException

from loadcast.streaming import final_state_sql, forecasts, market, weather
from tests.helpers import (
    assert_tables_equal,
    read_landing_table,
    count_rows_written,
    sql,
    stopping_at,
)

# Maps each job to (output table, SQL for its expected final state, streaming inputs, static inputs).
STREAM_CASES = {
    weather.stream_weather_history: (
        "live_weather",
        final_state_sql.LIVE_WEATHER,
        ["weather_runs"],
        [],
    ),
    weather.stream_grid_to_sites: (
        "site_cells",
        final_state_sql.SITE_WEATHER_CELLS,
        ["weather_grid"],
        ["weather_slices", "sites"],
    ),
    market.stream_market_table: (
        "live_market",
        final_state_sql.LIVE_MARKET,
        ["market_feed"],
        [],
    ),
    market.stream_hourly_load: (
        "hourly_load",
        final_state_sql.HOURLY_LOAD,
        ["market_feed"],
        [],
    ),
    market.stream_feed_freshness: (
        "feed_status",
        final_state_sql.FEED_STATUS,
        ["market_feed"],
        [],
    ),
    forecasts.stream_forecast_errors: (
        "daily_errors",
        final_state_sql.DAILY_ERRORS,
        ["explained_forecasts", "market_feed"],
        [],
    ),
    forecasts.stream_explain_requests: (
        "answers",
        final_state_sql.ANSWERS,
        ["explain_requests"],
        ["explained_forecasts"],
    ),
}


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_final_state_is_independent_of_batching_and_restarts(
    spark, awkward_dir, landing, output_dir, job
):
    output_table, final_state_query, streaming_inputs, static_inputs = STREAM_CASES[job]
    landing.copy(awkward_dir, *static_inputs)
    for name in streaming_inputs:
        landing.table_folder(name)
    expected = sql(awkward_dir, final_state_query)
    assert_tables_equal(job(spark, landing.path, output_dir), expected.slice(0, 0))

    for name in streaming_inputs:
        input_table = read_landing_table(awkward_dir, name)
        for batch_id, row_indices in enumerate(
            np.array_split(
                np.random.default_rng(2).permutation(input_table.num_rows), 3
            )
        ):
            landing.add(name, input_table.take(row_indices))
            # Crash the first batch before the table commit, and the second after it but before the stream's own commit.
            if batch_id < 2:
                with stopping_at(
                    output_table, after_commit=batch_id == 1
                ), pytest.raises(StreamingQueryException):
                    job(spark, landing.path, output_dir)
            result_df = job(spark, landing.path, output_dir)
    assert_tables_equal(result_df, expected)
    assert_tables_equal(job(spark, landing.path, output_dir), expected)


def test_single_message_rewrites_only_one_day_of_its_zone(
    spark, sample_dir, landing, output_dir
):
    landing.copy(sample_dir, "market_feed")
    market.stream_market_table(spark, landing.path, output_dir)
    initial_counts = {
        name: count_rows_written(output_dir, name)
        for name in ("live_market", "live_market_values")
    }
    load_messages = read_landing_table(sample_dir, "market_feed").filter(
        pc.field("kind") == "actual_load"
    )
    (latest_message,) = load_messages.sort_by("fetched_at")[-1:].to_pylist()
    landing.add("market_feed", [latest_message | {"msg_id": 2**60, "mw": 1.5}])
    live_df = market.stream_market_table(spark, landing.path, output_dir)
    assert_tables_equal(live_df, sql(landing.path, final_state_sql.LIVE_MARKET))
    assert all(
        0 < count_rows_written(output_dir, name) - initial_count <= 100
        for name, initial_count in initial_counts.items()
    )
