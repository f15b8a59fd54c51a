"""Tests that compare block-wise splines, and the jobs that use them, with a single dense solve per series."""

import numpy as np
import pandas as pd
import pytest

from loadcast.operators.dataset import REPAIRED_COLUMNS
from loadcast.plans import dataset
from loadcast.plans.common_sql import finite_or_null
from loadcast.settings import MARKET_COLUMNS, SLOTS, WEATHER_VARIABLES
from tests.brute_force import fill_load_gaps, upsample_weather
from tests.helpers import assert_tables_equal, read_landing_table, sql

TOLERANCE = 1e-7


@pytest.fixture(scope="module")
def uneven():
    """Return a series and its value column names, covering dense, sparse, long-gap, too-short-to-fill and all-null cases."""
    rng, num_rows = np.random.default_rng(7), 1500
    position = np.arange(num_rows)
    non_null_masks = {
        "dense": rng.random(num_rows) < 0.9,
        "sparse": rng.random(num_rows) < 0.1,
        "interrupted": (position > 30)
        & ((position < 300) | (position > 1100))
        & (position < 1400),
        "short": np.isin(position, [5, 700, 1490]),
        "four": np.isin(position, [5, 6, 700, 1490]),
        "empty": position < 0,
    }
    ts = pd.date_range("2024-03-01", periods=num_rows, freq="15min", unit="us")
    columns = {
        name: np.where(mask, rng.normal(1e5, 500, num_rows), np.nan)
        for name, mask in non_null_masks.items()
    }
    return pd.DataFrame({"zone_id": 1, "ts": ts, **columns}), list(columns)


def pivot_by_zone(history_pdf: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    site_weather_pdf = upsample_weather(history_pdf, WEATHER_VARIABLES).merge(
        read_landing_table(data_dir, "sites").to_pandas()
    )
    means_pdf = (
        site_weather_pdf.groupby(["zone_id", "ts", "slot"])[list(WEATHER_VARIABLES)]
        .mean()
        .unstack()
    )
    slot_arrays = {
        name: means_pdf[name].reindex(columns=SLOTS).to_numpy().tolist()
        for name in WEATHER_VARIABLES
    }
    return pd.DataFrame(slot_arrays, means_pdf.index).reset_index()


def test_repair_history(spark, data_dir):
    input_pdf = sql(
        data_dir,
        f"SELECT row_id, zone_id, ts, {finite_or_null(MARKET_COLUMNS)} FROM load_dataset",
    ).to_pandas()
    expected = fill_load_gaps(
        input_pdf.assign(n_filled=input_pdf.isna().sum(axis=1)),
        ["ts", "row_id"],
        REPAIRED_COLUMNS,
    )
    expected["n_filled"] -= expected.isna().sum(axis=1)
    assert expected["n_filled"].any()
    assert_tables_equal(dataset.repair_history(spark, data_dir), expected, TOLERANCE)
