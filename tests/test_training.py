"""Tests for trained models: holdout accuracy at full size, and structural properties with small ensembles."""

from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from loadcast.models.encoding import fit_encoding
from loadcast.models.forecasting import Forecaster
from loadcast.operators.features import CATEGORY_CARDINALITIES, LAGS
from loadcast.plans import accuracy
from loadcast.plans.features_sql import SELECT_FEATURES, SPLIT_FEATURES
from loadcast.plans.inputs import stage_split_features
from loadcast.settings import MARKET_TIME_ZONE
from loadcast.sources.stored import read_table
from tests.helpers import column, sql

BASE_COLUMNS = ["zone_id", "ts", "actual_load"]


@pytest.fixture(scope="module")
def rows(sample_dir):
    """Return the feature rows of zones with training data, with each zone's median training load as ``constant``."""
    query = f"""
        SELECT zone_id, ts, origin, split, actual_load, load_forecast, lag_364,
            median(actual_load) FILTER (split = 'train') OVER (PARTITION BY zone_id) AS constant
        FROM {SPLIT_FEATURES} QUALIFY constant IS NOT NULL"""
    return sql(sample_dir, query).to_pandas()


def compute_relative_mae(
    result_pdf: pd.DataFrame, prediction_col: str, baseline_pdf: pd.DataFrame
) -> float:
    assert np.isfinite(result_pdf[prediction_col]).all()
    joined_pdf = result_pdf.merge(baseline_pdf[["zone_id", "ts", "constant"]])
    return (joined_pdf[prediction_col] - joined_pdf["actual_load"]).abs().sum() / (
        joined_pdf["constant"] - joined_pdf["actual_load"]
    ).abs().sum()


def write_sample_with_new_zone(landing, sample_dir: str, zone_id: int) -> str:
    """Copy the raw sample tables and add a zone with only two hours of weather data and a single load reading."""
    landing.copy(
        sample_dir,
        "weather_grid",
        "weather_slices",
        "weather_runs",
        "sites",
        "market_feed",
        "holidays",
    )
    run_time = datetime(2025, 4, 7)
    noon = datetime(2025, 4, 8, 12)
    landing.add(
        "sites",
        [
            {
                "site_id": -1,
                "zone_id": zone_id,
                "slot": 1,
                "site": "New",
                "lat": 0.0,
                "lon": 0.0,
            }
        ],
    )
    for hour in (0, 1):
        valid_time = noon + timedelta(hours=hour)
        landing.add(
            "weather_runs",
            [
                {
                    "row_id": -hour,
                    "site_id": -1,
                    "valid_time": valid_time,
                    "run_time": run_time,
                }
            ],
        )
    ts = noon.replace(tzinfo=ZoneInfo(MARKET_TIME_ZONE))
    message = {
        "msg_id": -1,
        "zone_id": zone_id,
        "kind": "actual_load",
        "ts": ts,
        "mw": 5.0,
        "fetched_at": ts,
    }
    landing.add("market_feed", [message])
    return landing.path


@pytest.fixture(scope="module")
def features(spark, tiny_dir):
    return stage_split_features(spark, tiny_dir)


def test_single_zone_encoding_matches_per_zone_feature_selection(features, tiny_dir):
    expected = sql(
        tiny_dir,
        f"SELECT feature FROM ({SELECT_FEATURES}) WHERE zone_id = 5001 AND selected",
    )
    encoding, _ = fit_encoding(features.where("zone_id = 5001 AND split = 'train'"))
    assert sorted(encoding.predictors) == sorted(expected["feature"].to_pylist())


def write_short_history(landing, num_days: int) -> str:
    start = datetime(2025, 1, 1)
    rows = [
        {"row_id": day, "zone_id": 1, "ts": start + timedelta(days=day)}
        for day in range(num_days + 3)
    ]
    landing.add(
        "load_dataset",
        [
            row | {"actual_load": 50.0} if row["row_id"] < num_days else row
            for row in rows
        ],
    )
    landing.add("holidays", [])
    return landing.path


def test_categorical_features_stay_nominal_with_small_training_set(spark, landing):
    train_df = stage_split_features(spark, write_short_history(landing, 15)).where(
        "split = 'train'"
    )
    encoding, num_rows = fit_encoding(train_df)
    nominal_attrs = (
        encoding.examples(train_df, num_rows)
        .schema["features"]
        .metadata["ml_attr"]["attrs"]["nominal"]
    )
    assert (
        num_rows == 8
        and {attribute["name"]: attribute["num_vals"] for attribute in nominal_attrs}
        == CATEGORY_CARDINALITIES
    )
