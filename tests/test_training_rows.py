"""Tests that training rows are selected and built with few shuffles and match the feature table. All data is synthetic."""

import pickle
from datetime import datetime, timedelta
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql.functions import size

from loadcast.functions.arrow import decode_sparse_columns, encode_sparse_array
from loadcast.models import forecasting
from loadcast.models.encoding import select_predictors
from loadcast.operators import features
from loadcast.operators.correlation import spearman_matrix
from loadcast.operators.dataset import find_known_origins, split_backtest, split_holdout
from loadcast.plans.inputs import read_dataset_and_holidays, read_features, read_origins
from loadcast.settings import TARGET
from tests.helpers import assert_tables_equal
from tests.test_sizing import get_physical_plan, patch_task_bytes


@pytest.fixture
def repeated_dir(landing):
    """Write a dataset whose load correlates with one wind column and its weekly lag, plus later duplicates that conflict."""
    start = datetime(2024, 11, 1)
    loads = [float(day % 7 * 3 + day % 2) for day in range(80)] + [None] * 3
    keys = [
        {"zone_id": 1, "ts": start + timedelta(days=day)} for day in range(len(loads))
    ]
    original_rows = [
        key | {"row_id": day, TARGET: loads[day], "u10_1": loads[day]}
        for day, key in enumerate(keys)
    ]
    duplicate_rows = [
        key | {"row_id": 100 + day, TARGET: day or None, "v10_1": day}
        for day, key in enumerate(keys)
    ]
    rows_with_gap = [
        row | {"zone_id": 2} | ({TARGET: None} if row["row_id"] == 40 else {})
        for row in original_rows + duplicate_rows
    ]
    landing.add(
        "load_dataset",
        duplicate_rows + original_rows + original_rows[5:7] + rows_with_gap,
    )
    landing.add("holidays", [])
    return landing.path


@pytest.mark.parametrize("split", [split_holdout, split_backtest])
def test_two_step_feature_selection_matches_full_feature_table(
    spark, repeated_dir, split
):
    full_df = split(
        read_features(spark, repeated_dir), read_origins(spark, repeated_dir)
    ).filter("split != 'unused'")
    with patch.object(
        forecasting.Forecaster, "train", lambda rows, learners, selection: selection
    ):
        staged_df, selection = forecasting.stage_and_train(
            *read_dataset_and_holidays(spark, repeated_dir), split=split
        )
    assert selection == select_predictors(
        full_df.filter("split = 'train' AND actual_load IS NOT NULL")
    )
    assert {"u10_1", "lag_7", "v10_1"} & set(selection.predictors) == {"u10_1", "lag_7"}
    assert_tables_equal(staged_df, full_df.select(staged_df.columns))


@pytest.mark.parametrize(
    "max_group_rows", [features.MAX_GROUP_ROWS, 5], ids=["whole zones", "long zones"]
)
def test_feature_subset_matches_full_feature_table(spark, awkward_dir, max_group_rows):
    columns = [*features.CATEGORY_CARDINALITIES, *features.LAGS, "hdd_median", "u10_1"]
    with patch.object(features, "MAX_GROUP_ROWS", max_group_rows), patch_task_bytes():
        subset_df = features.build_feature_subset(
            *read_dataset_and_holidays(spark, awkward_dir), columns
        )
    assert ("WindowGroupLimit" in get_physical_plan(subset_df)) == (max_group_rows == 5)
    assert_tables_equal(
        subset_df, read_features(spark, awkward_dir).select(subset_df.columns)
    )


def test_known_origins_match_non_null_origins_of_all_observations(spark, awkward_dir):
    dataset_df, _ = read_dataset_and_holidays(spark, awkward_dir)
    assert_tables_equal(
        find_known_origins(dataset_df), read_origins(spark, awkward_dir).dropna()
    )


@pytest.mark.parametrize(
    "max_group_rows", [1000, 100], ids=["in one task", "by blocks"]
)
def test_ranks_only_deduplicated_rows_with_non_null_target(spark, max_group_rows):
    zone_expr = "CASE WHEN id < 300 THEN 1 WHEN id < 390 THEN 2 ELSE 3 END"
    target_expr = "if(id % 7 = 0 OR id >= 390, null, id % 11)"
    df = spark.range(400).selectExpr(
        "id",
        f"{zone_expr} zone_id",
        "id div 3 ts",
        f"double({target_expr}) a",
        "id % 5 b",
        "0 c",
    )
    result_df = spearman_matrix(
        df, ["a", "b", "c"], "a", max_group_rows=max_group_rows, first_by="id"
    )
    assert_tables_equal(
        result_df,
        spearman_matrix(
            df.filter("id % 3 = 0 AND a IS NOT NULL"), ["a", "b", "c"], "a"
        ),
    )


def test_sparse_encoding_round_trip(spark):
    dense = np.zeros((4, 70))
    dense[0, [0, 63, 64]], dense[1, [5, 63, 69]] = (1.5, -2, 3), (-0.0, np.nan, np.inf)
    df = spark.createDataFrame([(row,) for row in dense.tolist()], "x array<double>")
    sparse = (
        df.select(*encode_sparse_array("x", 70))
        .withColumn("size", size("nonzero"))
        .toArrow()
    )
    indices, columns = decode_sparse_columns(sparse["present"], sparse["nonzero"])
    assert sparse["size"].to_pylist() == [3, 2, 0, 0] and indices.tolist() == [
        0,
        63,
        64,
        69,
    ]
    np.testing.assert_array_equal(list(columns), dense.T[indices])
