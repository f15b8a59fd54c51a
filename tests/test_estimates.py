"""Tests for approximate results, checked against error bounds rather than exact values."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from loadcast.operators.correlation import (
    EXACT_RANKING,
    APPROX_RANKING,
    spearman_matrix,
)
from loadcast.plans import accuracy, features
from loadcast.plans.accuracy_sql import COMPARABLE_PREDICTIONS, METHOD_PREDICTIONS
from loadcast.plans.features_sql import SPEARMAN_MATRIX
from loadcast.settings import WEATHER_COLUMNS
from tests.helpers import assert_tables_equal, sql, to_spark


def assert_quantiles(row, values: np.ndarray, quantiles: dict[str, float]) -> None:
    assert row.n_values == len(values)
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)
    for name, q in quantiles.items():
        assert (values < row[name] - 1e-12).sum() <= (q + 0.002) * len(values) + 1
        assert (values <= row[name] + 1e-12).sum() >= (q - 0.002) * len(values) - 1


def test_error_quantiles(spark, data_dir):
    errors = sql(
        data_dir,
        f"SELECT method, abs(mw - y_true) / y_true AS e FROM {METHOD_PREDICTIONS} WHERE y_true > 0",
    )
    errors_by_method = dict(list(errors.to_pandas().groupby("method")["e"]))
    rows = accuracy.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row.method for row in rows) == sorted(errors_by_method)
    for row in rows:
        assert_quantiles(
            row, errors_by_method[row.method].to_numpy(), accuracy.ERROR_QUANTILES
        )


def test_blend_weight_search_minimises_wape(spark, data_dir):
    predictions_pdf = sql(
        data_dir, f"SELECT * FROM {COMPARABLE_PREDICTIONS}"
    ).to_pandas()
    predictions_by_zone = {
        zone: zone_pdf
        for zone, zone_pdf in predictions_pdf.groupby("zone_id")
        if zone_pdf["y_true"].sum() > 0
    }
    actual = accuracy.blend_weight_search(spark, data_dir).collect()
    assert sorted(row.zone_id for row in actual) == sorted(predictions_by_zone)
    for row in actual:
        gbt_pred, forest_pred, y_true = (
            predictions_by_zone[row.zone_id][["median_gbt", "forest", "y_true"]]
            .to_numpy()
            .T
        )
        preds_differ = gbt_pred != forest_pred
        breakpoints = np.clip(
            (y_true - forest_pred)[preds_differ]
            / (gbt_pred - forest_pred)[preds_differ],
            0,
            1,
        )
        weights = np.array([row.weight, 2 / 3, 0, 1, *breakpoints])[:, None]
        errors = (
            np.abs(weights * gbt_pred + (1 - weights) * forest_pred - y_true).sum(
                axis=1
            )
            / y_true.sum()
        )
        assert 0 <= row.weight <= 1 and row.n_rows == len(y_true)
        assert (row.best_wape, row.best_wape, row.default_wape) == approx(
            (errors.min(), errors[0], errors[1]), abs=1e-12
        )


def test_feature_screen_approximates_exact_correlations(spark, data_dir):
    exact_query = f"""
        SELECT zone_id, column_b AS feature, n_rows, rho FROM ({SPEARMAN_MATRIX})
        WHERE column_a = 'actual_load' AND column_b IN {WEATHER_COLUMNS}"""
    screen_pdf = features.approx_feature_screen(spark, data_dir).toPandas()
    assert (screen_pdf["selected"] == (screen_pdf["rho"].abs() > 0.2)).all()
    assert_tables_equal(
        screen_pdf.drop(columns="selected"), sql(data_dir, exact_query), tolerance=0.01
    )


@pytest.mark.parametrize(
    ("max_group_rows", "long_series", "tolerance"),
    [
        (20_000, APPROX_RANKING, 1e-12),
        (9000, EXACT_RANKING, 1e-12),
        (9000, APPROX_RANKING, 0.01),
    ],
    ids=["in one task", "by blocks", "by sketches"],
)
def test_rank_correlations_with_heavy_ties_and_narrow_ranges(
    spark, max_group_rows, long_series, tolerance
):
    rng, n = np.random.default_rng(11), 20_000
    signal = rng.normal(size=n)
    columns = {
        "smooth": signal,
        "narrow": 1e5 + 1e-6 * (signal + rng.normal(size=n)),
        "rare": np.where(signal > 3.2, signal, 0),
        "rarer": np.where(np.abs(signal) > 3.4, -signal, 0),
        "binary": (signal + rng.normal(size=n) > 0).astype(float),
    }
    ts = pd.date_range("2024-01-01", periods=n, freq="h", unit="us")
    long_series_pdf = pd.DataFrame({"zone_id": 1, "ts": ts, **columns})
    series_by_zone = {
        1: long_series_pdf,
        2: long_series_pdf.head(8000).assign(zone_id=2),
    }
    expected = {
        zone: zone_pdf[list(columns)].rank().corr()
        for zone, zone_pdf in series_by_zone.items()
    }
    input_df = to_spark(spark, pd.concat(series_by_zone.values()))
    matrix_df = spearman_matrix(
        input_df, list(columns), long_series=long_series, max_group_rows=max_group_rows
    )
    actual = {
        (row.zone_id, row.column_a, row.column_b): row.rho
        for row in matrix_df.collect()
    }
    assert len(actual) == 20
    assert actual == approx(
        {(zone, a, b): expected[zone].loc[a, b] for zone, a, b in actual}, abs=tolerance
    )
