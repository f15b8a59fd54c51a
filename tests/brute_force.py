"""Brute-force reference implementations of calculations that cannot be expressed in SQL."""

from itertools import combinations
from math import comb, isfinite

import numpy as np
import pandas as pd


def interpolate_dense_spline(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fill interior NaNs in ``y`` with a not-a-knot spline, solving one dense linear system for all knot slopes."""
    x = np.asarray(x, float)
    filled = np.array(y, float)
    known = ~np.isnan(filled)
    knots = x[known]
    values = filled[known]
    n = known.sum()
    if n < 4:
        return filled
    gaps = ~known & (x > knots[0]) & (x < knots[-1])
    if not gaps.any():
        return filled
    h = np.diff(knots)
    secant = np.diff(values) / np.diff(knots)
    matrix, rhs = np.zeros((n, n)), np.zeros(n)
    for i in range(1, n - 1):
        matrix[i, i - 1 : i + 2] = h[i], 2 * (h[i - 1] + h[i]), h[i - 1]
        rhs[i] = 3 * (h[i] * secant[i - 1] + h[i - 1] * secant[i])
    for row, i in ((0, 0), (n - 1, n - 3)):
        left, right = 1 / h[i] ** 2, 1 / h[i + 1] ** 2
        matrix[row, i : i + 3] = left, left - right, -right
        rhs[row] = 2 * (secant[i] * left - secant[i + 1] * right)
    slopes = np.linalg.solve(matrix, rhs)
    i = np.searchsorted(knots, x[gaps]) - 1
    t = (x[gaps] - knots[i]) / h[i]
    correction = (slopes[i] - secant[i]) * (1 - t) - (slopes[i + 1] - secant[i]) * t
    filled[gaps] = values[i] + h[i] * t * (secant[i] + (1 - t) * correction)
    return filled


def upsample_weather(history: pd.DataFrame, variables) -> pd.DataFrame:
    """Resample each site's rows to 15-minute intervals, filling gaps with :func:`interpolate_dense_spline`."""
    site_frames = []
    for site, rows in history.groupby("site_id"):
        grid = pd.date_range(
            rows["valid_time"].min().floor("15min"),
            rows["valid_time"].max(),
            freq="15min",
            unit="us",
        )
        reindexed = rows.set_index("valid_time").reindex(grid)
        filled = {
            name: interpolate_dense_spline(np.arange(len(grid)), reindexed[name])
            for name in variables
        }
        site_frames.append(
            pd.DataFrame(
                {
                    "site_id": site,
                    "ts": grid,
                    "observed": grid.isin(rows["valid_time"]),
                    **filled,
                }
            )
        )
    return pd.concat(site_frames, ignore_index=True)


def fill_load_gaps(rows: pd.DataFrame, order_by: list[str], columns) -> pd.DataFrame:
    """Fill each zone's gaps up to its last non-null load, using :func:`interpolate_dense_spline` over row number."""
    rows = rows.sort_values(order_by, ignore_index=True)
    for _, zone_rows in rows.groupby("zone_id"):
        history = zone_rows[
            zone_rows["ts"]
            <= zone_rows.loc[zone_rows["actual_load"].notna(), "ts"].max()
        ]
        for name in columns:
            rows.loc[history.index, name] = interpolate_dense_spline(
                np.arange(len(history)), history[name]
            )
    return rows


def _goes_left(node: dict, row: dict) -> bool:
    value = row.get(node["feature"])
    if value is None or not isfinite(value):
        return node["missing_left"]
    return (
        value <= node["threshold"]
        if node.get("categories") is None
        else value in node["categories"]
    )


def compute_coalition_values(
    nodes: list[dict], rows: list[dict]
) -> dict[frozenset, np.ndarray]:
    """Return the tree's expected output per row, conditioned on each coalition (subset) of its features."""
    splits = {
        node_index: node
        for node_index, node in enumerate(nodes)
        if node.get("feature") is not None
    }
    goes_left = {
        node_index: np.array([_goes_left(node, row) for row in rows])
        for node_index, node in splits.items()
    }

    def expected_value(coalition: tuple, node_index: int):
        node = nodes[node_index]
        if node_index not in splits:
            return node["leaf_mw"]
        left = node["left_child"]
        right = node["right_child"]
        if node["feature"] in coalition:
            return np.where(
                goes_left[node_index],
                expected_value(coalition, left),
                expected_value(coalition, right),
            )
        return (
            nodes[left]["cover"] * expected_value(coalition, left)
            + nodes[right]["cover"] * expected_value(coalition, right)
        ) / node["cover"]

    features = {node["feature"] for node in splits.values()}
    coalitions = (
        coalition
        for size in range(len(features) + 1)
        for coalition in combinations(features, size)
    )
    return {
        frozenset(coalition): np.zeros(len(rows)) + expected_value(coalition, 0)
        for coalition in coalitions
    }


def compute_shapley_values(
    nodes: list[dict], rows: list[dict]
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return the base value, prediction and per-feature Shapley values, using :func:`compute_coalition_values`."""
    coalition_values = compute_coalition_values(nodes, rows)
    features = max(coalition_values, key=len)
    shap = {
        feature: sum(
            (coalition_values[coalition | {feature}] - value)
            / (len(features) * comb(len(features) - 1, len(coalition)))
            for coalition, value in coalition_values.items()
            if feature not in coalition
        )
        for feature in features
    }
    return coalition_values[frozenset()], coalition_values[features], shap
