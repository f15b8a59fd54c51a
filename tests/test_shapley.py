"""Tests that compare Shapley values with a brute-force implementation of their definition."""

from collections import defaultdict
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pytest import approx

from loadcast.models.tree import Tree
from loadcast.plans import saved_models
from loadcast.plans.common_sql import SPLIT_OBSERVATIONS
from tests.awkward_tables import make_random_tree
from tests.brute_force import compute_shapley_values
from tests.helpers import TREE_NODE_TYPE, assert_tables_equal, read_landing_table, sql


def build_tree_and_features(
    nodes: list[dict], rows: list[dict]
) -> tuple[Tree, np.ndarray]:
    feature_names = list(rows[0])
    return Tree(pa.array(nodes, TREE_NODE_TYPE), feature_names), np.array(
        [[row[name] for row in rows] for name in feature_names]
    )


def get_row_contributions(
    contributions: dict[str, np.ndarray], row_index: int
) -> dict[str, float]:
    return {feature: values[row_index] for feature, values in contributions.items()}


def split(feature: str, left: int, right: int, cover: int) -> dict:
    return {
        "feature": feature,
        "threshold": 0.5,
        "missing_left": True,
        "left_child": left,
        "right_child": right,
        "cover": cover,
    }


def test_single_split_tree():
    nodes = [
        split("x", 1, 2, 4),
        {"leaf_mw": 10.0, "cover": 3},
        {"leaf_mw": 20.0, "cover": 1},
    ]
    tree, values = build_tree_and_features(nodes, [{"x": 1.0}])
    assert (tree.expected_output(), tree.outputs(values)[0]) == approx((12.5, 20))
    assert get_row_contributions(tree.shapley_values(values), 0) == approx({"x": 7.5})


def test_cyclic_tree_raises_instead_of_hanging():
    tree, values = build_tree_and_features([split("x", 0, 0, 2)], [{"x": 1.0}])
    with pytest.raises(ValueError, match="cycle"):
        tree.outputs(values)


def test_path_with_twelve_distinct_features():
    nodes = []
    for depth in range(12):
        nodes += [split(f"x{depth}", len(nodes) + 1, len(nodes) + 2, 3 ** (12 - depth))]
        nodes += [{"leaf_mw": 1000.0 * depth, "cover": 2 * 3 ** (11 - depth)}]
    nodes += [{"leaf_mw": -5000.0, "cover": 1}]
    row = {f"x{depth}": float(depth != 9) for depth in range(12)}
    tree, values = build_tree_and_features(nodes, [row])
    _, _, expected_shap = compute_shapley_values(nodes, [row])
    assert get_row_contributions(tree.shapley_values(values), 0) == approx(
        get_row_contributions(expected_shap, 0), abs=1e-9
    )


@pytest.mark.parametrize("seed", range(12))
def test_deep_trees_with_repeated_features_and_missing_values(seed):
    rng = Random(seed)
    features = ("hour", "weekday", "a", "b", "absent")
    nodes = make_random_tree(rng, 12, features)
    rows = [
        {name: rng.choice((0.0, 2.0, 2.5, 6.0, 11.0, np.nan)) for name in features[:-1]}
        for _ in range(8)
    ]
    tree, values = build_tree_and_features(nodes, rows)
    _, expected_outputs, expected_shap = compute_shapley_values(nodes, rows)
    assert tree.outputs(values).tolist() == expected_outputs.tolist()
    for index, row in enumerate(rows):
        assert get_row_contributions(tree.shapley_values(values), index) == approx(
            get_row_contributions(expected_shap, index), abs=1e-9
        )


def test_tree_shap(spark, data_dir):
    query = f"""
        SELECT *, hour(ts) AS hour, isodow(ts) - 1 AS weekday, month(ts) AS month
        FROM {SPLIT_OBSERVATIONS} WHERE split = 'horizon'"""
    horizon_rows = sql(data_dir, query).to_pylist()
    ensembles = defaultdict(list)
    expected = []
    for tree in read_landing_table(data_dir, "model_trees").to_pylist():
        ensembles[tree["zone_id"], tree["model"]].append(tree["nodes"])
    for (zone, model), trees in ensembles.items():
        rows = [row for row in horizon_rows if row["zone_id"] == zone]
        base_values, outputs, shap_by_tree = zip(
            *(compute_shapley_values(nodes, rows) for nodes in trees)
        )
        weight = 1 / len(trees) if model == "forest" else 1
        for feature in set().union(*shap_by_tree):
            totals = (
                sum(shap.get(feature, 0) for shap in shap_by_tree),
                sum(base_values),
                sum(outputs),
            )
            values = weight * np.column_stack(totals)
            expected += [
                (zone, row["ts"], model, feature, *row_values)
                for row, row_values in zip(rows, values)
            ]
    result_df = saved_models.tree_shap(spark, data_dir)
    assert_tables_equal(result_df, pd.DataFrame(expected, columns=result_df.columns))
