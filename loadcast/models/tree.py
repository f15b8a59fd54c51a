"""Vectorized predictions and SHAP values for a single decision tree, computed on a batch of rows within a task."""

from collections import defaultdict
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Tree:
    """A decision tree stored as node arrays.

    Methods take a ``values`` matrix with one row per name in ``feature_names`` and one column per sample. NaN marks a
    missing value.
    """

    def __init__(self, nodes: pa.StructArray, feature_names: Sequence[str]):
        def read_field(name: str, default: float) -> np.ndarray:
            return nodes.field(name).fill_null(default).to_numpy(zero_copy_only=False)

        split_features = nodes.field("feature")
        self._inputs = list(
            dict.fromkeys(
                [*feature_names, *split_features.drop_null().unique().to_pylist()]
            )
        )
        self._is_leaf = split_features.is_null().to_numpy(zero_copy_only=False)
        self._feature = (
            pc.index_in(split_features, pa.array(self._inputs, pa.string()))
            .fill_null(0)
            .to_numpy()
            .astype(np.intp)
        )
        node_ids = np.arange(len(nodes))
        self._left = np.where(self._is_leaf, node_ids, read_field("left_child", 0))
        self._right = np.where(self._is_leaf, node_ids, read_field("right_child", 0))
        self._output = np.where(self._is_leaf, read_field("leaf_mw", 0), 0)
        self._cover = read_field("cover", 1).astype(float)
        self._threshold = read_field("threshold", 0)
        self._missing_left = read_field("missing_left", False)

        category_sets = nodes.field("categories")
        self._is_categorical = category_sets.is_valid().to_numpy(zero_copy_only=False)
        categories, codes = np.unique(
            category_sets.flatten().to_numpy(zero_copy_only=False), return_inverse=True
        )
        self._categories = np.append(categories, np.nan)
        self._listed = np.zeros((len(nodes), len(self._categories)), bool)
        self._listed[
            np.repeat(
                node_ids, pc.list_value_length(category_sets).fill_null(0).to_numpy()
            ),
            codes,
        ] = True

    def depth(self) -> int:
        """Return the maximum number of splits on a root-to-leaf path."""
        level_nodes = np.zeros(1, np.intp)
        for depth in range(len(self._is_leaf)):
            if not len(split_nodes := level_nodes[~self._is_leaf[level_nodes]]):
                return depth
            level_nodes = np.union1d(self._left[split_nodes], self._right[split_nodes])
        raise ValueError("The nodes of a tree form a cycle")

    def _completed(self, values: np.ndarray) -> np.ndarray:
        """Pad ``values`` with NaN for features that the tree splits on but the input does not provide."""
        n_absent = len(self._inputs) - len(values)
        return (
            np.pad(values, ((0, n_absent), (0, 0)), constant_values=np.nan)
            if n_absent
            else values
        )

    def _codes(self, x: np.ndarray) -> np.ndarray:
        """Map values to category indices. Unknown values get the last index, which is in no node's category set."""
        code = np.searchsorted(self._categories, x)
        return np.where(self._categories[code] == x, code, len(self._categories) - 1)

    def outputs(self, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each sample, traversing the tree one level at a time for the whole batch."""
        values, sample_idx = self._completed(values), np.arange(values.shape[1])
        node_idx = np.zeros_like(sample_idx)
        for _ in range(self.depth()):
            x = values.take(self._feature[node_idx] * len(sample_idx) + sample_idx)
            goes_left = x <= self._threshold[node_idx]
            categorical_idx = np.flatnonzero(self._is_categorical[node_idx])
            goes_left[categorical_idx] = self._listed[
                node_idx[categorical_idx], self._codes(x[categorical_idx])
            ]
            node_idx = np.where(
                goes_left | (np.isnan(x) & self._missing_left[node_idx]),
                self._left[node_idx],
                self._right[node_idx],
            )
        return self._output[node_idx]

    def expected_output(self) -> float:
        """Return the mean output over the training samples."""
        return float(self._output @ self._cover / self._cover[0])

    def shapley_values(self, values: np.ndarray) -> dict[str, np.ndarray]:
        """Compute exact path-dependent Shapley values per sample for each feature that the tree splits on.

        Let each feature be known with probability ``t``. A feature's Shapley value is the integral, over ``t`` from 0
        to 1, of the partial derivative of the expected output with respect to that feature's probability (Owen, 1972).
        The integrand is a polynomial of lower degree than the tree's depth, so Gauss-Legendre quadrature is exact with
        a few points, and a single traversal covers all points and samples.
        """
        points, weights = np.polynomial.legendre.leggauss(
            max(1, (self.depth() + 1) // 2)
        )
        t, weights = (points + 1) / 2, weights / 2
        values = self._completed(values)
        shap = defaultdict(float)
        is_missing = np.isnan(values)
        has_missing = is_missing.any(axis=1)
        get_codes = cache(lambda feature: self._codes(values[feature]))

        def traverse(
            node: int, reach_prob: np.ndarray, path: dict
        ) -> np.ndarray | float:
            """Accumulate a subtree's Shapley contributions and return its expected output.

            ``reach_prob`` is the probability of reaching ``node``. ``path`` maps each feature used by an ancestor
            split to the fraction of training samples that satisfy those splits and a mask of the input samples that
            do. Arrays are reused in place for CPU cache locality.
            """
            if self._is_leaf[node]:
                return self._output[node]
            feature = self._feature[node]
            left_child = self._left[node]
            right_child = self._right[node]
            if self._is_categorical[node]:
                goes_left = self._listed[node].take(get_codes(feature))
            else:
                goes_left = values[feature] <= self._threshold[node]
            if has_missing[feature] and self._missing_left[node]:
                goes_left |= is_missing[feature]
            left_frac, (path_frac, on_path) = self._cover[left_child] / self._cover[
                node
            ], path.get(feature, (1.0, None))
            # Knowing the feature shifts the left-branch probability from the cover fraction to the sample's actual
            # branch. At this node, the feature is known with conditional probability ``t / path_prob``.
            path_prob = path_frac + (1 - path_frac) * t
            prob_shift = goes_left.astype(float)
            goes_right = ~goes_left
            prob_shift -= left_frac
            if on_path is not None:
                prob_shift = prob_shift * on_path
                goes_left = goes_left & on_path
                goes_right = goes_right & on_path
            known_prob = (t / path_prob)[:, None]
            grad_weights = weights * path_frac / path_prob**2
            if self._is_leaf[left_child] and self._is_leaf[right_child]:
                # Fast path: half of all splits have two leaves, whose difference is a scalar for all points and samples.
                output_diff = self._output[left_child] - self._output[right_child]
                shap[self._inputs[feature]] += prob_shift * (
                    (output_diff * grad_weights) @ reach_prob
                )
                expected = (output_diff * known_prob) * prob_shift
                expected += self._output[right_child] + left_frac * output_diff
                return expected
            left_prob = known_prob * prob_shift
            left_prob += left_frac
            child_prob = reach_prob * left_prob
            output_diff = traverse(
                left_child,
                child_prob,
                path | {feature: (path_frac * left_frac, goes_left)},
            )
            np.subtract(reach_prob, child_prob, out=child_prob)
            right_output = traverse(
                right_child,
                child_prob,
                path | {feature: (path_frac * (1 - left_frac), goes_right)},
            )
            output_diff -= right_output
            shap[self._inputs[feature]] += prob_shift * (
                grad_weights @ np.multiply(reach_prob, output_diff, out=child_prob)
            )
            return np.add(
                right_output,
                np.multiply(left_prob, output_diff, out=left_prob),
                out=left_prob,
            )

        traverse(0, np.ones((len(t), values.shape[1])), {})
        return dict(shap)
