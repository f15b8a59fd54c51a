"""Score and explain tree ensembles stored as a table with one row per tree.

:class:`TreeEnsembles` defines the scoring API. Its two subclasses differ in join strategy: global trees are fixed in
number and are broadcast, while per-zone trees grow with the number of zones and are joined like any other table.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform_values,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadcast.functions.arrow import matrix_to_list_array, list_array_to_matrix
from loadcast.functions.numeric import sorted_quantile
from loadcast.models.tree import Tree
from loadcast.operators.calendars import with_calendar_features
from loadcast.operators.joins import attach, join_large
from loadcast.operators.ordered import MAX_GROUP_ROWS
from loadcast.operators.timeseries import BLOCK_ROWS
from loadcast.settings import FOREST, WEATHER_COLUMNS, ZONE_KEYS
from loadcast.sources.workspace import materialize

BAND_QUANTILES = {"q10": 0.1, "q50": 0.5, "q90": 0.9}

# Input features of the saved per-zone ensembles.
SAVED_MODEL_INPUTS = (*WEATHER_COLUMNS, "hour", "weekday", "month")

# Global trees take about 64 bytes per node. The three default models have under 830,000 nodes for any training data.
MAX_BROADCAST_NODES = 1_000_000

# Rows per SHAP batch: large enough to amortise the tree traversal, small enough to fit in the CPU cache.
_BATCH_ROWS = 4096
_MAX_BROADCAST_BUNDLES = 16

# Takes one model's trees, keyed by tree number, and the feature matrix; yields dicts of per-row result columns.
_EvaluationFn = Callable[[Mapping[int, Tree], np.ndarray], Iterator[dict]]
# Takes a block of rows and a bundle of trees; returns the scored rows.
_ScoringFn = Callable[[pa.Table, pa.Table], pa.Table]


def _sum_tree_outputs(trees: Mapping[int, Tree], values: np.ndarray) -> Iterator[dict]:
    yield {
        "n_trees": len(trees),
        "total": sum(tree.outputs(values) for tree in trees.values()),
    }


def _stack_tree_outputs(
    trees: Mapping[int, Tree], values: np.ndarray
) -> Iterator[dict]:
    yield {
        "outputs": matrix_to_list_array(
            np.column_stack([tree.outputs(values) for tree in trees.values()])
        )
    }


def _iter_tree_outputs(trees: Mapping[int, Tree], values: np.ndarray) -> Iterator[dict]:
    for tree_no, tree in trees.items():
        yield {"tree_no": tree_no, "output": tree.outputs(values)}


def _sum_shap_values(trees: Mapping[int, Tree], values: np.ndarray) -> Iterator[dict]:
    """Yield the output totals and base value, then each feature's Shapley values, all summed over the trees."""
    yield next(_sum_tree_outputs(trees, values)) | {
        "base": sum(tree.expected_output() for tree in trees.values())
    }
    shap = defaultdict(lambda: np.zeros(values.shape[1]))
    for start in range(0, values.shape[1], _BATCH_ROWS):
        batch = slice(start, start + _BATCH_ROWS)
        for tree in trees.values():
            for feature, contribution in tree.shapley_values(values[:, batch]).items():
                shap[feature][batch] += contribution
    for feature, total in shap.items():
        yield {"feature": feature, "shap": total}


def _make_scoring_fn(
    evaluation_fn: _EvaluationFn,
    feature_names: Sequence[str],
    passthrough_columns: Sequence[str],
    schema: pa.Schema,
) -> _ScoringFn:
    """Build a function that applies each model in a bundle to its rows, or to all rows if ``model`` is absent."""

    def to_column(value, field: pa.Field, length: int) -> pa.Array:
        return (
            pa.repeat(pa.scalar(value, field.type), length)
            if value is None or np.isscalar(value)
            else value
        )

    def score_block(block: pa.Table, bundle: pa.Table) -> pa.Table:
        results = [schema.empty_table()]
        for model in bundle["model"].unique().to_pylist():
            rows = (
                block.filter(pc.equal(block["model"], model))
                if "model" in block.column_names
                else block
            )
            if not len(rows):
                continue
            tree_records = zip(
                bundle["model"].to_pylist(),
                bundle["tree_no"].to_pylist(),
                bundle["nodes"],
            )
            trees = {
                tree_no: Tree(nodes.values, feature_names)
                for name, tree_no, nodes in tree_records
                if name == model
            }
            for result in evaluation_fn(
                dict(sorted(trees.items())),
                np.ascontiguousarray(list_array_to_matrix(rows["features"]).T),
            ):
                columns = (
                    {name: rows[name] for name in passthrough_columns}
                    | {"model": model}
                    | result
                )
                results.append(
                    pa.table(
                        [to_column(columns.get(f.name), f, len(rows)) for f in schema],
                        schema=schema,
                    )
                )
        return pa.concat_tables(results)

    return score_block


def _combine_tree_outputs(total: Column, n_trees: Column) -> Column:
    """Return the mean of the tree outputs for a forest, or their sum for a boosted model."""
    return when(col("model") == FOREST, total / n_trees).otherwise(total)


def _choose_num_partitions(df: DataFrame) -> int:
    """Choose an explicit partition count so that Spark does not coalesce small but CPU-heavy scoring partitions."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@dataclass(frozen=True)
class TreeEnsembles(ABC):
    """Base class for scoring rows against a table of trees (``model``, ``tree_no``, ``nodes``).

    Input rows must be unique by ``zone_id`` and ``ts`` and hold the values of ``inputs`` in the ``features`` array. A
    row with a ``model`` column is scored by that model only. All other columns are passed through.
    """

    trees: DataFrame
    inputs: Sequence[str]

    @abstractmethod
    def _distribute(
        self, df: DataFrame, scoring_fn: _ScoringFn, schema: StructType
    ) -> DataFrame:
        """Run ``scoring_fn`` so that every row is scored by each applicable tree exactly once."""

    def only(self, condition: Column) -> Self:
        """Return a copy with the trees filtered by ``condition``."""
        return replace(self, trees=self.trees.where(condition))

    def predict(self, df: DataFrame) -> DataFrame:
        """Return ``n_trees`` and ``prediction`` per row and model. Forests average their trees; boosters sum them."""
        n_trees = F.sum("n_trees").cast("int")
        return (
            self._evaluate(df, _sum_tree_outputs, "n_trees int, total double")
            .groupBy(*self._row_and_model(df))
            .agg(
                n_trees.alias("n_trees"),
                _combine_tree_outputs(F.sum("total"), n_trees).alias("prediction"),
            )
        )

    def tree_outputs(self, df: DataFrame) -> DataFrame:
        """Return the ``outputs`` of all trees per row and model, sorted in ascending order."""
        return (
            self._evaluate(df, _stack_tree_outputs, "outputs array<double>")
            .groupBy(*self._row_and_model(df))
            .agg(sort_array(flatten(collect_list("outputs"))).alias("outputs"))
        )

    def forest_quantile(
        self, df: DataFrame, quantiles: Mapping[str, float] = BAND_QUANTILES
    ) -> DataFrame:
        """Compute the named quantiles of the forest's tree outputs for each row."""
        quantile_columns = {
            name: sorted_quantile("outputs", q) for name, q in quantiles.items()
        }
        return (
            self.only(col("model") == FOREST)
            .tree_outputs(df)
            .withColumns(quantile_columns)
            .drop("model", "outputs")
        )

    def forecast(self, df: DataFrame) -> DataFrame:
        """Return ``model_output`` (as in :meth:`predict`) and ``forecast`` per row and model.

        ``forecast`` is the median tree output for a forest and equals ``model_output`` otherwise.
        """
        total = aggregate("outputs", lit(0.0), lambda acc, output: acc + output)
        median = when(col("model") == FOREST, sorted_quantile("outputs", 0.5))
        return (
            self.tree_outputs(df)
            .withColumn("model_output", _combine_tree_outputs(total, size("outputs")))
            .withColumn("forecast", median.otherwise(col("model_output")))
            .drop("outputs")
        )

    def staged_predictions(self, df: DataFrame) -> DataFrame:
        """Return the cumulative ``prediction`` per row, boosted model and ``tree_no``, including that tree."""
        outputs_df = self.only(col("model") != FOREST)._evaluate(
            df, _iter_tree_outputs, "tree_no int, output double"
        )
        cumulative_window = Window.partitionBy(*self._row_and_model(df)).orderBy(
            "tree_no"
        )
        return outputs_df.withColumn(
            "prediction", F.sum("output").over(cumulative_window)
        ).drop("output")

    def tree_shap(self, df: DataFrame) -> DataFrame:
        """Return ``shap`` per row and model, a map from each feature the model splits on to its exact Shapley value.

        ``base_value`` plus the sum of those values equals ``prediction``, as in :meth:`predict`.
        """
        group_keys = self._row_and_model(df)
        sum_aggs = [F.sum(name).alias(name) for name in ("n_trees", "base", "total")]
        entries = collect_list(when(isnotnull("feature"), struct("feature", "shap")))
        return (
            self._evaluate(
                df,
                _sum_shap_values,
                "feature string, shap double, n_trees int, base double, total double",
            )
            .groupBy(*group_keys, "feature")
            .agg(F.sum("shap").alias("shap"), *sum_aggs)
            .groupBy(*group_keys)
            .agg(map_from_entries(sort_array(entries)).alias("shap"), *sum_aggs)
            .select(
                *group_keys,
                transform_values(
                    "shap",
                    lambda _, value: _combine_tree_outputs(value, col("n_trees")),
                ).alias("shap"),
                _combine_tree_outputs(col("base"), col("n_trees")).alias("base_value"),
                _combine_tree_outputs(col("total"), col("n_trees")).alias("prediction"),
            )
        )

    @staticmethod
    def _row_and_model(df: DataFrame) -> list[str]:
        return [
            *(name for name in df.columns if name not in ("features", "model")),
            "model",
        ]

    def _evaluate(
        self, df: DataFrame, evaluation_fn: _EvaluationFn, result_schema: str
    ) -> DataFrame:
        passthrough_columns = self._row_and_model(df)[:-1]
        result_fields = StructType.fromDDL(f"model string, {result_schema}")
        schema = StructType(
            [*df.select(*passthrough_columns).schema.toNullable(), *result_fields]
        )
        return self._distribute(
            df,
            _make_scoring_fn(
                evaluation_fn,
                list(self.inputs),
                passthrough_columns,
                to_arrow_schema(schema),
            ),
            schema,
        )


def _apply_cogrouped(
    df: DataFrame,
    trees: DataFrame,
    unit: Sequence[str],
    scoring_fn: _ScoringFn,
    schema: StructType,
) -> DataFrame:
    # Re-alias the columns to give them fresh expression ids, which a cogroup of DataFrames with shared lineage needs.
    aliased = (side.toDF(*side.columns) for side in (df, trees))
    row_groups, tree_groups = (
        side.repartition(_choose_num_partitions(df), *unit).groupBy(*unit)
        for side in aliased
    )
    return row_groups.cogroup(tree_groups).applyInArrow(scoring_fn, schema)


def _explode_replica_ids(copies: Column | int) -> Column:
    return explode(sequence(lit(0), lit(copies - 1)))


def _hash_bucket(n_buckets: Column | int) -> Column:
    return pmod(F.hash("zone_id", "ts"), lit(n_buckets))


@dataclass(frozen=True)
class GlobalEnsembles(TreeEnsembles):
    """Ensembles shared by all zones. Trees are broadcast, or shuffled if unusual settings make them too large."""

    @cached_property
    def _n_nodes(self) -> int:
        return self.trees.agg(F.sum(size("nodes"))).first()[0] or 0

    @cached_property
    def _broadcast_trees(self) -> Broadcast:
        return self.trees.sparkSession.sparkContext.broadcast(self.trees.toArrow())

    def _distribute(
        self, df: DataFrame, scoring_fn: _ScoringFn, schema: StructType
    ) -> DataFrame:
        distribute = (
            self._by_broadcast
            if self._n_nodes <= MAX_BROADCAST_NODES
            else self._by_shuffle
        )
        return distribute(df, max(1, df.count()), scoring_fn, schema)

    def _by_broadcast(
        self, df: DataFrame, n_rows: int, scoring_fn: _ScoringFn, schema: StructType
    ) -> DataFrame:
        trees = self._broadcast_trees
        n_blocks = min(ceil(n_rows / _BATCH_ROWS), _choose_num_partitions(df))
        # If there are too few rows to keep every core busy, parallelise over bundles of trees as well.
        n_bundles = min(
            ceil(df.sparkSession.sparkContext.defaultParallelism / n_blocks),
            _MAX_BROADCAST_BUNDLES,
        )

        def score_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bundle_mask = (
                    trees.value["tree_no"].to_numpy() % n_bundles
                    == batch["_bundle"][0].as_py()
                )
                yield from scoring_fn(
                    pa.table(batch), trees.value.filter(bundle_mask)
                ).to_batches()

        replicated_rows = df.withColumn("_bundle", _explode_replica_ids(n_bundles))
        partition_id = _hash_bucket(n_blocks) * n_bundles + col("_bundle")
        return replicated_rows.repartitionById(
            n_blocks * n_bundles, partition_id
        ).mapInArrow(score_partition, schema)

    def _by_shuffle(
        self, df: DataFrame, n_rows: int, scoring_fn: _ScoringFn, schema: StructType
    ) -> DataFrame:
        n_blocks = ceil(n_rows / MAX_GROUP_ROWS)
        n_bundles = ceil(self._n_nodes / MAX_BROADCAST_NODES)
        replicated_rows = df.withColumns(
            {
                "_block": _hash_bucket(n_blocks),
                "_bundle": _explode_replica_ids(n_bundles),
            }
        )
        replicated_trees = self.trees.withColumns(
            {
                "_block": _explode_replica_ids(n_blocks),
                "_bundle": col("tree_no") % n_bundles,
            }
        )
        return _apply_cogrouped(
            replicated_rows, replicated_trees, ["_block", "_bundle"], scoring_fn, schema
        )


@dataclass(frozen=True)
class ZoneEnsembles(TreeEnsembles):
    """Per-zone ensembles, by default the saved models that predict megawatts from :func:`build_saved_model_inputs`.

    Each zone's rows are counted and hash-partitioned into blocks, and its trees are split into bundles. Each task
    applies one bundle to one block and Spark aggregates the partial results, so no task has to hold an entire long
    history or large ensemble.
    """

    inputs: Sequence[str] = SAVED_MODEL_INPUTS
    block_rows: int = BLOCK_ROWS
    bundle_trees: int = 128

    def _distribute(
        self, df: DataFrame, scoring_fn: _ScoringFn, schema: StructType
    ) -> DataFrame:
        bundle_id = floor((col("tree_no") - 1) / self.bundle_trees)
        trees = self.trees.select(
            *ZONE_KEYS, "model", "tree_no", "nodes", bundle_id.alias("_bundle")
        )
        block_counts = df.groupBy(*ZONE_KEYS).agg(
            F.ceil(count("*") / self.block_rows).cast("int").alias("_blocks")
        )
        zone_bundles = materialize(
            join_large(
                trees.select(*ZONE_KEYS, "_bundle").distinct(), block_counts, ZONE_KEYS
            )
        )
        replicated_rows = attach(df, zone_bundles, ZONE_KEYS).withColumn(
            "_block", _hash_bucket(col("_blocks"))
        )
        trees_with_counts = attach(
            trees, zone_bundles, [*ZONE_KEYS, "_bundle"], spread=["tree_no"]
        )
        replicated_trees = trees_with_counts.withColumn(
            "_block", _explode_replica_ids(col("_blocks"))
        )
        return _apply_cogrouped(
            replicated_rows,
            replicated_trees,
            [*ZONE_KEYS, "_block", "_bundle"],
            scoring_fn,
            schema,
        )


def build_saved_model_inputs(observations: DataFrame, *keep: str) -> DataFrame:
    """Return zone, time, the ``keep`` columns and the ``features`` array that the saved ensembles expect."""
    features = expr(f"array({', '.join(SAVED_MODEL_INPUTS)})")
    return with_calendar_features(observations).select(
        "zone_id", "ts", *keep, features.alias("features")
    )


def feature_importance(trees: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute ``n_splits`` and ``importance`` for each ensemble and each feature it splits on.

    ``importance`` is the feature's share of a tree's total gain, averaged over the trees. Trees with zero gain are
    excluded from the average.
    """
    nodes = arrays_zip(col("nodes.feature"), col("nodes.gain"))
    tree_gain = aggregate(
        "splits", lit(0.0), lambda acc, split: acc + coalesce(split["gain"], lit(0.0))
    )
    per_feature_df = (
        trees.select(
            *group_keys,
            F.filter(nodes, lambda node: node["feature"].isNotNull()).alias("splits"),
        )
        .withColumn("tree_gain", tree_gain)
        .select(
            *group_keys, "tree_gain", posexplode("splits").alias("position", "split")
        )
        .groupBy(*group_keys, col("split.feature").alias("feature"))
        .agg(
            count("*").alias("n_splits"),
            coalesce(F.sum(try_divide("split.gain", "tree_gain")), lit(0.0)).alias(
                "shares"
            ),
            count_if((col("position") == 0) & (col("tree_gain") != 0)).alias(
                "trees_started"
            ),
        )
    )
    n_trees_with_gain = F.sum("trees_started").over(Window.partitionBy(*group_keys))
    return per_feature_df.select(
        *group_keys,
        "feature",
        "n_splits",
        try_divide("shares", n_trees_with_gain).alias("importance"),
    )
