"""Tests that large-data code paths return the same results and that skewed keys are distributed across tasks."""

import re
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from loadcast.models import ensembles
from loadcast.operators import joins, ordered
from loadcast.plans import accuracy, features
from loadcast.plans.inputs import read_observations
from loadcast.sources.landed import read_landed
from loadcast.sources.workspace import materialize, stage
from tests.helpers import assert_tables_equal, sql

NUM_ROWS = 90_000


@contextmanager
def configured(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling broadcast joins, single-task groups and partition coalescing."""
    monkeypatch.setattr(ordered, "MAX_GROUP_ROWS", 0)
    with configured(
        spark,
        {
            joins.BROADCAST_THRESHOLD_KEY: "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def make_skewed_df(spark):
    """Return a DataFrame in which about 80% of the rows have key 0."""
    return spark.range(NUM_ROWS).withColumn(
        "key", when(col("id") % 5 == 0, col("id") % 1000).otherwise(0)
    )


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    return max(partition_sizes) / NUM_ROWS


@pytest.mark.parametrize("join", [joins.attach, joins.look_up])
def test_join_distributes_skewed_key_across_partitions(spark, as_if_large, join):
    lookup_df = spark.range(1000).selectExpr("id as key", "id * 2 as doubled")
    joined_df = join(make_skewed_df(spark), lookup_df, ["key"], spread=["id"])
    assert get_max_partition_fraction(joined_df.filter("doubled = key * 2")) < 0.35


def test_row_number_distributes_skewed_key_across_partitions(spark, as_if_large):
    assert (
        get_max_partition_fraction(
            ordered.with_row_number(make_skewed_df(spark), ["key"], ["id"], "position")
        )
        < 0.35
    )


def test_broadcasts_only_tables_within_threshold(spark, plan):
    small_df, large_df = (
        spark.range(10).selectExpr("id as key", f"array_repeat(id, {n}) as payload")
        for n in (5, 500)
    )
    with configured(spark, {joins.BROADCAST_THRESHOLD_KEY: "4KB"}):
        assert joins.get_broadcast_threshold(spark) == 4096
        assert "Broadcast" in plan(
            joins.attach(make_skewed_df(spark), small_df, ["key"], spread=["id"])
        )
        assert "Broadcast" not in plan(
            joins.attach(make_skewed_df(spark), large_df, ["key"], spread=["id"])
        )


def test_predictions_are_independent_of_row_and_tree_batch_sizes(spark, tiny_dir):
    trees_df = read_landed(spark, tiny_dir, "model_trees")
    inputs_df = ensembles.build_saved_model_inputs(read_observations(spark, tiny_dir))
    small_batch_ensembles = ensembles.ZoneEnsembles(
        trees_df, block_rows=3, bundle_trees=2
    )
    assert_tables_equal(
        small_batch_ensembles.forecast(inputs_df),
        ensembles.ZoneEnsembles(trees_df).forecast(inputs_df),
    )


def test_global_ensembles_use_shuffle_above_broadcast_limit(
    spark, tiny_dir, monkeypatch, plan
):
    trees_df = read_landed(spark, tiny_dir, "model_trees").filter("zone_id = 5001")
    inputs_df = ensembles.build_saved_model_inputs(
        read_observations(spark, tiny_dir)
    ).filter("zone_id = 5001")
    global_ensembles = ensembles.GlobalEnsembles(
        trees_df.drop("zone_id"), ensembles.SAVED_MODEL_INPUTS
    )
    broadcast_df = global_ensembles.predict(inputs_df)
    monkeypatch.setattr(ensembles, "MAX_BROADCAST_NODES", 40)
    shuffled_df = global_ensembles.predict(inputs_df)
    assert "CoGroups" in plan(shuffled_df) and "CoGroups" not in plan(broadcast_df)
    expected = ensembles.ZoneEnsembles(trees_df).predict(inputs_df).toArrow()
    assert expected.num_rows
    assert_tables_equal(broadcast_df, expected)
    assert_tables_equal(shuffled_df, expected)


@pytest.mark.parametrize("keep", [materialize, stage])
def test_intermediate_results_are_written_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("part-*"))
    persisted_df = keep(make_skewed_df(spark))
    assert set(checkpoint_dir.rglob("part-*")) - existing_files
    assert persisted_df.count() == NUM_ROWS


def test_size_in_bytes_counts_nested_values_and_rejects_unsupported_types(spark):
    nested_df = spark.sql(
        "SELECT struct(map(1, array(array(binary(repeat('x', 5000)))))) AS payload"
    )
    assert joins.size_in_bytes(nested_df) > 5000
    with pytest.raises(TypeError):
        joins.size_in_bytes(spark.sql("SELECT parse_json('1')"))


def test_lags_and_bridge_days_share_one_window(spark, tiny_dir, plan):
    assert (
        len(re.findall(r"- Window ", plan(accuracy.baseline_backtest(spark, tiny_dir))))
        == 1
    )
