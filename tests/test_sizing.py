"""Tests that large tables are processed with bounded task sizes, few shuffles and unchanged results. All data is synthetic."""

import re
import struct
import time
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, expr, lit, spark_partition_id

from loadcast.models.forecasting import Forecaster
from loadcast.operators import market, sizing
from loadcast.operators.correlation import APPROX_RANKING, spearman_matrix
from loadcast.operators.dataset import clean_observations
from loadcast.operators.features import compute_zscores
from loadcast.operators.joins import join_range_partitioned
from loadcast.operators.rows import sort_series
from loadcast.operators.timeseries import interpolate_linear
from loadcast.plans.inputs import read_features
from loadcast.sources import grib
from loadcast.sources.stored import open_series_table
from loadcast.streaming.final_state_sql import LIVE_MARKET
from loadcast.streaming.market import stream_market_table
from tests.helpers import assert_tables_equal, sql
from tests.test_scale import configured
from tests.test_shapley import build_tree_and_features, split


def patch_task_bytes(size: int = 200_000):
    return patch.object(sizing, "TASK_BYTES", size)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_partition_sizes(df) -> list[int]:
    return np.bincount(
        df.withColumn("task", spark_partition_id()).toArrow()["task"]
    ).tolist()


def test_pre_aggregates_before_shuffle_only_for_skewed_keys(spark):
    def count_by_key(key_expr: str):
        df = spark.range(100_000).selectExpr(f"{key_expr} AS key")
        return sizing.reduce_range_partitioned(
            df, ["key"], lambda input_df: input_df.groupBy("key").count()
        )

    with patch_task_bytes(400_000):
        uniform_df = count_by_key("id div 2")
        skewed_df = count_by_key("greatest(id, 99998)")
    assert (
        "Aggregate" not in get_physical_plan(uniform_df).rpartition("Exchange")[2]
        and max(get_partition_sizes(uniform_df)) < 12_000
    )
    assert "Aggregate" in get_physical_plan(skewed_df).rpartition("Exchange")[2]
    assert dict(skewed_df.collect()) == {99_998: 99_999, 99_999: 1}


def test_lag_join_uses_explicit_partition_count(spark, awkward_dir):
    with patch_task_bytes():
        features_df = read_features(spark, awkward_dir)
    assert re.search(
        r"hashpartitioning\(row_id.*REPARTITION_BY_NUM", get_physical_plan(features_df)
    )
    assert_tables_equal(features_df, read_features(spark, awkward_dir))


def test_category_lookup_runs_once_per_tree():
    splits = [
        split("a", 1, 2, 3) | {"categories": [1]},
        split("a", 3, 4, 2) | {"categories": [2]},
    ]
    leaves = [{"leaf_mw": mw, "cover": 1} for mw in (3.0, 6.0, 9.0)]
    tree, values = build_tree_and_features(
        [splits[0], leaves[0], splits[1], *leaves[1:]],
        [{"a": a} for a in (1.0, 2.0, 1.5)],
    )
    with patch.object(np, "searchsorted", wraps=np.searchsorted) as searchsorted_spy:
        assert list(tree.shapley_values(values)["a"]) == pytest.approx([-3, 0, 3])
    assert searchsorted_spy.call_count == 1


def test_join_and_subsequent_sort_share_one_shuffle(spark):
    left_df = spark.range(3000).selectExpr(
        "nullif(id % 3, 2) AS zone_id", "id div 6 AS ts", "id AS a"
    )
    right_df = spark.range(600, 4000).selectExpr(
        "nullif(id % 3, 2) AS zone_id", "id div 5 AS ts", "id AS b"
    )
    with patch_task_bytes(50_000):
        sorted_df = sort_series(
            join_range_partitioned(left_df, right_df, ["zone_id", "ts"]),
            ["zone_id", "ts", "b", "a"],
        )
    assert get_physical_plan(sorted_df).count("Exchange") == 1
    assert (
        sorted_df.collect()
        == left_df.join(right_df, ["zone_id", "ts"])
        .orderBy("zone_id", "ts", "b", "a")
        .collect()
    )


def make_messages_df(spark):
    ts_expr = "timestamp_seconds(1700000000 + id * 900)"
    key_exprs = [
        "id % 3 AS zone_id",
        "if(id % 2 = 0, 'wind', 'solar') AS series",
        f"{ts_expr} AS ts",
    ]
    return spark.range(10_000).selectExpr(
        *key_exprs, "1d AS mw", f"{ts_expr} AS fetched_at", "id AS msg_id"
    )


def test_upsert_writes_current_values_without_repartitioning(spark, output_dir):
    table = open_series_table(
        spark, output_dir, col("ts").cast("timestamp_ntz"), ranged=True
    )
    with patch_task_bytes():
        table.upsert(make_messages_df(spark), market.current_values)
    assert len(table.paths()) < len(table.read().inputFiles()) <= len(table.paths()) + 3
    assert_tables_equal(table.read(), make_messages_df(spark))


def test_refresh_joins_only_potentially_changed_values(spark):
    original_df = make_messages_df(spark)
    revised_df = original_df.filter("msg_id = 9999").withColumn("mw", lit(2.0))
    with patch.object(market, "join_large", wraps=market.join_large) as join_spy:
        changes_df = market.classify_value_changes(
            original_df,
            original_df.filter("msg_id < 9999").union(revised_df),
            revised_df,
        )
    assert [input_df.count() for input_df in join_spy.call_args.args[:2]] == [1, 1]
    outcome_counts = changes_df.groupBy("outcome", "old_mw").count().collect()
    assert sorted(outcome_counts) == [("unchanged", 1, 9999), ("updated", 1, 1)]


def make_series_df(spark, num_zones: int = 1):
    ts_expr = "timestamp_ntz '2025-01-01' + make_dt_interval(0, id) AS ts"
    return spark.range(6000).selectExpr(
        f"id % {num_zones} AS zone_id",
        ts_expr,
        "double(id) AS a",
        "double(id % 97) AS b",
    )


@pytest.mark.parametrize("width", [2, 8])
def test_clean_observations_does_not_sort_or_aggregate_before_shuffle(spark, width):
    measures = {f"m{index}": col("a") for index in range(width)}
    df = (
        make_series_df(spark)
        .withColumns(measures)
        .withColumn("row_id", explode(lit([1, 2])))
    )
    with patch_task_bytes(700_000 if width > 2 else 500_000):
        deduplicated_df = clean_observations(
            df.withColumn("m0", col("row_id").cast("double")), list(measures)
        )
    assert not re.search(
        "Sort|Aggregate", get_physical_plan(deduplicated_df).rpartition("Exchange")[2]
    )
    assert dict(deduplicated_df.groupBy("m0").count().collect()) == {1: 6000}


def test_linear_interpolation_bounds_partition_size(spark):
    sparse_df = make_series_df(spark).withColumn("a", expr("if(a % 7 = 0, a, null)"))
    with patch_task_bytes(50_000):
        filled_df = interpolate_linear(sparse_df, ["a", "b"], block_rows=32)
    assert max(get_partition_sizes(filled_df)) < 1000
    assert_tables_equal(filled_df, make_series_df(spark))


@contextmanager
def written_plans(method: str):
    plans = []
    original_write = getattr(DataFrameWriter, method)

    def record_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, method, record_plan_and_write):
        yield plans


def test_live_market_table_is_written_without_extra_shuffle(spark, awkward_dir):
    with patch_task_bytes(), written_plans("parquet") as plans:
        assert_tables_equal(
            stream_market_table(spark, awkward_dir), sql(awkward_dir, LIVE_MARKET)
        )
    assert (
        not any("REBALANCE" in plan for plan in plans) and "Exchange" not in plans[-1]
    )


def test_approximate_ranking_does_not_explode_values(spark):
    approx_df = spearman_matrix(
        make_series_df(spark, 3),
        ["a", "b"],
        long_series=APPROX_RANKING,
        max_group_rows=0,
    )
    assert "posexplode(values" not in get_physical_plan(approx_df)
    exact_rho = {
        row.zone_id: row.rho
        for row in spearman_matrix(make_series_df(spark, 3), ["a", "b"]).collect()
    }
    assert {row.zone_id: row.rho for row in approx_df.collect()} == pytest.approx(
        exact_rho, abs=0.01
    )


def test_grib_fields_with_same_layout_are_unpacked_in_one_batch():
    def make_field(minimum: float, data: bytes) -> dict[int, bytes]:
        return {
            5: struct.pack(">5xIHfHHB", 2, 0, minimum, 1, 1, 4),
            6: bytes(6) + b"\xa0",
            7: bytes(5) + data,
        }

    with patch.object(np, "unpackbits", wraps=np.unpackbits) as unpackbits_spy:
        values = grib._unpack_field_values(
            [make_field(10 * index, b"\x5a") for index in range(50)], 3
        )
    np.testing.assert_array_equal(
        values, [[index + 1, np.nan, index + 2] for index in range(50)]
    )
    assert unpackbits_spy.call_count == 2
    # A synthetic field with truncated data must be rejected.
    with pytest.raises(ValueError):
        grib._unpack_field_values([make_field(0, b"\x5a\x5a"), make_field(0, b"")], 3)


def test_ranking_uses_explicit_partition_count(spark):
    with patch_task_bytes(100_000):
        matrix_df = spearman_matrix(make_series_df(spark, 30), ["a", "b"])
    assert re.search(
        r"hashpartitioning\(zone_id#\d+L, 4\), REPARTITION_BY_NUM",
        get_physical_plan(matrix_df),
    )
    assert_tables_equal(
        matrix_df, spearman_matrix(make_series_df(spark, 30), ["a", "b"])
    )


def test_zscores_bound_partition_size_when_stats_cannot_be_broadcast(spark):
    with patch_task_bytes(20_000), configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        zscores_df = compute_zscores(make_series_df(spark, 30), ["a", "b"])
        assert max(get_partition_sizes(zscores_df)) < 800
    assert_tables_equal(
        zscores_df, compute_zscores(make_series_df(spark, 30), ["a", "b"])
    )


def test_approximate_ranking_of_short_series_is_independent_of_partitioning(spark):
    repartitioned_dfs = (
        make_series_df(spark).repartition(num_partitions) for num_partitions in (1, 5)
    )
    assert_tables_equal(
        *(
            spearman_matrix(
                df, ["a", "b"], long_series=APPROX_RANKING, max_group_rows=0
            )
            for df in repartitioned_dfs
        )
    )
