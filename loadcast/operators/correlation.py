"""Per-series rank correlations and correlation-based feature selection.

Rows are first counted per series. A series that fits in one task is ranked there, after a single shuffle with a sparse
encoding that stores each null or 0 as one bit. A longer series is hash-partitioned into blocks: Spark ranks its
distinct values, each block looks up its ranks, and Spark sums the rank products across blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    sqrt,
    struct,
    transform,
    try_divide,
)

from loadcast.functions.arrow import (
    list_array_to_matrix,
    decode_sparse_columns,
    encode_sparse_array,
)
from loadcast.functions.numeric import clip
from loadcast.operators.features import (
    CATEGORY_CARDINALITIES,
    NUMERIC_FEATURES,
    to_numeric_array,
)
from loadcast.operators.joins import attach
from loadcast.operators.ordered import MAX_GROUP_ROWS, with_cumulative_weights
from loadcast.operators.rows import keep_first_with_ties
from loadcast.operators.sizing import repartition_by_keys, estimate_task_count
from loadcast.operators.timeseries import BLOCK_ROWS
from loadcast.settings import TARGET, ZONE_KEYS
from loadcast.sources.workspace import materialize

SELECTION_THRESHOLD = 0.2

# Approximating ranks with this many quantiles changes a correlation by at most about 0.01, regardless of ties.
SKETCH_QUANTILES = 256

_PRODUCT_SUMS_SCHEMA = "column_a string, column_b string, n bigint, sum_a double, sum_b double, aa double, bb double, ab double"


@dataclass(frozen=True)
class _RankingStrategy:
    """Ranking method for long series: ``lookup`` builds per-block lookup rows, which ``ranks`` uses to rank values."""

    lookup: Callable[[DataFrame, Sequence[str], int], DataFrame]
    ranks: Callable[[np.ndarray, pa.Table], np.ndarray]


def _rank_against(sorted_ref: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Rank each value as the number of ``sorted_ref`` entries below it minus the number above it.

    This equals the average rank, centred and doubled, so it is exactly 0 for a constant column.
    """
    distinct, inverse = np.unique(values, return_inverse=True)
    n_below = np.searchsorted(sorted_ref, distinct)
    n_above = len(sorted_ref) - np.searchsorted(sorted_ref, distinct, "right")
    return (n_below - n_above)[inverse]


def _rank_values(values: np.ndarray) -> np.ndarray:
    """Rank ``values`` against themselves, as in :func:`_rank_against`.

    Only the distinct values are sorted, once. Constant input skips the sort.
    """
    if (values == values[0]).all():
        return np.zeros(len(values))
    codes, distinct = pd.factorize(values, use_na_sentinel=False)
    _, inverse = np.unique(distinct, return_inverse=True)
    counts = np.bincount(inverse, np.bincount(codes))
    return (2 * np.cumsum(counts) - counts - len(values))[inverse][codes]


def _build_rank_lookup(
    blocks: DataFrame, keys: Sequence[str], _n_columns: int
) -> DataFrame:
    counts = (
        blocks.select(*keys, "block", posexplode("values").alias("column", "value"))
        .groupBy(*keys, "block", "column", "value")
        .agg(count("*").alias("n"))
    )
    return with_cumulative_weights(counts, [*keys, "column"], "value", "n").select(
        *keys,
        "block",
        "column",
        "value",
        (col("weight_below") - col("weight_above")).alias("rank"),
    )


def _look_up_ranks(values: np.ndarray, lookup: pa.Table) -> np.ndarray:
    lookup = lookup.sort_by([("column", "ascending"), ("value", "ascending")])
    column, value, rank = (
        lookup[name].to_numpy() for name in ("column", "value", "rank")
    )
    bounds = np.searchsorted(column, np.arange(values.shape[1] + 1))
    indices = [
        start + np.searchsorted(value[start:end], x)
        for start, end, x in zip(bounds, bounds[1:], values.T)
    ]
    return rank[np.column_stack(indices)]


def _build_quantile_sketches(
    blocks: DataFrame, keys: Sequence[str], n_columns: int
) -> DataFrame:
    """Compute approximate quantiles per series and column, and join them to each block.

    All columns are sketched in one wide aggregation. Exploding to one row per value would create too many groups and
    make Spark fall back to sort-based aggregation.
    """
    probabilities = [(i + 0.5) / SKETCH_QUANTILES for i in range(SKETCH_QUANTILES)]
    sql_args = f"from_json('{probabilities}', 'array<double>'), {4 * SKETCH_QUANTILES}"
    quantiles = expr(
        f"array({', '.join(f'percentile_approx(`values`[{i}], {sql_args})' for i in range(n_columns))})"
    )
    # Sketches buffer their input, so limit the rows per task. A series that fits in one task is not split.
    n_tasks = estimate_task_count(blocks.select(*keys), elements=n_columns)
    salt = col("block") * BLOCK_ROWS / MAX_GROUP_ROWS
    per_series = (
        blocks.repartition(n_tasks, *keys, floor(salt))
        .groupBy(*keys)
        .agg(quantiles.alias("cuts"))
    )
    sketches = per_series.select(*keys, posexplode("cuts").alias("column", "cuts"))
    return attach(
        sketches, blocks.select(*keys, "block").distinct(), keys, spread=["column"]
    )


def _rank_from_sketches(values: np.ndarray, sketches: pa.Table) -> np.ndarray:
    quantiles = list_array_to_matrix(sketches.sort_by("column")["cuts"])
    return np.column_stack(
        [
            _rank_against(col_quantiles, x)
            for col_quantiles, x in zip(quantiles, values.T)
        ]
    )


EXACT_RANKING = _RankingStrategy(_build_rank_lookup, _look_up_ranks)
# Approximates a long series' ranks from a mergeable quantile sketch to avoid shuffling individual values.
APPROX_RANKING = _RankingStrategy(_build_quantile_sketches, _rank_from_sketches)


def _compute_pearson(product_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    def comoment(product_col: str, sum_x_col: str, sum_y_col: str) -> Column:
        return F.sum(product_col) - F.sum(sum_x_col) / F.sum("n") * F.sum(sum_y_col)

    denominator = sqrt(
        comoment("aa", "sum_a", "sum_a") * comoment("bb", "sum_b", "sum_b")
    )
    rho = clip(try_divide(comoment("ab", "sum_a", "sum_b"), denominator), -1.0, 1.0)
    return product_sums.groupBy(*keys, "column_a", "column_b").agg(
        F.sum("n").alias("n_rows"), rho.alias("rho")
    )


def _first_per_timestamp_mask(timestamps: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return a mask of the rows with the lowest ``order`` value for their timestamp, including ties."""
    distinct, inverse = np.unique(timestamps, return_inverse=True)
    min_order = np.full(len(distinct), order.max())
    np.minimum.at(min_order, inverse, order)
    return order == min_order[inverse]


def spearman_matrix(
    train_df: DataFrame,
    cols: Sequence[str],
    target_col: str | None = None,
    keys: Sequence[str] = ZONE_KEYS,
    long_series: _RankingStrategy = EXACT_RANKING,
    max_group_rows: int = MAX_GROUP_ROWS,
    counted: DataFrame | None = None,
    first_by: str | None = None,
) -> DataFrame:
    """Compute Spearman's ``rho`` per series for all pairs of ``cols``, or between ``target_col`` and the other ``cols``.

    Nulls are treated as 0 and ties get their average rank. ``rho`` is null if either column is constant. Series with
    more than ``max_group_rows`` rows are ranked in blocks using the ``long_series`` strategy. If ``train_df`` is
    expensive to compute, pass a superset of its rows as ``counted`` to estimate series sizes from that instead.

    ``first_by`` names a non-null column used to deduplicate timestamps. Only the rows with its lowest value per
    timestamp are kept, and those with a null ``target_col`` are then dropped. Deduplicating here saves a shuffle.
    """
    pairs = (
        [(target_col, name) for name in cols if name != target_col]
        if target_col
        else combinations(sorted(cols), 2)
    )
    names_a, names_b = zip(*pairs)
    a, b = (
        np.array([cols.index(name) for name in names]) for names in (names_a, names_b)
    )

    def sum_products(
        table: pa.Table, ranks: np.ndarray, col_idx: np.ndarray
    ) -> pa.Table:
        """Compute the rank sums and cross-products for each column pair.

        ``ranks`` has one row per column in ``col_idx``. The other columns are constant, so their ranks are 0.
        """
        sums = np.zeros(len(cols))
        gram = np.zeros((len(cols), len(cols)))
        sums[col_idx], gram[col_idx, col_idx] = ranks.sum(axis=1), np.einsum(
            "ij,ij->i", ranks, ranks
        )
        if target_col:
            gram[a[0], col_idx] = np.einsum("kj,ij->i", ranks[col_idx == a[0]], ranks)
        else:
            gram[np.ix_(col_idx, col_idx)] = ranks @ ranks.T
        ids = {key: pa.repeat(table[key][0], len(a)) for key in keys} | {
            "column_a": names_a,
            "column_b": names_b,
        }
        totals = {
            "sum_a": sums[a],
            "sum_b": sums[b],
            "aa": gram[a, a],
            "bb": gram[b, b],
            "ab": gram[a, b],
        }
        return pa.table({**ids, "n": np.full(len(a), ranks.shape[1]), **totals})

    def aggregate_series(table: pa.Table) -> pa.Table:
        row_mask = np.ones(len(table), bool)
        if first_by:
            row_mask = (
                _first_per_timestamp_mask(
                    table["ts"].to_numpy(), table[first_by].to_numpy()
                )
                & table["known"].to_numpy()
            )
        col_idx, columns = decode_sparse_columns(table["present"], table["nonzero"])
        if not row_mask.any():
            return sum_products(table, np.empty((len(col_idx), 0)), col_idx)[:0]
        ranks = np.empty((len(col_idx), row_mask.sum()))
        for i, column in enumerate(columns):
            ranks[i] = _rank_values(column[row_mask])
        return sum_products(table, ranks, col_idx)

    def aggregate_block(table: pa.Table, lookup_table: pa.Table) -> pa.Table:
        return sum_products(
            table,
            rank_block(list_array_to_matrix(table["values"]), lookup_table).T.astype(
                float
            ),
            np.arange(len(cols)),
        )

    def compute_series_sums(df: DataFrame) -> DataFrame:
        sparse_df = df.select(
            *keys,
            *(dedup_cols if first_by else []),
            *encode_sparse_array("values", len(cols)),
        )
        return (
            repartition_by_keys(sparse_df, keys, n_tasks)
            .groupBy(*keys)
            .applyInArrow(aggregate_series, schema)
        )

    dedup_cols = ["ts", first_by, "known"] if first_by else ["ts"]
    has_target = isnotnull(target_col) if target_col else lit(True)
    values_df = train_df.withColumns(
        {"known": has_target, "values": to_numeric_array(cols)}
    ).select(*keys, *dedup_cols, "values")
    schema = (
        f"{values_df.select(*keys).schema.toNullable().toDDL()}, {_PRODUCT_SUMS_SCHEMA}"
    )
    series_sizes = materialize(
        (train_df if counted is None else counted).groupBy(*keys).count()
    )
    n_rows, max_series_rows = (
        series_sizes.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    n_tasks = estimate_task_count(values_df, n_rows, len(cols))
    if max_series_rows <= max_group_rows:
        return _compute_pearson(compute_series_sums(values_df), keys)

    oversized_series = series_sizes.where(col("count") > max_group_rows)
    block_id = pmod(F.hash("ts"), ceil(col("count") / BLOCK_ROWS))
    values_df = materialize(
        attach(values_df, oversized_series, keys, "left", tasks=n_tasks).withColumn(
            "block", block_id
        )
    )
    short_df = values_df.where(isnull("count"))
    blocks = values_df.where(isnotnull("count"))
    rank_block = long_series.ranks
    if first_by:
        blocks = keep_first_with_ties(blocks, ["ts", *keys], first_by).where("known")
    lookup = long_series.lookup(blocks, keys, len(cols))
    # toDF assigns new attribute IDs, avoiding ambiguous columns when cogrouping DataFrames with shared lineage.
    grouped_lookup = lookup.toDF(*lookup.columns).groupBy(*keys, "block")
    cogrouped = (
        repartition_by_keys(blocks, [*keys, "block"], n_tasks)
        .groupBy(*keys, "block")
        .cogroup(grouped_lookup)
    )
    return _compute_pearson(
        compute_series_sums(short_df).unionByName(
            cogrouped.applyInArrow(aggregate_block, schema)
        ),
        keys,
    )


def is_selected(rho: Column | str, threshold: float = SELECTION_THRESHOLD) -> Column:
    """Return whether the absolute correlation exceeds the selection threshold; false if it is null."""
    return coalesce(F.abs(rho) > threshold, lit(False))


def select_features(
    train_df: DataFrame,
    threshold: float = SELECTION_THRESHOLD,
    keys: Sequence[str] = ZONE_KEYS,
    counted: DataFrame | None = None,
    candidates: Sequence[str] = NUMERIC_FEATURES,
    first_by: str | None = None,
) -> DataFrame:
    """Return each feature's rank correlation with load and whether it is selected, per series.

    Categorical features are always selected. See :func:`spearman_matrix` for ``counted`` and ``first_by``.
    """
    numeric = struct(
        col("column_b").alias("feature"),
        "rho",
        is_selected("rho", threshold).alias("selected"),
    )
    categorical = transform(
        lit(list(CATEGORY_CARDINALITIES)),
        lambda name: struct(
            name.alias("feature"),
            expr("double(null) as rho"),
            lit(True).alias("selected"),
        ),
    )
    return (
        spearman_matrix(
            train_df,
            (TARGET, *candidates),
            TARGET,
            keys,
            counted=counted,
            first_by=first_by,
        )
        .groupBy(*keys, "n_rows")
        .agg(concat(categorical, collect_list(numeric)).alias("features"))
        .select(*keys, "n_rows", inline("features"))
    )
