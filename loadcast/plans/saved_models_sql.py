"""DuckDB SQL equivalents of the saved-model jobs. SHAP values are tested against the Shapley definition instead."""

from loadcast.plans.common_sql import SPLIT_OBSERVATIONS, format_each
from loadcast.settings import WEATHER_COLUMNS

_FEATURE_VALUE = f"""CASE feature
    WHEN 'hour' THEN hour(ts) WHEN 'weekday' THEN isodow(ts) - 1 WHEN 'month' THEN month(ts)
    {format_each("WHEN '{0}' THEN {0}", WEATHER_COLUMNS, " ")}
END"""


def _tree_output_ctes(row_condition: str) -> str:
    """Build CTEs that traverse each tree for the matching rows. ``outputs`` has one row per input row and tree."""
    return f"""
    WITH RECURSIVE scored AS (SELECT * FROM {SPLIT_OBSERVATIONS} WHERE {row_condition}),
    tree_nodes AS (
        SELECT tree_id, node_no, unnest(node)
        FROM (SELECT tree_id, unnest(range(len(nodes))) AS node_no, unnest(nodes) AS node FROM model_trees)
    ),
    walk (zone_id, ts, tree_id, node_no) AS (
        SELECT zone_id, ts, tree_id, 0 FROM scored JOIN model_trees USING (zone_id)
        UNION ALL
        SELECT zone_id, ts, tree_id, CASE WHEN (CASE
            WHEN x IS NULL THEN missing_left
            WHEN categories IS NULL THEN x <= threshold
            ELSE list_contains(categories::DOUBLE[], x)
        END) THEN left_child ELSE right_child END
        FROM (
            SELECT *, {_FEATURE_VALUE} AS x
            FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN scored USING (zone_id, ts) WHERE feature IS NOT NULL
        )
    ),
    outputs AS (
        SELECT zone_id, ts, split, actual_load, model, tree_no, leaf_mw
        FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN model_trees USING (zone_id, tree_id)
        JOIN scored USING (zone_id, ts) WHERE feature IS NULL
    )"""


_HOLDOUT_FILTER = "split = 'holdout' AND actual_load IS NOT NULL"

SAVED_MODEL_SCORING = f"""{_tree_output_ctes("true")}
SELECT zone_id, ts, model, count(*)::INT AS n_trees,
    CASE WHEN model = 'forest' THEN avg(leaf_mw) ELSE sum(leaf_mw) END AS prediction
FROM outputs GROUP BY zone_id, ts, model"""

FOREST_QUANTILES = f"""{_tree_output_ctes("true")}
SELECT zone_id, ts, {format_each("quantile_cont(leaf_mw, 0.{0}) AS q{0}", (10, 50, 90))}
FROM outputs WHERE model = 'forest' GROUP BY ALL"""

FOREST_BAND_COVERAGE = f"""{_tree_output_ctes(_HOLDOUT_FILTER)}
SELECT zone_id, count(*) AS n_rows, count(*) FILTER (actual_load < q10) AS n_below,
    count(*) FILTER (actual_load > q90) AS n_above, (n_rows - n_below - n_above) / n_rows AS coverage,
    avg(q90 - q10) AS mean_width
FROM (
    SELECT zone_id, ts, actual_load, {format_each("round(quantile_cont(leaf_mw, 0.{0}), 6) AS q{0}", (10, 90))}
    FROM outputs WHERE model = 'forest' GROUP BY ALL
) GROUP BY zone_id"""

BOOSTING_CURVE = f"""{_tree_output_ctes(_HOLDOUT_FILTER)},
staged AS (
    SELECT *, sum(leaf_mw) OVER (PARTITION BY zone_id, ts, model ORDER BY tree_no) AS prediction
    FROM outputs WHERE model <> 'forest'
)
SELECT *, wape IS NOT NULL AND row_number() OVER (PARTITION BY zone_id, model ORDER BY wape, tree_no) = 1 AS is_best
FROM (
    SELECT zone_id, model, tree_no, sum(abs(prediction - actual_load)) / nullif(sum(actual_load), 0) AS wape
    FROM staged GROUP BY ALL
)"""

SAVED_MODEL_TIMELINE = f"""{_tree_output_ctes("split IN ('holdout', 'horizon') AND year(ts) >= 2023")},
predictions AS (
    SELECT zone_id, ts, split, actual_load, model,
        CASE WHEN model = 'forest' THEN median(leaf_mw) ELSE sum(leaf_mw) END AS forecast
    FROM outputs WHERE model IN ('squared_gbt', 'forest') GROUP BY zone_id, ts, split, actual_load, model
),
winners AS (
    SELECT zone_id, model FROM predictions WHERE split = 'holdout' GROUP BY zone_id, model
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY sum(abs(forecast - actual_load)), model = 'forest') = 1
)
SELECT zone_id, ts, CASE split WHEN 'holdout' THEN 'Val' ELSE 'Forecast' END AS status, model, forecast
FROM predictions JOIN winners USING (zone_id, model)
UNION ALL
SELECT zone_id, ts, 'Train', model, actual_load
FROM {SPLIT_OBSERVATIONS} JOIN winners USING (zone_id) WHERE split = 'train' AND year(ts) >= 2023"""

SAVED_MODEL_IMPORTANCE = """
WITH splits AS (
    SELECT zone_id, model, tree_id, node.feature,
        node.gain / nullif(sum(node.gain) OVER (PARTITION BY tree_id), 0) AS share
    FROM (SELECT zone_id, model, tree_id, unnest(nodes) AS node FROM model_trees) WHERE node.feature IS NOT NULL
),
counted AS (SELECT zone_id, model, count(DISTINCT tree_id) AS n_trees FROM splits WHERE share IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY zone_id, model ORDER BY round(importance, 9), feature)::INT AS seq FROM (
    SELECT zone_id, model, feature, count(*) AS n_splits, sum(coalesce(share, 0)) / max(n_trees) AS importance
    FROM splits LEFT JOIN counted USING (zone_id, model) GROUP BY ALL
)"""
