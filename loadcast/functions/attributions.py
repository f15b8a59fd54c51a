"""Expressions over ``<feature>_shap`` columns. Attributions are ranked within each row, so no shuffle is needed."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, lit, sort_array, struct, transform

from loadcast.settings import SHAP_SUFFIX


def get_attributed_features(columns: Iterable[str]) -> list[str]:
    """Return the features that have a SHAP column in ``columns``."""
    return [
        name.removesuffix(SHAP_SUFFIX) for name in columns if name.endswith(SHAP_SUFFIX)
    ]


def shap_columns(features: Iterable[str]) -> list[str]:
    """Return the SHAP column name for each feature."""
    return [feature + SHAP_SUFFIX for feature in features]


def build_attribution_array(features: Sequence[str]) -> Column:
    """Build an array of ``(feature, shap)`` structs from the row's non-null attributions."""
    pairs = arrays_zip(
        lit(list(features)).alias("feature"),
        array(*shap_columns(features)).alias("shap"),
    )
    return F.filter(pairs, lambda pair: pair["shap"].isNotNull())


def _top_n_by_shap(pairs: Column | str, sign: int, n: Column | int) -> Column:
    sortable_pairs = transform(
        pairs,
        lambda pair: struct(
            (sign * pair["shap"]).alias("order"),
            pair["feature"].alias("feature"),
            pair["shap"].alias("shap"),
        ),
    )
    return F.slice(sort_array(sortable_pairs), 1, n)


def top_positive(pairs: Column | str, n: Column | int) -> Column:
    """Return the ``n`` largest entries of :func:`build_attribution_array` in descending order of SHAP value.

    Negative values are not filtered out. Ties are broken by feature name.
    """
    return _top_n_by_shap(pairs, -1, n)


def top_negative(pairs: Column | str, n: Column | int) -> Column:
    """Return the ``n`` smallest entries of :func:`build_attribution_array` in ascending order of SHAP value.

    Positive values are not filtered out. Ties are broken by feature name.
    """
    return _top_n_by_shap(pairs, 1, n)
