"""Numeric expressions that represent missing values as null and propagate them."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    expr,
    floor,
    get,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    when,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the named column with null. Relies on Spark ordering NaN above infinity."""
    return expr(f"if(abs(`{name}`) < double('inf'), `{name}`, null)")


def finite_columns(names: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that applies :func:`finite_or_null` to each named column."""
    return {name: finite_or_null(name) for name in names}


def null_count(names: Sequence[str]) -> Column:
    """Count the nulls across the named columns in each row."""
    return expr(" + ".join(f"int(`{name}` is null)" for name in names))


def clip(value: Column, low: float, high: float = float("inf")) -> Column:
    """Clip a value to a range. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def sorted_quantile(values: Column | str, q: float) -> Column:
    """Compute quantile ``q`` of an ascending array with linear interpolation. Return null for an empty array."""
    position = (size(values) - 1) * float(q)
    lower_index = floor(position).cast("int")
    lower = get(values, lower_index)
    upper = get(values, ceil(position).cast("int"))
    return lower + (upper - lower) * (position - lower_index)


def approx_quantiles(
    value: Column | str, quantiles: Mapping[str, float], accuracy: int = 10_000
) -> list[Column]:
    """Return one aggregate per named quantile. All share one sketch with relative rank error ``1 / accuracy``."""
    sketch = percentile_approx(value, list(quantiles.values()), accuracy)
    return [sketch[index].alias(name) for index, name in enumerate(quantiles)]


def row_median(names: Sequence[str]) -> Column:
    """Compute the median across columns, ignoring nulls. For an even count, average the two middle values."""
    sorted_desc = sort_array(array(*names), asc=False)
    n_valid = len(names) - null_count(names)
    return (
        get(sorted_desc, shiftright(n_valid - 1, 1))
        + get(sorted_desc, shiftright(n_valid, 1))
    ) / 2
