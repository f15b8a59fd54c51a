"""Parser for archived weather history CSV files that assigns a validation status to each line.

Spark's CSV reader coerces or drops malformed records without giving a reason. An archive import has to account for
every line, so fields are extracted with a regex and then validated against the declared schema.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    isnull,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
)

from loadcast.functions.numeric import finite_columns
from loadcast.functions.times import parse_timestamp
from loadcast.sources.schemas import WEATHER_CSV_SCHEMA

HEADER = ",".join(WEATHER_CSV_SCHEMA)

# Matches one field and its trailing comma, starting at the end of the previous match. Possessive quantifiers
# prevent a regex stack overflow on long fields.
_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+|),'
_QUOTED_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"'
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_NULL_VALUES = ("", "NaN")


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_field(text: Column, dtype: str) -> Column:
    if dtype == "timestamp_ntz":
        return parse_timestamp(text)
    if dtype == "double":
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    return text


def parse_weather_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``line_text`` into typed columns and a ``status``, dropping empty lines and headers.

    ``status`` is the first of ``bad_shape``, ``bad_site``, ``bad_time``, ``bad_number`` and ``ok`` that applies. The
    typed columns are populated only for ``ok`` lines, where empty or ``NaN`` measures become null.
    """
    line = col("line_text")
    raw_fields = {name: col(f"_{name}_text") for name in WEATHER_CSV_SCHEMA}
    timestamp_cols = [
        name for name, dtype in WEATHER_CSV_SCHEMA.items() if dtype == "timestamp_ntz"
    ]
    measure_cols = [
        name for name, dtype in WEATHER_CSV_SCHEMA.items() if dtype == "double"
    ]

    has_unclosed_quote = regexp_count(line, lit('"')) % 2 == 1
    is_fully_parsed = array_join("_fields", ",") == line
    status = (
        when(
            (size("_fields") != len(WEATHER_CSV_SCHEMA))
            | has_unclosed_quote
            | ~is_fully_parsed,
            "bad_shape",
        )
        .when(col("site") == "", "bad_site")
        .when(reduce(or_, (isnull(name) for name in timestamp_cols)), "bad_time")
        .when(
            reduce(
                or_,
                (
                    isnull(name) & ~raw_fields[name].isin(*_NULL_VALUES)
                    for name in measure_cols
                ),
            ),
            "bad_number",
        )
        .otherwise("ok")
    )
    return (
        lines_df.filter(~line.isin("", HEADER))
        .withColumn(
            "_fields", regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN))
        )
        .withColumns(
            {
                f"_{name}_text": _unquote(get("_fields", i))
                for i, name in enumerate(WEATHER_CSV_SCHEMA)
            }
        )
        .withColumns(
            {
                name: _parse_field(raw_fields[name], dtype)
                for name, dtype in WEATHER_CSV_SCHEMA.items()
            }
        )
        .withColumns(finite_columns(measure_cols))
        .withColumn("status", status)
        .select(
            *lines_df.columns,
            "status",
            *(
                when(col("status") == "ok", col(name)).alias(name)
                for name in WEATHER_CSV_SCHEMA
            ),
        )
    )
