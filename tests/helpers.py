"""Test helpers for writing small landing tables, querying them with DuckDB, and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from loadcast.sources.filesystem import Folder
from loadcast.sources.schemas import SCHEMAS, TREE_NODES

TREE_NODE_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "threshold": pa.float64(),
        "categories": pa.list_(pa.int32()),
        "missing_left": pa.bool_(),
        "left_child": pa.int32(),
        "right_child": pa.int32(),
        "leaf_mw": pa.float64(),
        "cover": pa.int64(),
        "gain": pa.float64(),
    }
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp_ltz": pa.timestamp("us", "UTC"),
    TREE_NODES: pa.list_(TREE_NODE_TYPE),
}


class Landing:
    """A directory of landing tables that tests can append files to."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    def table_folder(self, name: str) -> Path:
        folder = self.folder / f"{name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        return folder

    def add(self, name: str, rows: list[dict] | pa.Table) -> Path:
        """Write the rows to a new Parquet file in the table. Columns omitted from a row are null."""
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(
                rows,
                pa.schema(
                    {
                        column: ARROW_TYPES[dtype]
                        for column, dtype in SCHEMAS[name].items()
                    }
                ),
            )
        folder = self.table_folder(name)
        file = folder / f"part-{len(list(folder.iterdir())):04d}.parquet"
        pq.write_table(rows, file)
        return file

    def copy(self, data_dir: str, *names: str) -> None:
        for name in names:
            self.add(name, read_landing_table(data_dir, name))


def read_landing_table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB SQL statement against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def _sort_key(value):
    """Return a null-safe sort key, rounding floats so that floating-point noise does not reorder rows."""
    if isinstance(value, list | tuple):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0, 0) if value is None else (1, value)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        [
            value and sorted(value) if pa.types.is_map(column.type) else value
            for value in column.to_pylist()
        ]
        for column in table.columns
    ]
    sort_indices = sorted(
        range(len(columns)), key=lambda i: "double" in str(table.schema[i].type)
    )
    return sorted(
        zip(*columns), key=lambda row: [_sort_key(row[i]) for i in sort_indices]
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=tolerance)
    return type(actual) is type(expected) and actual == expected


def to_arrow(table) -> pa.Table:
    """Convert a Spark or pandas DataFrame to an Arrow table, treating pandas NaN as null."""
    if isinstance(table, pd.DataFrame):
        microsecond_dtypes = dict.fromkeys(
            table.select_dtypes("datetime").columns, "datetime64[us]"
        )
        return pa.Table.from_pandas(
            table.astype(microsecond_dtypes), preserve_index=False
        )
    return table if isinstance(table, pa.Table) else table.toArrow()


def to_spark(spark, pdf: pd.DataFrame):
    """Convert a pandas DataFrame to Spark, mapping naive timestamps to ``timestamp_ntz``."""
    table = to_arrow(pdf)
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def assert_tables_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two Spark, pandas or Arrow tables have the same columns and rows, ignoring row order."""
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected)
    ):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual.column_names}\n     got {actual_row}\nexpected {expected_row}"


def column(df, name: str, order_by: str = "ts") -> list:
    """Collect one column of a small DataFrame into a list, sorted by ``order_by``."""
    return [row[name] for row in df.orderBy(order_by).select(name).collect()]


def read_csv_files(output_dir: str, name: str) -> list[pd.DataFrame]:
    """Read each file of a stored CSV table with pandas, as an external consumer would."""
    return [pd.read_csv(file) for file in Path(output_dir, name).rglob("*.csv")]


def count_rows_written(output_dir: str, name: str) -> int:
    """Count the rows in all Parquet files written for a table, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows
        for file in Path(output_dir, name).rglob("part-*.parquet")
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(table: str, after_commit: bool = False):
    """Simulate a crash once a table's data files are written, just before or just after the commit."""
    write_text = Folder.write_text

    def write_or_crash(folder: Folder, name: str, text: str) -> None:
        should_crash = folder.path.endswith(f"/{table}")
        if after_commit or not should_crash:
            write_text(folder, name, text)
        if should_crash:
            raise SimulatedCrash(table)

    with patch.object(Folder, "write_text", write_or_crash):
        yield
