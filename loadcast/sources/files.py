"""File readers: options for the text export formats, and scans that tolerate corrupt files."""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, zeroifnull

_TIME_FORMATS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
}

# Reader and writer options that make each format round-trip losslessly.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": _TIME_FORMATS,
    "csv": {
        **_TIME_FORMATS,
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# An empty Parquet file contains little more than its schema.
_MAX_EMPTY_FILE_BYTES = 1 << 20


def exact_path(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.createDataFrame([], schema).limit(0)


def scan_files(
    spark: SparkSession, paths: str | list[str], schema: str, format: str
) -> DataFrame:
    """Read files with an explicit schema. Malformed records raise an error instead of silently becoming null."""
    return spark.read.load(
        paths, format, schema, mode="FAILFAST", **FORMAT_OPTIONS[format]
    )


def scan_csv(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read CSV files with a header row from any file system, optionally selecting a subset of columns."""
    df = scan_files(spark, path, schema, "csv")
    return df.select(*columns) if columns else df


def scan_ignoring_corrupt_files(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> DataFrame:
    """Read Parquet files, ignoring corrupt or missing ones. Return an empty DataFrame if nothing is readable."""
    if not paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema)
        .options(ignoreCorruptFiles=True, ignoreMissingFiles=True)
        .parquet(*paths)
    )


def _is_empty_parquet(content: pa.BinaryScalar) -> bool:
    try:
        return not pq.read_metadata(pa.BufferReader(content.as_buffer())).num_rows
    except (pa.ArrowException, OSError):
        return False


def find_corrupt_files(
    spark: SparkSession, paths: Sequence[str], schema: str
) -> dict[str, int]:
    """Map each corrupt file to the number of rows that :func:`scan_ignoring_corrupt_files` can still read from it."""
    if not paths:
        return {}
    file_col = col("_metadata.file_path").alias("file")
    files_df = (
        spark.read.format("binaryFile").load(list(paths)).select(file_col, "path")
    )
    df = scan_ignoring_corrupt_files(spark, paths, schema)
    footer_counts_df = df.groupBy(file_col).agg(count("*").alias("rows_announced"))
    # A plain count is answered from the footer; the checksum forces Spark to decode every page.
    read_counts_df = df.groupBy(file_col).agg(
        count("*").alias("rows_read"), F.max(F.hash(*df.columns)).alias("checksum")
    )
    suspect_row_counts = dict(
        files_df.join(footer_counts_df, "file", "left")
        .join(read_counts_df, "file", "left")
        .filter(col("checksum").isNull() | (col("rows_read") < col("rows_announced")))
        .select("path", zeroifnull("rows_read"))
        .collect()
    )
    if not suspect_row_counts:
        return suspect_row_counts

    @arrow_udf("boolean")
    def is_empty(contents: pa.Array) -> pa.Array:
        return pa.array(map(_is_empty_parquet, contents), pa.bool_())

    suspect_files_df = spark.read.format("binaryFile").load(
        [*map(exact_path, suspect_row_counts)]
    )
    small_files_df = suspect_files_df.filter(col("length") < _MAX_EMPTY_FILE_BYTES)
    valid_empty_paths = {
        row.path
        for row in small_files_df.filter(is_empty("content")).select("path").collect()
    }
    return {
        path: rows_read
        for path, rows_read in suspect_row_counts.items()
        if path not in valid_empty_paths
    }
