"""Jobs that decode, consolidate and query the landed weather grid."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    regexp_extract,
    when,
)

from loadcast.functions.times import date_of
from loadcast.operators import grid
from loadcast.operators.joins import attach
from loadcast.operators.rows import distinct_rows
from loadcast.operators.slices import slice_label
from loadcast.plans.inputs import read_grid_and_slices, report_skipped_input
from loadcast.settings import RAW_VARIABLES, WEATHER_HISTORY_START, resolve_run_time
from loadcast.sources.grib import decode_grib, scan_grib_files
from loadcast.sources.landed import get_landed_paths, read_landed
from loadcast.sources.stored import StoredTable, write_table
from loadcast.sources.workspace import materialize, resolve_output_dir


def decode_grid_files(
    files_df: DataFrame,
    slices_df: DataFrame,
    sites_df: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Decode GRIB files into ``decoded_grid``, recording files that yield no rows in ``undecoded_files`` with a reason.

    Each file is matched to a successfully downloaded slice by comparing its stem with the slice's label in the download
    plan, falling back to a leading slice ID in the file name. If several successful downloads share a label, the one
    with the highest slice ID is used.
    """
    output_dir = resolve_output_dir(files_df.sparkSession, output_dir)
    decoded_df = materialize(decode_grib(files_df))
    ok_slices_df = slices_df.filter(col("status") == "ok")
    labels_df = (
        ok_slices_df.join(sites_df, "site_id")
        .groupBy(slice_label())
        .agg(F.max("slice_id").alias("slice_id"))
    )
    leading_id = regexp_extract("label", r"^\d+", 0).try_cast("bigint")
    file_slices_df = materialize(
        files_df.select(
            col("path").alias("file"),
            regexp_extract("path", r"([^/]*?)(\.\w+)?$", 1).alias("label"),
        )
        .join(labels_df, "label", "left")
        .select("file", coalesce("slice_id", leading_id).alias("slice_id"))
        .join(grid.ok_slices(slices_df), "slice_id", "left")
    )
    file_stats_df = decoded_df.groupBy("file").agg(
        F.max("error").alias("error"), count("*").alias("n_rows")
    )
    skip_reason = when(isnull("n_rows"), "no value of a known variable").when(
        isnull("site_id"), "of no landed slice"
    )
    file_errors_df = file_slices_df.join(file_stats_df, "file", "left").select(
        "file", coalesce("error", skip_reason).alias("error")
    )
    write_table(
        file_errors_df.filter(isnotnull("error")), output_dir, "undecoded_files"
    )

    joined_df = attach(
        decoded_df.filter(isnull("error")),
        file_slices_df,
        ["file"],
        spread=grid.CELL_AND_STEP,
    )
    columns = ["slice_id", "site_id", *grid.CELL_AND_STEP, "valid_time", *RAW_VARIABLES]
    matched_df = grid.derive_valid_time(joined_df.filter(isnotnull("site_id")))
    return write_table(matched_df.select(*columns), output_dir, "decoded_grid")


def weather_file_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode the GRIB forecast files in the ``weather_files`` directory into grid rows."""
    files_df = scan_grib_files(spark, f"{data_dir}/weather_files")
    slices_df = read_landed(spark, data_dir, "weather_slices")
    return decode_grid_files(
        files_df,
        slices_df,
        read_landed(spark, data_dir, "sites", optional=True),
        output_dir,
    )


def weather_slice_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the time series at each landed slice's central cell, with normalised variable names."""
    columns = [
        "slice_id",
        "run_time",
        "step_hours",
        "site_id",
        "valid_time",
        *grid.CELL,
        *RAW_VARIABLES,
    ]
    report_skipped_input(
        spark, data_dir, get_landed_paths(spark, data_dir, "weather_grid"), output_dir
    )
    return distinct_rows(
        grid.central_cell_rows(*read_grid_and_slices(spark, data_dir)), columns
    )


def weather_grid_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Consolidate overlapping slices into one archive of the requested runs, partitioned by run date."""
    cells_df = read_landed(spark, data_dir, "weather_grid")
    slices_df = read_landed(spark, data_dir, "weather_slices")
    archive = StoredTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/grid_archive",
        period=date_of("run_time"),
    )
    tomorrow = resolve_run_time(now).date() + timedelta(days=1)
    archive.replace(
        grid.scan_weather_grid(cells_df, slices_df, WEATHER_HISTORY_START, tomorrow)
    )
    return archive.read()


def grid_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells in each site's bounding box, with row and run counts per cell."""
    cells_df = (
        read_landed(spark, data_dir, "weather_grid")
        .groupBy(*grid.CELL)
        .agg(count("*").alias("n_rows"), count_distinct("run_time").alias("n_runs"))
    )
    return grid.grid_in_bbox(cells_df, read_landed(spark, data_dir, "sites")).select(
        "site_id", *cells_df.columns
    )


def nearest_grid_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two grid points per site: the nearest to its bounding box centre and the nearest to the site itself."""
    cells_df = distinct_rows(read_landed(spark, data_dir, "weather_grid"), grid.CELL)
    return grid.nearest_grid_point(cells_df, read_landed(spark, data_dir, "sites"))


def site_weather_from_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each site's latest forecasts from the grid by location, so that nearby sites can share downloads."""
    cells_df, slices_df, sites_df = (
        read_landed(spark, data_dir, name)
        for name in ("weather_grid", "weather_slices", "sites")
    )
    return grid.site_series(cells_df, slices_df, sites_df)
