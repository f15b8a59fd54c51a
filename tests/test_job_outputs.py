"""Tests for batch job outputs and the handling of corrupt input, interruptions and reruns."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from loadcast.plans import dataset, downloads, features, grid
from loadcast.plans.grid_sql import WEATHER_SLICE_DECODE
from loadcast.sources.stored import StoredTable, read_table
from tests.helpers import (
    assert_tables_equal,
    column,
    read_csv_files,
    read_landing_table,
    sql,
)


def test_corrupt_files_and_failed_slices_are_skipped_and_reported(
    spark, landing, tiny_dir, output_dir
):
    landing.copy(tiny_dir, "weather_grid", "weather_slices")
    # Simulate corrupt downloads: one is not a Parquet file, the other has a valid footer but corrupt data pages.
    (landing.table_folder("weather_grid") / "junk.parquet").write_text(
        "service unavailable"
    )
    corrupt_file = landing.add(
        "weather_grid", read_landing_table(tiny_dir, "weather_grid")
    )
    page_offset = pq.read_metadata(corrupt_file).row_group(0).column(6).data_page_offset
    corrupt_file.write_bytes(
        corrupt_file.read_bytes()[:page_offset]
        + b"\xff" * 64
        + corrupt_file.read_bytes()[page_offset + 64 :]
    )
    landing.add("weather_grid", [])

    assert_tables_equal(
        grid.weather_slice_decode(spark, landing.path, output_dir),
        sql(tiny_dir, WEATHER_SLICE_DECODE),
    )
    skipped_rows = read_table(spark, output_dir, "skipped_input").collect()
    assert sorted(Path(row.file).name for row in skipped_rows if row.file) == [
        "junk.parquet",
        corrupt_file.name,
    ]
    failed_slices = sql(
        tiny_dir, "SELECT slice_id FROM weather_slices WHERE status <> 'ok' ORDER BY 1"
    )
    assert (
        sorted(row.slice_id for row in skipped_rows if not row.file)
        == failed_slices["slice_id"].to_pylist()
    )


def test_no_readable_files_returns_empty_table_with_schema(spark, landing, tiny_dir):
    landing.copy(tiny_dir, "weather_slices")
    # Simulate a corrupt download.
    (landing.table_folder("weather_grid") / "junk.parquet").write_text(
        "service unavailable"
    )
    decoded_df = grid.weather_slice_decode(spark, landing.path)
    assert (
        decoded_df.isEmpty()
        and decoded_df.dtypes == grid.weather_slice_decode(spark, tiny_dir).dtypes
    )


def test_export_rerun_replaces_previous_output(
    spark, awkward_dir, sample_dir, output_dir
):
    dataset.dataset_csv_export(spark, awkward_dir, output_dir)
    dataset.dataset_csv_export(spark, sample_dir, output_dir)
    current_files = read_csv_files(output_dir, "dataset_export")
    assert (
        sum(map(len, current_files))
        == read_landing_table(sample_dir, "load_dataset").num_rows
    )
    assert spark.read.csv(f"{output_dir}/dataset_export", header=True).count() == sum(
        map(len, current_files)
    )
    previous_files = read_csv_files(output_dir, "_versions")
    assert (
        sum(map(len, previous_files))
        == read_landing_table(awkward_dir, "load_dataset").num_rows
    )
    assert all(
        file_pdf.groupby("zone_id")["seq"].is_monotonic_increasing.all()
        for file_pdf in current_files
    )


def test_unmanaged_output_directory_is_not_overwritten(spark, tiny_dir, output_dir):
    Path(output_dir, "slice_work_list").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        downloads.missing_slices(spark, tiny_dir, output_dir)


def test_jobs_default_to_system_time(spark, tiny_dir, monkeypatch):
    monkeypatch.delenv("LOADCAST_NOW")
    assert (
        column(downloads.slice_manifest(spark, tiny_dir), "last_day", "last_day")[-1]
        >= datetime.now(UTC).date()
    )


def test_reading_one_archive_run_date_scans_only_its_partition(
    spark, awkward_dir, output_dir
):
    archive_df = grid.weather_grid_scan(spark, awkward_dir, output_dir)
    partition_df = StoredTable(spark, f"{output_dir}/grid_archive").read(["2024-10-25"])
    assert {Path(file).parent.name for file in partition_df.inputFiles()} == {
        "period=2024-10-25"
    }
    assert_tables_equal(partition_df, archive_df.where("day(run_time) = 25"))


def test_feature_names_align_with_feature_matrix(spark, awkward_dir, output_dir):
    matrix_rows = features.encoded_feature_matrix(
        spark, awkward_dir, output_dir
    ).collect()
    names_by_zone = (
        read_table(spark, output_dir, "feature_names")
        .toPandas()
        .sort_values("position")
        .groupby("zone_id")
    )
    assert (names_by_zone["is_category"].sum() == 5).all()
    for row in matrix_rows:
        feature_values = dict(
            zip(
                names_by_zone.get_group(row.zone_id)["feature"],
                row.features,
                strict=True,
            )
        )
        assert (feature_values["hour"], feature_values["month"]) == (
            row.ts.hour,
            row.ts.month - 1,
        )
