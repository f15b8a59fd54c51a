"""Jobs that plan and audit weather downloads."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    datediff,
    sort_array,
    struct,
)

from loadcast.operators.slices import (
    WINDOW_KEYS,
    compute_slice_completeness,
    plan_slices,
    get_resume_point,
    find_run_gaps,
    get_site_resume_points,
    find_missing_windows,
)
from loadcast.plans.weather import weather_history_update
from loadcast.settings import resolve_run_time
from loadcast.sources.landed import read_landed
from loadcast.sources.stored import write_table
from loadcast.sources.workspace import materialize, resolve_output_dir


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the day each site's downloads resume from and how many days it lags the most up-to-date site."""
    history = read_landed(spark, data_dir, "weather_runs")
    return (
        get_site_resume_points(
            read_landed(spark, data_dir, "sites").select("site_id"), history
        )
        .withColumn(
            "overall_resume_day",
            get_resume_point(history).select("resume_day").scalar(),
        )
        .withColumn("days_behind", datediff("overall_resume_day", "resume_day"))
    )


def slice_manifest(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """List the three-day windows to fetch for each site, from its resume day to tomorrow."""
    sites = read_landed(spark, data_dir, "sites")
    history = read_landed(spark, data_dir, "weather_runs")
    return plan_slices(
        sites, history, end=resolve_run_time(now).date() + timedelta(days=1)
    )


def missing_slices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Write the planned windows that have not landed to the work list for the next download."""
    missing = find_missing_windows(
        slice_manifest(spark, data_dir, now),
        read_landed(spark, data_dir, "weather_slices"),
    )
    return write_table(missing, output_dir, "slice_work_list")


def plan_next_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Merge the landed slices into the history, recompute the resume points and write the next run's work list.

    Returns each site's resume day before and after the merge, and the labels of its windows in ``slice_work_list``.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    sites = read_landed(spark, data_dir, "sites")
    slices = read_landed(spark, data_dir, "weather_slices", optional=True)
    history = weather_history_update(spark, data_dir, output_dir)
    latest_runs = materialize(
        history.groupBy("site_id").agg(F.max("run_time").alias("run_time"))
    )
    manifest = plan_slices(
        sites, latest_runs, end=resolve_run_time(now).date() + timedelta(days=1)
    )
    work_list = write_table(
        find_missing_windows(manifest, slices).join(manifest, list(WINDOW_KEYS)),
        output_dir,
        "slice_work_list",
    )

    labels = sort_array(collect_list(struct("first_day", "label")))["label"]
    previous_resume_points = get_site_resume_points(
        sites, read_landed(spark, data_dir, "weather_runs", optional=True)
    )
    return (
        previous_resume_points.select(
            "site_id", col("resume_day").alias("previous_resume_day")
        )
        .join(get_site_resume_points(sites.select("site_id"), latest_runs), "site_id")
        .withColumn(
            "overall_resume_day",
            get_resume_point(latest_runs).select("resume_day").scalar(),
        )
        .join(
            work_list.groupBy("site_id").agg(labels.alias("to_fetch")),
            "site_id",
            "left",
        )
        .withColumn("to_fetch", coalesce("to_fetch", array()))
    )


def slice_completeness(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Report whether each slice with grid rows contains every requested run and lead hour for all its cells."""
    grid = read_landed(spark, data_dir, "weather_grid")
    slices = read_landed(spark, data_dir, "weather_slices")
    return compute_slice_completeness(grid, slices, today=resolve_run_time(now).date())


def weather_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing run days within each site's history, which resuming from the latest run never backfills."""
    return find_run_gaps(
        read_landed(spark, data_dir, "weather_runs"),
        read_landed(spark, data_dir, "weather_slices"),
    )
