"""Plan and track weather downloads. A slice is one attempt to fetch a window of run days for one site."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_date,
    when,
)

from loadcast.functions.times import date_of, time_block_index
from loadcast.operators.grid import CELL, CELL_AND_STEP, is_requested_step
from loadcast.operators.joins import attach
from loadcast.operators.rows import distinct_rows
from loadcast.settings import (
    MAX_LEAD_HOURS,
    MIN_LEAD_HOURS,
    SITE_KEYS,
    WEATHER_HISTORY_START,
)

WINDOW_DAYS = 3
WINDOW_KEYS = ("site_id", "first_day", "last_day")

_OVERLAP_BIN_DAYS = 16


def _day_after(last_run: Column | str, default: date) -> Column:
    return coalesce(date_add(date_of(last_run), 1), lit(default))


def get_resume_point(
    history: DataFrame, keys: Sequence[str] = (), default: date = WEATHER_HISTORY_START
) -> DataFrame:
    """Return the latest stored run (``last_run``) and the following day (``resume_day``), overall or per key."""
    latest_runs = history.groupBy(*keys).agg(F.max("run_time").alias("last_run"))
    return latest_runs.withColumn("resume_day", _day_after("last_run", default))


def get_site_resume_points(
    sites: DataFrame, history: DataFrame, default: date = WEATHER_HISTORY_START
) -> DataFrame:
    """Join each site to its resume point (see :func:`get_resume_point`); sites without history start at ``default``."""
    return sites.join(
        get_resume_point(history, SITE_KEYS), "site_id", "left"
    ).withColumn("resume_day", coalesce("resume_day", lit(default)))


def split_date_windows(
    ranges: DataFrame, start: Column, end: Column, step_days: int = WINDOW_DAYS
) -> DataFrame:
    """Split each row's date range into windows from ``first_day`` to ``last_day``.

    Adjacent windows overlap by one day, and the last window covers only the end date. A range that starts after its
    end produces no rows.
    """
    steps = sequence(unix_date(start), unix_date(end), lit(step_days))
    first_days = array_union(steps, array(unix_date(end)))
    return (
        ranges.withColumn("first_day", explode(when(start <= end, first_days)))
        .withColumn("first_day", date_from_unix_date("first_day"))
        .withColumn("last_day", least(date_add("first_day", step_days), end))
    )


def slice_label() -> Column:
    """Build the ``label`` column that identifies a download by site and date window."""
    return concat_ws("_", "site", "first_day", "last_day").alias("label")


def plan_slices(sites: DataFrame, history: DataFrame, end: date) -> DataFrame:
    """Return each site's download windows from its resume day to ``end``, each with a ``label``."""
    windows = split_date_windows(
        get_site_resume_points(sites, history), col("resume_day"), lit(end)
    )
    return windows.select(*WINDOW_KEYS, slice_label())


def find_missing_windows(manifest: DataFrame, slices: DataFrame) -> DataFrame:
    """Return the planned windows that have no successful attempt, with their attempt count and latest error."""
    attempts = slices.groupBy(*WINDOW_KEYS).agg(
        count("*").alias("n_attempts"),
        bool_or(col("status") == "ok").alias("landed"),
        max_by("error_text", struct("landed_at", "slice_id")).alias("last_error"),
    )
    return (
        manifest.join(attempts, list(WINDOW_KEYS), "left")
        .filter("landed is not true")
        .select(
            *WINDOW_KEYS,
            coalesce("n_attempts", lit(0)).alias("n_attempts"),
            "last_error"
        )
    )


def compute_slice_completeness(
    grid: DataFrame, slices: DataFrame, today: date
) -> DataFrame:
    """Count the expected, missing and unrequested (cell, run, lead hour) combinations for each slice with grid rows."""
    deduplicated = grid.groupBy("slice_id", *CELL_AND_STEP).agg(
        count("*").alias("copies")
    )
    windows = slices.select(
        "slice_id",
        "status",
        "first_day",
        least("last_day", lit(today)).alias("last_day"),
    )
    is_requested = is_requested_step() & date_of("run_time").between(
        col("first_day"), col("last_day")
    )
    n_run_days = greatest(datediff("last_day", "first_day") + 1, lit(0))
    n_expected = col("n_cells") * n_run_days * (MAX_LEAD_HOURS - MIN_LEAD_HOURS + 1)
    return (
        attach(deduplicated, windows, ["slice_id"], spread=CELL_AND_STEP)
        .groupBy(*windows.columns)
        .agg(
            F.sum("copies").alias("n_rows"),
            count_distinct(*CELL).alias("n_cells"),
            count_if(is_requested).alias("n_requested"),
            count_if(~is_requested).alias("n_unrequested"),
        )
        .select(
            "slice_id",
            "status",
            "n_rows",
            "n_cells",
            n_expected.alias("n_expected"),
            (n_expected - col("n_requested")).alias("n_missing"),
            "n_unrequested",
        )
    )


def find_run_gaps(history: DataFrame, slices: DataFrame) -> DataFrame:
    """Find the gaps between each site's stored run days and count the failed slices that overlap each gap."""
    stored_days = distinct_rows(history, ["site_id", date_of("run_time").alias("day")])
    previous_day = lag("day").over(Window.partitionBy("site_id").orderBy("day"))
    gaps = stored_days.select(
        "site_id",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
    ).filter("gap_start <= gap_end")
    failures = (
        slices.filter(col("status") == "failed")
        .groupBy(*WINDOW_KEYS)
        .agg(count("*").alias("attempts"))
    )

    def explode_bins(intervals: DataFrame, start_col: str, end_col: str) -> DataFrame:
        bins = sequence(
            time_block_index(start_col, _OVERLAP_BIN_DAYS),
            time_block_index(end_col, _OVERLAP_BIN_DAYS),
        )
        return intervals.withColumn("bin", explode(bins))

    # The binned range join matches a pair once per shared bin, so count it only in the bin where its overlap starts.
    is_first_overlap_bin = time_block_index(
        greatest("gap_start", "first_day"), _OVERLAP_BIN_DAYS
    ) == col("bin")
    overlaps = (
        expr("first_day <= gap_end and last_day >= gap_start") & is_first_overlap_bin
    )
    return (
        explode_bins(gaps, "gap_start", "gap_end")
        .join(
            explode_bins(failures, "first_day", "last_day"), ["site_id", "bin"], "left"
        )
        .groupBy(
            "site_id",
            "gap_start",
            "gap_end",
            (datediff("gap_end", "gap_start") + 1).alias("n_days"),
        )
        .agg(F.sum(when(overlaps, col("attempts")).otherwise(0)).alias("n_failed"))
    )
