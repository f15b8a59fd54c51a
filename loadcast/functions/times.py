"""Date and time expressions that are independent of the session time zone.

Wall-clock times are ``timestamp_ntz``. Built-ins such as ``date_trunc`` and ``timestampdiff`` are avoided because they
convert through the session time zone, which shifts timestamps that fall in the spring DST gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    convert_timezone,
    date_add,
    expr,
    floor,
    hour,
    lit,
    make_date,
    minute,
    next_day,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)

from loadcast.functions.numeric import as_column
from loadcast.settings import (
    MARKET_TIME_ZONE,
    STEP_MINUTES,
    STORAGE_BUCKETS,
    STORAGE_PERIOD,
)

QUARTER_HOUR, HOURLY, DAILY = GRAINS = ("quarter_hour", "hourly", "daily")

_EPOCH = date(1970, 1, 1)
_DATE_WITH_OPTIONAL_TIME = r"\A(?!0000)\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?\z"


def midnight_literal(day: date) -> Column:
    """Return midnight on ``day`` as a ``timestamp_ntz`` literal, which allows predicate pushdown."""
    return expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def days_interval(count: int) -> Column:
    """Return an interval of ``count`` days."""
    return expr(f"INTERVAL '{count:d}' DAY")


def hours_interval(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL '{count:d}' HOUR")


def date_of(ts: Column | str) -> Column:
    """Extract the date from a wall-clock time."""
    return as_column(ts).cast("date")


def epoch_day(ts: Column | str) -> Column:
    """Return the number of days from 1970-01-01 to a date or wall-clock time."""
    return unix_date(date_of(ts))


def day_start(ts: Column | str) -> Column:
    """Truncate a wall-clock time to the day."""
    return date_of(ts).cast("timestamp_ntz")


def is_midnight(ts: Column | str) -> Column:
    """Return whether a wall-clock time is exactly 00:00."""
    return as_column(ts) == day_start(ts)


def hour_start(ts: Column | str) -> Column:
    """Truncate a wall-clock time to the hour."""
    return timestamp_add("HOUR", hour(ts), day_start(ts))


def time_of_day(ts: Column | str) -> Column:
    """Return the interval since midnight."""
    return as_column(ts) - day_start(ts)


def time_block_index(ts: Column | str, block_days: int) -> Column:
    """Return the index of the ``block_days``-day block containing ``ts``, to split long series into bounded chunks."""
    return floor(epoch_day(ts) / block_days)


def partition_period(ts: Column | str, unit: str = STORAGE_PERIOD) -> Column:
    """Return the partition value for a date or wall-clock time: the first date of its day, week or month."""
    if unit not in ("day", "week", "month"):
        raise ValueError(f"Tables are stored by day, week or month, not by {unit}")
    return date_of(ts) if unit == "day" else trunc(date_of(ts), unit)


def merge_unit(ts: Column | str, key: str) -> Column:
    """Identify the smallest unit a merge rewrites: the date of ``ts`` plus a hash bucket of the zone or site key."""
    return concat_ws("/", date_of(ts), pmod(xxhash64(key), lit(STORAGE_BUCKETS)))


def step_index(ts: Column | str, minutes: int = STEP_MINUTES) -> Column:
    """Return the index of the time step that contains a wall-clock time."""
    return floor(
        (epoch_day(ts).cast("long") * 1440 + hour(ts) * 60 + minute(ts)) / minutes
    )


def step_start(step: Column | str, minutes: int = STEP_MINUTES) -> Column:
    """Return the wall-clock time at which a time step starts."""
    return timestamp_add("MINUTE", as_column(step) * minutes, midnight_literal(_EPOCH))


def days_ahead(ts: Column | str, origin: Column | str) -> Column:
    """Return the number of wall-clock days from ``origin`` to ``ts``, rounded up."""
    return (
        epoch_day(ts)
        - epoch_day(origin)
        + (time_of_day(ts) > time_of_day(origin)).cast("int")
    )


def easter_sunday(year: Column) -> Column:
    """Compute the date of Easter in a Gregorian year: the first Sunday after the Paschal full moon."""
    century = floor(year / 100)
    metonic_year = year % 19
    century_correction = floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_offset = (19 * metonic_year + 15 + century_correction) % 30
    days_after_equinox = moon_offset - floor(
        (moon_offset + floor(metonic_year / 11)) / 29
    )
    return next_day(
        date_add(make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")),
        "Sunday",
    )


def parse_timestamp(text: Column | str) -> Column:
    """Strictly parse ``yyyy-MM-dd`` (as midnight) or ``yyyy-MM-dd HH:mm:ss``. Return null for anything else."""
    text = as_column(text)
    return when(text.rlike(_DATE_WITH_OPTIONAL_TIME), text.try_cast("timestamp_ntz"))


def to_utc_wall_clock(instant: Column | str) -> Column:
    """Convert an instant to wall-clock time in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(instant), midnight_literal(_EPOCH))


def to_wall_clock(instant: Column | str, zone: str = MARKET_TIME_ZONE) -> Column:
    """Convert an instant to wall-clock time in ``zone``. The result is ambiguous during the autumn DST overlap."""
    return convert_timezone(lit("UTC"), lit(zone), to_utc_wall_clock(instant))


def format_local_time(instant: Column | str, zone: str = MARKET_TIME_ZONE) -> Column:
    """Format an instant as local time with seconds and UTC offset, such as ``2024-10-27 02:30:00+02:00``."""
    local_ts = to_wall_clock(instant, zone)
    offset = (local_ts - to_utc_wall_clock(instant)).cast("long")
    offset_as_time = timestamp_add("SECOND", F.abs(offset), midnight_literal(_EPOCH))
    return concat(
        substring(local_ts.cast("string"), 1, 19),
        when(offset < 0, "-").otherwise("+"),
        substring(offset_as_time.cast("string"), 12, 5),
    )


def utc_hour_start(instant: Column | str) -> Column:
    """Truncate an instant to the UTC hour."""
    micros = unix_micros(instant)
    return timestamp_micros(micros - pmod(micros, lit(3_600_000_000)))


def infer_grain(ts: Column | str) -> Column:
    """Infer the grain from a timestamp: daily at midnight, hourly on other whole hours, otherwise quarter-hourly."""
    return (
        when(minute(ts) != 0, QUARTER_HOUR)
        .when(hour(ts) != 0, HOURLY)
        .when(hour(ts) == 0, DAILY)
    )


def bucket_start(ts: Column | str, grain: Column) -> Column:
    """Truncate ``ts`` to the hourly or daily grain. Return it unchanged for quarter-hour, and null for other grains."""
    return (
        when(grain == QUARTER_HOUR, as_column(ts))
        .when(grain == HOURLY, hour_start(ts))
        .when(grain == DAILY, day_start(ts))
    )
