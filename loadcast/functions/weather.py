"""Weather quantities derived from the forecast variables."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    atan2,
    degrees,
    exp,
    hypot,
    lit,
    nanvl,
    try_divide,
    when,
)

from loadcast.functions.numeric import as_column, clip

ZERO_CELSIUS_K = 273.15

# Coefficients of the Magnus formula for saturation vapour pressure over water.
MAGNUS_A = 17.625
MAGNUS_B_CELSIUS = 243.04

# Base temperatures in Celsius: buildings are heated below HEATING_BASE and cooled above COOLING_BASE.
HEATING_BASE = 18.0
COOLING_BASE = 25.0


def kelvin_to_celsius(kelvin: Column | str) -> Column:
    """Convert Kelvin to degrees Celsius."""
    return as_column(kelvin) - ZERO_CELSIUS_K


def wind_speed(u: Column | str, v: Column | str) -> Column:
    """Compute wind speed from the eastward and northward components."""
    return hypot(u, v)


def wind_direction(u: Column | str, v: Column | str) -> Column:
    """Compute the direction the wind blows from, in degrees (0 is north, 90 is east). Calm is reported as 180."""
    u, v = as_column(u), as_column(v)
    return when((u == 0) & (v == 0), 180.0).otherwise(
        (degrees(atan2(-u, -v)) + 360) % 360
    )


def _relative_vapour_pressure(kelvin: Column | str) -> Column:
    temp_c = kelvin_to_celsius(kelvin)
    return exp(try_divide(MAGNUS_A * temp_c, MAGNUS_B_CELSIUS + temp_c))


def relative_humidity(temp_k: Column | str, dewpoint_k: Column | str) -> Column:
    """Compute relative humidity in percent, clipped to [0, 100]. Return null where the formula is undefined."""
    ratio = try_divide(
        _relative_vapour_pressure(dewpoint_k), _relative_vapour_pressure(temp_k)
    )
    return clip(100 * nanvl(ratio, lit(None)), 0.0, 100.0)


def heating_degrees(temp_c: Column, base: float = HEATING_BASE) -> Column:
    """Return the degrees below the heating base temperature, floored at 0."""
    return clip(base - temp_c, 0.0)


def cooling_degrees(temp_c: Column, base: float = COOLING_BASE) -> Column:
    """Return the degrees above the cooling base temperature, floored at 0."""
    return clip(temp_c - base, 0.0)
