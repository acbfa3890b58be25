"""Date and time arithmetic. Timestamps are interpreted in UTC regardless of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def quarter_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "quarter")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one for each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)


def is_in_dates(date_col: Column, dates: Iterable[date]) -> Column:
    """Check whether ``date_col`` is in ``dates``. Uses strings because PySpark can't pass dates before year 1000."""
    return date_col.isin([F.lit(value.isoformat()).cast("date") for value in dates])


def _floor_to_unit(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def _micros_to_date(micros: Column) -> Column:
    return F.date_from_unix_date(
        F.round(_floor_to_unit(micros, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return F.timestamp_micros(_floor_to_unit(F.unix_micros(timestamp), HOUR_MICROS))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return _micros_to_date(F.unix_micros(timestamp))


def ceil_to_utc_day(timestamp: Column | str) -> Column:
    """Return the first date whose 00:00 UTC is at or after ``timestamp``."""
    return _micros_to_date(F.unix_micros(timestamp) + (DAY_MICROS - 1))


def add_hours(timestamp: Column | str, hours: int) -> Column:
    """Add elapsed hours to ``timestamp``, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + hours * HOUR_MICROS)
