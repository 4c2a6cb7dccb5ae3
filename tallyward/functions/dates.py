"""Date and timestamp helpers. All use epoch arithmetic, so they are independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    month,
    substring,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_date,
    unix_millis,
    when,
    year,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# The hospitals' time zone, used for file names and load dates.
LOCAL_ZONE = timezone(timedelta(hours=7))

_MS_PER_DAY = 86_400_000
# Years 1 to 9999. Raw values outside this range are invalid dates and are read as null.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_300_799_999


def _valid_epoch_ms(column: str) -> Column:
    return when(col(column).between(_FIRST_MS, _LAST_MS), col(column))


def _millis_to_date(milliseconds: Column) -> Column:
    return date_from_unix_date(floor(milliseconds / _MS_PER_DAY).cast("int"))


def epoch_ms_date(column: str) -> Column:
    """Convert a column of epoch milliseconds to a UTC date."""
    return _millis_to_date(_valid_epoch_ms(column))


def epoch_ms_timestamp(column: str) -> Column:
    return timestamp_millis(_valid_epoch_ms(column))


def midnight_ms(date_column: Column | str) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return unix_date(date_column).cast("long") * _MS_PER_DAY


def midnight_utc(date_column: Column | str) -> Column:
    return timestamp_millis(midnight_ms(date_column))


def ntz_to_utc_timestamp(timestamp_ntz: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to a timestamp, interpreting its values as UTC."""
    return timestamp_micros(
        timestamp_diff("MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), timestamp_ntz)
    )


def utc_date(timestamp: Column | str) -> Column:
    return _millis_to_date(unix_millis(timestamp))


def local_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in the hospitals' time zone."""
    return _millis_to_date(
        unix_millis(timestamp) + LOCAL_ZONE.utcoffset(None) // timedelta(milliseconds=1)
    )


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    timestamp_ntz = timestamp_add(
        "MILLISECOND", unix_millis(timestamp), expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return substring(timestamp_ntz.cast("string"), 1, 19)


def month_label(date_column: Column | str) -> Column:
    """Format a date as 'yyyy-MM'."""
    return substring(trunc(date_column, "month").cast("string"), 1, 7)


def month_number(date_column: Column | str) -> Column:
    """Return the number of months since the start of year 0, for computing differences in calendar months."""
    return year(date_column) * 12 + month(date_column) - 1


def to_micros(dt: datetime) -> int:
    """Convert a datetime to epoch microseconds. `dt` must be timezone-aware."""
    return (dt - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def utc_day(dt: datetime) -> date:
    return dt.astimezone(timezone.utc).date()


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal from a timezone-aware datetime."""
    return timestamp_micros(lit(to_micros(dt)))


def format_run_timestamp(run_time: datetime) -> str:
    """Format `run_time` in the hospitals' time zone for use in the run's folder names."""
    return run_time.astimezone(LOCAL_ZONE).strftime("%Y%m%d_%H%M%S")
