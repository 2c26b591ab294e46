"""Date and ``timestamp_ntz`` expressions. Results are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    current_timestamp,
    floor,
    hour,
    lit,
    minute,
    timestamp_add,
    to_date,
    unix_micros,
    when,
)

from varve.functions.compare import as_column
from varve.functions.text import full_match

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def load_date(ts: Column | str) -> Column:
    """Return the date of a load timestamp. Validity is tracked at day granularity."""
    return to_date(ts)


def start_of_day(ts: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to midnight."""
    return load_date(ts).cast("timestamp_ntz")


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Build a literal from a naive ``datetime``. Plain ``lit`` would assume the local time zone."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc_ntz(ts: Column | str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(ts), timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def utc_to_local_ntz(utc_ts: Column | str, zone: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to local time in ``zone``. This shifts the day boundary."""
    return convert_timezone(lit("UTC"), lit(zone), utc_ts)


def run_time(zone: str = "UTC") -> Column:
    """Return the current query's start time as a ``timestamp_ntz`` in ``zone``."""
    return utc_to_local_ntz(to_utc_ntz(current_timestamp()), zone)


def run_date(as_of: date | None = None, zone: str = "UTC") -> Column:
    """Return the date used to close versions: ``as_of`` for a replay, else today in ``zone``."""
    if as_of is None:
        return load_date(run_time(zone))
    return lit(as_of.isoformat()).cast("date")


def tumbling_window_start(ts: Column | str, minutes: int) -> Column:
    """Return the start of the tumbling window containing ``ts``, aligned to midnight."""
    minute_of_day = hour(ts) * 60 + minute(ts)
    return timestamp_add(
        "MINUTE", floor(minute_of_day / minutes) * minutes, start_of_day(ts)
    )


def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds between two ``timestamp_ntz`` values, truncated towards zero."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(20,6)")
    return (seconds * 1000).cast("bigint")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date; null if invalid. A plain cast also accepts ``2024-05``."""
    return when(full_match(text, _ISO_DATE), text.try_cast("date"))
