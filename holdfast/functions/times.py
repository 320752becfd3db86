"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Large enough to cover any stored timestamp, small enough to avoid arithmetic overflow.
_MAX_OFFSET_DAYS = 10_000_000

_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def resolve_utc_time(reference_time: datetime | None = None) -> datetime:
    """Return ``reference_time`` as a naive UTC datetime, defaulting to the current time."""
    reference_time = reference_time or datetime.now(UTC)
    return (
        reference_time.astimezone(UTC).replace(tzinfo=None)
        if reference_time.tzinfo
        else reference_time
    )


def timestamp_literal(reference_time: datetime | None = None) -> Column:
    """Return ``reference_time`` as a ``timestamp_ntz`` literal, defaulting to the current time."""
    return F.lit(resolve_utc_time(reference_time).isoformat(" ")).cast("timestamp_ntz")


def subtract_days(time: Column, days: Column) -> Column:
    """Subtract whole days from ``time``, clamping the offset to avoid overflow."""
    clamped_days = F.greatest(
        F.least(days, F.lit(_MAX_OFFSET_DAYS)), F.lit(-_MAX_OFFSET_DAYS)
    )
    return time - F.make_dt_interval(clamped_days.cast("int"))


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time.cast("date"), "month")


def truncate_to_day(time: Column) -> Column:
    """Truncate to midnight. Avoids ``date_trunc``, which depends on the session time zone."""
    return time.cast("date").cast("timestamp_ntz")


def hour_start(time: Column) -> Column:
    """Truncate to the start of the hour."""
    return truncate_to_day(time) + F.make_dt_interval(F.lit(0), F.hour(time))


def time_text(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(time.cast("string"), ".", 1)


def is_valid_timestamp_string(text: Column) -> Column:
    """Check whether ``text`` is a valid timestamp in the exact format produced by `time_text`."""
    return text.rlike(_TIMESTAMP_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()
