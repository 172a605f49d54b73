"""Helpers for lap times, clock times and UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    min_by,
    shiftleft,
    substring,
    substring_index,
    timestamp_seconds,
    unix_date,
    when,
)

SECONDS_PER_DAY = 86_400

# Match m:ss.SSS (one to three minute digits) and HH:mm:ss, with no surrounding whitespace.
_LAP_TIME = r"\A[0-9]{1,3}:[0-5][0-9]\.[0-9]{3}\z"
_CLOCK_TIME = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _substring_to_int(text: Column, start: int, length: int) -> Column:
    return substring(text, start, length).try_cast("int")


def lap_time_ms(column: str) -> Column:
    """Parse an ``m:ss.SSS`` string to milliseconds; return null if malformed."""
    text = col(column)
    minutes = substring_index(text, ":", 1).try_cast("int")
    total_ms = (
        minutes * 60_000
        + _substring_to_int(text, -6, 2) * 1000
        + _substring_to_int(text, -3, 3)
    )
    return when(text.rlike(_LAP_TIME), total_ms)


def fastest_lap(milliseconds: Column) -> Column:
    """Return an aggregate that selects the fastest ``lap``, breaking ties by earliest lap.

    Time and lap number are packed into one bigint because a struct would prevent hash aggregation.
    """
    return min_by("lap", shiftleft(milliseconds.cast("bigint"), 32) + col("lap"))


def clock_seconds(column: str) -> Column:
    """Parse an ``HH:mm:ss`` string to seconds since midnight; return null if malformed."""
    text = col(column)
    total_seconds = (
        _substring_to_int(text, 1, 2) * 3600
        + _substring_to_int(text, 4, 2) * 60
        + _substring_to_int(text, 7, 2)
    )
    return when(text.rlike(_CLOCK_TIME), total_seconds)


def utc_timestamp(date_column: str, seconds: Column | int = 0) -> Column:
    """Return the timestamp ``seconds`` after midnight UTC on the date in ``date_column``."""
    return timestamp_seconds(
        unix_date(date_column).cast("bigint") * SECONDS_PER_DAY + seconds
    )


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC at the start of the given day."""
    return datetime.combine(day, time(), timezone.utc)
