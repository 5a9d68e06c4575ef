"""Date and timestamp functions that use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def period_index(timestamp: Column, seconds: int) -> Column:
    """Return the number of whole periods of length ``seconds`` from the epoch to ``timestamp``."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS_PER_SECOND)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column, seconds: int) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period of length ``seconds``."""
    return timestamp_seconds(period_index(timestamp, seconds) * seconds)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(period_index(timestamp, SECONDS_PER_DAY).cast("int"))


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format ``timestamp`` as ISO 8601 (``2024-05-06T07:08:09Z``), truncated to whole seconds."""
    second_of_day = pmod(period_index(timestamp, 1), lit(SECONDS_PER_DAY))
    time_part = format_string(
        "T%02d:%02d:%02dZ",
        floor(second_of_day / SECONDS_PER_HOUR),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return concat(utc_date(timestamp).cast("string"), time_part)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD date (year 1 or later), returning null for invalid input."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
