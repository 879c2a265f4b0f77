"""Reading play times that arrive as text in several layouts.

Two layouts are accepted, and both are read as UTC wall-clock time:

* ``M/d/yyyy H:mm`` (month, day and hour with one or two digits), minute precision;
* ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss``, with an optional fraction of a
  second and an optional trailing ``Z``.

Anything else -- a time alone, impossible dates, words, the empty string -- reads as
NULL. One anchored pattern per layout checks the shape; the calendar date is then
read with ``try_to_date`` (strict: no month 13 or February 30) and the clock fields
with substrings. The instant is assembled from epoch seconds, so the result never
depends on the session time zone and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_LAYOUT = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"
ISO_LAYOUT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"
SECONDS_PER_DAY = 86_400


def _parts(text: Column) -> tuple[Column, Column, Column, Column, Column]:
    """(date, hour, minute, second, microsecond) of either layout; NULL date when neither matches."""
    is_us = text.rlike(US_LAYOUT)
    is_iso = text.rlike(ISO_LAYOUT)
    us_clock = F.substring_index(text, " ", -1)
    date = F.when(is_us, F.try_to_date(F.substring_index(text, " ", 1), "M/d/yyyy")).when(
        is_iso, F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    )
    hour = F.when(is_us, F.substring_index(us_clock, ":", 1)).otherwise(F.substring(text, 12, 2))
    minute = F.when(is_us, F.substring_index(us_clock, ":", -1)).otherwise(
        F.substring(text, 15, 2)
    )
    second = F.when(is_us, F.lit("0")).otherwise(F.substring(text, 18, 2))
    # Fraction digits after the dot (ISO only), padded or cut to six.
    fraction = F.rpad(F.regexp_replace(F.substring(text, 21, 64), "Z$", ""), 6, "0")
    micros = F.when(is_iso & (F.substring(text, 20, 1) == "."), F.substring(fraction, 1, 6)).otherwise(
        F.lit("0")
    )
    return (
        date,
        hour.try_cast("int"),
        minute.try_cast("int"),
        second.try_cast("int"),
        micros.try_cast("int"),
    )


def _clock_ok(hour: Column, minute: Column, second: Column) -> Column:
    return (hour < 24) & (minute < 60) & (second < 60)


def listen_date(text: Column) -> Column:
    """UTC calendar date of a play-time text, NULL when unreadable."""
    date, hour, minute, second, _ = _parts(text)
    return F.when(_clock_ok(hour, minute, second), date)


def listen_hour(text: Column) -> Column:
    """UTC hour of day (0-23) of a play-time text, NULL when unreadable."""
    date, hour, minute, second, _ = _parts(text)
    return F.when(date.isNotNull() & _clock_ok(hour, minute, second), hour)


def listen_timestamp(text: Column) -> Column:
    """The instant (TIMESTAMP, UTC) a play-time text names, NULL when unreadable."""
    date, hour, minute, second, micros = _parts(text)
    seconds = (
        F.unix_date(date).cast("bigint") * SECONDS_PER_DAY + hour * 3600 + minute * 60 + second
    )
    ts = F.timestamp_micros(seconds * 1_000_000 + micros)
    return F.when(_clock_ok(hour, minute, second), ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def week_start(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
