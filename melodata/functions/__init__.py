"""Column expressions: each takes and returns a ``Column`` and stays inside whole-stage codegen."""

from melodata.functions.genre import DEFAULT_GENRE, clean_genre, strip_digits
from melodata.functions.numbers import (
    boolean_value,
    decimal_value,
    duration_minutes,
    duration_ms_value,
    integer_value,
    ms_to_minutes,
    strip_blanks,
)
from melodata.functions.timeparse import (
    listen_date,
    listen_hour,
    listen_timestamp,
    utc_date,
    week_start,
)

__all__ = [
    "DEFAULT_GENRE",
    "boolean_value",
    "clean_genre",
    "decimal_value",
    "duration_minutes",
    "duration_ms_value",
    "integer_value",
    "listen_date",
    "listen_hour",
    "listen_timestamp",
    "ms_to_minutes",
    "strip_blanks",
    "strip_digits",
    "utc_date",
    "week_start",
]
