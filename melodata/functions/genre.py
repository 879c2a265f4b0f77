"""Genre label cleaning shared by every report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The label given to tracks whose genre is missing or has nothing left after cleaning.
DEFAULT_GENRE = "Unknown"


def strip_digits(label: Column) -> Column:
    """Remove every run of ASCII digits; NULL stays NULL.

    Only 0-9 are removed: other scripts' digits, accents, blanks and invisible
    characters stay exactly as they are.
    """
    return F.regexp_replace(label, "[0-9]+", "")


def clean_genre(label: Column, default: str = DEFAULT_GENRE) -> Column:
    """Report genre of a raw label: digits stripped, then NULL, '' or '.' become the default.

    Text is otherwise kept verbatim, so 'Pop' and ' pop' stay distinct genres.
    """
    stripped = strip_digits(label)
    return F.coalesce(F.when(~stripped.isin("", "."), stripped), F.lit(default))
