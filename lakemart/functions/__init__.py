"""Column expressions used by the film jobs.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from lakemart.functions.columns import (
    NULL_MARKER,
    PLAIN_DECIMAL,
    PLAIN_INTEGER,
    age_at_death,
    decade_index,
    decade_start,
    has_ascii_letter,
    is_bad_number,
    letters_only,
    nulls_last_key,
    parse_decimal,
    parse_integer,
    recode,
    recode_sex,
    release_date_year,
    without_marker,
)
from lakemart.functions.text import normalize_title, title_normal_form

__all__ = [
    "NULL_MARKER",
    "PLAIN_DECIMAL",
    "PLAIN_INTEGER",
    "age_at_death",
    "decade_index",
    "decade_start",
    "has_ascii_letter",
    "is_bad_number",
    "letters_only",
    "normalize_title",
    "nulls_last_key",
    "parse_decimal",
    "parse_integer",
    "recode",
    "recode_sex",
    "release_date_year",
    "title_normal_form",
    "without_marker",
]
