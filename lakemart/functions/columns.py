"""Scalar column expressions: null marker, number parsing, recodes, decades."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that landed CSV files use for a missing value.
NULL_MARKER = "\\N"

# A plain integer and a plain decimal number, surrounded by optional white space.
PLAIN_INTEGER = r"^\s*([+-]?[0-9]+)\s*$"
PLAIN_DECIMAL = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def without_marker(c: str | Column, marker: str = NULL_MARKER) -> Column:
    """NULL where the value is exactly the null marker, else the value."""
    return F.nullif(_col(c), F.lit(marker))


def parse_integer(c: str | Column) -> Column:
    """The value as int when it is a plain integer after trimming, else NULL.

    Unlike a cast, text such as ``'1987.0'``, ``'n/a'`` or ``'c. 1900'`` gives
    NULL instead of an error or a truncated number; so does an out-of-range value.
    """
    return F.regexp_extract(_col(c), PLAIN_INTEGER, 1).try_cast(T.IntegerType())


def parse_decimal(c: str | Column) -> Column:
    """The value as double when it is a plain decimal number, else NULL (``'7,5'`` fails)."""
    return F.regexp_extract(_col(c), PLAIN_DECIMAL, 1).try_cast(T.DoubleType())


def release_date_year(date: str | Column) -> Column:
    """The year of a valid ``YYYY-MM-DD`` date as int, else NULL."""
    text = F.regexp_extract(_col(date), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", 0)
    return F.year(text.try_cast(T.DateType()))


def is_bad_number(c: str | Column, decimal: bool = False, marker: str = NULL_MARKER) -> Column:
    """True when a raw value is present (not NULL, not the marker) but not a plain number."""
    col = _col(c)
    pattern = PLAIN_DECIMAL if decimal else PLAIN_INTEGER
    return col.isNotNull() & (col != F.lit(marker)) & ~col.rlike(pattern)


def recode(c: str | Column, mapping: dict) -> Column:
    """Replace values found in ``mapping``; others pass through unchanged (case-sensitive)."""
    col = _col(c)
    expr = None
    for source, target in mapping.items():
        expr = (F.when(col == F.lit(source), F.lit(target)) if expr is None
                else expr.when(col == F.lit(source), F.lit(target)))
    return col if expr is None else expr.otherwise(col)


# Credit types of the credits files and the sex codes they stand for.
SEX_CODES = {"actor": "M", "actress": "F"}


def recode_sex(c: str | Column) -> Column:
    return recode(c, SEX_CODES)


def letters_only(c: str | Column) -> Column:
    """The value with every character that is not an ASCII letter removed."""
    return F.regexp_replace(_col(c), "[^a-zA-Z]", "")


def has_ascii_letter(c: str | Column) -> Column:
    """True when the value holds at least one ASCII letter; NULL for NULL."""
    return _col(c).rlike("[A-Za-z]")


def decade_index(year: str | Column) -> Column:
    """floor(year / 10) as int: 1987 gives 198."""
    return F.floor(_col(year) / F.lit(10)).cast(T.IntegerType())


def decade_start(index: str | Column) -> Column:
    """Decade index to the decade's first year: 198 gives 1980."""
    return (_col(index) * F.lit(10)).cast(T.IntegerType())


def age_at_death(birth: str | Column, death: str | Column) -> Column:
    return (_col(death) - _col(birth)).cast(T.IntegerType())


def nulls_last_key(c: str | Column, data_type: T.DataType | None = None) -> Column:
    """A sort key that orders NULLs after every value, also inside arrays.

    Spark orders NULL first when ascending, at the top level and inside arrays.
    The key pairs each value with its NULL flag, so that a plain ascending
    comparison (``min`` of a struct, an ascending sort) puts NULLs last at every
    level while arrays still compare element by element, a list before its own
    extensions.
    """
    col = _col(c)
    if isinstance(data_type, T.ArrayType):
        return F.struct(col.isNull(), F.transform(col, lambda e: F.struct(e.isNull(), e)))
    return F.struct(col.isNull(), col)
