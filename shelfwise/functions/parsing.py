"""Lenient text-to-number conversions for the landed text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer text as a lenient (non-ANSI) cast reads it: optional spaces and sign,
# digits, optionally a '.' with more digits that are cut off.
_LENIENT_INT = r"^ *([+-]?[0-9]+)(\.[0-9]*)? *\z"
# A fraction with no integer part, such as '.5' or '-.5', reads as 0.
_FRACTION_ONLY = r"^ *[+-]?\.[0-9]+ *\z"

# Reader age: one number, or a range 'a-b' read as the floor of its midpoint.
# Each number is an optional '+' and 1 to 9 ASCII digits, spaces allowed around.
_AGE = r"^ *\+?([0-9]{1,9}) *(- *\+?([0-9]{1,9}) *)?\z"

# A plain decimal number with optional sign, fraction and exponent.
_DECIMAL = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text) -> Column:
    """Integer value of a rating text, null when it does not convert.

    '7.9' gives 7, '-0.5' gives 0, '.5' gives 0, '+6' and '07' give their value;
    exponents, junk, empty text and values beyond 32 bits give null.
    """
    t = _as_col(text)
    whole = F.regexp_extract(t, _LENIENT_INT, 1)
    return (F.when(whole != "", whole.try_cast("int"))
            .when(t.rlike(_FRACTION_ONLY), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def parse_age(text) -> Column:
    """Integer age of a profile's age text, null when it does not parse.

    '030' gives 30, ' 33 ' gives 33 and '25-34' gives 29 (floor of the midpoint).
    There is no range check; '-5', '33.0', '25-' and '1-2-3' give null.
    """
    t = _as_col(text)
    first = F.regexp_extract(t, _AGE, 1)
    second = F.regexp_extract(t, _AGE, 3)
    midpoint = F.floor((first.cast("long") + second.cast("long")) / 2)
    return (F.when(~t.rlike(_AGE), F.lit(None).cast("int"))
            .when(second == "", first.cast("int"))
            .otherwise(midpoint.cast("int")))


def decimal_number(text) -> Column:
    """Text read as a decimal number (double), null unless it is one.

    Surrounding spaces, a sign and an exponent are accepted ('07' gives 7.0,
    '1e1' gives 10.0); special words such as 'NaN' or 'inf' are not numbers,
    nor are values too large for a double ('1e999').
    """
    t = _as_col(text)
    number = F.trim(t).try_cast("double")
    return F.when(t.rlike(_DECIMAL) & (F.abs(number) < F.lit(float("inf"))), number)


def truncate_to_int(number) -> Column:
    """Truncate a double toward zero; null when it does not fit in 32 bits."""
    return _as_col(number).try_cast("int")


def year_number(text) -> Column:
    """Publication-year text as an integer year, truncated toward zero."""
    return truncate_to_int(decimal_number(text))


def in_closed_range(value, lo, hi) -> Column:
    """``lo <= value <= hi``, false (never null) for a null value."""
    v = _as_col(value)
    return F.coalesce(v.between(lo, hi), F.lit(False))


def current_year() -> Column:
    """This year by the session clock, for callers that want a moving year bound."""
    return F.year(F.current_date())
