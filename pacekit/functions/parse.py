"""Tolerant parsing of result text into typed values.

Every function returns a ``Column`` built from Spark's own expressions, so it runs
inside whole-stage code generation and never raises on bad input: text that does
not fit becomes NULL (the session may run with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pacekit.functions.util import as_col

# A decimal number with optional sign and surrounding white space: "10.463",
# " 9.5 ", "12". A decimal comma ("9,850"), "n/a", "-" or "" do not match.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"

# First unsigned decimal inside a label: digits, optionally a point and digits.
FIRST_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"

# A date written exactly YYYY-MM-DD.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_decimal_text(text) -> Column:
    """True when the text is a decimal number once surrounding white space is removed."""
    return as_col(text).rlike(DECIMAL_TEXT)


def speed_from_text(text) -> Column:
    """Average speed text to float; NULL for anything that is not a decimal number."""
    return F.regexp_extract(as_col(text), DECIMAL_TEXT, 1).try_cast("float")  # no match gives "", which is no number


def int_from_double(value) -> Column:
    """Drop the fraction of a double (1978.0 -> 1978); NULL stays NULL."""
    return as_col(value).try_cast("int")


def age_at_event(event_year, birth_year) -> Column:
    """Whole years between birth and event; NULL if either is NULL, no range check."""
    return (as_col(event_year) - int_from_double(birth_year)).cast("int")


def distance_km(label) -> Column:
    """First unsigned decimal in a distance label, units ignored ('50mi' -> 50)."""
    return F.regexp_extract(as_col(label), FIRST_NUMBER, 1).try_cast("float")


def iso_date_year(text) -> Column:
    """Year of a real calendar date written YYYY-MM-DD; NULL for any other text."""
    c = as_col(text)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(ISO_DATE_TEXT), F.year(parsed))
