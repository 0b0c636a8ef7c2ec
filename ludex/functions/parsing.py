"""Typed parsing of the crawled text fields.

Every function returns a Column and never raises on bad input: values that do not
read as the wanted type become null (ANSI mode stays on; ``try_*`` forms are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end with \z: unlike $, it does not pass over a final line break.
DIGITS = r"^[0-9]+\z"
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Review dates read "Posted <Month> <day>, <year>." with any number of final dots.
POSTED_PREFIX = "Posted "
POSTED_BODY = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}\z"
POSTED_FORMAT = "MMMM d, yyyy"


def digits_to_bigint(text: Column) -> Column:
    """Digit-only text as bigint; anything else (blank, signs, letters, overflow) is null."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Text such as '4.99', '0' or '0.00' as double; words and symbols give null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def iso_date_year(text: Column) -> Column:
    """Year of a valid ``yyyy-MM-dd`` date text, else null (impossible days included)."""
    return F.when(text.rlike(ISO_DATE), F.year(F.try_to_date(text, "yyyy-MM-dd")))


def blank_to_null(text: Column) -> Column:
    """Null for null, empty or all-blank text; other text unchanged."""
    return F.when(~text.rlike(r"^\s*$"), text)


def parse_posted_date(text: Column) -> Column:
    """Date of a review's 'Posted November 5, 2011.' text.

    The prefix is case-sensitive, trailing dots are dropped, the month must be a full
    English month name in any letter case, and the year is required.  Texts without
    a year, with an abbreviated month or an impossible day give null.
    """
    body = F.regexp_replace(F.substring(text, len(POSTED_PREFIX) + 1, 1 << 30), r"\.+$", "")
    return F.when(
        text.startswith(POSTED_PREFIX) & body.rlike(POSTED_BODY),
        F.try_to_date(body, POSTED_FORMAT),
    )
