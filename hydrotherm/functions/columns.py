"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never start a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# U+00A0, the no-break space that flood exports leave behind country names.
NBSP = "\u00a0"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(date_text: str | Column) -> Column:
    """Year from the first four characters of a date string; NULL when they are not an integer.

    Dates are never parsed: '2003/05/01' gives 2003 and 'unknown' gives NULL.
    """
    return F.substring(col(date_text), 1, 4).try_cast("int")


def strict_year_of(date_text: str | Column) -> Column:
    """Year only when the first four characters are four ASCII digits, else NULL."""
    head = F.substring(col(date_text), 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))


def decade_of(date_text: str | Column) -> Column:
    """First three characters of a date string followed by '0s' ('1994-05-02' gives '1990s')."""
    return F.concat(F.substring(col(date_text), 1, 3), F.lit("0s"))


def country_prefix(station: str | Column) -> Column:
    """Station-prefix country code: the first two characters of a station id."""
    return F.substring(col(station), 1, 2)


def is_calendar_date(date_text: str | Column) -> Column:
    """True when the text is exactly eight digits forming a real yyyyMMdd date (20010230 is not).

    The date is read by a cast, which costs much less per row than a date pattern.
    """
    c = col(date_text)
    dashed = F.concat(F.substring(c, 1, 4), F.lit("-"), F.substring(c, 5, 2), F.lit("-"), F.substring(c, 7, 2))
    return F.coalesce(c.rlike(r"^[0-9]{8}\z") & dashed.try_cast("date").isNotNull(), F.lit(False))


def archive_date(date_text: str | Column) -> Column:
    """Date of a text that is wholly a real yyyy-MM-dd or yyyy/MM/dd date, else NULL."""
    c = col(date_text)
    whole = c.rlike("^[0-9]{4}(-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}$")
    return F.when(whole, F.try_to_date(F.translate(c, "/", "-"), "yyyy-MM-dd"))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round a double half away from zero at `digits` places.

    The value first goes through DECIMAL(28,9), so a double that prints as
    1.005 rounds to 1.01 and the answer does not hang on its last binary digit.
    """
    return F.round(col(c).cast("decimal(28,9)"), digits).cast("double")


def grid_cell(c: str | Column) -> Column:
    """Snap a coordinate to its one-degree cell centre, halves away from zero (2.5 -> 3, -2.5 -> -3)."""
    return F.round(col(c).cast("decimal(28,9)"), 0).cast("double")


def clean_country(c: str | Column) -> Column:
    """Remove U+0020 spaces at both ends, then delete every U+00A0, in that order."""
    return F.regexp_replace(F.btrim(col(c), F.lit(" ")), NBSP, "")


def name_key(c: str | Column) -> Column:
    """Matching key for country names: spaces trimmed at both ends, lower-cased."""
    return F.lower(F.btrim(col(c), F.lit(" ")))
