"""Normalisation of free-text flood causes into a list of causes.

Pure Spark expressions (regexp_replace, contains, split, transform), so the
whole rule runs inside the JVM with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col

# Unicode white space as Python's str.strip() sees it: ASCII controls \t\n\v\f\r,
# the separators \x1c-\x1f, NEL (U+0085) and every Unicode space separator
# (category Z, which includes U+00A0 and the line and paragraph separators).
WHITESPACE_CLASS = r"[\t\n\x{0b}\f\r\x{1c}-\x{1f}\x{85}\p{Z}]"
OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode(c: str | Column) -> Column:
    """Remove Unicode white space at both ends of a string."""
    return F.regexp_replace(col(c), OUTER_WHITESPACE, "")


def normalize_causes(c: str | Column, separator: str = "and") -> Column:
    """Free-text cause -> array of normalised causes.

    NULL stays NULL. Otherwise: strip, lower-case, 'rains' -> 'rain', two spaces
    -> one (one left-to-right pass). Text naming a tropical storm or cyclone
    becomes that single cause; anything else is split on every occurrence of
    `separator` (a regular expression; the default splits inside words, so
    'Landslide' gives ['l', 'slide']; pass r'\\band\\b' for whole words), and
    each piece is stripped. Empty and repeated pieces are kept.
    """
    text = F.replace(
        F.replace(F.lower(strip_unicode(c)), F.lit("rains"), F.lit("rain")),
        F.lit("  "),
        F.lit(" "),
    )
    pieces = F.transform(F.split(text, separator, -1), lambda p: strip_unicode(p))
    return (
        F.when(col(c).isNull(), F.lit(None).cast("array<string>"))
        .when(text.contains("tropical storm"), F.array(F.lit("tropical storms")))
        .when(text.contains("tropical cyclon"), F.array(F.lit("tropical cyclons")))
        .otherwise(pieces)
    )
