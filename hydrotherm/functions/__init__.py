"""Column expressions: dates, names, rounding, grid cells and cause lists."""

from .causes import normalize_causes, strip_unicode
from .columns import (
    clean_country,
    country_prefix,
    decade_of,
    grid_cell,
    is_calendar_date,
    name_key,
    round_half_up,
    strict_year_of,
    year_of,
)
from .continents import CONTINENT_NAMES, continent_name

__all__ = [
    "CONTINENT_NAMES",
    "clean_country",
    "continent_name",
    "country_prefix",
    "decade_of",
    "grid_cell",
    "is_calendar_date",
    "name_key",
    "normalize_causes",
    "round_half_up",
    "strict_year_of",
    "strip_unicode",
    "year_of",
]
