"""Display names of continent codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .columns import col

# Display names the dashboard uses for continent codes; other codes show as themselves.
CONTINENT_NAMES = {
    "SA": "South America",
    "EU": "Europe",
    "NA": "North America",
    "AS": "Asia",
    "OC": "Oceania",
    "AF": "Africa",
}


def continent_name(code: str | Column) -> Column:
    """Full continent name for a code; an unknown code passes through unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in CONTINENT_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col(code)), col(code))
