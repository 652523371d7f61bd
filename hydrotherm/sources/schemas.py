"""Fixed schemas of the raw inputs. Types are always declared, never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


OBSERVATIONS = _schema(
    ("station", StringType()),
    ("obs_date", StringType()),
    ("element", StringType()),
    ("value", IntegerType()),
    ("mflag", StringType()),
    ("qflag", StringType()),
    ("sflag", StringType()),
    ("obs_time", StringType()),
    ("loaded_at", TimestampType()),
)

FLOODS = _schema(
    ("flood_id", LongType()),
    ("glide_number", StringType()),
    ("country", StringType()),
    ("other_country", StringType()),
    ("lon", DoubleType()),
    ("lat", DoubleType()),
    ("area", DoubleType()),
    ("began", StringType()),
    ("ended", StringType()),
    ("validation", StringType()),
    ("dead", LongType()),
    ("displaced", LongType()),
    ("main_cause", StringType()),
    ("severity", DoubleType()),
)

TEXT_LINES = _schema(("line", StringType()))

COUNTRY_ALIASES = _schema(("alias", StringType()), ("canonical", StringType()))

COUNTRY_DIM = _schema(
    ("country", StringType()),
    ("iso2", StringType()),
    ("iso3", StringType()),
    ("continent", StringType()),
    ("un_member", BooleanType()),
)

COUNTRY_YEARS = _schema(
    ("country_code", StringType()),
    ("year", IntegerType()),
    ("avg_temp", DoubleType()),
    ("country", StringType()),
)

# Raw input tables by name, with the schema each is read with.
INPUT_SCHEMAS = {
    "observations": OBSERVATIONS,
    "station_lines": TEXT_LINES,
    "country_lines": TEXT_LINES,
    "floods": FLOODS,
    "country_aliases": COUNTRY_ALIASES,
    "country_dim": COUNTRY_DIM,
}
