"""Readers for the raw inputs.

Every reader applies a fixed schema (no inference) and returns a lazy
DataFrame; filters and column selections made later reach the scan, so a
job that needs three columns of the readings reads three columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import year_of
from .schemas import COUNTRY_ALIASES, FLOODS, INPUT_SCHEMAS, OBSERVATIONS
from .sinks import CSV_READ_OPTIONS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as Parquet under `data_dir`, with its fixed schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_observation_files(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame:
    """Read daily reading files (Parquet, or headerless CSV as published) with the fixed schema."""
    reader = spark.read.schema(OBSERVATIONS)
    if fmt == "csv":
        return reader.option("header", "false").option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)


def year_pattern(first: int, last: int = 9999) -> str:
    """Path pattern of the four-digit years from `first` to `last`: single years up to a round one, then decades, centuries and so on."""
    found, year = [], first
    while year <= last:
        digits = max(d for d in range(4) if year % 10**d == 0 and year + 10**d - 1 <= last)
        found.append(f"{year:04d}"[: 4 - digits] + "[0-9]" * digits)
        year += 10**digits
    return "{" + ",".join(found) + "}"


def read_yearly_files(spark: SparkSession, folder: str, min_year: int = 1985, max_year: int = 9999, suffix: str = ".csv*") -> DataFrame:
    """Readings from a folder with one headerless CSV file per year, named by it; files of other years are never opened.

    Adds `year`, which rows must share with the asked years as well. Fails if no file matches.
    """
    rows = read_observation_files(spark, f"{folder.rstrip('/')}/{year_pattern(min_year, max_year)}{suffix}", "csv")
    return observations_since(rows, min_year, max_year)


def observations_since(
    observations: DataFrame, min_year: int = 1985, max_year: int | None = None
) -> DataFrame:
    """Readings whose year (first four characters of obs_date) lies in [min_year, max_year].

    Rows whose year cannot be read drop. Every element, flag and value is kept.
    """
    year = year_of("obs_date")
    cond = year >= min_year
    if max_year is not None:
        cond = cond & (year <= max_year)
    if min_year >= 1000:
        # As text, so that the scan can skip row groups of earlier years.
        cond = cond & (F.col("obs_date") >= str(min_year))
    return observations.withColumn("year", year).where(cond)


def parse_countries(lines: DataFrame) -> DataFrame:
    """Fixed-width country list -> (country_code, country).

    Code: characters 1-2. Name: character 4 onward, U+0020 spaces trimmed at
    both ends (U+00A0 and inner spaces kept); empty when the line is shorter.
    """
    return lines.select(
        F.substring("line", 1, 2).alias("country_code"),
        F.btrim(F.coalesce(F.expr("substr(line, 4)"), F.lit("")), F.lit(" ")).alias("country"),
    )


def parse_stations(lines: DataFrame) -> DataFrame:
    """Fixed-width station list -> (station, lat, lon), one row per distinct line.

    Id: characters 1-11; latitude 13-20 and longitude 22-30, trimmed and read
    as doubles, NULL when blank or not a number.
    """

    def number(start: int, length: int):
        return F.trim(F.substring("line", start, length)).try_cast("double")

    return (
        lines.select("line")
        .distinct()
        .select(
            F.substring("line", 1, 11).alias("station"),
            number(13, 8).alias("lat"),
            number(22, 9).alias("lon"),
        )
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a fixed-width text file as (line) rows."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_aliases_json(spark: SparkSession, path: str) -> DataFrame:
    """One JSON object of alias -> canonical name, read as (alias, canonical) rows."""
    doc = spark.read.text(path, wholetext=True)
    return doc.select(
        F.explode(F.from_json("value", "map<string,string>")).alias("alias", "canonical")
    )


def aliases_from_dict(spark: SparkSession, mapping: dict[str, str]) -> DataFrame:
    """Alias table from a Python mapping (for callers that hold the corrections in code)."""
    return spark.createDataFrame(list(mapping.items()), COUNTRY_ALIASES)


# Header of the published flood archive for each column of the table.
FLOOD_HEADERS = {
    "flood_id": "ID", "glide_number": "GlideNumber", "country": "Country", "other_country": "OtherCountry", "lon": "long", "lat": "lat",
    "area": "Area", "began": "Began", "ended": "Ended", "validation": "Validation", "dead": "Dead", "displaced": "Displaced",
    "main_cause": "MainCause", "severity": "Severity",
}


def read_flood_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the flood archive from its published CSV file, finding columns by header name in any case and order.

    Unknown columns are ignored. A number that cannot be read becomes null.
    Text is kept as it is, line breaks included; unquoted nothing is null and a
    quoted empty text is empty.
    """
    options = {**CSV_READ_OPTIONS, "multiLine": "true", "quote": '"', "escape": '"'}
    rows = spark.read.options(**options).csv(path)
    by_name = {c.strip().lower(): c for c in rows.columns}
    missing = [h for h in FLOOD_HEADERS.values() if h.lower() not in by_name]
    if missing:
        raise ValueError(f"the flood archive has no column {', '.join(missing)}")
    column = lambda f: F.col("`" + by_name[FLOOD_HEADERS[f.name].lower()].replace("`", "``") + "`")
    return rows.select(*[column(f).try_cast(f.dataType).alias(f.name) for f in FLOODS])
