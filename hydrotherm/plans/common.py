"""Building blocks shared by the jobs: the raw inputs of a data folder and the first derived tables.

Every function returns a lazy DataFrame; nothing runs until a job writes or
the caller acts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import floods as fl
from ..operators import readings as rd
from ..operators import temperature as tp
from ..sources import readers
from ..sources.sinks import publish
from ..session import run_path

MIN_YEAR = 1985


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return readers.read_input(spark, data_dir, name)


def valid(spark: SparkSession, data_dir: str, min_year: int = MIN_YEAR) -> DataFrame:
    """Valid TAVG readings from `min_year` on, with year."""
    return rd.valid_readings(table(spark, data_dir, "observations"), min_year=min_year)


def station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return rd.station_year_means(valid(spark, data_dir))


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.parse_countries(table(spark, data_dir, "country_lines"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.parse_stations(table(spark, data_dir, "station_lines"))


def country_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return tp.country_year_means(station_years(spark, data_dir), countries(spark, data_dir))


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return fl.clean_floods(table(spark, data_dir, "floods"), table(spark, data_dir, "country_aliases"))


def publish_result(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Store a run's result table in a folder of its own and return it as stored."""
    return publish(df, run_path(spark, name))
