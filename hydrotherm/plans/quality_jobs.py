"""Data-quality jobs over the readings: quality counts, quarantine, duplicates, lateness, dropped keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.columns import country_prefix
from ..operators import readings as rd
from ..sources.schemas import OBSERVATIONS
from ..sources.sinks import replace_table
from ..session import folder_path
from . import common
from .common import publish_result

MAX_DELAY_DAYS = 30


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged, empty, missing-marker and malformed-date readings per year and element."""
    return rd.quality_counts(common.table(spark, data_dir, "observations"))


def split_intake(observations: DataFrame, path: str) -> None:
    """Write readings to two tables: `clean`, with its columns unchanged, and `quarantined`, with a reason."""
    tagged = rd.with_quarantine_reason(observations)
    replace_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{path}/clean")
    replace_table(tagged.where(F.col("reason").isNotNull()), f"{path}/quarantined")


def clean_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OBSERVATIONS).parquet(f"{path}/clean")


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*OBSERVATIONS, StructField("reason", StringType())])).parquet(f"{path}/quarantined")


def intake_path(spark: SparkSession, data_dir: str) -> str:
    """Where the clean and quarantined readings of a data folder are kept."""
    return folder_path(spark, "observation_intake", data_dir)


def quarantine_invalid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split readings into clean and quarantined tables; return the quarantined rows with reason."""
    path = intake_path(spark, data_dir)
    split_intake(common.table(spark, data_dir, "observations"), path)
    return quarantine_table(spark, path)


def duplicate_observation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-day-element keys with more than one reading."""
    return rd.duplicate_keys(common.table(spark, data_dir, "observations"))


def late_observations_report(
    spark: SparkSession, data_dir: str, max_delay_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Readings that arrived more than `max_delay_days` after their day, per reading year."""
    return rd.late_arrivals(common.table(spark, data_dir, "observations"), max_delay_days)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per station, day and element (re-issues resolved), stored."""
    latest = rd.latest_readings(common.table(spark, data_dir, "observations"))
    return publish_result(spark, latest, "latest_observations")


def unknown_station_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station prefixes of valid readings that the country list does not name."""
    per_code = (
        common.valid(spark, data_dir)
        .groupBy(country_prefix("station").alias("country_code"))
        .agg(F.count_distinct("station").alias("n_stations"), F.count(F.lit(1)).alias("n_readings"))
    )
    known = common.countries(spark, data_dir).select("country_code")
    return per_code.join(known, "country_code", "left_anti")


def stations_without_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of valid readings that are unlisted or listed without coordinates."""
    per_station = common.valid(spark, data_dir).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    located = (
        common.stations(spark, data_dir)
        .groupBy("station")
        .agg(F.max(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("has_coordinates"))
    )
    joined = per_station.join(located, "station", "left")
    reason = (
        F.when(F.col("has_coordinates").isNull(), F.lit("unlisted"))
        .when(~F.col("has_coordinates"), F.lit("no_coordinates"))
    )
    return joined.select("station", reason.alias("reason"), "n_readings").where(
        F.col("reason").isNotNull()
    )
